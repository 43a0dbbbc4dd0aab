"""Trend rule: buy at the latest price when a window's mean exceeds its oldest price."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickloom.functions.arrays import array_mean
from tickloom.functions.numbers import exceeds
from tickloom.operators.conform import conform_to_schema
from tickloom.operators.sequences import POSITION, WindowContext, OrderedRows
from tickloom.operators.trends import (
    compute_batch_trends,
    find_rising_batches,
    find_rising_windows,
)
from tickloom.operators.windows import validate_window_size, get_evicted_rows
from tickloom.plans.module import RuleModule
from tickloom.plans.ticks import has_symbol
from tickloom.sources.tables import BUY_SCHEMA

# Default rule settings: prices per window and shares per order.
WINDOW_SIZE = 4
ORDER_SIZE = 1000

MODULE_TOPICS = ("Delayed", "Averages", "Buy")
ALL_TOPICS = ("Feed", *MODULE_TOPICS)
# Streams that emit events only on ticks that close a batch.
BATCH_CLOSE_STREAMS = ("Averages", "Buy")


def lag_prices(prices: OrderedRows, offset: int) -> DataFrame:
    """Return the price from `offset` ticks earlier for each tick."""
    evicted_df = get_evicted_rows(prices, offset, _delayed="price")
    return evicted_df.select("seq", "symbol", col("_delayed").alias("price"))


def compute_batch_averages(prices: OrderedRows, size: int) -> DataFrame:
    """Return the mean price of each batch of `size` ticks, emitted on its closing tick."""
    return compute_batch_trends(prices, size, "price").select(
        "seq", "symbol", col("mean").alias("price")
    )


@dataclass(frozen=True)
class TrendRule:
    """Variants of the trend rule for one window size and order size. All produce Buy events."""

    window_size: int = WINDOW_SIZE
    order_size: int = ORDER_SIZE

    def __post_init__(self) -> None:
        validate_window_size(self.window_size, minimum=2)
        if self.order_size < 1:
            raise ValueError(f"the order size must be positive, not {self.order_size}")

    @property
    def reach(self) -> int:
        """Number of preceding ticks in the rule's lookback."""
        return self.window_size - 1

    def orders_at(self, ticks: DataFrame) -> DataFrame:
        return conform_to_schema(
            ticks.withColumn("amount", lit(self.order_size)), BUY_SCHEMA
        )

    def chunk_orders(self, prices: OrderedRows) -> DataFrame:
        """Generate orders by evaluating the rule once per tumbling window."""
        return self.orders_at(find_rising_batches(prices, self.window_size, "price"))

    def pattern_orders(self, prices: OrderedRows) -> DataFrame:
        """Generate orders by evaluating the rule on the sliding window ending at each tick."""
        return self.orders_at(find_rising_windows(prices, self.window_size, "price"))

    def join_orders(self, prices: OrderedRows) -> DataFrame:
        """Generate orders by comparing each batch average with the symbol's latest delayed price."""
        return self.trading_module(self.windows(prices), ["Buy"]).outputs["Buy"]

    def windows(self, prices: OrderedRows) -> DataFrame:
        """Return each tick with its window's `oldest` price and, if it closes a batch, the `mean`."""
        return self._with_windows(prices).emit()

    def closing_part(self, prices: WindowContext) -> WindowContext:
        """Filter a window context to its tail rows and the `windows` rows that close a batch."""
        return self._with_windows(prices).thinned(col("closes"))

    def _with_windows(self, prices: OrderedRows) -> WindowContext:
        context = prices.frame(before=self.reach).with_recent(
            self.window_size, _prices="price"
        )
        closes_batch = context.is_own & (col(POSITION) % self.window_size == 0)
        context = context.with_columns(
            {"oldest": context.lag("price", self.reach), "closes": closes_batch}
        )
        mean = when(col("closes"), array_mean("_prices", self.window_size))
        return replace(
            context, rows=context.rows.withColumn("mean", mean).drop("_prices")
        )

    def trading_module(
        self,
        windows_df: DataFrame,
        topics: Collection[str] = MODULE_TOPICS,
        batch_close_df: DataFrame | None = None,
    ) -> RuleModule:
        """Register Price, Delayed, Averages and Buy for downstream rules, and publish `topics`.

        Logically, Buy joins each new average to its symbol's latest price and latest delayed price.
        The tick that closes a batch carries that latest price and also evicts that delayed price,
        so all join inputs are already in one row of `windows_df` and no extra shuffle is needed.
        As in any equi-join, a null symbol never matches.

        If given, `batch_close_df` is the source for Averages and Buy. It is a subset of
        `windows_df` that is cheaper to read, and must contain every row that closes a batch.
        """
        batch_close_df = windows_df if batch_close_df is None else batch_close_df

        def select_prices(df: DataFrame, price_col: str) -> DataFrame:
            return df.select("seq", "symbol", col(price_col).alias("price"))

        streams = {
            "Delayed": select_prices(
                windows_df.filter(col(POSITION) >= self.window_size), "oldest"
            ),
            "Averages": select_prices(batch_close_df.filter(col("closes")), "mean"),
            "Buy": self.orders_at(
                batch_close_df.filter(exceeds("mean", "oldest") & has_symbol())
            ),
        }
        module = RuleModule(Price=select_prices(windows_df, "price"))
        if "Feed" in topics:
            module.publish(module["Price"], label="Feed")
        for stream_name, stream_df in streams.items():
            if stream_name in topics:
                module.publish(stream_df, into=stream_name)
            else:
                module.derive(stream_name, stream_df)
        return module
