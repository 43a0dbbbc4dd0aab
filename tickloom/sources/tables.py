"""Input tables and event types with explicit schemas. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.storage.folders import HadoopPath
from tickloom.storage.formats import infer_file_format

# Event schemas. `seq` is the arrival sequence number, which defines the order rules process in.
PRICE_SCHEMA = "seq BIGINT, symbol STRING, price DOUBLE"
BUY_SCHEMA = f"{PRICE_SCHEMA}, amount BIGINT"
SELL_SCHEMA = BUY_SCHEMA
EVENT_SCHEMAS = {"Price": PRICE_SCHEMA, "Buy": BUY_SCHEMA, "Sell": SELL_SCHEMA}


@dataclass(frozen=True)
class Table:
    """A named input file or directory, read as Parquet unless its path indicates CSV or JSON Lines."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        file_format = infer_file_format(path)
        return spark.read.load(
            path, file_format.name, self.schema, **file_format.read_options
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `<data_dir>/<name>.parquet`."""
        return self.read(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files at `path` as a streaming DataFrame."""
        file_format = infer_file_format(path)
        reader = (
            spark.readStream.schema(self.schema)
            .format(file_format.name)
            .options(**file_format.read_options)
        )
        source = HadoopPath(spark, path)
        if source.is_file():
            return reader.option("pathGlobFilter", source.name).load(source.parent.path)
        return reader.load(path)


PRICE_TICKS = Table("price_ticks", f"{PRICE_SCHEMA}, ts TIMESTAMP_NTZ")
BUY_ORDERS = Table("buy_orders", f"{BUY_SCHEMA}, ts TIMESTAMP_NTZ")
SELL_ORDERS = Table("sell_orders", f"{SELL_SCHEMA}, ts TIMESTAMP_NTZ")
BUS_MESSAGES = Table("bus_messages", "seq BIGINT, event_type STRING, payload STRING")
TICKER_LINES = Table("ticker_lines", "seq BIGINT, file_name STRING, line STRING")
STORED_PRICES = Table("stored_prices", "symbol STRING, seq BIGINT, price DOUBLE")
SUBSCRIPTIONS = Table("subscriptions", "subscriber STRING, topic STRING")
EVENT_FIELDS = Table(
    "event_fields", "event_type STRING, field_name STRING, field_type STRING"
)
RULE_SETTINGS = Table(
    "rule_settings",
    "rule_id BIGINT, topic STRING, kind STRING, window_size INT, order_size INT, "
    "source_rule_id BIGINT",
)
USER_EVENTS = Table(
    "events",
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
)
