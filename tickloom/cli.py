"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from tickloom.learning import outcomes, regimes, shapes
from tickloom.plans import configured_rules, delivery, intake, ledger, signals, upkeep
from tickloom.session import build_session
from tickloom.storage.tables import SnapshotTable
from tickloom.streaming import delivery as stream_delivery
from tickloom.streaming import landing, user_rules
from tickloom.streaming import orders as stream_orders
from tickloom.streaming import signals as stream_signals
from tickloom.streaming import tick_windows as stream_windows
from tickloom.streaming.increments import Progress
from tickloom.streaming.job import StreamJob


def run_query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a query, such as plans.reports.feed_quality_report, on a directory of tables.

    Write the result to the output table, or print the first rows if no output is given.
    """
    module_name, _, function_name = name.rpartition(".")
    df = getattr(import_module(f"tickloom.{module_name}"), function_name)(
        spark, data_dir
    )
    if output:
        SnapshotTable(spark, output, df.schema).write(df)
    else:
        df.show(truncate=80)


def list_outdated_state(spark: SparkSession, output: str) -> None:
    """Print the state directories from a job's previous runs that are safe to delete."""
    for path in Progress(spark, output).outdated():
        print(path)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "outdated-state": list_outdated_state,
    "load-lines": intake.load_ticker_lines,
    "split-feed": intake.split_feed,
    "split-registered": intake.split_registered,
    "chunk-orders": signals.write_chunk_orders,
    "join-orders": signals.write_join_orders,
    "pattern-orders": signals.write_pattern_orders,
    "scheduled-orders": stream_signals.load_new_ticks,
    "rule-module": configured_rules.run_rule_module,
    "trade-feed": delivery.trade_stored_feed,
    "route": delivery.route_results,
    "topic-log": delivery.write_topic_log,
    "export-averages": delivery.export_averages,
    "merge-buys": delivery.merge_buy_streams,
    "order-log": delivery.write_order_log,
    "upsert-prices": upkeep.upsert_prices,
    "restate": upkeep.restate_signals,
    "ledger": ledger.write_ledger,
    "cluster-shapes": shapes.cluster_shapes,
    "learn-outcomes": outcomes.train_and_score,
    "learn-regimes": regimes.learn_regimes,
    "stream-ingest": landing.ingest_job,
    "stream-latest": landing.latest_ticks_job,
    "stream-bars": landing.hourly_bars_job,
    "stream-registered-types": landing.registered_types_job,
    "stream-hot-symbols": landing.hot_symbols_job,
    "stream-batches": stream_windows.batches_job,
    "stream-windows": stream_windows.sliding_window_job,
    "stream-evictions": stream_windows.evictions_job,
    "stream-matches": stream_windows.matches_job,
    "stream-chunk-orders": stream_signals.chunk_orders_job,
    "stream-join-orders": stream_signals.join_orders_job,
    "stream-pattern-orders": stream_signals.pattern_orders_job,
    "stream-reordered-orders": stream_signals.reordered_orders_job,
    "stream-warm-start": stream_signals.warm_start_job,
    "stream-confidence": stream_signals.confidence_job,
    "stream-trade-feed": stream_delivery.feed_trader_job,
    "stream-listeners": stream_delivery.listener_trader_job,
    "stream-route": stream_delivery.routing_job,
    "stream-rule-module": stream_delivery.rule_module_job,
    "stream-named-rules": user_rules.named_rules_job,
    "stream-print-orders": user_rules.order_callback_job,
    "stream-sell-context": stream_orders.sell_context_job,
    "stream-positions": stream_orders.positions_job,
    "stream-exits": stream_orders.exit_alerts_job,
}

# Option parsers keyed by the parameter's type annotation. Other types are parsed as JSON.
OPTION_TYPES = {"str": str, "int": int, "float": float}
# Parameters that take Python code are not exposed as options and keep their defaults.
NON_CLI_TYPES = {"Consumer", "Sequence[UserRule]"}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "tickloom"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program, description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(signature.parameters.values())[1:]:
            if parameter.annotation in NON_CLI_TYPES:
                continue
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=OPTION_TYPES.get(parameter.annotation, json.loads),
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )
        if signature.return_annotation == StreamJob.__name__:
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '30 seconds'"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "tickloom",
) -> None:
    """Run a job. Without --every, a streaming job processes all available input and stops."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    interval = options.pop("every", None)
    result = job(build_session(), **options)
    if interval:
        result.start(interval).awaitTermination()
    elif isinstance(result, StreamJob):
        result.drain()
