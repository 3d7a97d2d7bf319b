"""Command-line interface: ``python -m hexmill <job> --option value ...``.

Each job is a library function whose parameters are exposed as options. Jobs that take a DataFrame
of log lines read it from the files specified by ``--logs``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hexmill.plans import air, books, deliveries, geo, graph, weblog
from hexmill.queries import catalog
from hexmill.runtime import start_session, temporary_scratch
from hexmill.sources.files import read_log_lines
from hexmill.sources.store import MissingTableError, Store
from hexmill.streaming import air as air_streams
from hexmill.streaming import books as book_streams
from hexmill.streaming import ticks as tick_streams
from hexmill.streaming import weblog as log_streams
from hexmill.streaming.runner import TriggerConfig


def show(
    spark: SparkSession, output: str, table: str | None = None, rows: int = 20
) -> None:
    """Print the first rows of one or all tables in a job's output directory."""
    snapshot = Store(spark, output).snapshot()
    if not snapshot.tables:
        spark.read.parquet(output).show(rows, truncate=False)
    for name in snapshot.tables if table is None else [table]:
        print(name)
        snapshot.read(name).show(rows, truncate=False)


def export(spark: SparkSession, output: str, table: str, destination: str) -> None:
    """Export the current snapshot of a job's table to a new directory as plain Parquet."""
    Store(spark, output).read(table).write.parquet(destination)


JOBS: dict[str, Callable[..., Any]] = {
    "log-report": weblog.report,
    "log-load": weblog.load_requests,
    "log-sketch-clients": weblog.sketch_clients,
    "log-train-bots": weblog.train_bot_model,
    "log-score-bots": weblog.score_bots,
    "log-stream-statuses": log_streams.status_counts,
    "log-stream-busy-clients": log_streams.busy_clients,
    "geo-report": geo.report,
    "geo-load-countries": geo.load_countries,
    "air-study": air.study,
    "air-study-period": air.study_period,
    "air-load-month": air.load_month,
    "air-merge-deliveries": deliveries.merge_deliveries,
    "air-stream-peaks": air_streams.hourly_peaks,
    "air-stream-below-peak": air_streams.cities_below_peak,
    "tick-analyse-feed": tick_streams.analyse_feed,
    "tick-feed": tick_streams.copy_ticker,
    "tick-heartbeats": tick_streams.copy_heartbeats,
    "tick-split": tick_streams.split_channels,
    "tick-averages": tick_streams.sliding_averages,
    "tick-watermarked-averages": tick_streams.watermarked_averages,
    "tick-pair-buys": tick_streams.pair_buys,
    "tick-confirm-buys": tick_streams.confirm_buys,
    "book-publish": book_streams.publish,
    "book-indicators": book_streams.indicators,
    "book-medians": book_streams.approximate_medians,
    "book-levels": book_streams.current_levels,
    "book-export-levels": books.export_book,
    "book-load": books.load_messages,
    "book-rebuild-indicators": books.rebuild_indicators,
    "graph-study": graph.study,
    "graph-rank-pages": graph.rank_pages,
    "graph-classify": graph.classify_pages,
    "query": catalog.run_query,
    "show": show,
    "export": export,
}


def _get_parameters(function: Callable[..., Any]) -> list[inspect.Parameter]:
    return list(inspect.signature(function, eval_str=True).parameters.values())


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    if annotation is DataFrame:
        parser.add_argument(
            "--logs", dest=parameter.name, metavar="LOGS", required=True
        )
    elif annotation is TriggerConfig:
        for field in _get_parameters(TriggerConfig):
            _add_option(parser, field)
    elif annotation is not SparkSession:
        kwargs: dict[str, Any] = {"required": True}
        if parameter.default is not parameter.empty:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if annotation is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"] = next(iter(typing.get_args(annotation)), annotation)
        if typing.get_origin(annotation) is Sequence:
            kwargs["nargs"] = "+"
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hexmill", description="Run one batch or stream job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=(
                f"queries:\n{catalog.describe()}" if job is catalog.run_query else None
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_parameters(job):
            _add_option(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run the job selected by the parsed command-line arguments."""
    arg_values = vars(args)

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is DataFrame:
            return read_log_lines(spark, arg_values[parameter.name])
        if parameter.annotation is TriggerConfig:
            return TriggerConfig(
                **{
                    field.name: arg_values[field.name]
                    for field in dataclasses.fields(TriggerConfig)
                }
            )
        return arg_values[parameter.name]

    job = JOBS[args.job]
    return job(*map(resolve_argument, _get_parameters(job)))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hexmill").setLevel(logging.INFO)
    with start_session(f"hexmill {args.job}") as spark, temporary_scratch(spark):
        try:
            result = run_job(spark, args)
        except (ValueError, MissingTableError, AnalysisException) as error:
            sys.exit(f"hexmill {args.job}: {error}")
        if isinstance(result, Store):
            print(f"Tables in {result.path}: {', '.join(result.snapshot().tables)}")
