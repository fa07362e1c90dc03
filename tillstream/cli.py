"""Command-line interface. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import datetime
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.dates import BASE_YEAR
from tillstream.jobs import continuous_jobs, finite_jobs
from tillstream.plans.loading.extract import load_database
from tillstream.plans.reports.definitions import MONTHLY_TREND, OPS_TOTALS, YEARLY_TREND
from tillstream.session import build_session
from tillstream.sources.bank import BankDataset
from tillstream.sources.catalog_tables import PREVIEW_ROWS
from tillstream.sources.database import URL_SETTING, Database
from tillstream.sources.topics import (
    DEFAULT_TOPIC,
    EARLIEST,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.feed import COMPACT_EVERY, Feed
from tillstream.streaming.reports import OPS_PROGRESS


def _parse_int_or_str(text: str) -> int | str:
    return int(text) if text.isdigit() else text


_CONVERTERS = {
    "str": str,
    "int": int,
    "int | str": _parse_int_or_str,
    "float": float,
    "datetime.date": datetime.date.fromisoformat,
}
_SINGLE_REPORTS = {
    report.name: report
    for report in (MONTHLY_TREND, YEARLY_TREND, OPS_TOTALS, OPS_PROGRESS)
}
_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
    "type": lambda text: text.split("=", 1),
}
_DATA_DIR_HELP = "folder with the bank's tables, each as NAME.parquet"


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.command(
        build_session(options.master, dict(options.conf), options.metastore), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstream", description="Load, stream and analyse bank transactions."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    parser.add_argument(
        "--metastore", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a job to its end and show or save its result"
    )
    run_parser.set_defaults(command=_run_batch_job)
    for job_parser in _add_job_parsers(run_parser, finite_jobs()):
        job_parser.add_argument(
            "--output", help="new folder to save the result in, as Parquet"
        )

    follow_parser = subparsers.add_parser(
        "follow", help="keep a job's tables current from a topic"
    )
    follow_parser.set_defaults(command=_run_streaming_job)
    _add_job_parsers(follow_parser, continuous_jobs())

    load_parser = subparsers.add_parser(
        "load-database", help=f"load dimension files into the database at {URL_SETTING}"
    )
    load_parser.set_defaults(command=_load_database, output=None)
    load_parser.add_argument(
        "--source", required=True, help="folder with the deliveries"
    )
    load_parser.add_argument(
        "--journal", help="folder that lets a load be finished after a failure"
    )
    return parser


def _add_job_parsers(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = []
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(job_parser, parameter)
        job_parsers.append(job_parser)
    return job_parsers


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    type_name = parameter.annotation.removesuffix(" | None")
    flag = f"--{name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    if name in ("target", "feed"):
        parser.add_argument(
            "--target",
            required=required,
            help="folder that the job's tables are written to",
        )
        parser.add_argument(
            "--list-in",
            metavar="DATABASE",
            help="also declare them in this catalog database",
        )
    if name in ("topic", "feed"):
        backend_group = parser.add_mutually_exclusive_group(required=required)
        backend_group.add_argument(
            "--kafka", metavar="SERVERS", help="bootstrap servers of the topic"
        )
        backend_group.add_argument(
            "--topic-folder", help="folder that stands in for Kafka"
        )
        parser.add_argument(
            "--topic", default=DEFAULT_TOPIC, help="default: %(default)s"
        )
        parser.add_argument(
            "--kafka-option",
            **_KEY_VALUE_ARG_OPTIONS,
            help="an option of Spark's Kafka connector",
        )
    if name == "feed":
        parser.add_argument(
            "--starting-offset",
            default=EARLIEST,
            help="earliest (default), latest or a number",
        )
        parser.add_argument(
            "--batch-limit",
            type=int,
            help="most messages (Kafka) or files (folder) per batch",
        )
        parser.add_argument(
            "--refresh-seconds", type=float, help="default: the job's own interval"
        )
        parser.add_argument(
            "--base-year", type=int, default=BASE_YEAR, help="default: %(default)s"
        )
        parser.add_argument(
            "--show-batches",
            action="store_true",
            help="print the rows added to each report",
        )
        parser.add_argument(
            "--compact-every",
            type=int,
            default=COMPACT_EVERY,
            help="batches; 0 for never",
        )
        parser.add_argument(
            "--drain",
            action="store_true",
            help="end once the waiting messages are processed",
        )
    elif name == "dimensions":
        parser.add_argument(
            "--data-dir",
            help=f"{_DATA_DIR_HELP}; default: the database at {URL_SETTING}",
        )
    elif name in ("data_dir", "bank", "history"):
        parser.add_argument("--data-dir", required=True, help=_DATA_DIR_HELP)
    elif name == "report":
        parser.add_argument("report", choices=_SINGLE_REPORTS)
    elif type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif type_name in _CONVERTERS:
        kwargs = (
            {"required": True}
            if required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(flag, type=_CONVERTERS[type_name], **kwargs)


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed options, constructing objects where needed."""
    builders = {
        "spark": lambda: spark,
        "target": lambda: _build_target_warehouse(spark, options),
        "topic": lambda: _build_topic(spark, options),
        "feed": lambda: _build_feed(spark, options),
        "database": lambda: Database.from_settings(spark),
        "dimensions": lambda: (
            BankDataset(spark, options.data_dir)
            if options.data_dir
            else _get_database(spark)
        ),
        "bank": lambda: BankDataset(spark, options.data_dir),
        "history": lambda: BankDataset(spark, options.data_dir).history,
        "report": lambda: _SINGLE_REPORTS[options.report],
    }
    parameters = inspect.signature(options.job).parameters
    return {
        name: builders[name]() if name in builders else getattr(options, name, None)
        for name in parameters
    }


def _build_target_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | None:
    return Warehouse(spark, options.target, options.list_in) if options.target else None


def _build_topic(
    spark: SparkSession,
    options: argparse.Namespace,
    start: int | str = EARLIEST,
    limit: int | None = None,
) -> Topic | None:
    if options.kafka:
        return KafkaTopic(
            spark,
            options.kafka,
            options.topic,
            start,
            limit,
            options=dict(options.kafka_option),
        )
    return (
        FolderTopic(spark, options.topic_folder, options.topic, start, limit)
        if options.topic_folder
        else None
    )


def _build_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    topic = _build_topic(
        spark, options, _parse_int_or_str(options.starting_offset), options.batch_limit
    )
    option_names = (
        "drain",
        "refresh_seconds",
        "base_year",
        "show_batches",
        "compact_every",
    )
    return Feed(
        topic,
        _build_target_warehouse(spark, options),
        **{name: getattr(options, name) for name in option_names},
    )


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SystemExit(f"no database is configured: set {URL_SETTING}")


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(PREVIEW_ROWS)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(options.job(**_build_job_arguments(spark, options)), options)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    options.job(**_build_job_arguments(spark, options)).result().show(PREVIEW_ROWS)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        load_database(options.source, _get_database(spark), options.journal)
        .groupBy("table_name")
        .count(),
        options,
    )
