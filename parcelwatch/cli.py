"""CLI: ``parcelwatch JOB LOCATION [options]`` runs a batch job; ``parcelwatch follow STREAM ...`` runs a stream."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from parcelwatch.jobs import JOBS, Job
from parcelwatch.operators.schedule import read_schedule
from parcelwatch.session import build_session
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import sinks, tables
from parcelwatch.streaming.current import LineUpsert, OrderRollup
from parcelwatch.streaming.failures import FailureWindows
from parcelwatch.streaming.monitor import Monitor
from parcelwatch.streaming.notices import NoticeSessions, PackageOutbox
from parcelwatch.streaming.orders import AddressAlerts, ShipDeadlines

_STREAM_JOBS = (
    Monitor,
    LineUpsert,
    OrderRollup,
    PackageOutbox,
    NoticeSessions,
    FailureWindows,
    AddressAlerts,
    ShipDeadlines,
)
STREAMS = {stream.name: stream for stream in _STREAM_JOBS}

# Maps a job parameter's type to its argparse kwargs. Dates are required because the library defaults are fixed
# dates, which a scheduled run must never fall back on.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    date: {"type": date.fromisoformat, "required": True},
    datetime: {"type": datetime.fromisoformat, "required": True},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelwatch").setLevel(logging.INFO)
    spark = spark or SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "follow":
        _run_stream_job(spark, args)
    else:
        _run_batch_job(spark, JOBS[args.command], args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelwatch", description="Order fulfillment monitoring on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, conflict_handler="resolve"
        )
        _add_job_options(job_parser, job)

    subparsers.choices["monitor_run"].add_argument(
        "--legacy", action="store_true", help="run in legacy mode"
    )

    follow = subparsers.add_parser(
        "follow", help="Run a streaming job on live inbox folders."
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "inbox",
        help="holds one folder of arriving Parquet files per feed, named like its table",
    )
    follow.add_argument(
        "--data-dir", help="location of the lookup tables, if not the inbox"
    )
    follow.add_argument("--output-dir", required=True)
    follow.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; default: catch up and stop',
    )
    follow.add_argument("--max-batch-bytes", type=int)
    _add_settings_options(follow)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _, location_param, *params = inspect.signature(job).parameters.values()
    parser.add_argument(location_param.name)
    if any(param.annotation is Settings for param in params):
        _add_settings_options(parser)
    # Require the job's primary directory; otherwise it defaults to a scratch directory the user cannot locate.
    primary_dir_param = next(
        (param.name for param in params if param.name.endswith("_dir")), None
    )
    for param in params:
        if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            kwargs = {
                "required": param.name == primary_dir_param,
                **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
            }
            parser.add_argument(
                f"--{param.name.replace('_', '-')}", default=param.default, **kwargs
            )
    parser.add_argument(
        "--save", metavar="PATH", help="store the job's result as a new Parquet table"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        help="print rows of the result; they may be personal data",
    )


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's clock in UTC; default: now",
    )
    parser.add_argument(
        "--lookback-days", type=int, default=DEFAULT_SETTINGS.lookback_days
    )
    parser.add_argument(
        "--warning-days", type=int, default=DEFAULT_SETTINGS.warning_days
    )
    parser.add_argument(
        "--state-dir",
        help="where baselines are saved; default: use the order_baseline table",
    )
    group = parser.add_argument_group(
        "what the detectors look for", "Literal text in any case; replaces the default."
    )
    group.add_argument(
        "--own-center",
        default=DEFAULT_SETTINGS.in_house_marker,
        help="part of your own center's name",
    )
    group.add_argument(
        "--home-countries",
        nargs="+",
        default=DEFAULT_SETTINGS.domestic_countries,
        metavar="COUNTRY",
    )
    group.add_argument(
        "--box-phrases",
        nargs="+",
        default=DEFAULT_SETTINGS.po_box_phrases,
        metavar="PHRASE",
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        as_of=args.as_of or datetime.now(UTC),
        lookback_days=args.lookback_days,
        warning_days=args.warning_days,
        domestic_countries=tuple(args.home_countries),
        po_box_phrases=tuple(args.box_phrases),
        in_house_marker=args.own_center,
        legacy=getattr(args, "legacy", False),
        state_dir=args.state_dir,
    )


def _run_batch_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    params = inspect.signature(job).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in params}
    if "settings" in params:
        kwargs["settings"] = _build_settings(args)
    result_df = job(spark, **kwargs)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = sinks.read_table(spark, args.save, result_df.schema)
    if args.show:
        result_df.show(args.show)
    else:
        print(f"{job.__name__}: {result_df.count()} rows")


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    data_dir = args.data_dir or args.inbox
    providers = {
        "settings": lambda: _build_settings(args),
        "centers": lambda: tables.scan_centers(spark, data_dir),
        "schedule": lambda: read_schedule(tables.scan_runs(spark, data_dir)),
    }
    job_cls = STREAMS[args.stream]
    kwargs = {
        name: provider()
        for name, provider in providers.items()
        if name in inspect.signature(job_cls).parameters
    }
    job = job_cls(spark, output_dir=args.output_dir, **kwargs)
    feeds = [
        feed.follow(spark, f"{args.inbox}/{feed.table}", args.max_batch_bytes)
        for feed in job.feeds
    ]
    query = job.start(*feeds, interval=args.interval)
    if not isinstance(job, Monitor):
        query.awaitTermination()
    elif args.interval:
        job.keep_time(query)
    else:
        query.awaitTermination()
        job.publish_through(job.settings.as_of)
