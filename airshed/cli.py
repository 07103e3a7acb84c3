"""Weather and air-quality jobs on Spark. The exit status is 1 if a job could not run or a check failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators.history import Selection
from airshed.plans.backfill import backfill_history
from airshed.plans.dashboard import export_filtered, refresh_dashboard
from airshed.plans.landing import NothingFetched
from airshed.plans.live_run import STEPS, LiveRun
from airshed.plans.maintenance import compact_processed
from airshed.plans.warehouse import COUNTRY_MART, register_relations
from airshed.queries.catalog import QUERIES
from airshed.session import build_session
from airshed.sources.city_files import read_city_directory
from airshed.sources.editions import Editions
from airshed.sources.files import AlreadyRunning
from airshed.sources.history import StoredHistory, read_history
from airshed.sources.landing import stream_landing
from airshed.sources.warehouse import Warehouse
from airshed.streaming import closing, counters, readings, spells

log = logging.getLogger(__name__)

STREAMS = {
    "late-corrections": readings.LateCorrections,
    "current-conditions": readings.CurrentConditions,
    "hourly-readings": readings.HourlyReadings,
    "closed-hours": closing.ClosedHours,
    "sliding-pm25": readings.SlidingPm25,
    "unhealthy-alerts": spells.UnhealthyAlerts,
    "poll-outages": spells.PollOutages,
}
STREAMS_WITH_DIRECTORY = {
    "country-mart": readings.CountryMart,
    "quality-counters": counters.QualityCounters,
}

STEP_INPUTS = {"land": ("responses", "city-list"), "load-directory": ("directory",)}

PATHS = {
    "responses": "Parquet file or folder of captured calls",
    "city-list": "JSON array of the cities to poll",
    "directory": "headed CSV of city facts",
    "home": "folder for the job's own files, the same in every run",
    "history": "output folder of a backfill, or any Parquet table of the hourly history",
    "landing": "folder of JSON lines",
    "processed": "folder of the processed store",
    "data-dir": "folder of input tables, each named <table>.parquet",
    "output": "folder to write to",
}


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.RESPONSE).parquet(args.responses)


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.country, args.city, args.first_day, args.last_day)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, f"{args.home}/warehouse")


def _read_history_and_summary(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame | None]:
    if not Editions(spark, args.history).exists():
        return read_history(spark, args.history), None
    stored = StoredHistory.current(spark, args.history)
    return stored.months_around(args.first_day, args.last_day), stored.outline()


def live_run(spark: SparkSession, args: Namespace) -> int:
    """Land, clean, load, model and check captured polls, or take only some of these steps."""
    timing = {"retry_delay_s": args.retry_delay, "lease_s": args.lease}
    chain = LiveRun(
        args.home,
        _build_warehouse(spark, args),
        args.city_list,
        args.directory,
        **timing,
    )
    result = chain.run(
        args.responses and _read_responses(spark, args), args.step or STEPS
    )
    if result is None:
        return 0
    result.relations[COUNTRY_MART].orderBy("position").show(truncate=False)
    result.report.show(truncate=False)
    return 0 if result.passed else 1


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over the tables and views that live runs have published."""
    register_relations(_build_warehouse(spark, args))
    spark.sql(args.statement).show(args.rows, truncate=False)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build the hourly history from captured archive calls."""
    built = backfill_history(
        _read_responses(spark, args),
        args.city_list,
        args.directory,
        args.output,
        args.first_day,
        args.last_day,
    )
    built.rows_per_city.orderBy("row_count").show()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store the data of every dashboard panel for a selection."""
    history, outline = _read_history_and_summary(spark, args)
    refreshed = refresh_dashboard(
        history, args.output, _build_selection(args), args.metric, outline
    )
    refreshed.headline.show(truncate=False, vertical=True)
    log.info("%d panels are in %s", len(refreshed.panels), refreshed.folder)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a selection of the history as CSV to a new folder."""
    history, outline = _read_history_and_summary(spark, args)
    export_filtered(history, _build_selection(args), args.output, outline)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the processed store by day, without superseded rows, to a new folder."""
    compact_processed(spark, args.processed, args.output).orderBy(
        "day", ascending=False
    ).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the landing folder."""
    folder = f"{args.home}/{args.job}"
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, folder)
    else:
        job = STREAMS_WITH_DIRECTORY[args.job](
            spark, folder, read_city_directory(spark, args.directory)
        )
    limits = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    records = stream_landing(spark, args.landing, **limits)
    result = job.catch_up(records)
    if args.every:
        job.start(
            records, args.keep_versions, processingTime=args.every
        ).awaitTermination()
    else:
        result.show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="airshed", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        options.set_defaults(action=action)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=PATHS[path])
        return options

    def with_days(options: ArgumentParser) -> ArgumentParser:
        for end in ("first", "last"):
            options.add_argument(
                f"--{end}-day", type=date.fromisoformat, help="UTC date, included"
            )
        return options

    def with_namespace(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--namespace", default="airshed", help="catalog namespace of the tables"
        )
        return options

    options = with_namespace(command(sql, "home"))
    options.add_argument(
        "statement", help="tables are <namespace>.<name>, and views <namespace>_<name>"
    )
    options.add_argument("--rows", type=int, default=20, help="most rows to show")

    options = with_namespace(command(live_run, "home"))
    options.add_argument(
        "--step", action="append", choices=STEPS, help="repeat for more, omit for all"
    )
    for step, paths in STEP_INPUTS.items():
        for path in paths:
            options.add_argument(
                f"--{path}", help=f"{PATHS[path]}, for the step {step}"
            )
    options.add_argument(
        "--lease",
        type=float,
        default=LiveRun.lease_s,
        help="seconds that a killed run blocks others",
    )
    options.add_argument(
        "--retry-delay",
        type=float,
        default=LiveRun.retry_delay_s,
        help="seconds before a retry",
    )

    with_days(command(backfill, "responses", "city-list", "directory", "output"))

    for action in (export, dashboard):
        options = with_days(command(action, "history", "output"))
        options.add_argument(
            "--country",
            action="append",
            help="country name; repeat for more, omit for all",
        )
        options.add_argument(
            "--city", action="append", help="city; repeat for more, omit for all"
        )
    options.add_argument(
        "--metric", choices=schemas.METRICS, default=schemas.METRICS[0]
    )

    command(compact, "processed", "output")

    options = command(stream, "landing", "home")
    options.add_argument("job", choices=[*STREAMS, *STREAMS_WITH_DIRECTORY])
    options.add_argument("--directory", help=PATHS["directory"])
    options.add_argument(
        "--every",
        help='keep running at an interval like "5 minutes" instead of stopping',
    )
    options.add_argument(
        "--batch-bytes", type=int, help="work off a backlog in batches of this size"
    )
    options.add_argument(
        "--keep-versions",
        type=int,
        help="with --every, remove this run's files of older versions",
    )

    options = command(query, "data-dir")
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, some rows are shown",
    )

    args = parser.parse_args(argv)
    if (
        args.action is stream
        and args.job in STREAMS_WITH_DIRECTORY
        and not args.directory
    ):
        parser.error(f"{args.job} needs --directory")
    for step in (args.step or STEPS) if args.action is live_run else ():
        for path in STEP_INPUTS.get(step, ()):
            if not getattr(args, path.replace("-", "_")):
                parser.error(f"the step {step} needs --{path}")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        return args.action(spark or build_session(), args) or 0
    except (
        NothingFetched,
        AlreadyRunning,
        FileNotFoundError,
        AnalysisException,
    ) as problem:
        log.error("%s", problem)
        return 1
