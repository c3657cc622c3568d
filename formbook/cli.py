"""Command-line interface with subcommands for batch jobs, reports and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from formbook.basketball import DEFAULT_YEARS
from formbook.ingest import EXPORT_PREFIX
from formbook.jobs.clean import DEFAULT_RAW_DIR, DEFAULT_STAGING_DIR, run_clean
from formbook.jobs.handover import publish_tables
from formbook.jobs.rebuild import run_rebuild
from formbook.jobs.reload import ExportMirror
from formbook.jobs.score import run_score
from formbook.jobs.trend import run_trend
from formbook.reports import discover_reports
from formbook.runtime import open_session, tidy_run
from formbook.sources.tables import read_archive, watch_table
from formbook.sources.text import watch_exports
from formbook.streaming.careers import CareerState
from formbook.streaming.ingest import ExportIngest, SeasonMoments
from formbook.streaming.updates import (
    FeedActivity,
    LatestStats,
    ScoredUpdates,
    SeasonLeaders,
)

# Maps each stream name to its job class and Parquet source table; None means raw exports.
STREAMS = {
    "ingest_exports": (ExportIngest, None),
    "season_moments": (SeasonMoments, "staged_lines"),
    "career_state": (CareerState, "player_seasons"),
    "latest_stats": (LatestStats, "stat_updates"),
    "season_leaders": (SeasonLeaders, "stat_updates"),
    "score_updates": (ScoredUpdates, "stat_updates"),
    "feed_activity": (FeedActivity, "stat_updates"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    handler = args.pop("run")
    if handler is list_reports:
        return list_reports()
    if "years" in args:
        first_year, last_year = args["years"]
        args["years"] = range(first_year, last_year + 1)
    spark = open_session(f"formbook {command}", hive=args.pop("hive", False))
    with tidy_run(spark):
        handler(spark, **args)


def list_reports() -> None:
    """List the available reports with their descriptions."""
    for name, report in sorted(discover_reports().items()):
        print(f"{name:26}{_get_doc_summary(report)}")


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    settings: Sequence[str],
) -> None:
    """Run a report on a data directory, and save its result or show the first rows."""
    report = discover_reports()[name]
    _, _, *parameters = inspect.signature(report).parameters.values()
    option_types = {
        p.name: p.annotation if p.annotation in (int, float) else str
        for p in parameters
    }
    options = {}
    for setting in settings:
        option, _, raw_value = setting.partition("=")
        if option not in option_types:
            raise SystemExit(
                f"{name} has no option {option!r}; its options are {sorted(option_types)}"
            )
        options[option] = option_types[option](raw_value)
    result = report(spark, data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def run_handover(spark: SparkSession, staging_dir: str, database: str) -> None:
    """Rebuild the three result tables from the staging directory and print their audit."""
    publish_tables(spark, staging_dir, database).show(1000, truncate=False)


def run_reload(spark: SparkSession, raw_dir: str, target: str) -> None:
    """Sync the tables in the target directory with the latest download of each export."""
    ExportMirror(spark, target).reload(raw_dir)


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    every: str | None,
    files_per_batch: int | None,
    data_dir: str | None,
) -> None:
    """Stream files from a source directory and update the tables in the target directory."""
    job_class, table = STREAMS[name]
    if job_class is not ScoredUpdates:
        job = job_class(spark, target)
    elif data_dir:
        job = ScoredUpdates(spark, target, read_archive(spark, data_dir))
    else:
        raise SystemExit(
            f"{name} needs --data-dir, the folder of the archive to rate against"
        )
    if table is None:
        stream = watch_exports(spark, source, files_per_batch=files_per_batch)
    else:
        stream = watch_table(spark, source, table, files_per_batch)
    job.start(stream, every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formbook")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    clean = add_command("clean", run_clean)
    score = add_command("score", run_score)
    trend = add_command("trend", run_trend)
    rebuild = add_command("rebuild", run_rebuild)
    handover = add_command("handover", run_handover)
    for job in (clean, rebuild):
        years = (DEFAULT_YEARS[0], DEFAULT_YEARS[-1])
        job.add_argument("raw_dir", nargs="?", default=DEFAULT_RAW_DIR)
        job.add_argument(
            "--years", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
        )
        job.add_argument(
            "--prefix", default=EXPORT_PREFIX, help="file name up to the year"
        )
    for job in (clean, score, rebuild, handover):
        job.add_argument("staging_dir", nargs="?", default=DEFAULT_STAGING_DIR)
    for job in (score, trend, rebuild, handover):
        job.add_argument("database", nargs="?", default="default")
        job.add_argument(
            "--hive",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="use the Hive metastore, so that tables outlive the run",
        )

    reload = add_command("reload", run_reload)
    reload.add_argument("raw_dir")
    reload.add_argument("target")

    add_command("reports", list_reports)
    report = add_command("report", run_report)
    report.add_argument("name", choices=sorted(discover_reports()), metavar="name")
    report.add_argument("data_dir")
    report.add_argument("--output", help="new folder for the result, as Parquet")
    report.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="OPTION=X"
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument("source")
    stream.add_argument("target")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up once and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--data-dir", help="folder of the archive, for score_updates")
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
