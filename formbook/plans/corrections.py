"""Current and point-in-time views of the archive with the corrections feed applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    struct,
    var_pop,
)

from formbook.archive import get_latest_season
from formbook.basketball import MEASURES, RECORD_FIELDS
from formbook.feed import VERSION_ORDER, records_to_versions, updates_to_versions
from formbook.functions.times import utc_month
from formbook.jobs.append import append_season, initialize_history
from formbook.jobs.merge import (
    open_archive,
    open_season_table,
    read_current_records,
    merge_and_rescore,
    merge_updates,
    build_score_rows,
    initialize_archive,
)
from formbook.operators.joins import Lookup
from formbook.operators.ordering import (
    lead_scan,
    get_last_rows,
    lag_scan,
    running_total,
    scan_in_order,
)
from formbook.runtime import pin, saved, work_folder
from formbook.sources.stored import StoredTable
from formbook.sources.tables import read_archive, read_table


def flatten_update_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct non-delete updates in the flat, zero-filled schema used for scoring."""
    updates = updates_to_versions(
        read_table(spark, data_dir, "stat_updates").filter("NOT is_delete")
    )
    return (
        updates.selectExpr("update_id", "record_id", "issued_at", *RECORD_FIELDS)
        .fillna(0, ["age", "gp", "gs", *MEASURES])
        .fillna("0", ["pos", "team"])
        .distinct()
    )


def merge_stat_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the archive stored under ``target``, and return its current records."""
    archive = _open_stored_archive(
        spark, data_dir, target or work_folder(spark, "merge")
    )
    merge_updates(archive, read_table(spark, data_dir, "stat_updates"))
    return read_current_records(archive)


def rescore_changed_seasons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the feed and recompute the scores under ``target`` for affected seasons only."""
    target = target or work_folder(spark, "rescore")
    archive = _open_stored_archive(spark, data_dir, target)
    scores = open_season_table(spark, f"{target}/scores")
    if not scores.exists():
        scores.create(build_score_rows(read_current_records(archive)))
    merge_and_rescore(archive, scores, read_table(spark, data_dir, "stat_updates"))
    return scores.read().select(
        "record_id", "name", "season", "z_total", "n_total", "rescored"
    )


def append_new_season(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the latest season to the careers under ``target`` and return added and revised rows.

    If the table doesn't exist yet, the earlier seasons are backfilled first.
    """
    target = target or work_folder(spark, "append")
    scores, careers = (
        open_season_table(spark, f"{target}/{name}") for name in ("scores", "careers")
    )
    records = read_archive(spark, data_dir)
    latest_season = get_latest_season(records)
    if not careers.exists():
        initialize_history(
            scores, careers, records.filter(col("season") < latest_season)
        )
    return append_season(
        scores, careers, records.filter(col("season") == latest_season)
    )


def stat_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of every record with its validity interval (SCD Type 2).

    Updates that don't change the previous state are ignored. Records without updates have a single
    version and bypass the sort.
    """
    updates = read_table(spark, data_dir, "stat_updates")
    base_versions = records_to_versions(read_archive(spark, data_dir))
    updated_ids = updates.select("record_id").distinct()
    output_cols = ["name", "season", "team", "gp", "pts"]
    events = pin(
        base_versions.join(updated_ids, "record_id", "semi")
        .unionByName(updates_to_versions(updates).distinct())
        .selectExpr(
            "record_id",
            *VERSION_ORDER,
            "is_delete",
            f"if(is_delete, NULL, struct({', '.join(RECORD_FIELDS)})) AS state",
        )
    )
    state_changes = pin(
        scan_in_order(events, ["record_id"], VERSION_ORDER, before=lag_scan("state"))
        .filter("NOT state <=> before.state")
        .selectExpr(
            "record_id",
            *VERSION_ORDER,
            "is_delete",
            *[f"state.{name}" for name in output_cols],
        )
    )
    revised = scan_in_order(
        state_changes,
        ["record_id"],
        VERSION_ORDER,
        opened=running_total("int(NOT is_delete)"),
        after=lead_scan("issued_at"),
    ).filter("NOT is_delete")
    unchanged = base_versions.join(updated_ids, "record_id", "anti").select(
        "record_id", *output_cols
    )
    history = revised.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        "record_id",
        "int(coalesce(opened, 1)) AS version_no",
        "update_id",
        "issued_at AS valid_from",
        "after.issued_at AS valid_to",
        *output_cols,
    )
    return saved(history, target or work_folder(spark, "history"))


def month_end_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's row count and points mean and stddev as of each month end in the feed.

    To avoid reading the archive once per month, versions are pre-aggregated by validity interval,
    and each month pools the aggregates whose interval covers it.
    """
    updates = updates_to_versions(
        read_table(spark, data_dir, "stat_updates"), "received_at"
    )
    updates = updates.withColumn("month", utc_month("received_at"))
    base_versions = records_to_versions(read_archive(spark, data_dir))
    interval_stats = (
        _validity_intervals(base_versions, updates)
        .groupBy("season", "month", "until")
        .agg(
            count("*").alias("n"), avg("pts").alias("mean"), var_pop("pts").alias("var")
        )
    )
    months = updates.select("month").distinct().agg(collect_list("month")).scalar()
    baseline_window = Window.partitionBy("month_start", "season")
    sum_of_squares = "sum(n * (var + (mean - pts_avg) * (mean - pts_avg)))"
    return (
        interval_stats.withColumn("month_start", explode(months))
        .filter(
            "(month IS NULL OR month <= month_start) AND (until IS NULL OR month_start < until)"
        )
        .withColumn(
            "pts_avg",
            expr("sum(n * mean)").over(baseline_window)
            / F.sum("n").over(baseline_window),
        )
        .groupBy("month_start", "season")
        .agg(
            F.sum("n").alias("row_count"),
            F.max("pts_avg").alias("pts_avg"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS pts_sd"),
        )
    )


def _validity_intervals(base_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each record's ``season`` and ``pts`` per validity interval ``[month, until)``.

    A null bound is open-ended. Records without updates have a single unbounded interval and bypass
    the sort.
    """
    columns = ["record_id", "month", *VERSION_ORDER, "is_delete", "season", "pts"]
    latest_per_month = get_last_rows(
        updates.select(columns), ["record_id", "month"], VERSION_ORDER
    )
    updated_ids = Lookup(updates.select("record_id").distinct(), ["record_id"])
    base_versions = base_versions.withColumn("month", expr("date(NULL)")).select(
        columns
    )
    record_window = Window.partitionBy("record_id").orderBy("month")
    revised = (
        updated_ids.attach(base_versions, "semi")
        .unionByName(latest_per_month)
        .select(
            "month",
            lead("month").over(record_window).alias("until"),
            F.max(struct(*columns[2:])).over(record_window).alias("known"),
        )
        .filter("NOT known.is_delete")
        .select("month", "until", "known.season", "known.pts")
    )
    unchanged = updated_ids.attach(base_versions, "anti").selectExpr(
        "month", "month until", "season", "pts"
    )
    return revised.union(unchanged).fillna(0.0, ["pts"])


def _open_stored_archive(
    spark: SparkSession, data_dir: str, target: str
) -> StoredTable:
    archive = open_archive(spark, f"{target}/archive")
    if not archive.exists():
        initialize_archive(archive, read_archive(spark, data_dir))
    return archive
