"""Data quality checks on the typed archive: coverage, drift and consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, inline

from formbook.basketball import MEASURES, PLACEHOLDER_NAME, TRADED_TOTAL
from formbook.operators.joins import Lookup, attach
from formbook.operators.ordering import get_last_rows, running_total, scan_in_order
from formbook.runtime import pin, saved, work_folder
from formbook.sources.tables import read_archive, read_table

_SHOTS = ["fg", "fg3", "fg2", "ft"]

# The critical value of the two-sample Kolmogorov-Smirnov test at the 0.1% significance level.
DRIFT_LEVEL = 1.95

# The violation predicate for each rule. Tolerances allow for averages rounded to one decimal.
CONSISTENCY_RULES = {
    "made_over_attempts": " OR ".join(f"{shot} > {shot}a" for shot in _SHOTS),
    "rate_range": " OR ".join(f"{shot}_pct NOT BETWEEN 0 AND 1" for shot in _SHOTS),
    "starts_over_games": "gs > gp",
    "rebound_sum": "abs(orb + drb - trb) > 0.15",
    "point_sum": "abs(2 * fg + coalesce(fg3, 0) + ft - pts) > 0.25",
    "unknown_team": f"team != '{TRADED_TOTAL}' AND is_listed IS NULL",
    "team_inactive": "season < first_season OR season > last_season",
}


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which measures were tracked in each season, since nulls silently score as zero."""
    profile_exprs = [
        f"struct('{m}' AS measure, count(*) AS row_count, count(*) - count({m}) AS null_count, "
        f"count_if({m} = 0) AS zero_count, min({m}) AS lowest, max({m}) AS highest)"
        for m in MEASURES
    ]
    status_expr = """CASE WHEN lowest IS NULL THEN 'untracked'
                     WHEN lowest = highest THEN 'constant' ELSE 'varied' END"""
    return (
        read_archive(spark, data_dir)
        .groupBy("season")
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .select("season", inline("profiles"))
        .withColumn("status", expr(status_expr))
    )


def season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift in each measure between consecutive available seasons.

    Scores are relative to the season, so they hide rule changes, new tracking and bad loads.
    ``distance`` is the exact Kolmogorov-Smirnov statistic, with nulls treated as 0. It is computed
    from a frequency table, so the records themselves are never sorted.
    """
    records = read_archive(spark, data_dir).fillna(0.0, MEASURES)
    season_pairs = pin(
        records.groupBy("season")
        .agg(count("*").alias("row_count"))
        .selectExpr(
            "season",
            "lag(season) OVER (ORDER BY season) AS previous_season",
            "row_count",
            "lag(row_count) OVER (ORDER BY season) AS previous_count",
        )
        .filter("previous_season IS NOT NULL")
    )
    pair_lookup = Lookup(
        season_pairs.withColumn("of", explode(array("season", "previous_season"))),
        ["of"],
    )
    unpivoted = records.unpivot(col("season").alias("of"), MEASURES, "measure", "x")
    frequencies = pin(
        pair_lookup.attach(unpivoted.groupBy("of", "measure", "x").count(), "inner")
        .groupBy(*season_pairs.columns, "measure", "x")
        .agg(
            expr("sum(if(of = season, count, 0)) AS now"),
            expr("sum(if(of = season, 0, count)) AS before"),
        )
    )
    running_totals = {
        "up_to_now": running_total("now"),
        "up_to_before": running_total("before"),
    }
    return (
        scan_in_order(frequencies, ["season", "measure"], ["x"], **running_totals)
        .groupBy("season", "measure", *season_pairs.columns[1:])
        .agg(
            expr(
                "max(abs(up_to_now / row_count - up_to_before / previous_count)) AS distance"
            )
        )
        .withColumn(
            "threshold", DRIFT_LEVEL * expr("sqrt(1 / row_count + 1 / previous_count)")
        )
        .withColumn("drifted", expr("distance > threshold"))
    )


def stat_consistency_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each record's stat arithmetic and team reference; return one row per violation.

    Valid records are written to the ``checked`` table under ``target``. Each invalid record is
    written once to ``quarantine``, with its ``broken_rules``. A comparison with null is not a
    violation.
    """
    target = target or work_folder(spark, "consistency")
    records = read_archive(spark, data_dir)
    teams = read_table(spark, data_dir, "teams").selectExpr(
        "team", "first_season", "last_season", "true AS is_listed"
    )
    violations = ", ".join(
        f"if({predicate}, '{rule}', NULL)"
        for rule, predicate in CONSISTENCY_RULES.items()
    )
    is_valid = f"coalesce({violations}) IS NULL"
    joined = attach(records, teams, ["team"], reread=True)
    saved(joined.filter(is_valid).selectExpr(*records.columns), f"{target}/checked")
    invalid_records = joined.filter(f"NOT ({is_valid})").selectExpr(
        *records.columns, f"array_compact(array({violations})) AS broken_rules"
    )
    quarantine = saved(invalid_records, f"{target}/quarantine")
    return quarantine.select(
        "record_id", explode("broken_rules").alias("rule"), "season"
    )


def traded_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile traded players' published season totals with their aggregated per-team rows."""
    records = (
        read_archive(spark, data_dir)
        .filter(col("team").isNotNull() & (col("name") != PLACEHOLDER_NAME))
        .select("name", "season", "team", "record_id", "gp", "pts")
        .fillna(0, ["gp", "pts"])
    )
    team_games = f"if(team = '{TRADED_TOTAL}', 0, gp)"
    status_expr = """CASE WHEN total_gp IS NULL THEN 'no_total'
                     WHEN total_gp != gp_sum THEN 'games_differ' ELSE 'games_match' END"""
    return (
        get_last_rows(records, ["name", "season", "team"], ["record_id"])
        .groupBy("name", "season")
        .agg(
            expr(f"count_if(team != '{TRADED_TOTAL}') AS team_rows"),
            expr(f"sum({team_games}) AS gp_sum"),
            expr(
                f"try_divide(sum(pts * {team_games}), sum({team_games})) AS pts_rebuilt"
            ),
            expr(f"max(gp) FILTER (WHERE team = '{TRADED_TOTAL}') AS total_gp"),
            expr(f"max(pts) FILTER (WHERE team = '{TRADED_TOTAL}') AS total_pts"),
        )
        .filter("team_rows + int(total_gp IS NOT NULL) >= 2")
        .withColumn("status", expr(status_expr))
    )
