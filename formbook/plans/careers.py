"""Career reports: progression, peak seasons, length and ranking. Careers are keyed by name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    product,
    row_number,
    zeroifnull,
)

from formbook.archive import (
    build_career_rows,
    value_at_season_offset,
    select_primary_records,
    get_latest_season,
    with_scores,
    with_z_total,
)
from formbook.basketball import PLACEHOLDER_NAME, TRADED_TOTAL
from formbook.functions.players import decade
from formbook.operators.joins import attach
from formbook.operators.ordering import position, scan_in_order, top_k
from formbook.operators.scoring import TOLERANCE
from formbook.runtime import pin
from formbook.sources.tables import read_archive


def main_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one primary record per player-season, so trades and duplicate loads count once."""
    columns = ["record_id", "age", "team", "gp", "pts"]
    return select_primary_records(
        read_archive(spark, data_dir), columns, expr("count(*) - 1 AS other_rows")
    )


def career_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career rows with experience and score change from the previous row."""
    return build_career_rows(with_scores(read_archive(spark, data_dir)))


def career_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all careers across eras by the sum of their season scores."""
    careers = (
        select_primary_records(
            with_scores(read_archive(spark, data_dir)), ["z_total", "n_total"]
        )
        .groupBy("name")
        .agg(
            count("*").alias("seasons"),
            _ordered_sum("z_total").alias("career_z"),
            F.sum("n_total").alias("career_n"),
            F.max("z_total").alias("peak_z"),
        )
    )
    return scan_in_order(pin(careers), [], ["-career_z", "name"], place=position())


def career_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's games-weighted career averages and teams in chronological order."""
    records = read_archive(spark, data_dir)
    per_game_cols = ["mp", "pts", "trb", "ast"]
    shot_cols = ["fg", "ft"]
    agg_exprs = [
        "count(*) AS seasons",
        "min(season) AS first_season",
        "max(season) AS last_season",
        "sum(gp) AS games",
        *[f"try_divide(sum({x} * gp), sum(gp)) AS {x}" for x in per_game_cols],
        *[f"try_divide(sum({x} * gp), sum({x}a * gp)) AS {x}_pct" for x in shot_cols],
    ]
    primary_records = select_primary_records(
        records, ["gp", *per_game_cols, *shot_cols, *[f"{x}a" for x in shot_cols]]
    ).fillna(0)
    teams = (
        records.filter(col("team") != TRADED_TOTAL)
        .groupBy("name", "team")
        .agg(F.min("season").alias("joined"))
        .groupBy("name")
        .agg(expr("sort_array(collect_list(struct(joined, team))).team AS team_codes"))
    )
    return (
        primary_records.groupBy("name")
        .agg(*map(expr, agg_exprs))
        .join(teams, "name", "left")
        .withColumn("team_codes", coalesce("team_codes", array()))
    )


def prime_seasons(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Return each player's best run of consecutive seasons and the mean score of the rest."""
    career_window = Window.partitionBy("name")
    rolling_window = career_window.orderBy("season").rangeBetween(0, length - 1)
    candidate = f"""struct(
        season AS first_season,
        age AS first_age,
        stretch_z / {length} AS prime_z,
        try_divide(career_z - stretch_z, seasons - {length}) AS rest_z)"""
    return (
        select_primary_records(
            with_z_total(read_archive(spark, data_dir)), ["age", "z_total"]
        )
        .withColumns(
            {
                "stretch_seasons": count("*").over(rolling_window),
                "stretch_z": F.sum("z_total").over(rolling_window),
                "seasons": count("*").over(career_window),
                "career_z": F.sum("z_total").over(career_window),
            }
        )
        .filter(col("stretch_seasons") == length)
        .groupBy("name")
        .agg(expr(f"max_by({candidate}, struct(stretch_z, -season)) AS best"))
        .select("name", "best.*")
    )


def career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split careers into spells of consecutive seasons and count the seasons missed before each."""
    seasons = read_archive(spark, data_dir).select("name", "season").distinct()
    # Gaps and islands: season minus row number is constant within a spell, so it serves as an ID.
    spell_id = col("season") - row_number().over(
        Window.partitionBy("name").orderBy("season")
    )
    career_window = Window.partitionBy("name").orderBy("first_season")
    seasons_missed = col("first_season") - lag("last_season").over(career_window) - 1
    return (
        seasons.withColumn("spell", spell_id)
        .groupBy("name", "spell")
        .agg(
            F.min("season").alias("first_season"), F.max("season").alias("last_season")
        )
        .select(
            "name",
            row_number().over(career_window).alias("spell_no"),
            "first_season",
            "last_season",
            expr("last_season - first_season + 1 AS seasons"),
            seasons_missed.alias("seasons_missed"),
        )
    )


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of career length by debut decade, censoring active players."""
    records = read_archive(spark, data_dir)
    is_censored = col("last") == get_latest_season(records)
    span_window = Window.partitionBy("decade").orderBy("span")
    at_risk_window = span_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        records.groupBy("name")
        .agg(F.min("season").alias("debut"), F.max("season").alias("last"))
        .groupBy(decade("debut").alias("decade"), expr("last - debut + 1 AS span"))
        .agg(
            count_if(~is_censored).alias("ended"),
            count_if(is_censored).alias("still_open"),
        )
        .withColumn("at_risk", expr("sum(ended + still_open)").over(at_risk_window))
        .withColumn("survival", product(expr("1 - ended / at_risk")).over(span_window))
        .select("decade", "span", "at_risk", "ended", "still_open", "survival")
    )


def most_improved(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each season's largest year-over-year score increases and decreases."""
    changes = (
        select_primary_records(with_z_total(read_archive(spark, data_dir)), ["z_total"])
        .withColumn("delta_z", col("z_total") - value_at_season_offset("z_total", -1))
        .filter(F.abs("delta_z") >= TOLERANCE)
        .withColumn("direction", expr("if(delta_z > 0, 'rise', 'fall')"))
    )
    top_changes = top_k(
        changes, ["season", "direction"], ["-abs(delta_z)", "name"], size
    )
    return top_changes.select(
        "season", "direction", "place", "name", "z_total", "delta_z"
    )


def value_tier_moves(
    spark: SparkSession, data_dir: str, num_tiers: int = 5
) -> DataFrame:
    """Count year-over-year transitions between score quantiles; tier 0 means dropped out."""
    records = read_archive(spark, data_dir)
    primary_records = pin(
        select_primary_records(with_z_total(records), ["record_id", "z_total"])
    )
    ranked = scan_in_order(
        attach(primary_records, primary_records.groupBy("season").count(), ["season"]),
        ["season"],
        ["-z_total", "record_id"],
        place=position(),
    )
    tier_expr = f"int(1 + {num_tiers} * (place - 1) div count)"
    return (
        ranked.selectExpr("name", "season", f"{tier_expr} AS from_tier")
        .withColumn("to_tier", zeroifnull(value_at_season_offset("from_tier", 1)))
        .filter(col("season") < get_latest_season(records))
        .groupBy("from_tier", "to_tier")
        .agg(count("*").alias("moves"))
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_tier"))
        )
    )


def debut_classes(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Compare debut cohorts by their performance over their first ``years`` seasons.

    ``lasted`` counts players active in the last of these seasons. The archive's first cohort also
    includes everyone who debuted earlier. A cohort is ``complete`` once the archive reaches the end
    of that period.
    """
    records = read_archive(spark, data_dir)
    named_records = with_z_total(records).filter(col("name") != PLACEHOLDER_NAME)
    final_year = col("debut") + years - 1
    return (
        select_primary_records(named_records, ["z_total"])
        .withColumn("debut", F.min("season").over(Window.partitionBy("name")))
        .filter(col("season") <= final_year)
        .groupBy("name", "debut")
        .agg(_ordered_sum("z_total").alias("early_z"), F.max("season").alias("last"))
        .groupBy("debut")
        .agg(
            count("*").alias("players"),
            count_if(col("last") == final_year).alias("lasted"),
            avg("early_z").alias("early_z_avg"),
            expr("min_by(name, struct(-early_z, name)) AS best_player"),
            F.max("early_z").alias("best_early_z"),
        )
        .withColumn("complete", final_year <= get_latest_season(records))
    )


def _ordered_sum(column: str) -> Column:
    """Sum a column in sorted order, so identical careers get identical floating-point totals."""
    return expr(
        f"aggregate(sort_array(collect_list({column})), 0D, (total, x) -> total + x)"
    )
