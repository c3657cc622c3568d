"""Player mobility reports: roster continuity and relative league difficulty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, var_pop

from formbook.archive import (
    value_at_season_offset,
    select_primary_records,
    with_z_total,
)
from formbook.basketball import PLACEHOLDER_NAME
from formbook.clubs import ROSTER_KEY, resolve_franchise_codes, is_on_roster
from formbook.functions.players import minutes_played
from formbook.operators.joins import attach
from formbook.runtime import pin
from formbook.sources.tables import read_archive, read_table


def roster_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each team's minutes played by players retained from the prior season.

    Players are matched by franchise, so relocations and renames don't affect retention. An unmapped
    team code is its own franchise. Duplicate rows are resolved by taking the highest minutes.
    """
    rosters = (
        read_archive(spark, data_dir)
        .filter(is_on_roster())
        .groupBy("name", *ROSTER_KEY)
        .agg(F.max(minutes_played()).alias("minutes"))
    )
    franchises = resolve_franchise_codes(read_table(spark, data_dir, "teams"))
    rosters = attach(pin(rosters), franchises, ["team"], reread=True)
    rosters = rosters.withColumn("franchise", coalesce("franchise", "team"))
    previous_rosters = rosters.selectExpr(
        "name", "franchise", "season + 1 AS season", "true AS was_kept"
    )
    return (
        rosters.join(
            previous_rosters.distinct(), ["name", "franchise", "season"], "left"
        )
        .groupBy(*ROSTER_KEY, "franchise")
        .agg(
            count("*").alias("players"),
            count("was_kept").alias("kept_players"),
            expr(
                "try_divide(sum(if(was_kept, minutes, 0)), sum(minutes)) AS kept_minutes_share"
            ),
        )
    )


def league_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score change when players switch leagues between consecutive seasons.

    ``net_change`` is their mean change minus the mean for all players of the same age, including
    those who didn't switch. If it is several times ``standard_error`` above zero, the new league is
    easier. A league's ease is the mean of players' gains on entering it and losses on leaving it.
    """
    named_records = with_z_total(read_archive(spark, data_dir)).filter(
        col("name") != PLACEHOLDER_NAME
    )
    leagues = read_table(spark, data_dir, "teams").select("team", "league")
    stats_by_age = (
        select_primary_records(
            attach(named_records, leagues, ["team"]), ["age", "league", "z_total"]
        )
        .withColumn("after", value_at_season_offset("struct(league, z_total)", 1))
        .filter("age IS NOT NULL AND league IS NOT NULL AND after.league IS NOT NULL")
        .withColumn("change", expr("after.z_total - z_total"))
        .groupBy(
            "age", expr("league AS from_league"), expr("after.league AS to_league")
        )
        .agg(
            count("*").alias("n"),
            avg("change").alias("mean"),
            var_pop("change").alias("var"),
        )
    )
    age_baseline = (
        "sum(n * mean) OVER (PARTITION BY age) / sum(n) OVER (PARTITION BY age)"
    )
    sum_of_squares = (
        "greatest(sum(n * (var + net * net)) - pow(sum(n * net), 2) / sum(n), 0)"
    )
    transitions = pin(
        stats_by_age.withColumn("net", expr(f"mean - {age_baseline}"))
        .filter("from_league != to_league")
        .groupBy("from_league", "to_league")
        .agg(
            F.sum("n").alias("moves"),
            expr("sum(n * mean) / sum(n) AS mean_change"),
            expr("sum(n * net) / sum(n) AS net_change"),
            expr(
                f"sqrt(try_divide({sum_of_squares} / sum(n), sum(n) - 1)) AS standard_error"
            ),
        )
    )
    unpivot_expr = (
        "stack(2, to_league, net_change, from_league, -net_change) AS (league, gain)"
    )
    league_ease = transitions.selectExpr("moves", unpivot_expr).groupBy("league")
    league_ease = league_ease.agg(expr("sum(moves * gain) / sum(moves)"))
    return (
        transitions.join(league_ease.toDF("from_league", "from_ease"), "from_league")
        .join(league_ease.toDF("to_league", "to_ease"), "to_league")
        .select(*transitions.columns, "from_ease", "to_ease")
    )
