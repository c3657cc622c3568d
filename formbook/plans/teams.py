"""Reports on teams, franchises and the teammate graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    size,
    struct,
)

from formbook.archive import select_primary_records, with_z_total
from formbook.basketball import PLACEHOLDER_NAME
from formbook.clubs import ROSTER_KEY, resolve_franchise_codes, get_roster_entries
from formbook.functions.players import minutes_played
from formbook.operators.effects import backfit_ridge_effects
from formbook.operators.graph import find_nearest_sources
from formbook.operators.joins import Lookup, ShuffledLookup, attach
from formbook.operators.matching import find_recurring_pairs
from formbook.operators.ordering import get_last_rows, top_k
from formbook.runtime import pin
from formbook.sources.tables import read_archive, read_table


def team_season_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team-season by the minutes-weighted average ``z_total`` of its players."""
    scored_df = (
        with_z_total(read_archive(spark, data_dir))
        .filter("team IS NOT NULL")
        .withColumn("minutes", minutes_played())
        .select(*ROSTER_KEY, "name", "record_id", "z_total", "minutes")
    )
    players_df = pin(get_last_rows(scored_df, [*ROSTER_KEY, "name"], ["record_id"]))
    top_five_df = (
        top_k(players_df.select(*ROSTER_KEY, "minutes"), ROSTER_KEY, ["-minutes"], 5)
        .groupBy(ROSTER_KEY)
        .agg(F.sum("minutes").alias("top_five_minutes"))
    )
    leagues_df = read_table(spark, data_dir, "teams").select("team", "league")
    return (
        players_df.groupBy(ROSTER_KEY)
        .agg(
            count("*").alias("players"),
            F.sum("minutes").alias("total_minutes"),
            expr("try_divide(sum(z_total * minutes), sum(minutes)) AS strength"),
            expr("min_by(name, struct(-z_total, record_id)) AS best_player"),
        )
        .join(top_five_df, ROSTER_KEY)
        .join(leagues_df, "team", "left")
        .selectExpr(
            "team",
            "season",
            "league",
            "players",
            "total_minutes",
            "strength",
            "try_divide(top_five_minutes, total_minutes) AS top_five_share",
            "best_player",
        )
    )


def team_adjusted_ratings(
    spark: SparkSession, data_dir: str, shrinkage: float = 5, sweeps: int = 10
) -> DataFrame:
    """Estimate player and team effects on ``z_total`` by ridge backfitting.

    Players who changed teams make the two effects separable.
    """
    scored_df = with_z_total(read_archive(spark, data_dir)).filter("team IS NOT NULL")
    players_df, teams_df = backfit_ridge_effects(
        scored_df, "name", "team", "z_total", shrinkage, sweeps
    )
    return players_df.selectExpr(
        "'player' AS kind", "name AS label", "row_count", "effect"
    ).union(
        teams_df.selectExpr("'team' AS kind", "team AS label", "row_count", "effect")
    )


def franchise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map team codes to franchises across relocations and renames, and add franchise totals."""
    lookup = Lookup(
        resolve_franchise_codes(read_table(spark, data_dir, "teams")), ["team"]
    )
    records_df = lookup.attach(
        read_archive(spark, data_dir).select("team", "name"), "inner"
    )
    # Each team code adds a row with a null name, so one aggregation counts codes and players.
    totals_df = (
        records_df.unionByName(lookup.table, allowMissingColumns=True)
        .groupBy("franchise")
        .agg(
            expr("count_if(name IS NULL) AS codes"),
            count("name").alias("player_rows"),
            count_distinct("name").alias("players"),
        )
    )
    return attach(lookup.table, totals_df, ["franchise"])


def teammate_pairs(
    spark: SparkSession, data_dir: str, min_seasons: int = 3
) -> DataFrame:
    """Find teammates of at least ``min_seasons`` seasons and sum their ``z_total`` over those."""
    df = read_archive(spark, data_dir)
    pairs_df = find_recurring_pairs(
        get_roster_entries(df), "name", "season", "team", min_seasons
    )
    # Collect each player's seasons into one row so the join doesn't fan out and need regrouping.
    careers_df = (
        select_primary_records(with_z_total(df), ["z_total"])
        .groupBy("name")
        .agg(collect_list(struct("season", "z_total")).alias("career"))
        .filter(size("career") >= min_seasons)
    )
    lookup = ShuffledLookup(careers_df, ["name"])
    shared_seasons = (
        "filter(career, year -> exists(periods, season -> season <=> year.season))"
    )
    z_sum = expr(
        f"aggregate({shared_seasons}, 0D, (total, year) -> total + year.z_total)"
    )
    for side in "ab":
        keyed_df = pin(pairs_df).withColumn("name", col(f"name_{side}"))
        pairs_df = (
            lookup.attach(keyed_df)
            .withColumn(f"z_{side}", z_sum)
            .drop("name", "career")
        )
    return pairs_df.selectExpr(
        "name_a",
        "name_b",
        "bigint(size(periods)) AS seasons",
        "array_min(periods) AS first_season",
        "array_max(periods) AS last_season",
        "z_a + z_b AS joint_z",
    )


def teammate_distance(
    spark: SparkSession, data_dir: str, star_points: float = 25, star_games: int = 20
) -> DataFrame:
    """Return each player's nearest star scorer and the hop distance in the teammate graph."""
    df = read_archive(spark, data_dir).filter(col("name") != PLACEHOLDER_NAME)
    is_star = (col("pts") >= star_points) & (col("gp") >= star_games)
    stars_df = df.filter(is_star).select("name").distinct()
    distances_df = find_nearest_sources(
        pin(get_roster_entries(df)), stars_df, "name", ROSTER_KEY
    )
    all_players_df = df.select("name").distinct().join(distances_df, "name", "left")
    return all_players_df.selectExpr("name", "links", "source AS nearest_star")
