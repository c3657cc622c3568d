"""Team rosters and the mapping from team codes to franchises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from formbook.basketball import PLACEHOLDER_NAME, TRADED_TOTAL
from formbook.operators.graph import connected_components
from formbook.operators.joins import attach
from formbook.runtime import pin

ROSTER_KEY = ["team", "season"]


def is_on_roster() -> Column:
    """Return a predicate that excludes traded players' season totals and placeholder names."""
    return (col("team") != TRADED_TOTAL) & (col("name") != PLACEHOLDER_NAME)


def get_roster_entries(records: DataFrame) -> DataFrame:
    """Return the distinct ``name, team, season`` rows for identified players on actual teams."""
    return records.filter(is_on_roster()).select("name", *ROSTER_KEY).distinct()


def resolve_franchise_codes(teams: DataFrame) -> DataFrame:
    """Map each ``team`` to its ``franchise``, the oldest code connected via ``former_team``."""
    known_codes = teams.selectExpr("team AS former_team")
    edges = attach(
        teams.select("team", "former_team").dropna(),
        known_codes,
        ["former_team"],
        "semi",
    )
    components = connected_components(edges).withColumnRenamed("node", "team")
    team_components = pin(
        teams.join(components, "team", "left").selectExpr(
            "team", "first_season", "coalesce(component, team) AS component"
        )
    )
    oldest_code = expr(
        "min_by(team, struct(first_season IS NULL, first_season, team)) AS franchise"
    )
    franchises = attach(
        team_components,
        team_components.groupBy("component").agg(oldest_code),
        ["component"],
    )
    return franchises.select("team", "franchise")
