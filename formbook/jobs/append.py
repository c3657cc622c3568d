"""Incrementally append a completed season to the scores and careers tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formbook.archive import build_career_rows
from formbook.jobs.merge import build_score_rows
from formbook.operators.joins import Lookup
from formbook.operators.scoring import TOLERANCE
from formbook.runtime import pin
from formbook.sources.stored import StoredTable


def initialize_history(
    scores: StoredTable, careers: StoredTable, records: DataFrame
) -> None:
    """Create the scores and careers tables from typed records."""
    scores.create(build_score_rows(records))
    careers.create(build_career_rows(scores.read()))


def append_season(
    scores: StoredTable, careers: StoredTable, records: DataFrame
) -> DataFrame:
    """Score the season in ``records`` and update its players' careers.

    Earlier totals never change, but a new row can lower a player's first age or sort between
    existing rows. Returns the career rows that were ``added``, or ``revised`` because their
    experience or predecessor changed. The operation is idempotent: appending the same data again
    changes nothing and returns no rows. A corrected load of a season replaces the previous one.
    """
    seasons = scores.partitions_of(records)
    scores.replace(seasons, build_score_rows(records))

    existing = careers.read()
    previously_loaded_names = existing.filter(col("season").isin(seasons)).select(
        "name"
    )
    affected_names = Lookup(
        records.select("name").union(previously_loaded_names).distinct(), ["name"]
    )
    recomputed = build_career_rows(pin(affected_names.attach(scores.read(), "semi")))
    changed = pin(
        _find_changed_records(recomputed, affected_names.attach(existing, "semi"))
    )

    affected_seasons = careers.partitions_of(
        changed.selectExpr("coalesce(season, was.season) AS season")
    )
    unchanged = existing.filter(col("season").isin(affected_seasons)).join(
        changed, "record_id", "anti"
    )
    upserts = changed.filter("season IS NOT NULL")
    careers.replace(affected_seasons, unchanged.unionByName(upserts.drop("was")))

    action = expr("if(was IS NULL, 'added', 'revised') AS action")
    added_or_revised = upserts.filter(
        "NOT (was.experience <=> experience AND was.previous_id <=> previous_id)"
    )
    return added_or_revised.select(
        "record_id",
        action,
        "name",
        "season",
        "experience",
        "previous_id",
        "delta_z",
        "delta_n",
    )


def _find_changed_records(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new values for records that differ beyond tolerance, with the old row as ``was``."""
    is_unchanged = " AND ".join(
        (
            f"coalesce(abs(was.{name} - {name}), 0) < {TOLERANCE}"
            if dtype == "double"
            else f"was.{name} <=> {name}"
        )
        for name, dtype in recomputed.dtypes
    )
    previous_rows = existing.selectExpr("record_id", "struct(*) AS was")
    return recomputed.join(previous_rows, "record_id", "full").filter(
        f"NOT ({is_unchanged})"
    )
