"""Common transformations of typed player-season records, shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from formbook.basketball import CATEGORIES, COUNTING_CATEGORIES, TRADED_TOTAL
from formbook.operators.careers import with_changes
from formbook.operators.ordering import get_last_rows, position, running_min
from formbook.operators.scoring import Baseline, cohort_moments

# Recent-form weights for the current season and the two preceding seasons.
RECENT_FORM_WEIGHTS = (5, 4, 3)


def compute_season_baseline(records: DataFrame) -> Baseline:
    """Compute per-season baseline statistics of ``records`` for the nine categories."""
    return Baseline(records, ["season"], CATEGORIES)


def with_z_total(records: DataFrame) -> DataFrame:
    """Add ``z_total``, using one less pass over the data than :func:`with_scores`."""
    return compute_season_baseline(records).with_value(records)


def with_scores(records: DataFrame) -> DataFrame:
    """Add all z-scores and normalised scores, plus ``z_total``, ``z_sum`` and ``n_total``."""
    return compute_season_baseline(records).with_scores(records)


def compute_season_stats(records: DataFrame, season: str = "season") -> DataFrame:
    """Compute per-season means for all categories and standard deviations for counting ones."""
    measure_cols = [category.column for category in CATEGORIES]
    return cohort_moments(records, [season], measure_cols).selectExpr(
        season,
        "row_count",
        *[f"{column}_avg" for column in measure_cols],
        *[f"{category.column}_sd" for category in COUNTING_CATEGORIES],
    )


def select_primary_records(
    records: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by name and season, so that trades and duplicate loads count once.

    Prefers a traded player's season total, then the row with the most games, then the latest
    record. Returns ``name``, ``season``, ``columns`` and ``aggregates`` computed over all candidate
    rows. Each name has at most one row per calendar year, so downstream windows partitioned by name
    stay small.
    """
    priority_expr = (
        f"struct(team <=> '{TRADED_TOTAL}' AS is_total, gp, record_id) AS _preference"
    )
    candidates = records.selectExpr("name", "season", *columns, priority_expr)
    primary_records = get_last_rows(
        candidates, ["name", "season"], ["_preference"], *aggregates
    )
    return primary_records.drop("_preference")


def value_at_season_offset(column: str, offset: int) -> Column:
    """Return ``column`` from the same name's primary record ``offset`` seasons later.

    A negative offset looks back. The result is null if the name has no row in that exact season.
    """
    frame_bound = f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
    window = f"PARTITION BY name ORDER BY season RANGE BETWEEN {frame_bound} AND {frame_bound}"
    return expr(f"first({column}) OVER ({window})")


def with_recent_form(primary_records: DataFrame) -> DataFrame:
    """Add ``recent_z``, the weighted mean of ``z_total`` over the recent seasons played."""
    weights = {f"_z{lag}": weight for lag, weight in enumerate(RECENT_FORM_WEIGHTS)}
    weighted_sum = " + ".join(
        f"coalesce({weight} * {z}, 0)" for z, weight in weights.items()
    )
    total_weight = " + ".join(
        f"nvl2({z}, {weight}, 0)" for z, weight in weights.items()
    )
    lagged = primary_records.withColumns(
        {z: value_at_season_offset("z_total", -lag) for lag, z in enumerate(weights)}
    )
    return lagged.selectExpr(
        *primary_records.columns, f"({weighted_sum}) / ({total_weight}) AS recent_z"
    )


def get_latest_season(records: DataFrame) -> Column:
    """Return the latest season as a literal to allow scan pruning; null if there are no records."""
    return lit(records.agg(F.max("season")).first()[0]).cast("int")


def build_career_rows(scores: DataFrame) -> DataFrame:
    """Sequence scored records by career, adding experience and the deltas of both totals.

    A career consists of all rows with the same name. A null age is treated as 0.
    """
    rows = scores.selectExpr(
        "record_id",
        "name",
        "season",
        "coalesce(age, 0) AS age",
        "team",
        "z_total",
        "n_total",
    )
    careers = with_changes(
        rows,
        entity=["name"],
        order=["age", "season", "team", "z_total", "n_total"],
        row_id="record_id",
        changes={"delta_z": "z_total", "delta_n": "n_total"},
        career_row=position(),
        first_age=running_min("age"),
    )
    return careers.selectExpr(
        "record_id",
        "name",
        "season",
        "age",
        "age - first_age AS experience",
        "career_row",
        "previous_id",
        "z_total",
        "n_total",
        "delta_z",
        "delta_n",
    )
