"""Job 2: parse the staging directory, score every player-season and write the ``player`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from formbook.basketball import CATEGORIES, CATEGORY_NAMES, MEASURES
from formbook.ingest import TYPED_FIELDS, parse_lines
from formbook.jobs.clean import DEFAULT_STAGING_DIR
from formbook.operators.careers import with_experience
from formbook.operators.scoring import Baseline
from formbook.runtime import store_with_metrics
from formbook.sources.catalog import replace_catalog_table
from formbook.sources.text import read_staged_text

log = logging.getLogger(__name__)

PLAYER_TABLE = "player"
REJECTED_TABLE = "player_rejected"

# Box-score column aliases for measures and categories. Names not listed here are upper-cased.
_COLUMN_ALIASES = {
    "fg_pct": "FGP",
    "fg3": "3P",
    "fg3a": "3PA",
    "fg3_pct": "3PP",
    "fg2": "2P",
    "fg2a": "2PA",
    "fg2_pct": "2PP",
    "efg_pct": "eFG",
    "ft_pct": "FTP",
    "total": "TOT",
}


def run_score(
    spark: SparkSession,
    staging_dir: str = DEFAULT_STAGING_DIR,
    database: str = "default",
    rejected_table: str | None = REJECTED_TABLE,
) -> None:
    """Overwrite the ``player`` table with one scored row per valid line in the staging directory.

    Invalid lines don't fail the job. Their count is logged and, if ``rejected_table`` is set, they
    are written there with their source file and rejection reason. The text is parsed once into
    Parquet, so the scans for season statistics benefit from column pruning.
    """
    lines_df = parse_lines(read_staged_text(spark, staging_dir))
    parsed_df, counts = store_with_metrics(
        lines_df, lines="count(*)", rejected="count(reason)"
    )
    if rejected_table:
        rejected_df = parsed_df.filter("reason IS NOT NULL")
        columns = ["file_path", "line", "reason", "field_no"]
        replace_catalog_table(rejected_df.select(columns), database, rejected_table)
    if counts["rejected"]:
        details = f"; see {database}.{rejected_table}" if rejected_table else ""
        log.warning(
            "Rejected %d of %d lines%s", counts["rejected"], counts["lines"], details
        )

    accepted_df = parsed_df.filter("reason IS NULL").selectExpr(*TYPED_FIELDS)
    replace_catalog_table(build_player_table(accepted_df), database, PLAYER_TABLE)


def build_player_table(typed_df: DataFrame) -> DataFrame:
    """Score typed rows against their year's baseline and return the 51 ``player`` columns.

    The table has no nulls. A category with zero variance in a year scores NaN, as does that year's
    ``nTOT``, marking it as not comparable with other years. ``zTOT`` adds the two shooting impacts
    instead of their z-scores, so only the other seven categories can make it NaN.
    """
    baseline = Baseline(typed_df, ["year"], CATEGORIES, undefined_as_nan=True)
    aliases = {
        "experience": "experience",
        "name": "name",
        "year": "year",
        "age": "age",
        "pos": "position",
        "team": "team",
        **{name: _get_column_alias(name) for name in ["gp", "gs", *MEASURES]},
        **{
            f"z_{name}": f"z{_get_column_alias(name)}"
            for name in [*CATEGORY_NAMES, "total"]
        },
        **{
            f"n_{name}": f"n{_get_column_alias(name)}"
            for name in [*CATEGORY_NAMES, "total"]
        },
    }
    scores_df = baseline.with_scores(with_experience(typed_df, ["name"]))
    return scores_df.selectExpr(
        *[f"{name} AS `{alias}`" for name, alias in aliases.items()]
    )


def _get_column_alias(name: str) -> str:
    return _COLUMN_ALIASES.get(name, name.upper())
