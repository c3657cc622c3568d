"""Lineage reports that expose the intermediate steps of cleaning, scoring and trend analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, when

from formbook.archive import build_career_rows, with_scores, compute_season_baseline
from formbook.basketball import (
    BOX_SCORE,
    CATEGORIES,
    CATEGORY_NAMES,
    N_COLUMNS,
    Z_COLUMNS,
)
from formbook.functions.lines import (
    is_blank,
    is_header,
    split_fields,
    prepend_year,
    remove_markers,
    fill_empty_fields,
)
from formbook.ingest import extract_export_year
from formbook.operators.careers import unpivot_axes, with_experience
from formbook.operators.joins import attach
from formbook.operators.nesting import nest
from formbook.operators.ordering import position, scan_in_order
from formbook.operators.scoring import cohort_moments
from formbook.runtime import pin
from formbook.sources.tables import read_archive, read_table


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each raw line is dropped or how it is modified during cleaning.

    ``staged_line`` is null for dropped lines and for files with no year in their name.
    """
    kind = (
        when(is_blank("line"), "blank")
        .when(is_header("line"), "header")
        .otherwise("data")
    )
    is_staged = expr("kind = 'data' AND year IS NOT NULL")
    return (
        read_table(spark, data_dir, "season_lines")
        .withColumns(
            {
                "year": extract_export_year(),
                "kind": kind,
                "unmarked": remove_markers("line"),
            }
        )
        .withColumn("filled", fill_empty_fields("unmarked"))
        .select(
            "file_name",
            "line_no",
            "year",
            "kind",
            expr("length(line) - length(unmarked) AS markers_removed"),
            expr("length(filled) - length(unmarked) AS fields_filled"),
            size(split_fields("filled")).alias("fields"),
            when(is_staged, prepend_year("year", "filled")).alias("staged_line"),
        )
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores, input value and input's season statistics per record and category.

    The input is the impact for shooting categories and the per-game average for all others.
    """
    records_df = read_archive(spark, data_dir)
    baseline = compute_season_baseline(records_df)
    input_columns = {c.name: c.impact if c.attempts else c.column for c in CATEGORIES}
    moments_df = cohort_moments(
        baseline.with_value(records_df), ["season"], input_columns.values()
    )
    stack_rows = [
        f"'{name}', coalesce({x}, 0D), {x}_avg, {x}_sd, {x}_min, {x}_max, z_{name}, n_{name}"
        for name, x in input_columns.items()
    ]
    aliases = "category, input, season_avg, season_sd, season_min, season_max, z, n"
    return attach(baseline.with_scores(records_df), moments_df, ["season"]).selectExpr(
        "record_id",
        "season",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})",
    )


def nested_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in the feed's nested schema, plus ``z_scores`` and ``n_scores`` structs."""
    records_df = read_archive(spark, data_dir)
    return (
        with_scores(records_df)
        .selectExpr(*records_df.columns, *Z_COLUMNS, *N_COLUMNS, "z_total", "n_total")
        .transform(nest, "raw_stats", BOX_SCORE)
        .transform(nest, "z_scores", CATEGORY_NAMES, "z_")
        .transform(nest, "n_scores", CATEGORY_NAMES, "n_")
    )


def career_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a global row number, ordered by name, experience, season and ID."""
    records_df = read_archive(spark, data_dir).select(
        "record_id", "name", "season", "age"
    )
    careers_df = pin(with_experience(records_df.fillna(0, ["age"]), ["name"]))
    order_by = ["name", "experience", "season", "record_id"]
    return scan_in_order(careers_df, [], order_by, entry_no=position())


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record into two aging-curve data points: one by age, one by experience."""
    careers_df = build_career_rows(with_scores(read_archive(spark, data_dir)))
    output_columns = ["record_id", "z_total", "n_total", "delta_z", "delta_n"]
    return unpivot_axes(careers_df, ["age", "experience"], output_columns)
