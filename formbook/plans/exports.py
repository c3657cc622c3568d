"""Reports on raw export files and staged lines: valid rows, rejected rows and revision diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    substring_index,
    when,
)

from formbook.basketball import DEFAULT_YEARS
from formbook.functions.lines import (
    MARKER,
    clean_line,
    is_blank,
    is_data,
    is_header,
    prepend_year,
)
from formbook.ingest import (
    DOWNLOAD_ORDER,
    EXPORT_KEY,
    get_valid_rows,
    parse_download_names,
    clean_exports,
    extract_export_year,
    is_valid_line,
    get_rejected_rows,
)
from formbook.operators.joins import attach
from formbook.operators.ordering import lag_scan, scan_in_order
from formbook.runtime import pin, saved, work_folder
from formbook.sources.tables import read_table
from formbook.sources.text import read_year_folders, write_year_folders


def parse_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid staged line into a typed player-season row."""
    return get_valid_rows(read_table(spark, data_dir, "staged_lines"))


def rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid staged lines with their source location and rejection reason."""
    rejected = get_rejected_rows(read_table(spark, data_dir, "staged_lines"))
    return saved(rejected, target or work_folder(spark, "quarantine"))


def season_text_folders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned lines as text partitioned by year and return per-partition statistics."""
    target = target or work_folder(spark, "season-text")
    write_year_folders(
        clean_exports(read_table(spark, data_dir, "season_lines")), target
    )
    return (
        read_year_folders(spark, target)
        .groupBy("year")
        .agg(
            count("*").alias("line_count"),
            count_distinct("line").alias("distinct_lines"),
            F.sum(length("line")).alias("char_count"),
            F.max(length("line")).alias("longest_line"),
        )
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's lines by type before a load, including files that won't be loaded."""
    line_counts = (
        read_table(spark, data_dir, "season_lines").groupBy("file_name", "line").count()
    )
    staged_line = prepend_year(lit(DEFAULT_YEARS[0]), clean_line("line"))
    line_type = (
        when(is_blank("line"), "blank_lines")
        .when(is_header("line"), "header_lines")
        .when(is_valid_line(staged_line), "accepted")
        .otherwise("rejected")
    )
    line_types = ["blank_lines", "header_lines", "accepted", "rejected"]
    is_data_line = "kind IN ('accepted', 'rejected')"
    count_exprs = {
        "line_count": "lines",
        **{name: f"if(kind = '{name}', lines, 0)" for name in line_types},
        "repeated_lines": f"if({is_data_line}, lines - texts, 0)",
        "marked_lines": f"if({is_data_line} AND marked, lines, 0)",
    }
    return (
        line_counts.groupBy(
            "file_name",
            line_type.alias("kind"),
            col("line").contains(MARKER).alias("marked"),
        )
        .agg(F.sum("count").alias("lines"), count("*").alias("texts"))
        .groupBy("file_name")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()])
        .withColumn("year", extract_export_year())
        .withColumn("selected", col("year").isin(*DEFAULT_YEARS).eqNullSafe(True))
        .select("file_name", "year", "selected", *count_exprs)
    )


def export_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players added, removed or changed between consecutive downloads of an export.

    The rank field is ignored because it shifts whenever a player above is added or removed. Exports
    downloaded only once are filtered out before any lines are shuffled.
    """
    lines = read_table(spark, data_dir, "season_lines")
    downloads = pin(parse_download_names(lines.select("file_name").distinct()))
    download_pairs = (
        scan_in_order(
            downloads, EXPORT_KEY, DOWNLOAD_ORDER, before=lag_scan("file_name")
        )
        .filter("before IS NOT NULL")
        .selectExpr("file_name AS later", "before.file_name AS earlier")
        .withColumn("file_name", explode(array("later", "earlier")))
    )
    data_lines = lines.filter(is_data("line") & col("line").contains(",")).select(
        "file_name", "line"
    )
    line_bodies = (
        attach(data_lines, download_pairs, ["file_name"], "inner")
        .withColumn("line", clean_line("line"))
        .groupBy(
            "later", "earlier", F.expr("substr(line, instr(line, ',') + 1) AS body")
        )
        .agg(
            F.expr("bool_or(file_name = later) AS in_later"),
            F.expr("bool_or(file_name = earlier) AS in_earlier"),
        )
    )
    change_type = """CASE WHEN NOT bool_or(in_earlier) THEN 'added'
                     WHEN NOT bool_or(in_later) THEN 'removed'
                     WHEN bool_or(in_earlier != in_later) THEN 'changed' END"""
    return (
        line_bodies.groupBy(
            "later", "earlier", substring_index("body", ",", 1).alias("name")
        )
        .agg(F.expr(change_type).alias("change"))
        .filter("change IS NOT NULL")
        .selectExpr("later AS file_name", "name", "earlier AS previous_file", "change")
    )
