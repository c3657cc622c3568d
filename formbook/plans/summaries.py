"""Compact aggregates of the whole archive for dashboards and charts."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from formbook.archive import with_scores, with_z_total
from formbook.basketball import CATEGORY_NAMES
from formbook.functions.players import age_band, decade, primary_position
from formbook.sources.tables import read_archive

# Percentiles that separate bench players, regulars and stars.
PERCENTS = (10, 25, 50, 75, 90, 99)

# The quantile sketch's rank error is at most 1 / accuracy of a season's row count.
_QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player value by decade, position and age band, with all subtotals.

    Distinct player counts are not additive, and a plain cube would shuffle every name eight times.
    Instead, each name is shuffled once and reduced to the few cube cells in which it appears.
    Names with the same set of cells are counted together before the subtotals are computed.
    """
    dimensions = {
        "decade": decade().cast("string"),
        "main_pos": primary_position(),
        "age_band": age_band(),
    }
    cell = struct(*[column.alias(name) for name, column in dimensions.items()]).alias(
        "cell"
    )
    grouping_sets = product(
        *[(f"cell.{name} AS {name}", f"'all' AS {name}") for name in dimensions]
    )
    subtotals = ", ".join(
        f"struct({', '.join(grouping_set)})" for grouping_set in grouping_sets
    )
    distinct_subtotals = (
        f"array_distinct(flatten(transform(cells, cell -> array({subtotals}))))"
    )

    records = read_archive(spark, data_dir)
    partial_aggs = (
        with_z_total(records)
        .groupBy(cell)
        .agg(
            count("*").alias("row_count"),
            F.sum("z_total").alias("z_sum"),
            F.max("z_total").alias("z_max"),
            F.sum(zeroifnull("pts")).alias("pts_sum"),
        )
        .withColumn("cell", expr(f"explode(array({subtotals}))"))
    )
    player_counts = (
        records.groupBy("name")
        .agg(sort_array(collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .count()
        .selectExpr(f"explode({distinct_subtotals}) AS cell", "count AS players")
    )
    return (
        partial_aggs.unionByName(player_counts, allowMissingColumns=True)
        .groupBy(*[f"cell.{name}" for name in dimensions])
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("players").alias("players"),
            expr("sum(z_sum) / sum(row_count) AS z_avg"),
            F.max("z_max").alias("z_max"),
            expr("sum(pts_sum) / sum(row_count) AS pts_avg"),
        )
    )


def value_histogram(
    spark: SparkSession, data_dir: str, min_bin: int = -10, max_bin: int = 20
) -> DataFrame:
    """Build a ``z_total`` histogram per age in unit bins, clamping the tails to the end bins."""
    value_bin = expr(
        f"int(floor(least(greatest(z_total, {min_bin}), {max_bin}))) AS bin"
    )
    counts = with_z_total(read_archive(spark, data_dir)).filter("age IS NOT NULL")
    counts = counts.groupBy("age", value_bin).count()
    cumulative_count = F.sum("row_count").over(Window.partitionBy("age").orderBy("bin"))
    return (
        counts.groupBy("age")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", expr(f"explode(sequence({min_bin}, {max_bin}))"))
        .withColumn("row_count", expr("coalesce(try_element_at(counts, bin), 0)"))
        .withColumn("share", expr("row_count / total"))
        .withColumn("cumulative_share", cumulative_count / col("total"))
        .drop("counts", "total")
    )


def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category correlations per season to reveal double counting in totals.

    Z-scores are already standardised, so a correlation needs just one sum of products.
    """
    pair_exprs = [
        f"struct('{a}' AS category_a, '{b}' AS category_b, count(*) AS row_count, "
        f"try_divide(sum(z_{a} * z_{b}), count(*) - 1) AS correlation)"
        for a, b in combinations(CATEGORY_NAMES, 2)
    ]
    return (
        with_scores(read_archive(spark, data_dir))
        .groupBy("season")
        .agg(expr(f"array({', '.join(pair_exprs)}) AS pairs"))
        .select("season", inline("pairs"))
    )


def approx_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's ``z_total`` quantiles in one pass using mergeable sketches."""
    probabilities = [percent / 100 for percent in PERCENTS]
    return (
        with_z_total(read_archive(spark, data_dir))
        .groupBy("season")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("z_total", probabilities, _QUANTILE_ACCURACY).alias(
                "z_cutoff"
            ),
        )
        .withColumn("percent", lit(list(PERCENTS)))
        .select("season", "row_count", inline(arrays_zip("percent", "z_cutoff")))
        .select("season", "percent", "row_count", "z_cutoff")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season, over a rolling five seasons and cumulatively.

    Names are never shuffled: each season gets one HyperLogLog sketch, and the sketches are merged
    for longer windows.
    """
    # Hash names first because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), _SKETCH_BITS).alias("sketch")
    season_window = Window.orderBy("season")
    sketch_cols = {
        "players": col("sketch"),
        "players_five_seasons": hll_union_agg("sketch").over(
            season_window.rangeBetween(-4, 0)
        ),
        "players_to_date": hll_union_agg("sketch").over(season_window),
    }
    estimates = [
        hll_sketch_estimate(column).alias(name) for name, column in sketch_cols.items()
    ]
    return (
        read_archive(spark, data_dir)
        .groupBy("season")
        .agg(count("*").alias("row_count"), sketch)
        .select("season", "row_count", *estimates)
    )
