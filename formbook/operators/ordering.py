"""Exact ranks, running totals, lag/lead and quantiles within groups of any size.

A plain window sends a whole group to one task. Here an oversized group is range-partitioned into
slices at cut points sampled from its sort order. Each slice gets its own window, and a summary
table with one row per slice carries state between slices. The sample only affects load balancing:
results are exact for any choice of cut points.

``order`` is always a list of SQL expressions that sort ascending with nulls first; negate a number
to sort it descending. The input is read more than once, so pin it if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number

from formbook.operators.joins import SAMPLES_PER_SLICE, Lookup, attach
from formbook.runtime import (
    checkpointed,
    max_slices,
    store_with_metrics,
    min_slice_rows,
)

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SLICE_COLUMNS = ("_key", "_slice", "_is_split", "_on_cut")


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated slice by slice, defined by four SQL templates.

    ``within`` is the function over one slice and ``summary`` aggregates a slice. ``carry`` is a
    window function over a group's summaries, and ``combine`` merges it with ``within``.
    """

    within: str
    summary: str
    carry: str
    combine: str


def running_total(value: str) -> Scan:
    """Return a scan for the cumulative sum of ``value``, including the current row."""
    return Scan(
        within=f"sum({value}) OVER ({{window}} {_FRAME_THROUGH_CURRENT_ROW})",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_FRAME_BEFORE_CURRENT_ROW})",
        combine="{within} + coalesce({carry}, 0)",
    )


def running_min(value: str) -> Scan:
    """Return a scan for the cumulative minimum of ``value``, including the current row."""
    return Scan(
        within=f"min({value}) OVER ({{window}} {_FRAME_THROUGH_CURRENT_ROW})",
        summary=f"min({value})",
        carry=f"min({{summary}}) OVER ({{window}} {_FRAME_BEFORE_CURRENT_ROW})",
        combine="least({within}, {carry})",
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within the group, as a bigint."""
    return running_total("1L")


def lag_scan(*columns: str) -> Scan:
    """Return a scan for the previous row's ``columns`` as a struct; null on a group's first row."""
    return _offset_scan("lag", "max_by", columns)


def lead_scan(*columns: str) -> Scan:
    """Return a scan for the next row's ``columns`` as a struct; null on a group's last row."""
    return _offset_scan("lead", "min_by", columns)


def _offset_scan(offset_func: str, boundary_agg: str, columns: Sequence[str]) -> Scan:
    values = f"struct({', '.join(columns)})"
    return Scan(
        within=f"{offset_func}({values}) OVER ({{window}})",
        summary=f"{boundary_agg}({values}, _key)",
        carry=f"{offset_func}({{summary}}) OVER ({{window}})",
        combine="coalesce({within}, {carry})",
    )


def scan_in_order(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per keyword argument, evaluated in ``order`` within each ``by`` group.

    ``order`` must be unique within a group. The rows are shuffled once.
    """
    sliced, any_split = slice_groups(df, by, order)
    window = _window_spec([*by, "_slice"], order)
    result = sliced.withColumns(
        {name: expr(scan.within.format(window=window)) for name, scan in scans.items()}
    )
    if any_split:
        result = attach(
            result, _compute_slice_carries(sliced, by, scans), [*by, "_slice"]
        ).withColumns(
            {
                name: expr(scan.combine.format(within=name, carry=f"_carry.{name}"))
                for name, scan in scans.items()
            }
        )
    return result.drop(*_SLICE_COLUMNS, "_carry")


def _compute_slice_carries(
    sliced: DataFrame, by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    summaries = (
        sliced.filter("_is_split")
        .groupBy(*by, "_slice")
        .agg(*[expr(scan.summary).alias(name) for name, scan in scans.items()])
    )
    window = _window_spec(by, ["_slice"])
    carry_exprs = [
        f"{scan.carry.format(summary=name, window=window)} AS {name}"
        for name, scan in scans.items()
    ]
    return summaries.selectExpr(
        *by, "_slice", f"struct({', '.join(carry_exprs)}) AS _carry"
    )


def with_ranks(
    df: DataFrame, order: Sequence[str], **groupings: Sequence[str]
) -> DataFrame:
    """Add one column per keyword argument with the SQL ``rank()`` within that grouping.

    All groupings use the same slices, so together they cost one shuffle. Rows equal to a cut point
    all tie and needn't be co-located, so even a heavily skewed value can spread over many tasks.
    """
    sliced, _ = slice_groups(df, [], order)
    banded = sliced.selectExpr(
        "*",
        "2 * _slice + int(_on_cut) AS _band",
        "if(_on_cut, spark_partition_id(), 0) AS _spread",
    )
    all_keys = list(dict.fromkeys(key for by in groupings.values() for key in by))
    sizes = checkpointed(
        banded.groupBy("_band", *all_keys).agg(count("*").alias("_size"))
    )

    ranked = banded.repartition("_band", "_spread")
    for name, by in groupings.items():
        window = _window_spec(["_band", "_spread", *by], order)
        ranked = ranked.withColumn(name, expr(f"rank() OVER ({window})"))
    for name, by in groupings.items():
        offset_sql = f"sum(_size) OVER ({_window_spec(by, ['_band'])} {_FRAME_BEFORE_CURRENT_ROW})"
        offsets = (
            sizes.groupBy("_band", *by)
            .agg(F.sum("_size").alias("_size"))
            .selectExpr("_band", *by, f"coalesce({offset_sql}, 0) AS _earlier")
        )
        ranked = attach(ranked, offsets, ["_band", *by])
        ranked = ranked.withColumn(name, expr(f"_earlier + {name}")).drop("_earlier")
    return ranked.drop(*_SLICE_COLUMNS, "_band", "_spread")


def order_statistics(
    df: DataFrame, by: Sequence[str], value: str, weight: str = "1L", **ranks: str
) -> DataFrame:
    """Return one row per group with its exact k-th smallest ``value`` for each keyword argument.

    Each keyword gives k as a SQL expression of the group size ``n``: ``median="(n + 1) div 2"``.
    ``weight`` is a frequency weight. Row counts locate the slice containing each k, and only those
    slices are sorted.
    """
    sliced, any_split = slice_groups(df, by, [value])
    slice_keys = [*by, "_slice"]
    values = sliced.selectExpr(*slice_keys, f"{value} AS _value", f"{weight} AS _size")
    size = F.sum("_size").alias("_size")
    group_size = f"sum(_size) OVER ({_window_spec(by, [])}) AS n"
    if any_split:
        offset_sql = (
            f"sum(_size) OVER ({_window_spec(by, ['_slice'])}) - _size AS _earlier"
        )
        target_slices = (
            values.groupBy(slice_keys)
            .agg(size)
            .selectExpr("*", offset_sql, group_size)
            .filter(
                " OR ".join(
                    f"({k}) - _earlier BETWEEN 1 AND _size" for k in ranks.values()
                )
            )
        )
        candidates = attach(values, target_slices.drop("_size"), slice_keys, "inner")
        values = candidates.groupBy(*slice_keys, "_value", "_earlier", "n").agg(size)
    else:
        values = values.selectExpr("*", "0L AS _earlier", group_size)

    running_count = expr(
        f"_earlier + sum(_size) OVER ({_window_spec(slice_keys, ['_value'])})"
    )
    aggs = [
        f"min(_value) FILTER (WHERE _through >= {k}) AS {name}"
        for name, k in ranks.items()
    ]
    return (
        values.withColumn("_through", running_count).groupBy(*by).agg(*map(expr, aggs))
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000 Spark limits each group before the shuffle, so no task gets more than
    ``k`` rows of a group from each input partition.
    """
    window = Window.partitionBy(*by).orderBy(*map(expr, order))
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {k}"
    )


def get_last_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row of each group, plus any ``aggregates`` over the whole group."""
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in by)
    last_row = expr(f"max_by(struct({value_cols}), {_sort_key(order)}) AS _last")
    result = df.groupBy(*by).agg(last_row, *aggregates)
    return result.select(
        *["_last.*" if name == "_last" else name for name in result.columns]
    )


def slice_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Split large groups into ranges of ``order``; return the rows and whether any group was split.

    Adds ``_key`` (the sort key), ``_slice`` (increasing in sort order), ``_is_split`` (the group
    has cut points) and ``_on_cut`` (the key equals its slice's upper bound). They depend only on a
    row's values and the pinned cut points, so every pass over the result sees the same slices.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", expr(_sort_key(order)))
    unsplit = keyed.selectExpr(
        "*", "0 AS _slice", "false AS _is_split", "false AS _on_cut"
    )
    # One pass draws the sample and estimates the table size, which sets the downsampling rate.
    step = min(SAMPLES_PER_SLICE, min_slice_rows(spark))
    sample = keyed.select(*by, "_key").sample(step / min_slice_rows(spark), seed=0)
    sample, metrics = store_with_metrics(sample, checkpointed, size="count(*)")
    if metrics["size"] <= step:
        return unsplit, False

    num_slices = min(metrics["size"] / step, max_slices(spark))
    cuts = _cut_points(
        sample.sample(min(num_slices * step / metrics["size"], 1.0), seed=1), by, step
    )
    if by:
        lookup = Lookup(cuts, by)
        if lookup.is_empty:
            return unsplit, False
        sliced = lookup.attach(keyed)
    else:
        sliced = keyed.withColumn("_cuts", checkpointed(cuts).scalar())

    # Binary search for the number of cut points below the key, one bit at a time.
    sliced = sliced.withColumn("_slice", lit(0))
    for bit in reversed(range(int(2 * num_slices).bit_length())):
        step = f"if(get(_cuts, _slice + {2**bit - 1}) < _key, {2**bit}, 0)"
        sliced = sliced.withColumn("_slice", expr(f"_slice + {step}"))
    flags = ["_cuts IS NOT NULL AS _is_split", "get(_cuts, _slice) <=> _key AS _on_cut"]
    return sliced.selectExpr("*", *flags).drop("_cuts"), True


def _cut_points(sample: DataFrame, by: Sequence[str], step: int) -> DataFrame:
    """Return the sorted cut points of each large group, taken from a bounded-size sample."""
    return (
        sample.withColumn(
            "_number", expr(f"row_number() OVER ({_window_spec(by, ['_key'])})")
        )
        .filter(f"_number % {step} = 0")
        .groupBy(*by)
        .agg(expr("sort_array(collect_list(_key)) AS _cuts"))
    )


def _sort_key(order: Sequence[str]) -> str:
    return f"struct({', '.join(f'{term} AS k{index}' for index, term in enumerate(order))})"


def _window_spec(by: Sequence[str], order: Sequence[str]) -> str:
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"{partition} ORDER BY {', '.join(order)}" if order else partition
