"""Exact similarity joins that find every matching pair without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    octet_length,
    row_number,
    sort_array,
    struct,
)

from formbook.functions.names import normalize_name, without_accents
from formbook.operators.joins import Lookup, attach, attach_to_wide
from formbook.runtime import store_with_metrics, pin, shuffle_partitions

# Target number of members per shard when a large join group is split across tasks.
_SHARD_MEMBERS = 512

# Members of at most this many groups store them as an array, so pairs are verified without a join.
_LISTED_GROUPS = 48

# Groups of at most this many members generate so few pairs that their order doesn't matter.
_SMALL_GROUP = 32

# Up to about this many periods of a small group share a bucket, which bounds the bucket size.
_VENUE_PERIODS = 64


def with_normalised_name(df: DataFrame, name: str, output_col: str) -> DataFrame:
    """Add ``output_col``: ``name`` in lower case, with accents removed and whitespace collapsed.

    Only distinct non-ASCII names are processed outside the JVM.
    """
    non_ascii_df = df.select(name).filter(length(name) < octet_length(name)).distinct()
    unaccented_df = attach(
        df, non_ascii_df.withColumn(output_col, without_accents(name)), [name]
    )
    return unaccented_df.withColumn(
        output_col, normalize_name(coalesce(output_col, name))
    )


def block_join(df: DataFrame, members_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to every member of its block, sharding large blocks across tasks."""
    sizes_df = members_df.groupBy(*on).agg(count("*").alias("_size"))
    large_blocks = Lookup(sizes_df.filter(f"_size > {_SHARD_MEMBERS}"), on)
    if large_blocks.is_empty:
        return df.join(members_df, list(on))
    sides = large_blocks.attach(df), large_blocks.attach(members_df)
    joined_df = _sharded_join(
        *sides, list(on), "coalesce(_size, 1)", ", ".join(members_df.columns)
    )
    return joined_df.drop("_size")


def find_one_edit_pairs(
    items: DataFrame, text_col: str, block: Sequence[str] = (), with_equal: bool = True
) -> DataFrame:
    """Find row pairs within a ``block`` whose ``text_col`` values are at edit distance 1.

    Exact matches are included if ``with_equal`` is set. Returns the two rows as structs
    ``a`` < ``b``, and their edit ``distance``. Input rows must be distinct.

    Uses symmetric deletion: two strings within one edit always share a variant formed by deleting
    at most one character from each. Joining on these variants pairs only near-duplicates regardless
    of block size, and shuffles only hashes. A full row is shuffled only if it has a candidate match.
    """
    block_sql = "".join(f"{column}, " for column in block)
    items = pin(items.selectExpr("*", f"xxhash64({block_sql}{text_col}) AS _form"))
    texts_df = items.groupBy("_form", *block, text_col).agg(count("*").alias("_rows"))
    # Each string explodes into many variants, so use more partitions than the input size suggests.
    texts_df = texts_df.repartition(shuffle_partitions(items.sparkSession), "_form")
    variant_sql = f"concat(left({text_col}, i), substr({text_col}, i + 2))"
    probes_sql = f"transform(sequence(0, length({text_col})), i -> xxhash64({block_sql}{variant_sql}))"
    # Strings that share a variant differ by one character, so the alphabet bounds the window size.
    matches_df = pin(
        texts_df.selectExpr(
            "_form", "_rows", f"explode(array_distinct({probes_sql})) AS _probe"
        )
        .withColumn("_forms", count("*").over(Window.partitionBy("_probe")))
        .filter("_forms > 1 OR _rows > 1")
    )
    a, b = (
        matches_df.toDF(f"form_{side}", f"rows_{side}", "_probe", "_forms")
        for side in "ab"
    )
    candidates_df = _sharded_join(
        a, b, ["_probe", "_forms"], size="_forms", spread="form_b"
    )
    pairs_df = candidates_df.filter(
        f"form_a < form_b OR {with_equal} AND form_a = form_b AND rows_a > 1"
    )
    pairs_df = pairs_df.drop("_probe", "_forms").distinct()

    matched_items_df = attach_to_wide(
        items, matches_df.select("_form", "_rows").distinct(), ["_form"], "inner"
    )
    row_sql = f"struct({', '.join(items.columns[:-1])})"
    records_df = pin(matched_items_df).selectExpr("_form", "_rows", row_sql)
    for side in "ab":
        key, size = f"form_{side}", f"rows_{side}"
        pairs_df = _sharded_join(
            pairs_df, records_df.toDF(key, size, side), [key], size, spread=side
        )

    same_block_sql = " AND ".join(
        ["a != b", *[f"a.{column} <=> b.{column}" for column in block]]
    )
    return (
        pairs_df.filter(f"{same_block_sql} AND (form_a != form_b OR a < b)")
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            f"levenshtein(a.{text_col}, b.{text_col}, 1) AS distance",
        )
        .filter("distance >= 0")
    )


def find_recurring_pairs(
    memberships_df: DataFrame, member: str, period: str, group: str, min_periods: int
) -> DataFrame:
    """Find pairs of members that share a group in at least ``min_periods`` distinct periods.

    Returns ``<member>_a`` < ``<member>_b`` and the array of shared ``periods``. Input rows must be
    distinct and contain no nulls.

    Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With groups ordered
    by size, a qualifying pair's smallest shared group is followed by its other shared groups in
    both members' lists. Each member's largest groups can therefore be skipped, and a large group
    only pairs members that also appear in groups at least as large. Candidates are verified against
    all memberships: by array intersection if both members have few groups, and otherwise by a join.
    """
    df = memberships_df.select(member, period, group).toDF("member", "period", "grp")
    df, metrics = store_with_metrics(df, pin, periods="approx_count_distinct(period)")
    group_keys = ["period", "grp"]
    sizes_df = (
        df.groupBy(group_keys)
        .agg(count("*").alias("size"))
        .filter(f"size > {_SMALL_GROUP}")
    )
    ranked_df = attach(df, sizes_df, group_keys, reread=True).fillna({"size": 1})
    ranked_df = ranked_df.withColumn("rank", struct("size", *group_keys))

    counts_df = df.groupBy("member").count()
    heavy_members = Lookup(
        counts_df.filter(f"count > {_LISTED_GROUPS}").select("member"), ["member"]
    )
    index_df = _build_prefix_index(
        heavy_members.attach(ranked_df, "anti"), min_periods, metrics["periods"]
    )
    pairs_df = _small_member_pairs(index_df, min_periods)
    if not heavy_members.is_empty:
        heavy_member_groups_df = (
            heavy_members.attach(df, "semi").select(group_keys).distinct()
        )
        co_members_df = attach(
            ranked_df, heavy_member_groups_df, group_keys, "semi", reread=True
        )
        pairs_df = pairs_df.union(_large_member_pairs(co_members_df, min_periods))
    return pairs_df.filter(F.size("periods") >= min_periods).selectExpr(
        f"least(one, other) AS {member}_a",
        f"greatest(one, other) AS {member}_b",
        "periods",
    )


def _build_prefix_index(
    ranked_df: DataFrame, min_periods: int, n_periods: int
) -> DataFrame:
    """Build one row per member and prefix bucket, with the member's group ``keys`` and ``periods``.

    ``venue`` identifies the bucket, and ``here`` holds the member's prefix keys in that bucket. The
    periods of a small group share a bucket, so a recurring member's arrays are shuffled only once.
    A large group has one bucket per period.
    """
    # Spark intersects strings much faster than structs. The key is unique and sorts large groups last.
    key_sql = "concat_ws(' ', 10 + int(log2(g.size)), length(string(g.period)), g.period, g.grp)"
    n_period_bins = 1 + n_periods // _VENUE_PERIODS
    bin_sql = f"if(g.size > {_SMALL_GROUP}, hash(g.period), pmod(hash(g.period), {n_period_bins}))"
    bucket_sql = f"struct(xxhash64(g.grp, {bin_sql}) AS id, g.size)"
    groups_sql = f"sort_array(transform(groups, g -> struct({key_sql} AS key, g.period, {bucket_sql} AS venue)))"
    remaining_periods_sql = (
        "size(array_distinct(slice(groups.period, i + 1, size(groups))))"
    )
    prefix_sql = (
        f"filter(groups, (g, i) -> {remaining_periods_sql} >= {min_periods}) AS prefix"
    )
    return (
        ranked_df.groupBy("member")
        .agg(expr("collect_list(struct(size, period, grp)) AS groups"))
        .filter(F.size("groups") >= min_periods)
        .withColumn("groups", expr(groups_sql))
        .selectExpr(
            "member", "groups.key AS keys", "groups.period AS periods", prefix_sql
        )
        .withColumn("venue", explode(array_distinct("prefix.venue")))
        .withColumn("here", expr("filter(prefix, g -> g.venue = venue).key"))
        .drop("prefix")
    )


def _pair_within_buckets(index_df: DataFrame) -> DataFrame:
    """Generate all member pairs ``a`` < ``b`` in a bucket whose prefixes share a group and period.

    Members are collected into arrays because a self-join would shuffle each row twice. A large
    bucket is split into even shards, and each pair of shards is processed separately.
    """
    n_shards_sql = f"int(ceil(venue.size / {_SHARD_MEMBERS}))"
    index_entry = struct("member", "keys", "periods", "here", "shard", "facing")
    condition = (
        "a.facing = b.shard AND a.member < b.member AND arrays_overlap(a.here, b.here)"
    )
    return (
        index_df.withColumn("shard", expr(f"pmod(hash(member), {n_shards_sql})"))
        .withColumn("facing", expr(f"explode(sequence(0, {n_shards_sql} - 1))"))
        .groupBy("venue", least("shard", "facing"), greatest("shard", "facing"))
        .agg(collect_list(index_entry).alias("visitors"))
        .selectExpr("visitors", "explode(visitors) AS a")
        .selectExpr("a", f"explode(filter(visitors, b -> {condition})) AS b")
    )


def _small_member_pairs(index_df: DataFrame, min_periods: int) -> DataFrame:
    """Return pairs with overlapping prefixes and their shared ``periods``, without shuffling pairs.

    Pairs are verified by intersecting the members' group arrays. To avoid duplicates, a pair is
    emitted only from the bucket of its first shared group.
    """
    periods_sql = "filter(a.periods, (period, i) -> array_contains(b.keys, a.keys[i]))"
    return (
        _pair_within_buckets(index_df)
        .withColumn("shared", array_intersect("a.keys", "b.keys"))
        .filter(
            f"size(shared) >= {min_periods} AND array_contains(a.here, array_min(shared))"
        )
        .withColumn("periods", expr(f"sort_array(array_distinct({periods_sql}))"))
        .selectExpr("a.member AS one", "b.member AS other", "periods")
    )


def _large_member_pairs(ranked_df: DataFrame, min_periods: int) -> DataFrame:
    """Like :func:`_small_member_pairs`, for pairs where a member has too many groups for an array."""
    prefixes_df = attach(
        ranked_df, _prefix_bounds(ranked_df, min_periods), ["member"], "inner"
    )
    prefixes_df = pin(prefixes_df.selectExpr("*", "rank <= last_rank AS in_prefix"))

    candidates_df = _candidate_pairs(prefixes_df.filter("in_prefix"))
    heavy_df = prefixes_df.filter(f"load > {_LISTED_GROUPS}").selectExpr(
        "member AS heavy", "period", "grp"
    )
    shared_groups_df = _sharded_join(
        candidates_df,
        prefixes_df.selectExpr("member AS light", "load", "period", "grp"),
        on=["light", "load"],
        size="load",
        spread="period, grp",
    ).join(heavy_df, heavy_df.columns, "semi")
    periods = sort_array(collect_set("period")).alias("periods")
    return shared_groups_df.groupBy("light", "heavy").agg(periods)


def _prefix_bounds(ranked_df: DataFrame, min_periods: int) -> DataFrame:
    """Return the row count and last prefix rank of each member in at least ``min_periods`` periods."""
    member_window = Window.partitionBy("member")
    return (
        ranked_df.groupBy("member", "period")
        .agg(F.max("rank").alias("last_rank"), count("*").alias("load"))
        .withColumn("load", F.sum("load").over(member_window))
        .withColumn(
            "place", row_number().over(member_window.orderBy(desc("last_rank")))
        )
        .filter(col("place") == min_periods)
        .select("member", "load", "last_rank")
    )


def _candidate_pairs(prefixes_df: DataFrame) -> DataFrame:
    """Return distinct pairs with overlapping prefixes, to verify from the ``light`` member's rows."""
    join_keys = ["period", "grp", "size"]
    heavy_df = prefixes_df.filter(f"load > {_LISTED_GROUPS}")
    pairs_df = _sharded_join(
        prefixes_df.selectExpr(*join_keys, "member AS light", "load"),
        heavy_df.selectExpr(*join_keys, "member AS heavy", "load AS heavy_load"),
        on=join_keys,
        size="size",
        spread="heavy",
    )
    ordered_pairs_df = pairs_df.filter(
        "load < heavy_load OR load = heavy_load AND light < heavy"
    )
    return ordered_pairs_df.select("light", "load", "heavy").distinct()


def _sharded_join(
    df: DataFrame, members_df: DataFrame, on: list[str], size: str, spread: str
) -> DataFrame:
    """Run a salted many-to-many join, splitting a key with ``size`` members into even shards."""
    n_shards_sql = f"int(ceil({size} / {_SHARD_MEMBERS}))"
    replicated_df = df.selectExpr(
        "*", f"explode(sequence(0, {n_shards_sql} - 1)) AS _shard"
    )
    sharded_df = members_df.selectExpr(
        "*", f"pmod(hash({spread}), {n_shards_sql}) AS _shard"
    )
    return replicated_df.join(sharded_df.hint("merge"), [*on, "_shard"]).drop("_shard")
