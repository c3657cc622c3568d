"""Lookup joins broadcast only tables measured as small; otherwise they mitigate hot-key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from formbook.operators.joins import Lookup, attach, attach_to_wide
from formbook.operators.screens import KeyBloomFilter
from formbook.runtime import BROADCAST_BYTES
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 0 WHEN 3 THEN NULL ELSE id % 500 END"
    return spark.range(0, 6000, numPartitions=16).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(-1, 300).selectExpr(
        "int(nullif(id, -1)) AS key", "string(id) AS fact"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_a_null_safe_join(rows, table, how, either_size):
    right_df = table.withColumnRenamed("key", "other")
    expected = rows.join(right_df, expr("key <=> other"), how).drop("other")
    assert_same_rows(attach(rows, table, ["key"], how), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit", [0, 8192, 2**20], ids=["shuffled", "screened", "broadcast"]
)
def test_wide_lookup_matches_a_null_safe_join_for_every_strategy(
    rows, table, how, limit, as_if_huge, set_conf
):
    set_conf(BROADCAST_BYTES, str(limit))
    right_df = table.withColumnRenamed("key", "other")
    expected = rows.join(right_df, expr("key <=> other"), how).drop("other")
    assert_same_rows(attach_to_wide(rows, table, ["key"], how), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 100_000, 10)
    candidates_df, unmatched_df = KeyBloomFilter(keys, "xxhash64(id)", 10_000).split(
        spark.range(100_000)
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 10_500


@pytest.mark.parametrize(("join", "limit"), [(attach, 0), (attach_to_wide, 8192)])
def test_hot_key_is_spread_across_partitions(
    rows, table, join, limit, as_if_huge, set_conf
):
    set_conf(BROADCAST_BYTES, str(limit))
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    joined = join(rows, table, ["key"]).withColumn("task", spark_partition_id())
    assert joined.groupBy("task").count().agg(F.max("count")).first()[0] < 6000 / 5


def test_size_estimate_includes_string_and_array_lengths(spark, set_conf):
    set_conf(BROADCAST_BYTES, "1000")
    keys = spark.range(3)
    assert Lookup(keys.selectExpr("id", "'short' AS text"), ["id"]).is_small
    assert not Lookup(
        keys.selectExpr("id", "repeat('x', 400) AS text"), ["id"]
    ).is_small
    assert not Lookup(
        keys.selectExpr("id", "sequence(1, 400) AS many"), ["id"]
    ).is_small
