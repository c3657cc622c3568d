"""Computing experience detects hot name keys without an extra scan and still mitigates skew."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from formbook.operators.careers import get_first_ages, with_experience
from formbook.operators.joins import CountedLookup, Lookup
from formbook.plans.publishing import export_scores_csv
from formbook.plans.publishing_sql import EXPORT_SCORES_CSV_SQL
from formbook.runtime import BROADCAST_BYTES
from tests.compare import assert_same_rows, run_sql
from tests.traffic import collect_with_rows_read


def test_exceeding_broadcast_threshold_adds_no_extra_scan(
    spark, tmp_path, sample_dir, set_conf
):
    set_conf(BROADCAST_BYTES, "50000")
    result, rows_read = collect_with_rows_read(
        spark, tmp_path / "log", lambda: export_scores_csv(spark, sample_dir)
    )
    assert_same_rows(result, run_sql(EXPORT_SCORES_CSV_SQL, sample_dir))
    # Five scans: first ages, season means, impact statistics, the export, and reading it back.
    assert rows_read == 5 * result.num_rows


def test_hot_name_key_is_spread_across_partitions(spark, as_if_huge, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    name_expr = (
        "CASE WHEN id % 2 = 0 THEN 'Al' WHEN id % 4 = 1 THEN string(id) END AS name"
    )
    df = spark.range(0, 6000, numPartitions=16).selectExpr(
        name_expr, "20 + id % 9 AS age"
    )
    partition_counts = (
        with_experience(df, ["name"]).groupBy(spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 6000 / 5


def test_experience_handles_nulls_duplicates_and_empty_input(spark, either_size):
    expected = spark.createDataFrame(
        [
            ("Al", 20, 20, 0),
            ("Al", None, 20, None),
            ("Bo", None, None, None),
            (None, 30, 30, 0),
        ]
        + [("Al", 23, 20, 3), (None, 31, 30, 1)] * 20,
        "name string, age int, first_age int, experience int",
    )
    df = expected.select("name", "age")
    assert_same_rows(with_experience(df, ["name"]), expected)
    assert with_experience(df.filter("age > 99"), ["name"]).isEmpty()
    assert with_experience(df.limit(0), ["name"]).isEmpty()


def test_broadcast_size_excludes_row_count_column(spark, set_conf):
    ages = get_first_ages(spark.range(10).selectExpr("id", "20 AS age"), ["id"])
    for threshold, should_broadcast in ((319, False), (320, True)):
        set_conf(BROADCAST_BYTES, str(threshold))
        assert Lookup(ages.drop("row_count"), ["id"]).is_small == should_broadcast
        assert CountedLookup(ages, ["id"]).is_small == should_broadcast
