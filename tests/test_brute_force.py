"""Check graph, matching, skyline and least-squares results against brute-force Python references."""

import random
import re
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from formbook.archive_sql import PRIMARY_RECORDS
from formbook.operators import graph, matching
from formbook.operators.effects import fit_fixed_effects
from formbook.operators.skyline import skyline_candidates, skyline
from formbook.plans.aging import age_effects
from formbook.plans.names import name_variant_pairs
from formbook.runtime import BROADCAST_BYTES
from formbook.sources.tables import read_archive
from tests.compare import run_sql
from tests.made_up import EDGE_CASE_NAMES, make_record, write_tables


@pytest.mark.parametrize("limit", [0, 2**12, 2**20])
def test_connected_components_of_chain_ring_and_star(spark, set_conf, limit):
    set_conf(BROADCAST_BYTES, str(limit))
    chain = [(node, node + 1) for node in range(300)]
    ring = [(1000 + node, 1000 + (node + 1) % 7) for node in range(7)]
    star = [(2000, 2001 + leaf) for leaf in range(200)]
    edges = spark.createDataFrame(
        [*chain, *ring, *ring, *star, (5000, 5000), (6000, None)]
    )
    members = defaultdict(list)
    for node, component in graph.connected_components(edges).collect():
        members[component].append(node)
    expected = [range(301), range(1000, 1007), range(2000, 2201)]
    assert sorted(map(sorted, members.values())) == list(map(list, expected))
    assert sorted(members) == [0, 1000, 2000]


def test_multi_source_bfs_traverses_chain_from_both_ends(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_TABLE", 3)
    membership_rows = [
        (member, group) for group in range(10) for member in (group, group + 1)
    ] + [(50, 50)]
    memberships = spark.createDataFrame(membership_rows, "member int, club int").cache()
    sources = spark.createDataFrame([(0,), (10,), (99,)], "member int")
    actual = graph.find_nearest_sources(
        memberships, sources, "member", ["club"]
    ).collect()
    expected = {member: min((member, 0), (10 - member, 10)) for member in range(11)}
    assert {row.member: (row.links, row.source) for row in actual} == {
        **expected,
        99: (0, 99),
    }


def normalize_name(name: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFKD", name)
        if unicodedata.category(c)[0] != "M"
    ]
    return re.sub(r"[ \t\n\v\f\r]+", " ", "".join(base_chars).lower()).strip(" ")


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_finds_all_name_variants(spark, tmp_path, either_size):
    rng = random.Random(2)
    # Generate names from a small alphabet, so that many are one edit apart.
    names = [
        "".join(rng.choices("abжЖ😀😁é ", k=rng.randint(1, 5))) for _ in range(250)
    ]
    names += (
        EDGE_CASE_NAMES * 3
        + ["x" * 300 + suffix for suffix in ("", "y", "yy", "z")] * 3
    )
    ages = [20, 21, None]
    records = [
        make_record(n, name, 2000, age=rng.choice(ages)) for n, name in enumerate(names)
    ]

    birth_years = defaultdict(set)
    for row in records:
        birth_years[row["name"]] |= {2000 - row["age"]} if row["age"] else set()
    expected = [
        (a, b, distance, min(birth_years[a] & birth_years[b]))
        for a, b in combinations(sorted(birth_years), 2)
        if birth_years[a] & birth_years[b]
        and (distance := edit_distance(normalize_name(a), normalize_name(b))) <= 1
    ]
    actual = name_variant_pairs(
        spark, write_tables(tmp_path, player_seasons=records)
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_only_non_ascii_names_use_python_udf(spark, monkeypatch):
    monkeypatch.setattr(matching, "without_accents", lambda name: lit("sent"))
    df = spark.createDataFrame([(" Bo  EAST",), ("José",), ("José",)], "name string")
    normalized_rows = matching.with_normalised_name(df, "name", "form").collect()
    assert sorted(row.form for row in normalized_rows) == ["bo east", "sent", "sent"]


def test_hot_key_pairs_are_spread_across_partitions(spark, monkeypatch, set_conf):
    monkeypatch.setattr(matching, "_SHARD_MEMBERS", 4)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(120).selectExpr(
        "id", "concat('name', chr(greatest(id, 100))) AS form"
    )
    partition_counts = (
        matching.find_one_edit_pairs(df, "form").groupBy(spark_partition_id()).count()
    )
    pair_counts = [row["count"] for row in partition_counts.collect()]
    assert sum(pair_counts) == 120 * 119 / 2 and max(pair_counts) < sum(pair_counts) / 3


def test_skyline_prefilter_prunes_most_rows(spark, sample_dir):
    records = read_archive(spark, sample_dir).fillna(0.0)
    assert (
        skyline_candidates(records, ["season"], ["pts", "trb", "ast"]).count()
        < records.count() / 8
    )


def test_recurring_pairs_with_sharding_and_one_member_in_every_group(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "_SHARD_MEMBERS", 4)
    rng = random.Random(3)
    membership_rows = {
        (rng.randrange(40), rng.randrange(6), rng.choice("AAABCD")) for _ in range(220)
    }
    membership_rows |= {(99, period, group) for period in range(6) for group in "ABCD"}
    shared_periods = defaultdict(set)
    for (a, *group_key_a), (b, *group_key_b) in combinations(
        sorted(membership_rows), 2
    ):
        if group_key_a == group_key_b:
            shared_periods[a, b].add(group_key_a[0])
    expected = sorted(
        (*pair, sorted(periods))
        for pair, periods in shared_periods.items()
        if len(periods) >= 3
    )

    memberships = spark.createDataFrame(
        list(membership_rows), "who int, year int, club string"
    )
    actual = matching.find_recurring_pairs(
        memberships, "who", "year", "club", min_periods=3
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_skyline_with_many_non_dominated_points(spark, either_size):
    rng = random.Random(4)
    pairs = [(rng.randrange(25), rng.randrange(25)) for _ in range(700)]
    points = [(rng.choice([1, 1, 2]), x, y, rng.randrange(3) - x - y) for x, y in pairs]

    def dominates(left, right):
        return (
            left[0] == right[0] and left != right and all(np.greater_equal(left, right))
        )

    expected = [
        point
        for point in points
        if not any(dominates(other, point) for other in points)
    ]
    df = spark.createDataFrame(points, "g int, x int, y int, z int")
    actual = skyline(df, ["g"], ["x", "y", "z"]).collect()
    assert len(expected) > 200
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_age_effects_match_least_squares_solution(spark, awkward_dir):
    sql = f"SELECT name, age, z_total FROM {PRIMARY_RECORDS} WHERE age IS NOT NULL"
    records = run_sql(sql, awkward_dir).to_pandas()
    counts = records.age.value_counts().sort_index()
    ages = counts.index.drop(counts.idxmax())
    design_matrix = np.column_stack(
        [records.age == age for age in ages]
        + [records.name == name for name in records.name.unique()]
    )
    solution = np.linalg.lstsq(design_matrix.astype(float), records.z_total)[0][
        : len(ages)
    ]

    actual = age_effects(spark, awkward_dir).toPandas().set_index("age").sort_index()
    assert actual.row_count.to_dict() == counts.to_dict()
    assert list(actual.z_avg) == pytest.approx(
        list(records.groupby("age").z_total.mean())
    )
    assert actual.effect[counts.idxmax()] == 0
    assert list(actual.effect[ages]) == pytest.approx(list(solution))


def test_levels_disconnected_from_baseline_have_null_effects(spark):
    rows = [("a", 20, 1.0), ("a", 21, 3.0), ("b", 21, 0.0), ("b", 22, 5.0)]
    rows += [("c", 30, 1.0), ("c", 31, 2.0)]
    df = spark.createDataFrame(rows, "name string, age int, value double")
    effects = fit_fixed_effects(df, "name", "age", "value")
    expected = {20: -2, 21: 0, 22: 5, 30: None, 31: None}
    assert {row.age: row.effect for row in effects.collect()} == pytest.approx(expected)


def test_fixed_effects_with_thousands_of_levels(spark):
    df = spark.range(6000).selectExpr("id div 2 AS name", "int((id + 1) div 2) AS age")
    actual = fit_fixed_effects(
        df.selectExpr("*", "name + sin(age) AS v"), "name", "age", "v"
    )
    effects = actual.toPandas().sort_values("age").effect
    np.testing.assert_allclose(effects, np.sin(np.arange(3001)) - np.sin(1), atol=1e-7)
