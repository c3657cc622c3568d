"""Approximate k-nearest-neighbour search for every row of a table, linear in the table size.

Rows are shuffled into balanced cells of nearby vectors. Within a cell they are sorted along several
randomly rotated and shifted Z-order curves, and each is compared with the few hundred rows around
it on each curve (Zhang, Li and Jestes, 2012). Using several curves recovers neighbours that one
curve separates, and using several partition trees recovers those split by a cell boundary. Each row
is shuffled once per tree, along with its best matches so far, regardless of the number of curves.

Cell boundaries are fitted on a bounded sample selected by a hash of the id, so the matches don't
depend on the input partitioning.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from formbook.functions.vectors import euclidean
from formbook.operators.joins import Lookup, attach
from formbook.operators.ordering import position, scan_in_order, top_k
from formbook.runtime import store_with_metrics, pin, ship_library, shuffle_partitions

# Rows are matched in chunks of this size, each against itself and the rows in the search radius.
_CHUNK_ROWS = 256
_SEARCH_RADIUS = 320
_BLOCK_ROWS = 16 * _CHUNK_ROWS

# A curve repeats after this distance, which suits coordinates with a standard deviation near 1.
_CURVE_PERIOD = 8.0

_NUM_TREES = 3
# Larger cells separate fewer neighbours, so cells grow once there are enough for parallelism.
_SMALLEST_CELL, _LARGEST_CELL = 2**14, 2**17
_TARGET_CELLS = 64
_SAMPLES_PER_CELL = 64
_MAX_CELLS = 2**13

_DUPLICATE_KEYS = ["owner", "twin"]


def approximate_neighbours(
    df: DataFrame, dimensions: int, k: int, curves: int = 7
) -> DataFrame:
    """Find each row's ``k`` approximate nearest neighbours among the rows of other owners.

    ``df`` has a unique bigint ``id``, an ``owner`` and a standardised ``vector``. The result has
    the columns ``id, place, match_id, distance``. Distances are exact, and a row gets fewer than
    ``k`` matches only if fewer exist. Recall is above 90% and improves with more ``curves``. The
    input is read more than once, so pin it if it is expensive to compute.
    """
    ship_library(df.sparkSession)
    keyed = df.selectExpr(
        "id", "vector", "xxhash64(owner, vector) AS twin", "xxhash64(owner) AS owner"
    )
    # Duplicates (same owner and vector) share their matches; at most k are needed as candidates.
    hot_keys = Lookup(
        keyed.groupBy("twin").count().filter(f"count > {k}").select("twin"), ["twin"]
    )
    points = keyed
    if not hot_keys.is_empty:
        duplicates = pin(hot_keys.attach(keyed, "semi"))
        representatives = top_k(duplicates, _DUPLICATE_KEYS, ["id"], k).drop("place")
        points = hot_keys.attach(keyed, "anti", reread=True).union(representatives)

    results = _find_matches(points, dimensions, k, curves)
    if not hot_keys.is_empty:
        shared_matches = _nearest(hot_keys.attach(results, "semi"), k)
        duplicate_results = attach(
            duplicates.drop("vector"), shared_matches, _DUPLICATE_KEYS
        )
        results = hot_keys.attach(results, "anti").unionByName(duplicate_results)
    exploded = results.selectExpr("id", "posexplode(matches) AS (index, match)")
    return exploded.selectExpr(
        "id", "index + 1 AS place", "match.id AS match_id", "match.distance"
    )


def _find_matches(points: DataFrame, dimensions: int, k: int, curves: int) -> DataFrame:
    """Return every point, without its vector, with its ``matches`` sorted nearest first."""
    num_points = points.count()
    matches = "filter(arrays_zip(distances, match_ids), m -> m.distances < double('Infinity'))"
    matched = _with_nearest_matches(
        points, num_points, dimensions, k, curves
    ).selectExpr(
        "id",
        *_DUPLICATE_KEYS,
        f"cast({matches} AS array<struct<distance double, id bigint>>) AS matches",
    )
    is_incomplete = f"size(matches) < {k}"
    results, metrics = store_with_metrics(matched, short=f"count_if({is_incomplete})")
    if not metrics["short"]:
        return results

    keyed = pin(points.withColumn("key", _curve_key(dimensions)))
    curve = pin(scan_in_order(keyed, [], ["key", "twin", "id"], spot=position()))
    incomplete = _nearest(results.filter(is_incomplete), k)
    merged = _nearest(
        incomplete.union(
            _find_fallback_matches(incomplete, curve, num_points, dimensions, k)
        ),
        k,
    )
    completed = attach(
        results.filter(is_incomplete).drop("matches"), merged, _DUPLICATE_KEYS
    )
    return results.filter(f"NOT {is_incomplete}").unionByName(completed)


def _with_nearest_matches(
    points: DataFrame, num_points: int, dimensions: int, k: int, curves: int
) -> DataFrame:
    """Add ``k`` ``match_ids`` and their ``distances``, which are infinite for missing matches."""
    rows_per_cell = min(max(num_points // _TARGET_CELLS, _SMALLEST_CELL), _LARGEST_CELL)
    num_cells = min(ceil(num_points / rows_per_cell), _MAX_CELLS)
    cell_exprs = [lit(0)]
    if num_cells > 1:
        stride = max(num_points // (num_cells * _SAMPLES_PER_CELL), 1)
        sample = (
            points.filter(f"pmod(xxhash64(id), {stride}) = 0").toArrow().sort_by("id")
        )
        coords = _places(
            *(sample[column].combine_chunks() for column in ("vector", "twin"))
        )
        cell_exprs = [
            _assign_cell(*_build_partition_tree(coords, num_cells, seed))
            for seed in range(_NUM_TREES)
        ]

    matched = points.selectExpr(
        "*",
        f"array_repeat(double('Infinity'), {k}) AS distances",
        f"array_repeat(0L, {k}) AS match_ids",
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in matched.dtypes)
    search = _make_cell_search(dimensions, k, curves)
    num_partitions = shuffle_partitions(points.sparkSession)
    for cell_expr in cell_exprs:
        # Cells are CPU-heavy for their size, so fix the partition count to prevent coalescing.
        partitioned = matched.withColumn("cell", cell_expr).repartition(
            num_partitions, "cell"
        )
        matched = partitioned.groupBy("cell").applyInArrow(search, schema)
    return matched


def _places(vectors: pa.Array, hashes: pa.Array) -> np.ndarray:
    """Append a tiny hash-based jitter coordinate so that groups of equal vectors can be split."""
    return np.column_stack(
        [np.nan_to_num(_to_matrix(vectors)), hashes.to_numpy() / 2.0**83]
    )


def _build_partition_tree(
    sample: np.ndarray, num_cells: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normals and offsets of a hyperplane tree that splits ``sample`` into even cells.

    The root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``. Normals are random,
    but biased towards the directions of greatest spread, where a split separates fewest neighbours.
    """
    rng = np.random.default_rng(seed)
    num_nodes = 2 ** (num_cells - 1).bit_length()
    normals = np.zeros((num_nodes, sample.shape[1]))
    offsets = np.zeros(num_nodes)
    stack = [(1, sample, num_cells)]
    while stack:
        node, coords, num_leaves = stack.pop()
        if num_leaves < 2 or len(coords) < 2:
            continue
        centred = coords - np.median(coords, axis=0)
        normals[node] = centred.T @ np.sign(centred @ rng.normal(size=sample.shape[1]))
        projections = (coords * normals[node]).sum(axis=1)
        offsets[node] = np.quantile(projections, num_leaves // 2 / num_leaves)
        above = projections > offsets[node]
        stack.append((2 * node, coords[~above], num_leaves // 2))
        stack.append((2 * node + 1, coords[above], num_leaves - num_leaves // 2))
    return normals, offsets


def _assign_cell(normals: np.ndarray, offsets: np.ndarray) -> Column:
    """Return a column with each point's leaf id in the partition tree."""

    @arrow_udf("bigint")
    def find_leaf(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        coords = _places(vectors, hashes)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(len(offsets).bit_length() - 1):
            nodes = 2 * nodes + ((coords * normals[nodes]).sum(axis=1) > offsets[nodes])
        return pa.array(nodes)

    return find_leaf("vector", "twin")


def _nearest(matched: DataFrame, k: int) -> DataFrame:
    candidates = array_distinct(flatten(collect_list("matches")))
    return matched.groupBy(_DUPLICATE_KEYS).agg(
        F.slice(sort_array(candidates), 1, k).alias("matches")
    )


def _find_fallback_matches(
    incomplete: DataFrame, curve: DataFrame, num_points: int, dimensions: int, k: int
) -> DataFrame:
    """Find more matches for points whose candidates on every curve nearly all shared their owner.

    Searches one curve in both directions, probing the adjacent segment at each power-of-two length.
    Each segment contributes its 2k closest points, at most k per owner, which guarantees that every
    point finds the next k points of other owners on either side.
    """
    levels = f"sequence(0, {num_points.bit_length()})"
    segment_keys = ["level", "way", "stretch"]

    def explode_segments(points: DataFrame) -> DataFrame:
        return points.selectExpr("*", f"explode({levels}) AS level").selectExpr(
            "*", "shiftright(spot, level) AS stretch", "explode(array(-1, 1)) AS way"
        )

    queries = explode_segments(pin(curve.join(incomplete, _DUPLICATE_KEYS)))
    queries = queries.withColumn("stretch", expr("stretch + way"))
    probed = attach(
        explode_segments(curve),
        queries.select(segment_keys).distinct(),
        segment_keys,
        "semi",
    )
    top_per_owner = top_k(probed, [*segment_keys, "owner"], ["way * spot"], k)
    top_per_segment = top_k(top_per_owner, segment_keys, ["way * spot"], 2 * k)
    candidates = top_per_segment.select(
        *segment_keys, struct("id", "owner", "vector").alias("spare")
    )
    distance = euclidean("vector", "spare.vector", dimensions).alias("distance")
    return (
        attach(queries, candidates, segment_keys, "inner")
        .filter("spare.owner != owner AND NOT array_contains(matches.id, spare.id)")
        .select(*_DUPLICATE_KEYS, array(struct(distance, "spare.id")).alias("matches"))
    )


def _curve_key(dimensions: int) -> Column:
    """Return a column with the Z-order key of ``vector`` on a single curve."""

    @arrow_udf("bigint")
    def encode_z_order(vectors: pa.Array) -> pa.Array:
        return pa.array(_curve_keys(_to_matrix(vectors), dimensions, 1)[0])

    return encode_z_order("vector")


def _curve_keys(vectors: np.ndarray, dimensions: int, curves: int) -> list[np.ndarray]:
    """Compute the Z-order keys of ``vectors`` for each curve."""
    bits = min(12, 63 // dimensions)
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(rng.normal(size=(curves, dimensions, dimensions))).Q
    shifts = rng.uniform(0, _CURVE_PERIOD, (curves, dimensions))
    bins = np.arange(2**bits)
    spaced_bits = sum((bins >> bit & 1) << (bit * dimensions) for bit in range(bits))
    keys = []
    for rotation, shift in zip(rotations, shifts, strict=True):
        quantised = np.floor(
            (vectors @ rotation + shift) / _CURVE_PERIOD * 2**bits
        ).astype(np.int64)
        keys.append(
            (spaced_bits[quantised % 2**bits] << np.arange(dimensions)).sum(axis=1)
        )
    return keys


def _make_cell_search(
    dimensions: int, k: int, curves: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a per-cell function that updates each row's top ``k`` from its curve neighbours."""

    def search(cell: pa.Table) -> pa.Table:
        order = [(column, "ascending") for column in ("twin", "owner", "id")]
        (batch,) = (
            cell.drop_columns("cell").sort_by(order).combine_chunks().to_batches()
        )
        ids = batch["id"].to_numpy()
        hashes = batch["twin"].to_numpy()
        vectors = _to_matrix(batch["vector"])
        owners = batch["owner"].dictionary_encode().indices.to_numpy()
        top_matches = _TopKMatches(
            _to_matrix(batch["distances"]), _to_matrix(batch["match_ids"])
        )
        for keys in _curve_keys(vectors, dimensions, curves):
            curve = keys.argsort(kind="stable")
            for start in range(0, len(curve) + _SEARCH_RADIUS + 1, _BLOCK_ROWS):
                rows = curve[
                    max(start - _SEARCH_RADIUS, 1)
                    - 1 : start
                    + _BLOCK_ROWS
                    + _SEARCH_RADIUS
                    - 1
                ]
                block = vectors[rows]
                nearest = _nearest_positions(block, owners[rows], k)
                distances = np.sqrt(sum((block[:, None] - block[nearest]).T ** 2)).T
                top_matches.offer(
                    rows, np.where(nearest < 0, np.inf, distances), ids[rows][nearest]
                )

        duplicates = 1 + np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
        )
        for rows, sources in [
            (duplicates, duplicates - 1),
            (duplicates - 1, duplicates),
        ] * (k - 1):
            top_matches.offer(
                rows, top_matches.distances[sources], top_matches.ids[sources]
            )

        list_columns = {
            "vector": vectors,
            "distances": top_matches.distances,
            "match_ids": top_matches.ids,
        }
        result = pa.table(batch.select(["id", *_DUPLICATE_KEYS]))
        for name, values in list_columns.items():
            offsets = np.arange(len(batch) + 1) * values.shape[1]
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, values.ravel())
            )
        return result

    return search


def _nearest_positions(vectors: np.ndarray, owners: np.ndarray, k: int) -> np.ndarray:
    """Return the block indices of each row's ``k`` nearest curve neighbours, padded with -1."""
    positions = np.full((len(vectors), k), -1)
    for start in range(0, len(vectors), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        window = slice(
            max(0, start - _SEARCH_RADIUS), start + _CHUNK_ROWS + _SEARCH_RADIUS
        )
        queries = (vectors[chunk] - vectors[start]).astype(np.float32)
        candidates = (vectors[window] - vectors[start]).astype(np.float32)
        cost = queries @ (-2 * candidates.T)
        cost += np.einsum("ij,ij->i", candidates, candidates)
        np.copyto(cost, np.inf, where=owners[chunk, None] == owners[window])
        query_idx = np.arange(len(queries))
        for rank in range(k):
            best = cost.argmin(axis=1)
            positions[chunk, rank] = np.where(
                cost[query_idx, best] < np.inf, window.start + best, -1
            )
            cost[query_idx, best] = np.inf
    return positions


class _TopKMatches:
    """Tracks the distinct nearest matches of each row in a cell, ordered by distance, then id."""

    def __init__(self, distances: np.ndarray, ids: np.ndarray):
        self.distances = distances.copy()
        self.ids = ids.copy()

    def offer(self, rows: np.ndarray, distances: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate matches into the top k of ``rows``, which must be distinct indices."""
        current_distances = self.distances[rows]
        current_ids = self.ids[rows]
        for distance, match_id in zip(current_distances.T, current_ids.T, strict=True):
            is_duplicate = (ids == match_id[:, None]) & (distance[:, None] < np.inf)
            distances = np.where(is_duplicate, np.inf, distances)
        distances = np.hstack([current_distances, distances])
        ids = np.hstack([current_ids, ids])
        nearest = np.lexsort([ids, distances])[:, : current_ids.shape[1]]
        self.distances[rows] = np.take_along_axis(distances, nearest, axis=1)
        self.ids[rows] = np.take_along_axis(ids, nearest, axis=1)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
