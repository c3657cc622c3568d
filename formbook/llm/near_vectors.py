"""Near-duplicate embedding detection using a pivot-permutation index.

Vectors with similar directions have similar nearest pivots. Each vector's signature is its nearest
pivots in rank order. It is added to one posting list for each pair of its top pivots, so there are
far more lists than pivots. Within a list, only vectors that share enough pivots are candidates.
Posting lists store only signatures; embeddings are joined back for candidates only.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, lit

from formbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
)
from formbook.llm.tasks import (
    Batches,
    ColumnBatch,
    to_list_column,
    map_batches,
    map_groups,
)
from formbook.llm.tiles import replicate_to_tile_pairs
from formbook.operators.graph import connected_components, union_roots
from formbook.operators.joins import attach, attach_to_wide
from formbook.runtime import pin, checkpoint_result

_SCORES_PER_BATCH = 2**21
_ENTRIES_PER_BATCH = 64
_IS_FINITE_NONZERO = "forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults give over 90% recall at a cosine similarity of exactly 0.9.

    Pivots are seeded random directions rather than sampled rows, so the probability of finding a
    pair depends only on its angle, and a large group of duplicates can't skew the pivots. The
    probability that unrelated vectors share a posting list falls almost quadratically in ``pivots``.
    """

    pivots: int = 2**14
    nearest: int = 32
    listed: int = 10
    min_shared: int = 6
    tile_size: int = 1024
    seed: int = 0

    def describe(self, batches: Batches) -> Iterator[ColumnBatch]:
        """Append each row's signature: the ids of its nearest pivots, nearest first."""
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                pivots, same_length = _generate_pivots(self, length), batch.filter(
                    lengths == length
                )
                step = max(_SCORES_PER_BATCH // len(pivots), 1)
                for rows in (
                    same_length.slice(i, step) for i in range(0, len(same_length), step)
                ):
                    vectors = _rescale_vectors(_to_matrix(rows["embedding"])).astype(
                        np.float32
                    )
                    distances = -vectors @ pivots.T
                    top_k = np.argpartition(distances, self.nearest)[:, : self.nearest]
                    order = np.take_along_axis(distances, top_k, axis=1).argsort()
                    nearest = np.take_along_axis(top_k, order, axis=1).ravel()
                    offsets = np.arange(len(rows) + 1) * self.nearest
                    yield *rows.columns, to_list_column(nearest, offsets)

    def lists(self) -> Column:
        """Return a signature's posting list ids, each encoding the vector length and two pivots."""
        list_id_exprs = (
            f"(bigint(size(embedding)) * {self.pivots} + top[{low}]) * {self.pivots} + top[{high}]"
            for low, high in combinations(range(self.listed), 2)
        )
        top = f"array(sort_array(slice(nearest, 1, {self.listed})))"
        return expr(f"transform({top}, top -> array({', '.join(list_id_exprs)}))[0]")

    def candidates(
        self, list_ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs between the ``left`` and ``right`` signatures.

        Assumes each ``right`` row is in the ``left`` row's posting list, given by ``list_ids``. A
        pair that shares several lists is counted once, in the list of its two lowest shared pivots.
        """
        top_pivots = left[:, : self.listed]
        lower_pivots = np.where(
            top_pivots < list_ids[:, None] % self.pivots, top_pivots, -1
        )
        mask = _count_shared_pivots(lower_pivots, right[:, : self.listed]) == 1
        return (
            mask & (_count_shared_pivots(left, right) >= self.min_shared)
            if mask.any()
            else mask
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster the near duplicates in ``vectors`` (vec_id, embedding).

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Two vectors are linked if the
    index finds the pair and their double-precision cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its lowest id, and that vector is kept. Identical
    vectors are indexed once, and links are counted locally rather than materialized as edges.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked, nor
    are vectors of different lengths. Rows are deduplicated by id, keeping the greatest vector, and
    rows with a null id are dropped. Empty input returns no rows.
    """
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    df = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return checkpoint_result(
        vectors.sparkSession, lambda: _cluster_vectors(pin(df), min_cosine, index)
    )


def _cluster_vectors(
    vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    by_embedding = vectors.filter(_IS_FINITE_NONZERO).groupBy("embedding")
    distinct = by_embedding.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    pivot_type = "smallint" if index.pivots <= 2**15 else "int"
    schema = f"{distinct.schema.toDDL()}, nearest array<{pivot_type}>"
    indexed = pin(map_batches(distinct, index.describe, schema))

    postings = indexed.select("first", "nearest", explode(index.lists()).alias("list"))
    candidates = _map_posting_lists(
        postings, index, _filter_candidates, "first long, list long"
    )
    candidates = candidates.groupBy("first").agg(collect_set("list").alias("list"))
    candidate_vectors = pin(attach_to_wide(indexed, candidates, ["first"], "inner"))
    postings = candidate_vectors.withColumn("list", explode("list"))
    link_vectors = partial(_link_similar_vectors, min_cosine=min_cosine)
    matches = pin(
        _map_posting_lists(
            postings, index, link_vectors, "first long, root long, n long"
        )
    )

    components = connected_components(matches.select("first", "root")).toDF(
        "first", "component"
    )
    linked = (
        matches.groupBy("first").agg(F.sum("n").alias("n")).join(components, "first")
    )
    members = attach(
        vectors, indexed.filter("copies > 1").drop("nearest"), ["embedding"]
    )
    members = members.selectExpr("vec_id", "coalesce(first, vec_id) AS first", "copies")
    return attach(members, linked, ["first"]).selectExpr(
        "vec_id",
        "coalesce(n, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, first) AS component_id",
        "vec_id = coalesce(component, first) AS kept",
    )


def _map_posting_lists(
    postings: DataFrame, index: PivotIndex, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each posting list, splitting long lists into tile pairs."""
    tiled = replicate_to_tile_pairs(postings, "list", "first", lit(1 / index.tile_size))
    return map_groups(
        tiled, ["list", "low_tile", "high_tile"], partial(func, index=index), schema
    )


def _filter_candidates(
    batch: pa.RecordBatch, borders: np.ndarray, index: PivotIndex
) -> Iterator[ColumnBatch]:
    """Yield the postings that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(batch), bool)
    for left, right, _ in _candidate_blocks(batch, borders, index):
        is_candidate[left] = is_candidate[right] = True
    yield batch["first"].filter(is_candidate), batch["list"].filter(is_candidate)


def _link_similar_vectors(
    batch: pa.RecordBatch, borders: np.ndarray, index: PivotIndex, min_cosine: float
) -> Iterator[ColumnBatch]:
    """Yield each linked vector's id, local component root and link count, per tile pair."""
    ids = batch["first"].to_numpy()
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    for left, right, candidate_mask in _candidate_blocks(batch, borders, index):
        a, b = (
            _rescale_vectors(_to_matrix(batch["embedding"].take(side)))
            for side in (left, right)
        )
        cosines = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        links = candidate_mask & (cosines >= min_cosine)
        n_links[left] += links @ copies[right]
        n_links[right] += copies[left] @ links
        left_idx, right_idx = links.nonzero()
        roots = union_roots(roots, left[left_idx], right[right_idx])
    yield ids[n_links > 0], ids[roots[n_links > 0]], n_links[n_links > 0]


def _candidate_blocks(
    batch: pa.RecordBatch, borders: np.ndarray, index: PivotIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left row indices, right row indices and a candidate pair mask per block of ``batch``.

    Most posting lists are short, so adjacent lists with the same vector length share a block.
    """
    list_ids, tile, low_tile, high_tile = (
        batch[name].to_numpy() for name in ("list", "tile", "low_tile", "high_tile")
    )
    nearest = _to_matrix(batch["nearest"])
    sizes = np.diff(borders)
    group_ids = lengths_to_segment_ids(sizes)
    non_singletons = np.flatnonzero(sizes[group_ids] > 1)
    block_ids = (
        lengths_to_offsets(sizes * (sizes > 1))[group_ids[non_singletons]]
        // _ENTRIES_PER_BATCH
    )
    for start, end in pairwise(
        find_run_offsets(block_ids, list_ids[non_singletons] // index.pivots**2)
    ):
        block = non_singletons[start:end]
        left, right = (
            block[tile[block] == side[block]] for side in (low_tile, high_tile)
        )
        mask = index.candidates(list_ids[left], nearest[left], nearest[right])
        mask &= group_ids[left, None] == group_ids[right]
        mask &= (tile[left, None] != tile[right]) | (left[:, None] < right)
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        if rows.any():
            yield left[rows], right[columns], mask[rows][:, columns]


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` rows via an inverted index."""
    pivots, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = 1
    return membership[inverse[: len(left)]].sum(axis=1, dtype=membership.dtype)


@lru_cache(maxsize=2)
def _generate_pivots(index: PivotIndex, length: int) -> np.ndarray:
    """Unit vectors. Few dimensions get fewer, or they would lie closer than near duplicates do."""
    count = max(min(index.pivots, 2 ** (length // 3 + 3)), index.nearest + 1)
    pivots = np.random.default_rng(index.seed).standard_normal(
        (count, length), np.float32
    )
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to avoid overflow without changing cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
