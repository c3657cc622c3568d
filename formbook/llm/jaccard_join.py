"""An exact Jaccard similarity self-join on word shingles, using signature trees.

1. Link documents with identical shingle sets and keep only the lowest id for the next steps.
2. Assign the remaining documents to blocks so that every similar pair shares a block. Only
   signatures of a few bits per shingle are shuffled.
3. Self-join each block's signature tree and group the resulting candidate pairs into clusters.
4. Fetch the texts for those clusters only, filter with finer trees and verify the exact overlap.

No step outputs all pairs: each returns at most one row per input row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from formbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
)
from formbook.llm.shingles import SHINGLE_BITS, ShingleSets, build_shingle_profiles
from formbook.llm.signature_trees import (
    EITHER_SIDE,
    find_candidate_pairs,
    build_signatures,
)
from formbook.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_groups,
    text_chunks,
    with_original,
)
from formbook.llm.texts import flatten_bytes
from formbook.llm.tiles import replicate_to_tile_pairs
from formbook.operators.graph import connected_components, union_roots
from formbook.operators.joins import Lookup, attach, attach_to_wide
from formbook.runtime import pin, checkpoint_result

# A larger set counts as several documents when a block is split into tiles.
_SHINGLES_PER_TILE_SLOT = 1024
_FINE_BITS_PER_SHINGLE = 16


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` percent
    (inclusive). ``component_id`` is the lowest id in the connected component. Each task compares at
    most about two tiles of ``tile_size`` documents at a time; tile size doesn't affect the result.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id
    are never linked either, and get a null component. Rows with the same id share their links and
    are all returned. Texts are never truncated. Empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent lies from 1 to 100."
        )
    join = _SelfJoin(
        select_id_and_text(docs), _SimilarityRule(width, percent), tile_size
    )
    return checkpoint_result(docs.sparkSession, join.groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate cluster, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return attach_to_wide(
        with_original(docs), duplicate_ids, ["doc_id"], "anti"
    ).select("original.*")


@dataclass(frozen=True)
class _SimilarityRule:
    """Similarity parameters, with the per-task candidate generation and verification steps."""

    width: int
    percent: int

    def clusters(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        """Cluster each cell's documents by candidate pairs, keyed by a hash of the member ids."""
        cells = lengths_to_segment_ids(np.diff(offsets))
        bands = batch["band"].to_numpy()
        for start, end in pairwise(find_run_offsets(bands)):
            rows = batch.slice(start, end - start)
            ids, sides, sizes = (
                rows[name].to_numpy() for name in ("doc_id", "side", "size")
            )
            bitmaps = (
                flatten_bytes(rows["signature"])[0]
                .view(np.uint64)
                .reshape(len(rows), -1)
            )
            roots = np.arange(len(rows))
            for pairs in find_candidate_pairs(
                cells[start:end], sides, sizes, bitmaps, self.percent
            ):
                roots = union_roots(roots, *pairs)
            cluster_ids = np.zeros(len(rows), np.uint64)
            np.add.at(cluster_ids, roots, mix64(ids))
            has_candidate = np.bincount(roots)[roots] > 1
            yield cluster_ids[roots[has_candidate]], ids[has_candidate]

    def links(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        """Verify each cluster and link every document to the first in its connected component."""
        shingle_sets = []
        for chunk in text_chunks([batch]):
            shingles, sizes = ShingleSets.of(chunk["text"], self.width)
            shingle_sets += np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        roots = np.concatenate(
            [
                start + self._components(shingle_sets[start:end])
                for start, end in pairwise(offsets)
            ]
        )
        ids = batch["doc_id"].to_numpy()
        yield ids[ids != ids[roots]], ids[roots][ids != ids[roots]]

    def _components(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's component root, verifying only candidates not already connected."""
        roots = np.arange(len(shingle_sets))
        for left, right in self._fine_candidates(shingle_sets):
            unconnected = roots[left] != roots[right]
            for a, b in zip(
                left[unconnected].tolist(), right[unconnected].tolist(), strict=True
            ):
                if roots[a] != roots[b] and self._similar(
                    shingle_sets[a], shingle_sets[b]
                ):
                    roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
        return roots

    def _fine_candidates(
        self, shingle_sets: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(shingle_sets) == 2:
            return iter([(np.array([0]), np.array([1]))])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        n_words = 1 << int(sizes.mean() * _FINE_BITS_PER_SHINGLE / 64).bit_length()
        bitmaps = build_signatures(
            np.concatenate(shingle_sets), sizes, np.full(len(shingle_sets), n_words)
        )
        tree_ids = np.zeros_like(sizes)
        sides = np.full_like(sizes, EITHER_SIDE)
        return find_candidate_pairs(
            tree_ids, sides, sizes, bitmaps.reshape(-1, n_words), self.percent
        )

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * overlap >= self.percent * (len(a) + len(b) - overlap)


@dataclass(frozen=True)
class _SelfJoin:
    docs: DataFrame
    rule: _SimilarityRule
    tile_size: int

    def groups(self) -> DataFrame:
        profiles = pin(
            build_shingle_profiles(self.docs, self.rule.width, self.rule.percent)
        )
        valid_profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
        by_fingerprint = valid_profiles.filter("home").groupBy("fingerprint")
        fingerprint_stats = by_fingerprint.agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
        with_first_id = attach(
            valid_profiles,
            fingerprint_stats.filter("n > 1").drop("n"),
            ["fingerprint"],
            reread=True,
        )
        duplicate_edges = with_first_id.filter("home AND doc_id != first").select(
            "doc_id", "first"
        )
        members = pin(
            _assign_blocks(with_first_id.filter("first IS NULL OR doc_id = first"))
        )

        components = self._components(members, duplicate_edges).toDF(
            "doc_id", "component"
        )
        sizes = profiles.filter("home").select("doc_id", "size")
        return attach(sizes, components, ["doc_id"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )

    def _components(self, members: DataFrame, duplicate_edges: DataFrame) -> DataFrame:
        """Find connected components by comparing documents within tiles, then across tiles.

        An oversized block is usually dominated by one near-duplicate cluster. The first pass
        connects that cluster in linear time, so the second only compares the remaining documents
        against the whole block.
        """
        tile_counts = members.groupBy("block").agg(
            ceil(F.sum(self._load)).alias("tiles")
        )
        oversized_blocks = Lookup(tile_counts.filter("tiles > 1"), ["block"])
        edges = self._links(_assign_overlapping_tiles(oversized_blocks.attach(members)))
        components = connected_components(edges.union(duplicate_edges))
        if oversized_blocks.is_empty:
            return components

        oversized_block_members = _with_majority_flag(
            oversized_blocks.attach(members, "semi"), components
        )
        cells = replicate_to_tile_pairs(
            oversized_block_members,
            "block",
            "doc_id",
            self._load,
            settled=col("in_majority"),
        )
        side = when(col("low_tile") == col("high_tile"), EITHER_SIDE).otherwise(
            col("tile")
        )
        cell = xxhash64("block", "low_tile", "high_tile")
        edges = self._links(cells.withColumns({"cell": cell, "side": side}))
        return connected_components(edges.union(components))

    def _links(self, cells: DataFrame) -> DataFrame:
        cells = cells.select("band", "cell", "side", "doc_id", "size", "signature")
        candidates = map_groups(
            cells, ["band", "cell"], self.rule.clusters, "cluster long, doc_id long"
        )
        texts = attach_to_wide(self.docs, candidates.distinct(), ["doc_id"], "inner")
        schema = "doc_id long, other long"
        return map_groups(texts, ["cluster"], self.rule.links, schema, order=["doc_id"])

    @property
    def _load(self) -> Column:
        slots = greatest(col("size") / _SHINGLES_PER_TILE_SLOT, lit(1))
        return least(slots / self.tile_size, lit(0.5))


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Assign documents that share a prefix shingle to a block keyed by their lowest id.

    Near duplicates share most prefix shingles, so they fall into a few blocks rather than one per
    shingle. Frequent shingles have a precomputed ``holder``, which keeps hot keys out of the window.
    """
    shingle_window = Window.partitionBy("shingle")
    rare_keys = (
        profiles.select("doc_id", explode("rare").alias("shingle"))
        .withColumns(
            {
                "holder": F.min("doc_id").over(shingle_window),
                "n": count("*").over(shingle_window),
            }
        )
        .filter("n > 1")
        .select(
            "doc_id",
            shiftright("shingle", SHINGLE_BITS).cast("int").alias("band"),
            "holder",
        )
    )
    frequent_keys = profiles.select(
        "doc_id", "band", explode(array_distinct("holders"))
    )
    keys_by_doc = rare_keys.union(frequent_keys).groupBy("doc_id", "band")
    return (
        keys_by_doc.agg(collect_set(xxhash64("holder", "band")).alias("blocks"))
        .join(
            profiles.select("doc_id", "band", "size", "signature"), ["doc_id", "band"]
        )
        .select(explode("blocks").alias("block"), "doc_id", "band", "size", "signature")
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash oversized blocks into ``tiles`` with two salts, so components connect across tiles."""
    salts = when(col("tiles").isNull(), lit([0])).otherwise(lit([0, 1]))
    tile = pmod(xxhash64("block", "deal", "doc_id"), coalesce("tiles", lit(1)))
    return members.withColumn("deal", explode(salts)).withColumns(
        {"cell": xxhash64("block", "deal", tile), "side": lit(EITHER_SIDE)}
    )


def _with_majority_flag(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``in_majority``: whether a member belongs to the largest component of its block."""
    labelled = pin(attach(members, components.toDF("doc_id", "component"), ["doc_id"]))
    component_sizes = (
        labelled.filter("component IS NOT NULL").groupBy("block", "component").count()
    )
    largest = component_sizes.groupBy("block").agg(
        max_by("component", "count").alias("largest")
    )
    in_majority = coalesce(col("component") == col("largest"), lit(False))
    return attach(labelled, largest, ["block"], reread=True).withColumn(
        "in_majority", in_majority
    )
