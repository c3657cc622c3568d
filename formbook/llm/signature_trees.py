"""Signature trees for finding candidate pairs that may meet a Jaccard similarity threshold.

A set's signature is a bitmap with one bit set per token. Each node stores the bitwise OR of its
descendants' signatures and their size range, which together bound the overlap between sets under
any two nodes. Trees for many groups are built and traversed together, vectorised by level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

EITHER_SIDE = -1

_FANOUT = 4
_WORDS_PER_BATCH = 2**18


class TreeLevel(NamedTuple):
    """One level of all trees. ``hidden`` is the maximum number of bit collisions in any one set."""

    tree: np.ndarray
    side: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    bitmaps: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def build_signatures(
    tokens: np.ndarray, sizes: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build concatenated set signatures, each ``n_words`` (a power of two) 64-bit words long."""
    offsets = lengths_to_offsets(64 * n_words)
    bits = np.zeros(offsets[-1], bool)
    bit_positions = tokens.view(np.int64) & np.repeat(64 * n_words - 1, sizes)
    bits[np.repeat(offsets[:-1], sizes) + bit_positions] = True
    return np.packbits(bits).view(np.uint64)


def find_candidate_pairs(
    tree_ids: np.ndarray,
    sides: np.ndarray,
    sizes: np.ndarray,
    bitmaps: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate row pairs, including all same-tree pairs that meet the threshold.

    Rows from the same join side are not paired unless it is ``EITHER_SIDE``. Each tree is
    self-joined depth first, pruning node pairs whose similarity cannot reach ``threshold_pct``.
    """
    order = np.lexsort((sizes, sides, tree_ids))
    sizes = sizes[order].astype(np.int64)
    bitmaps = bitmaps[order]
    collisions = sizes - _bit_counts(bitmaps)
    levels = [
        TreeLevel(
            tree_ids[order],
            sides[order],
            sizes,
            sizes,
            collisions,
            bitmaps,
            order,
            0 * order,
        )
    ]
    stack = []
    while len(levels[-1].tree):
        parents, roots = _build_parent_level(levels[-1])
        stack.append((len(levels) - 1, roots, roots))
        levels.append(parents)

    batch_size = max(_WORDS_PER_BATCH // max(bitmaps.shape[1], _FANOUT**2), 1)
    while stack:
        height, left, right = stack.pop()
        if len(left) > batch_size:
            stack.append((height, left[batch_size:], right[batch_size:]))
        left, right = _prune_pairs(
            levels[height], left[:batch_size], right[:batch_size], threshold_pct
        )
        if height and len(left):
            stack.append((height - 1, *_child_pairs(levels[height], left, right)))
        elif (is_distinct := left != right).any():
            yield order[left[is_distinct]], order[right[is_distinct]]


def _build_parent_level(nodes: TreeLevel) -> tuple[TreeLevel, np.ndarray]:
    """Return the parent level of ``nodes`` and the indices of nodes that are already roots."""
    counts = np.diff(find_run_offsets(nodes.tree))
    offsets = find_run_offsets(nodes.tree, concat_ranges(0, counts) // _FANOUT)
    starts = offsets[:-1]
    min_side = np.minimum.reduceat(nodes.side, starts)
    parents = TreeLevel(
        tree=nodes.tree[starts],
        side=np.where(
            min_side == np.maximum.reduceat(nodes.side, starts), min_side, EITHER_SIDE
        ),
        smallest=np.minimum.reduceat(nodes.smallest, starts),
        largest=np.maximum.reduceat(nodes.largest, starts),
        hidden=np.maximum.reduceat(nodes.hidden, starts),
        bitmaps=np.bitwise_or.reduceat(nodes.bitmaps, starts),
        first_child=starts,
        children=np.diff(offsets),
    )
    is_root = np.repeat(counts == 1, counts)[starts]
    return TreeLevel(*(column[~is_root] for column in parents)), starts[is_root]


def _prune_pairs(
    nodes: TreeLevel, left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep node pairs with compatible sides whose size and overlap bounds meet the threshold."""
    size_bound = np.minimum(nodes.largest[left], nodes.largest[right])
    keep = 100 * size_bound >= threshold_pct * np.maximum(
        nodes.smallest[left], nodes.smallest[right]
    )
    keep &= (nodes.side[left] != nodes.side[right]) | (nodes.side[left] == EITHER_SIDE)
    left, right = left[keep], right[keep]

    max_overlap = _bit_counts(nodes.bitmaps[left] & nodes.bitmaps[right])
    max_overlap += np.minimum(nodes.hidden[left], nodes.hidden[right])
    keep = (100 + threshold_pct) * max_overlap >= threshold_pct * (
        nodes.smallest[left] + nodes.smallest[right]
    )
    return left[keep], right[keep]


def _child_pairs(
    nodes: TreeLevel, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the Cartesian product of each node pair's children, without symmetric duplicates."""
    counts = nodes.children[left] * nodes.children[right]
    left = left[lengths_to_segment_ids(counts)]
    right = right[lengths_to_segment_ids(counts)]
    left_child, right_child = np.divmod(concat_ranges(0, counts), nodes.children[right])
    left = nodes.first_child[left] + left_child
    right = nodes.first_child[right] + right_child
    return left[left <= right], right[left <= right]


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
