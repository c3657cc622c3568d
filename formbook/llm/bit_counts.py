"""Positional population counts over bit vectors packed into 64-bit words."""

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# The largest block whose per-position counts fit in one byte.
_VECTORS_PER_BLOCK = 2**8 - 1
# Sized so that the adder's arrays fit in the CPU cache.
_WORDS_PER_BATCH = 2**13
_WEIGHT_BITS = 4


def count_bits(
    vectors: np.ndarray,
    row_indices: np.ndarray,
    weights: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Return the weighted count of set bits for each group and bit position.

    ``vectors`` has one row of 64-bit words per vector. Row ``row_indices[i]`` belongs to group
    ``group_ids[i]`` with integer weight ``weights[i]``. ``group_ids`` must be sorted ascending.
    Weights are processed a few bits at a time, so a vector is added at most a few dozen times.
    """
    counts = np.zeros((n_groups, 64 * vectors.shape[1]), np.int64)
    padded_vectors = np.pad(vectors, [(0, 1), (0, 0)])
    batch_size = max(_WORDS_PER_BATCH // vectors.shape[1], 1)
    for shift in range(0, int(weights.max(initial=0)).bit_length(), _WEIGHT_BITS):
        repeats = weights >> shift & (1 << _WEIGHT_BITS) - 1
        group_sizes = np.bincount(group_ids, repeats, n_groups).astype(np.int64)
        blocks, block_groups = _split_into_padded_blocks(
            np.repeat(row_indices, repeats), group_sizes, blank=len(vectors)
        )
        for start in range(0, len(blocks), batch_size):
            sums = 0
            for bit_plane in reversed(
                _bit_sliced_sum(padded_vectors, blocks[start : start + batch_size].T)
            ):
                sums = 2 * sums + np.unpackbits(bit_plane.view(np.uint8), axis=1)
            for group_id, block_counts in zip(
                block_groups[start : start + batch_size], sums, strict=True
            ):
                counts[group_id] += block_counts.astype(np.int64) << shift
    return counts


def _split_into_padded_blocks(
    row_indices: np.ndarray, group_sizes: np.ndarray, blank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive groups into blocks padded with ``blank``; return the blocks and group ids."""
    n_blocks = -(-group_sizes // _VECTORS_PER_BLOCK)
    padded = np.full(n_blocks.sum() * _VECTORS_PER_BLOCK, blank)
    padded[
        concat_ranges(
            lengths_to_offsets(n_blocks)[:-1] * _VECTORS_PER_BLOCK, group_sizes
        )
    ] = row_indices
    return padded.reshape(-1, _VECTORS_PER_BLOCK), lengths_to_segment_ids(n_blocks)


def _bit_sliced_sum(vectors: np.ndarray, row_indices: np.ndarray) -> list[np.ndarray]:
    """Sum the 2^k - 1 vectors in each column of ``row_indices`` into bit planes, lowest first.

    The two halves are summed recursively, then added with the middle vector as the carry-in.
    """
    if not len(row_indices):
        return []
    middle = len(row_indices) // 2
    half_sums = (
        _bit_sliced_sum(vectors, half)
        for half in (row_indices[:middle], row_indices[middle + 1 :])
    )
    bit_planes = []
    carry = vectors.take(row_indices[middle], axis=0)
    for left, right in zip(*half_sums, strict=True):
        propagate = left ^ right
        bit_planes.append(propagate ^ carry)
        carry = left & right | propagate & carry
    return [*bit_planes, carry]
