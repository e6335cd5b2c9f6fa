"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

Suffixes are only sorted within a shard. The merge uses the transforms alone: it determines how rows from
different shards interleave, and preserves the row order within each shard.
"""

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from kitwright.llm.tasks import get_run_offsets

# Small enough to pack three ranks and a position into one 64-bit sort key.
SHARD_SYMBOLS = 30_000

_END, _SEPARATOR = 0, 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return a shard's suffix array. The shard must have fewer than 2**21 symbols and end with a unique 0 sentinel."""
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    rank, depth = symbols.astype(np.int64), 1
    while True:
        rank_bits = int(rank.max() | 1).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        key = rank.copy()
        for i in range(1, ranks_per_key):
            next_rank = rank[i * depth :]
            key <<= rank_bits
            key[: len(next_rank)] |= next_rank
        key = np.sort(key << position_bits | positions)
        order = key & ((1 << position_bits) - 1)
        key = key >> position_bits
        is_boundary = key[1:] != key[:-1]
        if is_boundary.all():
            return order
        rank[order[1:]] = np.cumsum(is_boundary)
        depth *= ranks_per_key


def merge_transforms(
    transforms: Sequence[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs, ordered by the first ``max_depth`` symbols of their suffixes.

    Rows with the same prefix at the current depth form a block. Each pass refines the order within a block using
    the block IDs of later text positions, which multiplies the compared prefix length.

    Returns:
        The merged order as indices into the concatenated transforms, and the longest common prefix (LCP) length
        of each row with the previous row, capped at ``max_depth``.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    # Inverse last-to-first (LF) mapping: maps a suffix's row to the row of the suffix one symbol shorter.
    successor = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    jump_tables = [successor]

    @cache
    def get_successors(steps: int) -> np.ndarray:
        while len(jump_tables) < steps.bit_length():
            jump_tables.append(jump_tables[-1][jump_tables[-1]])
        result, *remaining = [
            table for bit, table in enumerate(jump_tables) if steps >> bit & 1
        ]
        for table in remaining:
            result = table[result]
        return result

    block_ids = np.concatenate(transforms)[successor].astype(np.int64)
    interleave = np.arange(len(block_ids))
    passes = []
    depth = 1
    while True:
        passes.append((depth, block_ids.astype(np.int32)))
        block_bits = int(block_ids.max() | 1).bit_length()
        key, key_depth = block_ids, depth
        for i in range(1, 63 // block_bits):
            if step := min(depth, max_depth - key_depth):
                key = block_ids << i * block_bits | key[get_successors(step)]
                key_depth = key_depth + step
        key = key[interleave]
        # Keys are already sorted within each shard, so the stable sort only has to merge runs.
        refinement = np.argsort(key, kind="stable")
        interleave = interleave[refinement]
        key = key[refinement]
        depth = key_depth
        is_boundary = key[1:] != key[:-1]
        if depth == max_depth or is_boundary.all():
            break
        block_ids[interleave[1:]] = np.cumsum(is_boundary)

    # Compute the LCP of adjacent rows that differ within max_depth, advancing by each pass's stride, largest first.
    boundaries = np.flatnonzero(is_boundary)
    left = interleave[boundaries]
    right = interleave[boundaries + 1]
    boundary_lcp = np.zeros(len(boundaries), np.int32)
    for stride, block_ids in reversed(passes):
        matches = np.flatnonzero(block_ids[left] == block_ids[right])
        while len(matches):
            left[matches], right[matches] = rows = (
                get_successors(stride)[left[matches]],
                get_successors(stride)[right[matches]],
            )
            boundary_lcp[matches] += stride
            matches = matches[block_ids[rows[0]] == block_ids[rows[1]]]
    lcp = np.append(0, np.full(len(is_boundary), max_depth))
    lcp[boundaries + 1] = boundary_lcp
    return interleave, lcp


def find_repeated_runs(
    strings: Sequence[bytes],
    counts: np.ndarray,
    window_size: int,
    shard_size: int = SHARD_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicated windows of ``window_size`` bytes, where ``counts`` gives how often each string occurs.

    Returns:
        Three arrays with one entry per run of consecutive duplicated windows: the string index, the start offset
        of the first window and the end offset of the last.
    """
    lengths = np.fromiter(map(len, strings), np.int64) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    symbols = (np.cumsum(np.bincount(data) > 0) + _SEPARATOR).astype(np.uint16)[data]
    symbols[ends - 1] = _SEPARATOR
    shard_offsets = np.append(starts, len(data))[get_run_offsets(starts // shard_size)]
    symbols[shard_offsets[1:] - 1] = _END

    shards = [symbols[start:end] for start, end in pairwise(shard_offsets)]
    suffix_arrays = [build_suffix_array(shard) for shard in shards]
    interleave, lcp = merge_transforms(
        [shard[order - 1] for shard, order in zip(shards, suffix_arrays)], window_size
    )
    positions = np.concatenate(
        [order + start for order, start in zip(suffix_arrays, shard_offsets)]
    )[interleave]

    # Rows with the same window are adjacent. A window is duplicated if it has multiple rows or its string's count > 1.
    matches_previous = np.append(lcp == window_size, False)
    is_repeated = np.repeat(counts > 1, lengths)
    is_repeated[positions[matches_previous[:-1] | matches_previous[1:]]] = True
    is_repeated &= np.arange(len(data)) < np.repeat(ends - window_size, lengths)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_ids = np.searchsorted(ends, run_starts, side="right")
    return (
        string_ids,
        run_starts - starts[string_ids],
        run_ends - 1 + window_size - starts[string_ids],
    )
