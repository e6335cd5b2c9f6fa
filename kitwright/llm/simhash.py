"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs by at
most one bit. That segment therefore matches either exactly or after one bit is replaced by a wildcard. Each
distinct fingerprint is indexed by its segments and their single-wildcard variants. Joining on these signatures
gives candidate pairs, which are verified on all 64 bits. There are no false negatives.

Exact duplicates share a fingerprint and are indexed once. Skewed signatures are split into tiles of bounded size,
and each task emits only a spanning forest of its verified edges, so a group's full set of pairs is never shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.graphs import find_connected_components
from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import lean_scratch, materialize, materialize_counted
from kitwright.distributed.shipping import ship_library
from kitwright.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    explode_block_ids,
    alias_columns,
    pack_columns,
    hint_shuffle_join,
    record,
)
from kitwright.llm.tasks import (
    map_in_batches,
    get_run_offsets,
    text_bytes,
    rebatch_by_keys,
)

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20
_LARGE_TILE_THRESHOLD = 4096
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1 << 10, 1 << 16
_TILE_KEY = ["signature", "left_block", "right_block"]


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add ``fingerprint``, a ``bigint`` SimHash in which a bit is set if more than half of the shingle hashes set it.

    Text is split on ASCII whitespace, with only A to Z lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all the words if there are fewer, and is weighted by frequency. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(data, shingle_words) for data in texts.to_pylist()],
            pa.int64(),
        )

    return docs.withColumn(
        "fingerprint",
        map_in_batches(
            docs.sparkSession, text_bytes(text), compute_fingerprints, "long"
        ),
    )


def group_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and blank texts have fingerprint 0 and are linked like any other. Empty input gives an empty result.

    Returns:
        One row per input row, including duplicates, with only the id column, ``fingerprint`` and ``component_id``.
        The component id is the smallest id in the group, or null if all its ids are null.
    """
    members, representatives = _find_members_and_representatives(
        docs, id, text, shingle_words, max_distance
    )
    grouped = skew_join(members, representatives, "fingerprint")
    return grouped.select(
        F.col("id").alias(id), "fingerprint", F.col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate each group from ``group_near_duplicates``, keeping the row with the smallest id unchanged.

    Null ids sort last. If several rows have that id and the same text, an arbitrary one is kept.
    """
    _, representatives = _find_members_and_representatives(
        docs, id, text, shingle_words, max_distance
    )
    distinct_docs = pack_columns(docs, **document_key(id, text)).dropDuplicates(
        DOCUMENT_KEY
    )
    return distinct_docs.join(
        hint_shuffle_join(representatives.filter("leads").select("leader.*")),
        DOCUMENT_KEY,
        "left_semi",
    ).select("row.*")


def choose_block_size(num_fingerprints: int, max_distance: int) -> int:
    """Return four times the number of distinct fingerprints expected to share a segment, clamped to the size limits.

    Each entry is shuffled once per block on the other side of the join. With a fixed block size, every signature in
    a large corpus would span multiple blocks, and the shuffle would grow quadratically with the corpus.
    """
    expected_collisions = num_fingerprints >> 64 // _segment_count(max_distance)
    return min(max(4 * expected_collisions, _SMALLEST_BLOCK), _LARGEST_BLOCK)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = _SMALLEST_BLOCK
) -> DataFrame:
    """Return (source, target) edges between distinct fingerprints that preserve the full graph's connected components.

    Each tile compares up to about ``block_rows`` fingerprints per side for one signature.
    """
    num_segments = _segment_count(max_distance)
    ship_library(fingerprints.sparkSession)
    fingerprint = F.col("fingerprint")
    segments = [
        record(
            low=F.lit(low),
            high=F.lit(high),
            value=fingerprint.bitwiseAND(_bit_mask(low, high)),
        )
        for low, high in pairwise(
            64 * index // num_segments for index in range(num_segments + 1)
        )
    ]
    segmented = fingerprints.select(fingerprint, F.inline(F.array(*segments)))
    entries = _with_signatures(segmented).select("signature", "is_right", fingerprint)

    # Each side of a signature corresponds to one segment value, so counting segment values detects skewed signatures.
    block_counts = segmented.groupBy("low", "high", "value").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed_segments, num_skewed = materialize_counted(block_counts.filter("blocks > 1"))
    if num_skewed:
        entries = _assign_tiles(entries, _with_signatures(skewed_segments))
    else:
        entries = entries.withColumns({"left_block": F.lit(0), "right_block": F.lit(0)})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_keys(batches, _TILE_KEY):
            source, target = _reduce_to_spanning_forest(
                _find_close_pairs(tiles, max_distance)
            )
            if len(source):
                yield pa.record_batch({"source": source, "target": target})

    tiled = entries.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "is_right")
    return tiled.mapInArrow(verify_candidates, "source long, target long")


def _find_members_and_representatives(
    docs: DataFrame, id: str, text: str, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's group representative, flagged if it has that fingerprint."""
    keyed = docs.select(
        *alias_columns(id=F.col(id), text=F.col(text), **document_key(id, text))
    )
    first_doc = F.min(F.struct(F.isnull("id").alias("is_last"), "id", *DOCUMENT_KEY))
    with lean_scratch():
        members = materialize(
            with_fingerprint(keyed, "text", shingle_words).drop("text")
        )
        fingerprints, num_fingerprints = materialize_counted(
            members.groupBy("fingerprint").agg(first_doc.alias("first"))
        )
        edges = build_spanning_edges(
            fingerprints,
            max_distance,
            choose_block_size(num_fingerprints, max_distance),
        )
        components = find_connected_components(edges).selectExpr(
            "node AS fingerprint", "group_id"
        )
        group_id = F.coalesce("group_id", "fingerprint")
        grouped = materialize(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "group_id", group_id
            )
        )
    representatives = skew_join(
        grouped,
        grouped.groupBy("group_id").agg(F.min("first").alias("leader")),
        "group_id",
    )
    return members, representatives.select(
        "fingerprint", "leader", (F.col("first") == F.col("leader")).alias("leads")
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_count(max_distance: int) -> int:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    return max_distance // 2 + 1


def _bit_mask(low: int, high: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.lit(-1).cast("long"), 64 - (high - low)), low
    )


def _with_signatures(segments: DataFrame) -> DataFrame:
    """Explode each segment value into one row per ``signature`` and join side.

    A wildcard variant's side is determined by its masked bit, while the exact segment appears on both sides.
    Signatures are hashed; a collision only adds candidate pairs, which are verified later.
    """
    bit = F.col("bit")
    high = F.col("high")
    value = F.col("value")
    is_wildcard = bit < high
    masked_value = value.bitwiseOR(F.expr("shiftleft(1L, bit)"))
    return segments.withColumn(
        "bit", F.explode(F.sequence("low", high + 1))
    ).withColumns(
        {
            "signature": F.when(is_wildcard, F.xxhash64(bit, masked_value)).otherwise(
                F.xxhash64(-high, value)
            ),
            "is_right": F.when(is_wildcard, masked_value == value).otherwise(
                bit > high
            ),
        }
    )


def _assign_tiles(entries: DataFrame, skewed_signatures: DataFrame) -> DataFrame:
    """Hash-partition each side of a signature into blocks, and replicate each entry per block of the other side."""
    is_right = F.col("is_right")
    block_counts = skewed_signatures.groupBy("signature").agg(
        F.max(F.when(~is_right, F.col("blocks"))).alias("left"),
        F.max(F.when(is_right, F.col("blocks"))).alias("right"),
    )
    left_count = F.ifnull("left", F.lit(1))
    right_count = F.ifnull("right", F.lit(1))
    block_id = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_right, right_count).otherwise(left_count)
    ).cast("int")
    replicated = skew_join(entries, block_counts, "signature", "left").withColumn(
        "other", explode_block_ids(F.when(is_right, left_count).otherwise(right_count))
    )
    return replicated.select(
        *entries.columns,
        F.when(is_right, F.col("other")).otherwise(block_id).alias("left_block"),
        F.when(is_right, block_id).otherwise(F.col("other")).alias("right_block"),
    )


def _find_close_pairs(
    tiles: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge-join the two sides of sorted tiles and yield fingerprint pairs within Hamming distance ``max_distance``."""
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    offsets = get_run_offsets(*(tiles[key].to_numpy() for key in _TILE_KEY))
    starts, ends = offsets[:-1], offsets[1:]
    right_counts = np.add.reduceat(
        tiles["is_right"].to_numpy().astype(np.int64), starts
    )
    right_starts = ends - right_counts
    pair_counts = (right_starts - starts) * right_counts
    for tile in np.flatnonzero(pair_counts >= _LARGE_TILE_THRESHOLD):
        right = fingerprints[right_starts[tile] : ends[tile]]
        for left in np.array_split(
            fingerprints[starts[tile] : right_starts[tile]],
            pair_counts[tile] // _PAIRS_PER_BATCH + 1,
        ):
            is_close = np.bitwise_count(left[:, None] ^ right) <= max_distance
            rows, columns = np.divmod(np.flatnonzero(is_close), len(right))
            yield left[rows], right[columns]
    small_tiles = np.flatnonzero(
        (pair_counts > 0) & (pair_counts < _LARGE_TILE_THRESHOLD)
    )
    pair_offsets = np.cumsum(pair_counts[small_tiles]) - pair_counts[small_tiles]
    for start, end in pairwise(get_run_offsets(pair_offsets // _PAIRS_PER_BATCH)):
        small_tile_indices = np.repeat(
            np.arange(start, end), pair_counts[small_tiles[start:end]]
        )
        tile = small_tiles[small_tile_indices]
        row, column = np.divmod(
            np.arange(len(small_tile_indices))
            + pair_offsets[start]
            - pair_offsets[small_tile_indices],
            right_counts[tile],
        )
        left = fingerprints[starts[tile] + row]
        right = fingerprints[right_starts[tile] + column]
        is_close = np.bitwise_count(left ^ right) <= max_distance
        yield left[is_close], right[is_close]


def _reduce_to_spanning_forest(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest incrementally, buffering only a bounded number of additional edges at a time."""
    buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    num_pending = 0
    for left, right in edge_batches:
        buffer.append((left.view(np.int64), right.view(np.int64)))
        if (num_pending := num_pending + len(left)) >= _PAIRS_PER_BATCH // 4:
            buffer = [_build_spanning_forest(*map(np.concatenate, zip(*buffer)))]
            num_pending = 0
    return _build_spanning_forest(*map(np.concatenate, zip(*buffer)))


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, node_indices = np.unique(
        np.concatenate([left, right]).view(np.int64), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]
