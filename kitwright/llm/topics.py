"""Assign topics to an unlabelled corpus by clustering TF-IDF vectors with spherical k-means.

Words are hashed into a fixed number of term buckets, which signed feature hashing reduces to a short vector. The
document frequencies and centroids therefore have a fixed size, although both are computed over all documents. All
aggregations use integer sums, so results do not depend on partitioning.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.shipping import ship_library
from kitwright.llm.tasks import (
    unpack_binary,
    map_in_batches,
    get_run_offsets,
    iter_slice_bounds,
    text_bytes,
    pack_binary,
)

_TERM_BITS = 16
_NUM_TERM_BUCKETS = 1 << _TERM_BITS
_DIMENSIONS = 128
_QUANTIZATION_SCALE = 1 << 12
# Languages are bucketed by one byte of a hash, which bounds the number of per-language means.
_NUM_LANGUAGE_BUCKETS = 256
_ROW_DTYPE = np.dtype([("language", np.uint8), ("vector", np.int16, _DIMENSIONS)])

# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to zero.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=2, dtype=np.uint64
) | np.uint64(1)


def with_term_vectors(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``term_vector`` column with the packed TF-IDF vector of each untruncated text. Scans the input twice.

    Null text or text without letters gets the zero vector. Duplicate rows count as separate documents.
    """
    vectors = map_in_batches(
        docs.sparkSession,
        text_bytes(text_col),
        fit_term_vectoriser(docs, text_col),
        "binary",
    )
    return docs.withColumn("term_vector", vectors)


def fit_term_vectoriser(
    docs: DataFrame, text_col: str = "text"
) -> Callable[[pa.Array], pa.Array]:
    """Compute document frequencies and return a function that tasks use to convert binary texts to TF-IDF vectors."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(_NUM_TERM_BUCKETS + 1, np.int64)
        for batch in batches:
            for start, end in iter_slice_bounds(batch[0]):
                counts += np.append(
                    np.bincount(
                        _count_terms(batch[0][start:end])[1],
                        minlength=_NUM_TERM_BUCKETS,
                    ),
                    end - start,
                )
        yield _to_sparse_batch(counts)

    def vectorise(texts: pa.Array) -> pa.Array:
        doc_indices, terms, counts = _count_terms(texts)
        flat_indices = doc_indices * _DIMENSIONS + (terms >> 1) % _DIMENSIONS
        sums = np.bincount(
            flat_indices,
            (1 + np.log(counts, dtype=np.float32)) * signed_idf[terms],
            len(texts) * _DIMENSIONS,
        )
        vectors = np.rint(
            _l2_normalise(sums.reshape(-1, _DIMENSIONS)) * _QUANTIZATION_SCALE
        ).astype(np.int16)
        return pack_binary(vectors.ravel(), np.arange(len(texts) + 1) * _DIMENSIONS)

    ship_library(docs.sparkSession)
    doc_frequencies = _aggregate_partial_sums(
        docs.select(text_bytes(text_col)), count_doc_frequencies, _NUM_TERM_BUCKETS + 1
    )
    signed_idf = np.log(
        (1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1])
    ) * np.resize([1, -1], _NUM_TERM_BUCKETS)
    return vectorise


def with_topics(
    docs: DataFrame,
    num_topics: int = 8,
    lang_col: str = "lang",
    num_iterations: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Add a ``topic`` column, the zero-based cluster id, to a materialized DataFrame with a ``term_vector`` column.

    Vectors are mean-centred per language, with null treated as a language, so that clusters do not simply reproduce
    the languages. Ties go to the lower topic id, duplicate rows get the same topic, and empty input yields empty output.
    """
    centroids = _l2_normalise(
        np.random.default_rng(seed).normal(size=(num_topics, _DIMENSIONS))
    )
    language_means = np.zeros((_NUM_LANGUAGE_BUCKETS, _DIMENSIONS))

    def assign_clusters(packed_rows: pa.Array) -> np.ndarray:
        records, _ = unpack_binary(packed_rows, _ROW_DTYPE)
        return (
            ((records["vector"] - language_means[records["language"]]) @ centroids.T)
            .round(6)
            .argmax(axis=1)
        )

    def sum_cluster_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last column holds the vector count.
        sums = np.zeros((_NUM_LANGUAGE_BUCKETS * num_topics, _DIMENSIONS + 1), np.int64)
        for batch in filter(len, batches):
            records, _ = unpack_binary(batch[0], _ROW_DTYPE)
            group_ids = records["language"].astype(
                np.int64
            ) * num_topics + assign_clusters(batch[0])
            for group_id, count in zip(*np.unique_counts(group_ids)):
                sums[group_id] += np.append(
                    records["vector"][group_ids == group_id].sum(
                        axis=0, dtype=np.int64
                    ),
                    count,
                )
        yield _to_sparse_batch(sums.ravel())

    ship_library(docs.sparkSession)
    for _ in range(num_iterations):
        totals = _aggregate_partial_sums(
            docs.select(_pack_row(lang_col)),
            sum_cluster_vectors,
            (_NUM_LANGUAGE_BUCKETS, num_topics, _DIMENSIONS + 1),
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        language_means = sums.sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
        centroids = _l2_normalise((sums - counts * language_means[:, None]).sum(axis=0))
    topic = map_in_batches(
        docs.sparkSession,
        _pack_row(lang_col),
        lambda packed_rows: pa.array(assign_clusters(packed_rows), pa.int32()),
        "int",
    )
    return docs.withColumn("topic", topic)


def _pack_row(lang_col: str) -> Column:
    return F.concat(
        F.unhex(F.right(F.hex(F.xxhash64(lang_col)), F.lit(2))), "term_vector"
    )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term id and term frequency for each distinct (document, term) pair."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts, b" ", b""), np.uint8
    )
    letters = np.frombuffer(
        data.tobytes().translate(_LETTER_TRANSLATION_TABLE) + bytes(8), np.uint8
    )
    starts, ends = np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2).T
    # Hash each word by its first and last eight bytes, which overlap or coincide for all but the longest words.
    byte_windows = np.ndarray(len(data), "<u8", letters, strides=1)
    excess_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    prefixes, suffixes = (
        byte_windows[indices] << excess_bits >> excess_bits
        for indices in (starts, np.maximum(starts, ends - 8))
    )
    terms = (
        (prefixes * _HASH_MULTIPLIERS[0] ^ suffixes) * _HASH_MULTIPLIERS[1]
        >> np.uint64(64 - _TERM_BITS)
    ).astype(np.int32)
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(starts, offsets))
    )
    keys = np.sort(doc_indices << _TERM_BITS | terms)
    run_offsets = get_run_offsets(keys)
    return (
        keys[run_offsets[:-1]] >> _TERM_BITS,
        keys[run_offsets[:-1]] & _NUM_TERM_BUCKETS - 1,
        np.diff(run_offsets),
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _to_sparse_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"place": np.flatnonzero(sums), "amount": sums[sums != 0]})


def _aggregate_partial_sums(
    df: DataFrame, sum_partition: Callable, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that tasks emit via ``_to_sparse_batch`` into one dense array."""
    entries = (
        df.mapInArrow(sum_partition, "place long, amount long")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(shape, np.int64)
    total.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    return total
