"""Exact substring deduplication: remove every byte of any long substring that occurs more than once in the corpus.

Repeats are detected with merged Burrows-Wheeler transforms (see ``bwt``). A single transform of the whole corpus would
not fit on one machine, so the sliding windows are first partitioned such that identical windows are co-located:

1. A window's *anchor* (its minimizer) is the smallest hash of its fixed-length substrings. Adjacent windows usually
   share an anchor, and together form a *segment*. Segments whose anchor occurs only once cannot contain a repeat.
2. Identical segments are counted and their bytes fetched only once, so a million copies cost the same as two.
   Duplicates within a text are aggregated before the shuffle, so periodic text produces few rows.
3. Segments are shuffled by anchor. Each task transforms them in small shards, merges the transforms, and reads the
   repeated windows from the common-prefix intervals.
4. Segments of a skewed anchor, one with too many bytes for a single merge, are split again using longer anchors. At
   the final level the anchor covers the whole window, which is a single segment regardless of how often it occurs.

The result is exact, barring collisions in the 128-bit hash used to identify identical segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    materialize_counted,
    release,
)
from kitwright.distributed.shipping import ship_library
from kitwright.llm.bwt import find_repeated_runs
from kitwright.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    pack_columns,
    hint_shuffle_join,
    record,
    unpack_columns,
)
from kitwright.llm.tasks import (
    get_run_offsets,
    iter_slice_bounds,
    text_bytes,
    rebatch_by_keys,
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_WINDOWS_PER_BATCH = 1 << 15
_MAX_WINDOW_BYTES = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)
_BYTES_PER_MERGE = 90_000


@dataclass(frozen=True)
class _Level:
    """Settings for one partitioning pass: window length, anchor length and maximum bytes per anchor."""

    window: int
    anchor_length: int
    anchor_bytes: int

    @property
    def is_last(self) -> bool:
        return self.anchor_length == self.window

    def finer(self) -> "_Level":
        """Return the next level. Its short segments are cheap to split again, so each anchor must fit in one merge."""
        anchor_length = self.window - (self.window - self.anchor_length) // 8
        return _Level(
            self.window, anchor_length, min(self.anchor_bytes, _BYTES_PER_MERGE)
        )


def remove_repeated_substrings(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    window: int = 200,
    anchor_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Texts are processed as UTF-8 bytes, with null treated as empty. Occurrences may be in the same text and may overlap,
    but never cross document boundaries. All occurrences are removed, including the first, and matching is done against
    the original input. A duplicate row counts as another occurrence. Ids may be null or duplicated, and empty input
    produces empty output.

    Args:
        anchor_bytes: Maximum bytes per anchor that a task merges, up to 2**20. Does not affect the result.

    Adds:
        ``removed_spans``: the maximal removed spans in order, each with ``start`` and ``end`` byte offsets.
        ``kept``: the remaining bytes, as binary because a span may start or end inside a multi-byte character.
    """
    if not 0 < window <= _MAX_WINDOW_BYTES or anchor_bytes > 1 << 20:
        raise ValueError(
            f"window must be from 1 to {_MAX_WINDOW_BYTES}, and anchor_bytes at most 2**20"
        )
    ship_library(docs.sparkSession)
    keyed = pack_columns(docs, data=text_bytes(text), **document_key(id, text))
    strings = keyed.select(*DOCUMENT_KEY, "data", F.lit(1).cast("long").alias("copies"))
    with lean_scratch():
        spans = _find_repeated_spans(
            strings, _Level(window, min(32, (window + 1) // 2), anchor_bytes)
        )
    removed_spans = F.coalesce("spans", F.array())
    with_spans = skew_join(keyed, hint_shuffle_join(spans), DOCUMENT_KEY, "left")
    return unpack_columns(
        with_spans,
        {
            "removed_spans": removed_spans,
            "kept": _remove_spans(F.col("data"), removed_spans),
        },
    )


def _find_repeated_spans(strings: DataFrame, level: _Level) -> DataFrame:
    """Find and materialize the maximal repeated ``spans`` per key. Each row's ``data`` counts ``copies`` times."""
    segments = materialize(
        strings.mapInArrow(
            lambda batches: _segment_batches(batches, level),
            "id_key long, text_key long, copies long, start int, length int, anchor long, anchor_recurs boolean, "
            "digest_high long, digest_low long",
        )
    )
    occurrences = F.sum(F.col("copies") + F.col("anchor_recurs").cast("long")).alias(
        "occurrences"
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates = materialize(
        skew_join(
            segments.drop("anchor_recurs"), repeated_anchors, "anchor", "left_semi"
        )
    )
    release(segments)

    first_occurrences = candidates.filter("copies > 0")
    duplicates = candidates.filter("copies = 0")
    distinct_segments = materialize(
        _fetch_distinct_segments(first_occurrences, strings)
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("bytes")
    )
    is_skewed = F.lit(False) if level.is_last else F.col("bytes") > level.anchor_bytes
    skewed_anchors, num_skewed = materialize_counted(
        anchor_sizes.filter(is_skewed).select("anchor")
    )
    mergeable = (
        skew_join(distinct_segments, skewed_anchors, "anchor", "left_anti")
        if num_skewed
        else distinct_segments
    )
    runs = (
        mergeable.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _merge_batches(batches, level),
            "id_key long, text_key long, start int, end int",
        )
    )
    intermediates = [candidates, distinct_segments, skewed_anchors]
    if num_skewed:
        intermediates.append(
            _find_repeated_spans(
                skew_join(distinct_segments, skewed_anchors, "anchor", "left_semi"),
                level.finer(),
            )
        )
        runs = runs.unionByName(
            intermediates[-1].select(*DOCUMENT_KEY, F.inline("spans"))
        )

    duplicate_runs = duplicates.withColumns(
        {"run_start": F.lit(0), "run_end": F.col("length")}
    )
    segment_runs = skew_join(
        first_occurrences,
        runs.toDF(*_DIGEST_COLUMNS, "run_start", "run_end"),
        _DIGEST_COLUMNS,
    ).unionByName(duplicate_runs)
    run = record(
        start=F.col("start") + F.col("run_start"), end=F.col("start") + F.col("run_end")
    )
    spans = materialize(
        segment_runs.groupBy(DOCUMENT_KEY).agg(
            let(F.sort_array(F.collect_set(run)), _merge_overlapping_runs).alias(
                "spans"
            )
        )
    )
    release(*intermediates)
    return spans


def _fetch_distinct_segments(segments: DataFrame, strings: DataFrame) -> DataFrame:
    """Deduplicate segments and fetch their bytes, returning strings keyed by digest with ``anchor`` and ``length``."""
    representative = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("example")
    distinct_segments = segments.groupBy(*_DIGEST_COLUMNS, "anchor", "length").agg(
        F.sum("copies").alias("copies"), representative
    )
    segment_ref = F.struct(
        *_DIGEST_COLUMNS, "anchor", "length", "copies", F.col("example.start")
    )
    refs_by_string = distinct_segments.groupBy(
        "example.id_key", "example.text_key"
    ).agg(F.collect_list(segment_ref).alias("wanted"))
    joined = (
        strings.select(*DOCUMENT_KEY, "data")
        .dropDuplicates(DOCUMENT_KEY)
        .join(refs_by_string, DOCUMENT_KEY)
    )

    def with_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField(
                "data", F.substring(data, ref["start"] + 1, ref["length"])
            ),
        )

    return joined.select(F.inline(let(F.col("data"), with_bytes))).withColumnsRenamed(
        dict(zip(_DIGEST_COLUMNS, DOCUMENT_KEY))
    )


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. Runs never share a window, so sorting by start also sorts them by end."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (F.get(runs, i - 1)["end"] < run["start"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1)
        | (F.get(runs, i + 1)["start"] > run["end"]),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: record(start=first["start"], end=last["end"]),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data)))
    parts = let(
        data,
        lambda value: F.zip_with(
            starts, ends, lambda start, end: F.substring(value, start + 1, end - start)
        ),
    )
    # array_join runs in linear time, and casting to string and back preserves the bytes.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _segment_batches(
    batches: Iterator[pa.RecordBatch], level: _Level
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slice_start, slice_end in iter_slice_bounds(batch["data"]):
            chunks = []
            for row, data in enumerate(
                batch["data"][slice_start:slice_end].to_pylist(), slice_start
            ):
                for offset in range(
                    0, len(data) - level.window + 1, _WINDOWS_PER_BATCH
                ):
                    starts, *other_fields = _split_into_segments(
                        data[offset : offset + _WINDOWS_PER_BATCH + level.window - 1],
                        level,
                    )
                    chunks.append(
                        (np.full(len(starts), row), starts + offset, *other_fields)
                    )
            if chunks:
                rows, starts, lengths, anchors, anchor_recurs, digests = map(
                    np.concatenate, zip(*chunks)
                )
                indices, ends, counts = _collapse_duplicate_segments(
                    rows, starts + lengths, digests
                )
                columns = {
                    name: batch[name].take(rows[indices]) for name in DOCUMENT_KEY
                }
                columns["copies"] = batch["copies"].to_numpy()[rows[indices]] * counts
                columns |= {
                    "start": starts[indices].astype(np.int32),
                    "length": (ends - starts[indices]).astype(np.int32),
                }
                columns |= {
                    "anchor": anchors[indices],
                    "anchor_recurs": anchor_recurs[indices],
                }
                yield pa.record_batch(
                    columns | dict(zip(_DIGEST_COLUMNS, digests[indices].T))
                )


def _collapse_duplicate_segments(
    rows: np.ndarray, ends: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count each row's identical segments under their first occurrence, and merge adjacent duplicates.

    Returns:
        The index, end offset and count of each first occurrence and each run of duplicates. Duplicates have count 0.
    """
    order = np.lexsort([*digests.T, rows])
    group_offsets = get_run_offsets(rows[order], *digests[order].T)
    counts = np.zeros(len(rows), np.int64)
    counts[order[group_offsets[:-1]]] = np.diff(group_offsets)
    bounds = get_run_offsets(rows, np.where(counts > 0, np.arange(len(rows)), -1))
    return bounds[:-1], ends[bounds[1:] - 1], counts[bounds[:-1]]


@cache
def _doubling_steps(length: int) -> tuple[int, ...]:
    """Return the offsets at which to combine spans so that they grow from 1 to ``length`` by repeated doubling."""
    spans = [min(1 << power, length) for power in range((length - 1).bit_length() + 1)]
    return tuple(longer - shorter for shorter, longer in pairwise(spans))


@cache
def _hash_multiplier(number: int) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(b"", number) | 1)


def _split_into_segments(data: bytes, level: _Level) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length, anchor, whether the anchor recurs within it, and digest."""
    hashes = np.frombuffer(data, np.uint8) * _hash_multiplier(0)
    for seed, step in enumerate(_doubling_steps(level.anchor_length), 1):
        hashes = hashes[:-step] * _hash_multiplier(seed) + hashes[step:]
    # Pack the position into the low bits so that a window's minimum hash also gives its first position.
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(level.window - level.anchor_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    anchor_positions = (min_hashes & _POSITION_MASK).view(np.int64)
    anchors = hashes[anchor_positions].view(np.int64)

    bounds = get_run_offsets(anchors)
    starts = bounds[:-1]
    last_window_starts = bounds[1:] - 1
    ends = last_window_starts + level.window
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    anchor_recurs = anchor_positions[starts] != anchor_positions[last_window_starts]
    return (
        starts,
        ends - starts,
        anchors[starts],
        anchor_recurs,
        np.frombuffer(digests, np.int64).reshape(-1, 2),
    )


def _merge_batches(
    batches: Iterator[pa.RecordBatch], level: _Level
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_keys(batches, ["anchor"]):
        group_offsets = get_run_offsets(table["anchor"].to_numpy())
        byte_offsets = np.append(
            0, pc.binary_length(table["data"]).to_numpy().cumsum()
        )[group_offsets[:-1]]
        for chunk_start, chunk_end in pairwise(
            group_offsets[get_run_offsets(byte_offsets // _BYTES_PER_MERGE)]
        ):
            chunk = table[chunk_start:chunk_end]
            rows, starts, ends = find_repeated_runs(
                chunk["data"].to_pylist(), chunk["copies"].to_numpy(), level.window
            )
            columns = {name: chunk[name].to_numpy()[rows] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {
                    **columns,
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                }
            )
