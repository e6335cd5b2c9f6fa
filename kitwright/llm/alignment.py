"""Align the tokens that two tokenizers produce for the same text, as needed for cross-tokenizer distillation.

Tokens from A and B are *linked* if their byte ranges overlap, and each connected component of links is a *group*.
Groups are found by pointer jumping. Every token points to the rightmost token it overlaps on the other side. Following
these pointers forward leads to the group's terminal: the A token that ends at the same offset as a B token. Replacing
every pointer with its successor's pointer, for all tokens at once, converges in a logarithmic number of steps.

Texts are tokenized once and never shuffled. Counts of linked id pairs are pre-aggregated within each task before being
merged, so a pair that occurs in every document costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import lean_scratch, materialize
from kitwright.llm.frames import alias_columns, hint_shuffle_join
from kitwright.llm.tasks import (
    SLICE_ROWS,
    unpack_binary,
    map_in_batches,
    get_run_offsets,
    iter_slice_bounds,
    text_bytes,
    pack_binary,
)
from kitwright.llm.tokenizer_pair import TokenizerPair, TokenTable, encoder_of

# An id pair is packed into one integer, with the B id in the low bits.
_ID_BITS = 24
_MAX_BUFFERED_PAIRS = 1 << 20
# Separator after a serialized id, by what comes next: an id on the same side, the B side, the next group, or nothing.
_SEPARATORS = [",", "|", ";", ""]


class Alignment:
    """Token alignment of a table's texts, each prefixed with a space and encoded by both tokenizers without special tokens.

    A text has no tokens if it is null or empty, or if its bytes fail to round-trip through either tokenizer, as with
    U+2581 or malformed UTF-8. Each per-text result has one row per input row, with its id and a ``row_no`` join key
    shared across results; other input columns are dropped. Ids may be null or duplicated, duplicate rows count as
    separate documents, and empty input yields empty results. Texts are never truncated, and each needs about 100
    times its size in task memory.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        tokenizers: TokenizerPair,
        id: str = "doc_id",
        text: str = "text",
    ) -> None:
        def encode(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                encoder_of(tokenizers).encode(texts), ["a", "b"]
            )

        token_ids = map_in_batches(
            docs_df.sparkSession, text_bytes(text), encode, "a binary, b binary"
        )
        encoded_df = docs_df.select(
            *alias_columns(
                row_no=F.monotonically_increasing_id(), id=F.col(id), ids=token_ids
            )
        )
        with lean_scratch():
            self._encoded = materialize(encoded_df.select("row_no", "id", "ids.*"))
        self._tokenizers = tokenizers
        self._id = id

    def token_groups(self) -> DataFrame:
        """Return ``a_ids`` and ``b_ids``, with each token's 0-based group index in ``a_groups`` and ``b_groups``."""
        columns_ddl = ", ".join(
            f"{side}_ids array<int>, {side}_groups array<int>" for side in "ab"
        )
        return self._per_text(_build_label_columns, columns_ddl)

    def written_groups(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups``, and ``groups``, which serializes the ids as ``a1,a2|b1;a3|b2,b3``."""
        return self._per_text(
            _serialize_groups, "n_a long, n_b long, n_groups long, groups string"
        )

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` pair with its ``documents`` count and an ``is_best`` flag.

        All pairs tied for the highest count for their A id are best. These pairs map one vocabulary to the other.
        """
        id_columns = alias_columns(
            a_id=F.shiftright("pair", _ID_BITS).cast("int"),
            b_id=(F.col("pair") % (1 << _ID_BITS)).cast("int"),
        )
        return self._counts.select(*id_columns, "documents", "is_best")

    def link_scores(self, max_broadcast_pairs: int = 2_000_000) -> DataFrame:
        """Return each text's ``n_links``, ``n_best`` (links with a best pair) and ``count_sum`` (sum of all its links' document counts).

        The most frequent pairs, up to ``max_broadcast_pairs``, are broadcast and looked up inside the tasks. The remaining
        pairs are rare by construction, and their links are scored with a join, which gives the same result.
        """
        spark = self._encoded.sparkSession
        doc_count = F.col("documents")
        min_doc_count = self._fewest_documents(max_broadcast_pairs)
        broadcast_counts = spark.sparkContext.broadcast(
            _PairCountTable.of(
                self._counts.filter(doc_count >= min_doc_count).toArrow()
            )
        )
        scored_df = self._per_text(
            lambda tokens: _score_alignments(tokens, broadcast_counts.value),
            "n_links long, n_best long, count_sum long, rare array<struct<pair: long, links: long>>",
        )
        if min_doc_count == 1:
            return scored_df.drop("rare")

        with lean_scratch():
            scored_df = materialize(scored_df)
        rare_scores_df = (
            skew_join(
                scored_df.select("row_no", F.inline("rare")),
                self._counts.filter(doc_count < min_doc_count),
                "pair",
            )
            .groupBy("row_no")
            .agg(
                *alias_columns(
                    rare_best=F.expr("sum(if(is_best, links, 0))"),
                    rare_sum=F.expr("sum(links * documents)"),
                )
            )
        )
        rare_columns = {"n_best": "rare_best", "count_sum": "rare_sum"}
        return (
            scored_df.join(hint_shuffle_join(rare_scores_df), "row_no", "left")
            .withColumns(
                {
                    column: F.col(column) + F.zeroifnull(rare_column)
                    for column, rare_column in rare_columns.items()
                }
            )
            .drop("rare", *rare_columns.values())
        )

    @cached_property
    def _counts(self) -> DataFrame:
        tokenizers = self._tokenizers
        counts_df = (
            self._encoded.select("a", "b")
            .mapInArrow(
                lambda batches: _count_pairs(batches, tokenizers),
                "pair long, documents long",
            )
            .groupBy("pair")
            .agg(F.sum("documents").alias("documents"))
        )
        # Each window partition has at most one row per B id.
        max_doc_count = F.max("documents").over(
            Window.partitionBy(F.shiftright("pair", _ID_BITS))
        )
        return materialize(
            counts_df.withColumn("is_best", F.col("documents") == max_doc_count)
        )

    def _fewest_documents(self, max_pairs: int) -> int:
        """Return the smallest power-of-two document count threshold that at most ``max_pairs`` pairs meet."""
        histogram = self._counts.groupBy(F.length(F.bin("documents"))).count().collect()
        for bit_length, pair_count in sorted(histogram, reverse=True):
            if (max_pairs := max_pairs - pair_count) < 0:
                return 1 << bit_length
        return 1

    def _per_text(
        self, build_columns: Callable[[TokenizedPair], list], columns_ddl: str
    ) -> DataFrame:
        tokenizers = self._tokenizers
        schema = StructType(
            [*self._encoded.schema[:2], *StructType.fromDDL(columns_ddl)]
        )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, tokens in _tokenize_batches(batches, tokenizers):
                yield pa.record_batch(
                    [batch["row_no"], batch["id"], *build_columns(tokens)], schema.names
                )

        return self._encoded.mapInArrow(process_batches, schema).withColumnRenamed(
            "id", self._id
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """One tokenizer's output for a batch of texts: concatenated ``ids``, text ``bounds``, and token ``ends`` as byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    table: TokenTable

    @classmethod
    def of(cls, packed_ids: pa.Array, table: TokenTable) -> TokenizedTexts:
        ids, bounds = unpack_binary(packed_ids, table.id_type)
        ids = ids.astype(np.int64)
        return cls(ids, bounds, table.lengths[ids].cumsum(), table)


TokenizedPair = tuple[TokenizedTexts, TokenizedTexts]


def find_last_overlaps(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Return the index of the other side's token containing each token's last byte. Both sides must end at the same offset."""
    end_markers = np.zeros(ends[-1] + 1 if len(ends) else 0, np.int64)
    end_markers[other_ends] = 1
    return np.cumsum(end_markers, out=end_markers)[ends - 1]


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a 0-based group index to every A and B token using pointer jumping."""
    a_to_b = find_last_overlaps(a_ends, b_ends)
    b_to_a = find_last_overlaps(b_ends, a_ends)
    successor = np.concatenate([a_to_b + len(a_ends), b_to_a])
    # Two tokens ending at the same offset point to each other. The A token becomes the terminal and points to itself.
    is_terminal = b_ends[a_to_b] == a_ends
    terminals = np.flatnonzero(is_terminal)
    successor[terminals] = terminals
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    groups = (np.cumsum(is_terminal) - 1)[successor]
    return groups[: len(a_ends)], groups[len(a_ends) :]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, TokenizedPair]]:
    encoder = encoder_of(tokenizers)
    for batch in batches:
        for start, end in iter_slice_bounds(batch["a"]):
            batch_slice = batch[start:end]
            yield batch_slice, (
                TokenizedTexts.of(batch_slice["a"], encoder.a),
                TokenizedTexts.of(batch_slice["b"], encoder.b),
            )


def _build_label_columns(tokens: TokenizedPair) -> list[pa.Array]:
    columns = []
    for side, groups in zip(tokens, label_groups(*[side.ends for side in tokens])):
        per_text_groups = (
            groups - groups[np.repeat(side.bounds[:-1], np.diff(side.bounds))]
        )
        offsets = pa.array(side.bounds, pa.int32())
        columns += [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (side.ids, per_text_groups)
        ]
    return columns


def _serialize_groups(tokens: TokenizedPair) -> list:
    a, b = tokens
    a_groups, b_groups = label_groups(a.ends, b.ends)
    a_starts = get_run_offsets(a_groups)
    b_starts = get_run_offsets(b_groups)
    vocab_size = max(len(a.table), len(b.table))
    text_bounds = a.bounds + b.bounds

    string_indices = np.empty(text_bounds[-1], np.int64)
    string_indices[np.arange(len(a.ids)) + b_starts[a_groups]] = a.ids
    string_indices[np.arange(len(b.ids)) + a_starts[b_groups + 1]] = b.ids
    string_indices[a_starts[1:] + b_starts[:-1] - 1] += vocab_size
    string_indices[a_starts[1:] + b_starts[1:] - 1] += 2 * vocab_size
    string_indices[np.unique(text_bounds)[1:] - 1] += vocab_size
    data, byte_offsets = unpack_binary(
        _build_id_strings(vocab_size).take(string_indices), np.uint8
    )

    counts = [
        np.diff(bounds)
        for bounds in (a.bounds, b.bounds, np.searchsorted(a_starts, a.bounds))
    ]
    return [*counts, pack_binary(data, byte_offsets[text_bounds]).view(pa.string())]


@lru_cache(1)
def _build_id_strings(ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for separator in _SEPARATORS
            for token_id in range(ids)
        ],
        pa.binary(),
    )


def _extract_linked_pairs(
    tokens: TokenizedPair,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of id pairs, text indices and link counts, with one entry per (pair, text), sorted by pair."""
    a, b = tokens
    a_to_b = find_last_overlaps(a.ends, b.ends)
    b_to_a = find_last_overlaps(b.ends, a.ends)
    a_keys = (a.ids << _ID_BITS) * SLICE_ROWS + np.repeat(
        np.arange(len(a.bounds) - 1), np.diff(a.bounds)
    )
    b_keys = b.ids * SLICE_ROWS
    # Each link is represented by the pointer of the token that ends first, with ties going to the A token.
    b_ending_first = np.flatnonzero(b.ends < a.ends[b_to_a])
    keys = np.sort(
        np.concatenate(
            [
                a_keys + b_keys[a_to_b],
                a_keys[b_to_a[b_ending_first]] + b_keys[b_ending_first],
            ]
        )
    )
    run_offsets = get_run_offsets(keys)
    pairs = keys[run_offsets[:-1]] // SLICE_ROWS
    return pairs, keys[run_offsets[:-1]] - pairs * SLICE_ROWS, np.diff(run_offsets)


def _count_pairs(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    """Count documents per pair within a task, flushing partial counts when the buffer grows large and at the end."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return pa.table({"pair": sums["pair"], "documents": sums["documents_sum"]})

    buffer: list[pa.Table] = []
    for _, tokens in _tokenize_batches(batches, tokenizers):
        pairs, _, _ = _extract_linked_pairs(tokens)
        run_offsets = get_run_offsets(pairs)
        buffer.append(
            pa.table(
                {"pair": pairs[run_offsets[:-1]], "documents": np.diff(run_offsets)}
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_PAIRS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


@dataclass(frozen=True)
class _PairCountTable:
    """Lookup table of sorted pairs and their counts, ending with a sentinel that matches no pair."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> _PairCountTable:
        counts = counts.sort_by("pair")
        sentinels = {"pair": np.iinfo(np.int64).max, "documents": 0, "is_best": False}
        return cls(
            *[
                np.append(counts[name].to_numpy(), sentinel)
                for name, sentinel in sentinels.items()
            ]
        )


def _score_alignments(tokens: TokenizedPair, table: _PairCountTable) -> list:
    pairs, text_indices, link_counts = _extract_linked_pairs(tokens)
    run_offsets = get_run_offsets(pairs)
    text_count = len(tokens[0].bounds) - 1
    table_indices = np.repeat(
        np.searchsorted(table.pairs, pairs[run_offsets[:-1]]), np.diff(run_offsets)
    )
    matched_counts = link_counts * (table.pairs[table_indices] == pairs)

    totals = np.zeros((3, text_count), np.int64)
    for total, increments in zip(
        totals,
        [
            link_counts,
            matched_counts * table.is_best[table_indices],
            matched_counts * table.documents[table_indices],
        ],
    ):
        np.add.at(total, text_indices, increments)
    rare_indices = np.flatnonzero(matched_counts == 0)
    rare_indices = rare_indices[np.argsort(text_indices[rare_indices], kind="stable")]
    offsets = pa.array(
        np.searchsorted(text_indices[rare_indices], np.arange(text_count + 1)),
        pa.int32(),
    )
    values = pa.StructArray.from_arrays(
        [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
    )
    return [*totals, pa.ListArray.from_arrays(offsets, values)]
