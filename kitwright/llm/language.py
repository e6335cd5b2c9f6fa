"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is encoded by binding its letter vectors: each is
rotated by its offset from the end of the trigram, and the results are multiplied element-wise. A text's profile
bundles (sums) its trigram vectors, and a language's prototype bundles the profiles of its texts. A text is
assigned the language whose prototype has the highest cosine similarity to its profile.

A trigram that occurs n times in a text has weight 1 + floor(log2 n), so a repeated line cannot dominate the
profile. Profiles are integer-valued, so they do not depend on how the rows are partitioned.

Vectors are bit-packed, with a set bit representing -1. Binding reduces to XOR and bundling to counting set bits,
so the cost is proportional to the text length, regardless of alphabet size.
"""

import hashlib
import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.shipping import ship_library
from kitwright.llm.frames import alias_columns, with_struct_fields
from kitwright.llm.tasks import (
    SLICE_SIZE,
    map_in_batches,
    get_run_offsets,
    iter_slice_bounds,
    text_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_NO_TRIGRAM = 0
_TALLIED_TRIGRAMS = 1 << 18

# Trigrams are counted in stacks of 2**n - 1. Binding uses large batches; counting uses batches that fit in CPU cache.
_TRIGRAMS_PER_STACK = 127
_STACKS_PER_BINDING, _STACKS_PER_COUNT = 512, 16

# A text's distinct trigrams, each with its three code points packed into one integer, and their weights.
Trigrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Prototypes:
    """The learned languages, with one row of ``vectors`` each, and the seed of the letter vectors."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int

    @property
    def chance_score(self) -> float:
        """The standard deviation of the cosine similarity between a prototype and a text with no shared trigrams."""
        return self.vectors.shape[1] ** -0.5


def learn_prototypes(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dimensions: int = 4096,
    seed: int = 0,
) -> Prototypes:
    """Train one prototype per language from the full text of all labelled documents.

    Rows with a null label or no letters are ignored, and duplicate rows each contribute. Empty input yields no
    languages. Only summed vectors are shuffled. Raises ValueError for more than ``MAX_LANGUAGES`` distinct labels.
    """

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for totals in _sum_trigrams_by_language(batches):
            for label, trigrams in totals.items():
                indices, [vector] = np.arange(
                    dimensions, dtype=np.int32
                ), _encode_texts([trigrams], dimensions, seed)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(label, dimensions),
                        "dimension": indices,
                        "value": vector,
                    }
                )

    ship_library(docs.sparkSession)
    labelled = docs.select(
        *alias_columns(lang=F.col(lang).cast("string"), text=text_bytes(text))
    ).dropna()
    prototype_rows = (
        labelled.mapInArrow(
            bundle_by_language, "lang string, dimension int, value long"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"column {lang} has more than {MAX_LANGUAGES} different labels"
        )
    prototype_rows = [row for row in prototype_rows if any(row.vector)]
    vectors = np.array([row.vector for row in prototype_rows], np.int64).reshape(
        -1, dimensions
    )
    return Prototypes(tuple(row.lang for row in prototype_rows), vectors, seed)


def identify_language(
    docs: DataFrame, prototypes: Prototypes, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the nearest prototype's language and its cosine similarity, floored at 0.

    Predictions use only the full text, ignoring case, digits and punctuation. The result is ``und`` and 0 if the text
    is null or has no letters, or if no language was learned. Ties go to the language that sorts first. Rows are
    scored independently, so duplicates get identical results and empty input yields empty output.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    unit_prototypes = (
        prototypes.vectors / np.linalg.norm(prototypes.vectors, axis=1, keepdims=True)
    ).T
    seed = prototypes.seed

    def predict_batch(values: pa.Array) -> pa.Array:
        text_trigrams = [_extract_trigrams(data) for data in values.to_pylist()]
        profiles = _encode_texts(text_trigrams, len(unit_prototypes), seed).astype(
            np.float64
        )
        norms = np.linalg.norm(profiles, axis=1)
        cosines = (profiles @ unit_prototypes / np.maximum(norms, 1)[:, None]).round(9)
        # The last column is "undetermined", selected only if the text has no letters or no language was learned.
        best = np.column_stack([cosines, np.where(norms > 0, -np.inf, np.inf)]).argmax(
            axis=1
        )
        columns = [
            pa.array(labels[best], pa.string()),
            pa.array(cosines.max(axis=1, initial=0.0)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = map_in_batches(
        docs.sparkSession,
        text_bytes(text),
        predict_batch,
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame,
    prototypes: Prototypes,
    text: str = "text",
    min_score: float | None = None,
) -> DataFrame:
    """Return the rows of ``identify_language`` with an identified language and a score of at least ``min_score``.

    ``min_score`` defaults to twice ``prototypes.chance_score``.
    Raises ValueError if the input is non-empty but no language was learned, since every row would be dropped.
    """
    if not prototypes.languages and not docs.isEmpty():
        raise ValueError(
            "no language was learned: label some documents that have letters"
        )
    min_score = 2 * prototypes.chance_score if min_score is None else min_score
    identified = identify_language(docs, prototypes, text)
    return identified.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _sum_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, Trigrams]]:
    """Sum trigram weights by label, flushing partial sums when they exceed the size limits and at end of input."""
    totals: dict[str, Trigrams] = {}
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            trigrams_by_label: dict[str, list[Trigrams]] = defaultdict(list)
            for row in batch[start:end].to_pylist():
                trigrams_by_label[row["lang"]].append(_extract_trigrams(row["text"]))
            for label, trigrams in trigrams_by_label.items():
                totals[label] = _merge_trigram_weights(
                    [totals[label], *trigrams] if label in totals else trigrams
                )
            if (
                len(totals) > MAX_LANGUAGES
                or sum(len(keys) for keys, _ in totals.values()) > _TALLIED_TRIGRAMS
            ):
                yield totals
                totals = {}
    yield totals


def _merge_trigram_weights(parts: Sequence[Trigrams]) -> Trigrams:
    if len(parts) == 1:
        return parts[0]
    keys, weights = map(np.concatenate, zip(*parts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, weights).astype(np.int64)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the normalized symbol, and whether the code point is a letter.

    Letters and combining marks are lowercased; everything else maps to a space.
    """
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)]
    )
    symbols = np.full(len(categories), _SPACE_CODE_POINT, np.int32)
    word_code_points = np.flatnonzero((categories == "L") | (categories == "M"))
    symbols[word_code_points] = [
        ord(chr(point).lower()[0]) for point in word_code_points.tolist()
    ]
    return symbols, categories == "L"


def _extract_trigrams(data: bytes) -> Trigrams:
    symbol_lookup, is_letter = _build_alphabet_tables()
    text = unicodedata.normalize("NFC", data.decode(errors="replace"))
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    if not is_letter[code_points].any():
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    symbols = symbol_lookup[code_points]
    symbols = symbols[
        np.append(
            True,
            (symbols[1:] != _SPACE_CODE_POINT) | (symbols[:-1] != _SPACE_CODE_POINT),
        )
    ]
    partial_counts = []
    for start in range(0, len(symbols) - 2, SLICE_SIZE):
        chunk = symbols[start : start + SLICE_SIZE + 2].astype(np.int64)
        keys = (chunk[:-2] << _LETTER_BITS | chunk[1:-1]) << _LETTER_BITS | chunk[2:]
        partial_counts.append(np.unique(keys, return_counts=True))
    keys, counts = _merge_trigram_weights(partial_counts)
    return keys, np.frexp(counts)[1]


def _letter_vector(point: int, rotation: int, dimensions: int, seed: int) -> np.ndarray:
    random_bytes = np.frombuffer(
        hashlib.shake_128(f"{seed}:{point}".encode()).digest(dimensions), np.int8
    )
    return np.roll(random_bytes >> 7 | 1, rotation)


@lru_cache(1 << 16)
def _letter_bits(point: int, rotation: int, dimensions: int, seed: int) -> bytes:
    """Return the bit-packed letter vector, zero-padded to a multiple of 64 bits."""
    bits = np.packbits(_letter_vector(point, rotation, dimensions, seed) < 0).tobytes()
    return bits + bytes(-len(bits) % 8)


def _bind_trigrams(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode each trigram as a row of 64-bit words. ``_NO_TRIGRAM`` is encoded as all zeros."""
    vectors = np.zeros((len(trigrams), math.ceil(dimensions / 64)), np.uint64)
    for rotation in range(3):
        code_points, inverse = np.unique(
            trigrams >> rotation * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        letter_bits = b"".join(
            [
                _letter_bits(point, rotation, dimensions, seed)
                for point in code_points.tolist()
            ]
        )
        vectors ^= (
            np.frombuffer(letter_bits, np.uint64)
            .reshape(len(code_points), -1)
            .take(inverse, axis=0)
        )
    vectors[trigrams == _NO_TRIGRAM] = 0
    return vectors


def _encode_texts(texts: Sequence[Trigrams], dimensions: int, seed: int) -> np.ndarray:
    """Return one profile per text: the weighted sum of its trigram vectors."""
    stacks, text_ids, exponents = _stack_trigrams(texts)
    negative_counts = np.zeros((len(texts), dimensions), np.int64)
    for text_id, exponent, counts in zip(
        text_ids.tolist(),
        exponents.tolist(),
        _count_negatives_by_stack(stacks, dimensions, seed),
    ):
        negative_counts[text_id] += (
            counts.astype(np.int64) << exponent if exponent else counts
        )
    return (
        np.array([weights.sum() for _, weights in texts])[:, None] - 2 * negative_counts
    )


def _stack_trigrams(
    texts: Sequence[Trigrams],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose weights into powers of two and group trigrams into fixed-size stacks by text and exponent.

    Returns:
        The padded stacks, and the text index and exponent of each stack.
    """
    keys, weights = map(np.concatenate, zip(*texts))
    is_bit_set = [
        weights & 1 << exponent > 0
        for exponent in range(int(weights.max(initial=1)).bit_length())
    ]
    exponents, key_indices = np.nonzero(is_bit_set)
    text_ids = np.repeat(
        np.arange(len(texts)), [len(text_keys) for text_keys, _ in texts]
    )[key_indices]
    run_offsets = get_run_offsets(exponents, text_ids)
    slots = (
        np.arange(len(key_indices)) - np.repeat(run_offsets[:-1], np.diff(run_offsets))
    ) % _TRIGRAMS_PER_STACK
    is_stack_start = slots == 0
    stacks = np.full(
        (np.count_nonzero(is_stack_start), _TRIGRAMS_PER_STACK), _NO_TRIGRAM
    )
    stacks[np.cumsum(is_stack_start) - 1, slots] = keys[key_indices]
    return stacks, text_ids[is_stack_start], exponents[is_stack_start]


def _count_negatives_by_stack(
    stacks: np.ndarray, dimensions: int, seed: int
) -> Iterator[np.ndarray]:
    """For each stack, yield the number of its trigram vectors that are -1 in each dimension."""
    for start in range(0, len(stacks), _STACKS_PER_BINDING):
        unique_keys, inverse = np.unique(
            stacks[start : start + _STACKS_PER_BINDING], return_inverse=True
        )
        vectors = _bind_trigrams(unique_keys, dimensions, seed)
        inverse = inverse.reshape(-1, _TRIGRAMS_PER_STACK)
        for offset in range(0, len(inverse), _STACKS_PER_COUNT):
            yield from _count_bits(
                vectors.take(inverse[offset : offset + _STACKS_PER_COUNT].T, axis=0)
            )[:, :dimensions]


def _count_bits(words: np.ndarray) -> np.ndarray:
    """Compute a positional popcount along the first axis, which must have length 2**n - 1, using an adder tree.

    ``bit_planes`` holds the partial sums in bit-sliced form. Each step adds one half of the sums to the other,
    consuming one remaining row per addition as the carry-in.
    """
    half = len(words) // 2 + 1
    bit_planes = [words[:half]]
    remaining = words[half:]
    while half := half // 2:
        carry = remaining[:half]
        remaining = remaining[half:]
        for i, plane in enumerate(bit_planes):
            left, right = plane[:half], plane[half:]
            is_odd = left ^ right
            bit_planes[i], carry = is_odd ^ carry, left & right | is_odd & carry
        bit_planes.append(carry)
    counts = 0
    for [plane] in reversed(bit_planes):
        counts = counts + counts + np.unpackbits(plane.view(np.uint8), axis=-1)
    return counts
