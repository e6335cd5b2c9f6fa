"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

Encoding and decoding each take a single pass with no shuffle. Each Python worker keeps one tokenizer, whose
transducer and cache of frequent pieces grow with the input, up to fixed size limits.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.llm.frames import with_struct_fields
from kitwright.llm.tasks import SLICE_SIZE, map_in_batches, text_bytes
from kitwright.llm.transducer import Transducer
from kitwright.llm.utf8 import Utf8StreamDecoder

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_DECODE_CHUNK_SIZE = 1 << 14
# With the default pattern, a space after a word always starts a new piece, so it is a safe split point.
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")

Cache = TypeVar("Cache", bound=dict)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its id per line) and its split pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file on the driver, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        vocabulary = cls(file.read_bytes(), pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise ValueError(f"{file} lacks a token for some single bytes")
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_file.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }


class _PieceIdCache(dict):
    """Maps a piece of text to its token ids, packed as 32-bit integers and computed on a cache miss."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks()
        self._transducer = Transducer(self._ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece found in the vocabulary encodes as that single token, even if no merge sequence produces it.
        ids = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(1)
def _get_worker_cache(kind: type[Cache], vocabulary: Vocabulary) -> Cache:
    """Return the worker's cache. Only the last one used is kept, so memory does not accumulate across job steps."""
    return kind(vocabulary)


@lru_cache(1)
def _build_token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing U+FFFD entry for unknown ids."""
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens.get(token_id, unknown_token) for token_id in range(max(tokens) + 2)],
        pa.binary(),
    )


class _TokenCountCache(dict):
    """Maps a word to its token count when prefixed with a space. Uses ``tiktoken``, which is faster for counting."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pattern = vocabulary.pattern
        ranks = vocabulary.ranks()
        self._encode = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._is_standard = pattern == SPLIT_PATTERN

    def __missing__(self, word: str) -> int:
        count = len(self._encode(f" {word}"))
        if len(word) <= _MAX_CACHED_PIECE_LENGTH:
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        first, *words = _SPACE_AFTER_WORD.split(text) if self._is_standard else [text]
        return len(self._encode(first)) + sum(map(self.__getitem__, words))


class StreamDecoder:
    """Decodes token ids incrementally, buffering an incomplete character until a later token completes it."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = _build_token_bytes(vocabulary)
        self._characters = Utf8StreamDecoder()

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next token ids and return any complete characters."""
        ids = np.asarray(ids, np.int64)
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return self._characters.feed(
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )

    def finish(self) -> str:
        """Flush the buffer and reset the decoder for the next text."""
        return self._characters.finish()


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    piece_cache = _get_worker_cache(_PieceIdCache, vocabulary)
    pattern = regex.compile(vocabulary.pattern)
    ids, offsets = array("i"), [0]
    for data in texts.to_pylist():
        text = data.decode(errors="replace")
        if len(text) <= SLICE_SIZE:
            ids.frombytes(
                b"".join(
                    map(
                        piece_cache.__getitem__, pattern.findall(text, concurrent=False)
                    )
                )
            )
        else:
            # Iterate lazily: a list of all pieces would use ten times as much memory as the text.
            for match in pattern.finditer(text, concurrent=False):
                ids.frombytes(piece_cache[match[0]])
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(ids, np.int32)
    )


def _decode_id_lists(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    decoder, texts = StreamDecoder(vocabulary), []
    for id_list in id_lists:
        ids = id_list.values.fill_null(-1).to_numpy() if id_list.is_valid else []
        chunks = [
            decoder.feed(ids[start : start + _DECODE_CHUNK_SIZE])
            for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
        ]
        texts.append("".join([*chunks, decoder.finish()]))
    return pa.array(texts, pa.string())


def count_tokens_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Count the tokens that ``encode`` would produce for each binary text in a batch. Runs inside a task."""
    count_cache = _get_worker_cache(_TokenCountCache, vocabulary)
    return pa.array(
        [
            count_cache.of_text(data.decode(errors="replace"))
            for data in texts.to_pylist()
        ],
        pa.int64(),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each text, without special tokens.

    Null or empty text yields an empty array, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so
    duplicate rows get identical ids and empty input yields empty output. Texts are never truncated, and an existing
    ``token_ids`` column is overwritten.
    """
    ids = map_in_batches(
        docs.sparkSession,
        text_bytes(text_col),
        lambda texts: _encode_texts(texts, vocabulary),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each array of token ids.

    A null or empty array yields an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    texts = map_in_batches(
        df.sparkSession,
        F.col(token_ids_col),
        lambda id_lists: _decode_id_lists(id_lists, vocabulary),
        "string",
    )
    return df.withColumn("decoded", texts)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one data exchange between the JVM and Python instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, _decode_id_lists(ids, vocabulary)], ["token_ids", "decoded"]
        )

    result_struct = map_in_batches(
        docs.sparkSession,
        text_bytes(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )
    return with_struct_fields(docs, result_struct, ["token_ids", "decoded"])
