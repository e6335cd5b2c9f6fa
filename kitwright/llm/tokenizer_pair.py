"""Encode the same bytes with two tokenizers: A, a byte-level BPE, and B, a SentencePiece model.

Neither tokenizer merges a word with the following space, so texts are split before those spaces. Each distinct word
is tokenized once and reused until it is evicted from the worker's bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kitwright.llm.tasks import unpack_binary, pack_binary

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a ``tokenizers`` JSON file and of a SentencePiece model that prepends a space to the text."""

    byte_bpe: bytes = field(repr=False)
    piece_model: bytes = field(repr=False)

    @classmethod
    def load(
        cls, byte_bpe: str | None = None, piece_model: str | None = None
    ) -> TokenizerPair:
        """Read both tokenizer files on the driver, defaulting to the standard ones in ``$TOKENIZER_DIR``."""
        files = [
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
            for path, default in (
                (byte_bpe, DEFAULT_BYTE_BPE),
                (piece_model, DEFAULT_PIECE_MODEL),
            )
        ]
        return cls(*[file.read_bytes() for file in files])


class TokenTable:
    """Maps token ids to bytes, and exposes the token ``lengths`` and the smallest ``id_type`` that fits all ids."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = pa.array(tokens, pa.binary())
        self.lengths = pc.binary_length(self._tokens).to_numpy().astype(np.int64)
        self.id_type = np.min_scalar_type(len(tokens) - 1)

    def __len__(self) -> int:
        return len(self.lengths)

    def spell(self, ids: np.ndarray) -> bytes:
        return unpack_binary(self._tokens.take(ids), np.uint8)[0].tobytes()


class PairEncoder:
    """Encodes texts with both tokenizers. ``a`` and ``b`` are their token tables."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._byte_bpe = Tokenizer.from_buffer(pair.byte_bpe)
        self._byte_bpe.encode_special_tokens = True
        self._byte_bpe.no_truncation()
        self._byte_bpe.no_padding()
        self._piece_model = SentencePieceProcessor(model_proto=pair.piece_model)

        bpe_tokens = [
            self._byte_bpe.id_to_token(token_id) or ""
            for token_id in range(max(self._byte_bpe.get_vocab().values()) + 1)
        ]
        pieces = self._piece_model.id_to_piece(list(range(len(self._piece_model))))
        pre_tokenizer = self._byte_bpe.pre_tokenizer
        has_cross_word_piece = re.search(
            f"[^{_SENTENCEPIECE_SPACE}\0]{_SENTENCEPIECE_SPACE}", "\0".join(pieces)
        )
        if has_cross_word_piece or not (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        ):
            raise ValueError(
                "both tokenizers must start a new token at the space after a word"
            )
        self.a = TokenTable(
            [
                token.translate(_NON_PRINTABLE_BYTES).encode("latin-1", "replace")
                for token in bpe_tokens
            ]
        )
        self.b = TokenTable([_piece_to_bytes(piece) for piece in pieces])
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed A and B token ids of each binary text.

        A text gets no ids unless both encodings decode to exactly that text with a leading space.
        """
        data, text_offsets = unpack_binary(
            pc.binary_join_element_wise(b" ", texts, b""), np.uint8
        )
        word_offsets = _get_word_offsets(data, text_offsets)
        words = pack_binary(data, word_offsets).dictionary_encode()
        word_encodings = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        word_indices = words.indices.to_numpy()
        is_invalid_text = np.logical_or.reduceat(
            (pc.binary_length(word_encodings).to_numpy() == 0)[word_indices],
            text_word_offsets[:-1],
        )
        masked_indices = pa.array(
            word_indices, mask=np.repeat(is_invalid_text, np.diff(text_word_offsets))
        )
        ids, id_offsets = unpack_binary(word_encodings.take(masked_indices), np.int32)

        id_offsets = id_offsets[text_word_offsets]
        is_a = ids < len(self.a)
        a_indices = np.flatnonzero(is_a)
        a_offsets = np.searchsorted(a_indices, id_offsets)
        return (
            pack_binary(ids[a_indices].astype(self.a.id_type), a_offsets),
            pack_binary(
                (ids[np.flatnonzero(~is_a)] - len(self.a)).astype(self.b.id_type),
                id_offsets - a_offsets,
            ),
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        """Return each word's A ids followed by its B ids, encoding the word on a cache miss.

        B ids are offset by A's vocabulary size. A word that fails to round-trip gets no ids.
        """
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        encodings = list(map(self._cache.get, words))
        miss_indices = [i for i, ids in enumerate(encodings) if ids is None]
        # A text's last word may end in whitespace. Encode it alone so it cannot merge with the next word's space.
        isolated_indices = {
            i for i in miss_indices if words[i].decode(errors="replace")[-1].isspace()
        }
        for batch_indices in [
            [i for i in miss_indices if i not in isolated_indices],
            *zip(isolated_indices),
        ]:
            for i, ids in zip(
                batch_indices, self._encode_words([words[i] for i in batch_indices])
            ):
                encodings[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._cache[words[i]] = ids
        return pa.array(encodings, pa.binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one text for speed, falling back to one word at a time if the round trip fails."""
        data = b"".join(words)
        text = data.decode(errors="replace")
        a_ids = np.array(
            self._byte_bpe.encode(text, add_special_tokens=False).ids, np.int32
        )
        b_ids = np.array(self._piece_model.encode(text[1:]), np.int32)
        if not self.a.spell(a_ids) == self.b.spell(b_ids) == data:
            return (
                [ids for word in words for ids in self._encode_words([word])]
                if words[1:]
                else [b""]
            )
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64))
        word_indices = np.searchsorted(
            word_ends,
            np.concatenate(
                [self.a.lengths[a_ids].cumsum(), self.b.lengths[b_ids].cumsum()]
            ),
        )
        ids = np.concatenate([a_ids, b_ids + len(self.a)])[
            np.argsort(word_indices, kind="stable")
        ]
        return (
            pack_binary(ids, np.append(0, np.bincount(word_indices).cumsum()))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


@lru_cache(1)
def encoder_of(pair: TokenizerPair) -> PairEncoder:
    """Return the worker's encoder, which is reused across tasks along with its cache."""
    return PairEncoder(pair)


def _piece_to_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes.fromhex(piece[3:5])
    return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()


def _get_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the text boundaries and of each space that neither follows whitespace nor ends a text."""
    space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
    previous_bytes = data[space_offsets - 1]
    is_after_multibyte_space = np.isin(
        data[space_offsets - 2].astype(np.int32) << 8 | previous_bytes,
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = (previous_bytes > ord(" ")) & ~is_after_multibyte_space
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
