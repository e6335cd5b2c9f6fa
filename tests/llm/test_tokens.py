import base64
import random
import sys
import unicodedata
from hashlib import sha256
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kitwright.llm.queries import compute_token_digests
from kitwright.llm.tokens import StreamDecoder, Vocabulary, decode, encode, round_trip
from kitwright.llm.transducer import Transducer
from kitwright.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpus import (
    preserves_input_columns,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks(),
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(merges)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", max_size=40), max_size=4),
    st.sampled_from([4, 1000]),
)
def test_transducer_matches_reference_bpe_for_any_ranks_and_table_size(
    tokens, texts, max_arcs
):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = Transducer(ranks, max_arcs)

    for text in texts:
        assert transducer.encode(text.encode()) == reference_bpe_merge(
            text.encode(), ranks
        )


def test_lookahead_is_bounded_for_long_inputs(vocabulary, expected_ids):
    transducer = Transducer(vocabulary.ranks())
    words = [
        "a" * 20_000,
        "".join(random.Random(1).choices("aeinrst", k=20_000)),
        "-" * 20_000,
    ]

    assert [transducer.encode(word.encode()) for word in words] == list(
        map(expected_ids, words)
    )
    assert transducer.lookahead() <= 2 * max(map(len, vocabulary.ranks()))


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
            )
        ).map(bytes)
    )
)
def test_stream_decoding_matches_one_shot_decoding_for_any_chunking(chunks):
    decoder = Utf8StreamDecoder()

    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_token(vocabulary):
    decoder = StreamDecoder(vocabulary)
    ranks = vocabulary.ranks()

    assert [decoder.feed([ranks[bytes([byte])]]) for byte in "a🙂".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
    ]
    assert (decoder.feed([]), decoder.feed([ranks[b"\xf0"]]), decoder.finish()) == (
        "",
        "",
        "�",
    )


def test_digests_match_tiktoken(spark, corpus, corpus_dir, expected_ids):
    def reference_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert to_multiset(compute_token_digests(spark, corpus_dir)) == to_multiset(
        [(id, *reference_digests(text or "")) for id, text, *_ in corpus]
    )


def test_all_assigned_unicode_characters_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids
):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(assigned_chars),
        "".join(f"a{c} {c}1 {c}." for c in assigned_chars[:12_000]),
        "<|endoftext|> it's  \n\n x ",
    ]

    rows = (
        decode(encode(make_numbered_documents(spark, texts), vocabulary), vocabulary)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.token_ids, row.decoded) for row in rows] == [
        (expected_ids(text), text) for text in texts
    ]


def test_invalid_ids_and_bytes_become_replacement_characters(
    spark, vocabulary, expected_ids
):
    token_ids_df = make_df(
        spark,
        "token_ids array<long>",
        [(None,), ([],), ([None, *expected_ids("a"), -1, 2**40],)],
    )
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )

    assert [row.decoded for row in decode(token_ids_df, vocabulary).collect()] == [
        "",
        "",
        "�a��",
    ]
    assert round_trip(invalid_utf8_df, vocabulary).first().decoded == "a�"


def test_round_trip_preserves_input_columns_and_handles_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(
        make_numbered_documents(spark, ["so"]), "token_ids", "decoded"
    )
    rows = round_trip(docs, vocabulary).collect()

    assert rows[0].decoded == "so" and preserves_input_columns(rows)
    assert round_trip(make_numbered_documents(spark, []), vocabulary).collect() == []


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")

    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary.load(str(tmp_path / "ranks"))
