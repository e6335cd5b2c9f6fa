import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kitwright.llm import language
from kitwright.llm.language import (
    identify_language,
    filter_by_language_score,
    learn_prototypes,
)
from kitwright.llm.queries import predict_languages, read_table
from tests.llm.corpus import (
    documents,
    write_input_folder,
    preserves_input_columns,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

VOWELS = ("ae", "io", "u", "ya")
CONSONANTS = ("krz", "pft", "sch", "g")
TRAINING_ROWS = [
    (1, generate_text(1, 300, VOWELS), "vv"),
    (2, generate_text(2, 300, CONSONANTS), "cc"),
    (3, generate_text(3, 90, VOWELS), "vv"),
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return learn_prototypes(
        documents(
            spark,
            [
                *TRAINING_ROWS,
                (4, "unlabelled", None),
                (5, "123", "nn"),
                (6, None, "nn"),
            ],
        )
    )


def plain_profile(words, dimensions=4096):
    text = f" {words} "
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(text, text[1:], text[2:])).items():
        first, second, third = [
            language._letter_vector(ord(letter), 0, dimensions, 0) for letter in trigram
        ]
        profile += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return profile


def generate_ideographs(seed, length):
    """Generate random CJK text from a character set large enough that trigrams rarely repeat."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=length))
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_prototype_is_sum_of_bound_trigram_vectors(prototypes):
    assert prototypes.languages == ("cc", "vv")
    assert (
        prototypes.vectors[1]
        == plain_profile(TRAINING_ROWS[0][1]) + plain_profile(TRAINING_ROWS[2][1])
    ).all()


def test_score_is_cosine_similarity_over_full_text(spark, prototypes):
    texts = [
        generate_text(7, 12, CONSONANTS),
        "ae " * 400_000 + generate_text(8, 9_000, CONSONANTS),
    ]
    unit_prototype = prototypes.vectors[0] / np.linalg.norm(prototypes.vectors[0])
    similarities = [
        profile @ unit_prototype / np.linalg.norm(profile)
        for profile in map(plain_profile, texts)
    ]

    rows = identify_language(
        make_numbered_documents(spark, [*texts, f"12 {texts[0].upper()}!"]), prototypes
    ).collect()

    assert [row.lang_pred for row in rows] == ["cc"] * 3
    assert [row.score for row in rows] == pytest.approx(
        [*similarities, similarities[0]]
    )


@pytest.mark.parametrize("dimensions", [1, 64, 100])
def test_bit_count_encoding_matches_vector_sum(dimensions):
    texts = [
        generate_ideographs(length, length) for length in (1, 126, 127, 128, 254, 255)
    ]
    texts += [generate_text(seed, 5, VOWELS) for seed in range(600)] + ["a" * 70_000]

    profiles = language._encode_texts(
        [language._extract_trigrams(text.encode()) for text in ["", *texts]],
        dimensions,
        0,
    )

    assert not profiles[0].any()
    assert (profiles[1:] == [plain_profile(text, dimensions) for text in texts]).all()


def test_partial_trigram_sums_are_bounded_and_lossless(monkeypatch):
    monkeypatch.setattr(language, "_TALLIED_TRIGRAMS", 500)
    texts = [generate_ideographs(seed // 2, 200) for seed in range(12)]
    batches = [
        pa.record_batch({"lang": ["zh"], "text": [text.encode()]}) for text in texts
    ]

    partial_sums = [
        sums
        for by_language in language._sum_trigrams_by_language(batches)
        for sums in by_language.values()
    ]

    assert len(partial_sums) > 1 and max(len(keys) for keys, _ in partial_sums) <= 700
    assert (
        language._encode_texts(partial_sums, 64, 0).sum(axis=0)
        == sum(plain_profile(text, 64) for text in texts)
    ).all()


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = (
        predict_languages(spark, folder)
        .join(read_table(spark, folder), "doc_id")
        .filter("held_out")
        .collect()
    )

    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99


def test_handles_edge_case_rows_and_ignores_held_out_labels(
    spark, corpus, corpus_dir, tmp_path
):
    relabelled = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang, "other")
        for doc_id, text, lang, _ in corpus
    ]
    rows = predict_languages(spark, corpus_dir).collect()

    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in corpus
    ]
    assert to_multiset(
        [(row.doc_id, row.held_out, row.lang_pred == "und") for row in rows]
    ) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert to_multiset(
        predict_languages(
            spark, write_input_folder(tmp_path, documents=documents(spark, relabelled))
        )
    ) == to_multiset(rows)


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, prototypes):
    texts = [None, "", "42 - 7", "совсем другое письмо", "aeio", "aeio"]
    docs = with_conflicting_columns(
        make_numbered_documents(spark, texts), "lang_pred", "score"
    )

    rows = filter_by_language_score(docs, prototypes).collect()

    assert [(row.doc_id, row.lang_pred) for row in rows] == [(4, "vv"), (5, "vv")]
    assert preserves_input_columns(rows)


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])

    assert to_multiset(
        identify_language(docs, learn_prototypes(docs)).select("lang_pred", "score")
    ) == to_multiset([("a", 1.0)] * 2)


def test_empty_training_set_yields_undetermined_language(spark):
    empty_prototypes = learn_prototypes(make_numbered_documents(spark, []))

    assert (
        identify_language(
            make_numbered_documents(spark, []), empty_prototypes
        ).collect()
        == []
    )
    assert identify_language(
        make_numbered_documents(spark, ["text"]), empty_prototypes
    ).first()[-2:] == ("und", 0)
