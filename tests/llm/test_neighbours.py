import pytest
from pyspark.sql import functions as F

from kitwright.llm.neighbours import with_next_text
from kitwright.llm.queries import get_neighbouring_texts, compute_version_similarities
from tests.llm.corpus import (
    documents,
    write_input_folder,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def likeness(first, other):
    first, other = [set(text.split("\n")) - {""} for text in (first, other)]
    return len(first & other) / len(first | other) if first | other else 1.0


@pytest.mark.parametrize(
    ("rows", "following"),
    [
        ([], []),
        ([(1, "a")], ["a"]),
        ([(2, "a"), (1, "b"), (1, "b"), (None, "c")], ["b", "b", "c", "a"]),
    ],
)
def test_every_row_has_a_next_text(scattered, rows, following):
    paired_df = with_next_text(
        with_conflicting_columns(documents(scattered, rows), "place")
    )

    assert to_multiset(paired_df) == to_multiset(
        [(*row, text) for row, text in zip(rows, following)]
    )


def test_similarities_match_paragraph_jaccard_including_long_texts(scattered, tmp_path):
    paragraphs = [generate_text(seed, 30) for seed in range(6000)]
    texts = [
        None,
        "",
        "\n".join(paragraphs),
        "\n".join(paragraphs[3:]),
        *paragraphs[:2],
        "\n".join(paragraphs[:4]),
    ]
    paired_df = get_neighbouring_texts(
        scattered,
        write_input_folder(
            tmp_path, documents=make_numbered_documents(scattered, texts)
        ),
    )

    result_df = compute_version_similarities(
        paired_df.withColumn("edited", F.concat("text", F.lit("\nadded")))
    )

    filled_texts = [text or "" for text in texts]
    expected = [
        (id, likeness(text, f"{text}\nadded"), likeness(text, filled_texts[id - 1]))
        for id, text in enumerate(filled_texts)
    ]
    assert to_multiset(
        result_df.select("doc_id", "near_edited", "near_next")
    ) == to_multiset(expected)
