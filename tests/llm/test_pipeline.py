import pytest

import corpus_pipeline
from kitwright.distributed.scratch import materialize
from tests.llm.corpus import (
    documents,
    write_input_folder,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

BOILERPLATE_NOTICE = "A made-up notice that every site carries."
CLEAN_ROWS = [
    (id, generate_text(id, 150), "aa", f"site-{id % 12}") for id in range(100, 300)
]
LONG_TEXT = generate_text(0, 3000)
INJECTED_CASES = {
    "no letters": (10, "12 34 56", "aa", "site-1"),
    "unknown script": (11, "совсем другое письмо", None, "site-1"),
    "only boilerplate": (12, BOILERPLATE_NOTICE, "aa", "site-2"),
    "original": (13, LONG_TEXT, None, "site-3"),
    "copy": (14, LONG_TEXT, "aa", "site-4"),
    "near copy": (15, f"{LONG_TEXT} ka", "aa", "site-5"),
}
DUPLICATE_ROWS = [
    (id, f"{generate_text(20, 90)}\n{generate_text(21, 90)}", "aa", f"site-{id % 12}")
    for id in range(20, 32)
]
ROWS = [
    (id, f"{BOILERPLATE_NOTICE}\n{text}", *rest)
    for id, text, *rest in CLEAN_ROWS + DUPLICATE_ROWS
] + [*INJECTED_CASES.values(), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def after(spark):
    """Return the output rows of each stage, keyed by stage name. Each stage's input also has extra, unused columns."""
    docs, stage_outputs = documents(spark, ROWS), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "score", "n_lines", "fingerprint", "topic", "selected", "token_ids"
        )
        docs = materialize(stage(spark, input_df, ""))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def ids(rows):
    return {row.doc_id for row in rows}


def test_intermediate_stages_return_document_columns(after):
    assert [list(rows[0].asDict()) for rows in after.values()][:-1] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4


def test_filters_drop_expected_rows_and_keep_clean_documents(after):
    def get_remaining_cases(stage):
        return [
            name for name, row in INJECTED_CASES.items() if row[0] in ids(after[stage])
        ]

    assert get_remaining_cases("language_id") == [
        "only boilerplate",
        "original",
        "copy",
        "near copy",
    ]
    assert get_remaining_cases("line_dedup") == ["original", "copy", "near copy"]
    assert get_remaining_cases("simhash_near_dedup") == ["original"]
    assert not {0, 1, 2} & ids(after["language_id"]) and all(
        row.lang for row in after["language_id"]
    )
    deduplicated = to_multiset(after["simhash_near_dedup"])
    assert (
        deduplicated >= to_multiset([(*row, len(row[1])) for row in CLEAN_ROWS])
        and max(deduplicated.values()) == 1
    )


def test_keeps_one_intact_copy_of_article_duplicated_across_sites(after):
    deduplicated = [
        row[:2]
        for row in after["simhash_near_dedup"]
        if row.doc_id in {id for id, *_ in DUPLICATE_ROWS}
    ]

    assert deduplicated == [DUPLICATE_ROWS[0][:2]]


def test_mix_is_subset_of_input_and_is_fully_tokenized(after):
    assert (
        to_multiset([])
        < to_multiset(after["source_mixing"])
        < to_multiset(after["simhash_near_dedup"])
    )
    assert to_multiset([row[:1] for row in after["byte_bpe"]]) == to_multiset(
        [row[:1] for row in after["source_mixing"]]
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0
        for row in after["byte_bpe"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, stage):
    rows = stage(spark, documents(spark, make_edge_case_rows()), "").collect()

    # The four texts without words form one duplicate group, and the duplicated row forms another.
    expected = {
        "line_dedup": [11],
        "simhash_near_dedup": [7],
        "source_mixing": range(1, 8),
        "byte_bpe": [11],
    }
    assert len(rows) in expected[name]


def test_end_to_end_run_matches_stage_by_stage_output(spark, after, tmp_path):
    input_dir = write_input_folder(
        tmp_path, documents=documents(spark, ROWS).repartition(2)
    )

    assert to_multiset(corpus_pipeline.run(spark, input_dir)) == to_multiset(
        after["byte_bpe"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_folder(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )


def test_keeps_one_copy_of_short_text_duplicated_across_sites(spark):
    docs = documents(
        spark,
        [(site, "A short made-up report.", "aa", f"site-{site}") for site in range(10)],
    )

    deduplicated_df = corpus_pipeline.drop_near_copies(
        spark, corpus_pipeline.strip_boilerplate(spark, docs, ""), ""
    )

    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(0, "A short made-up report.")]
    )


def test_corpus_without_language_labels_raises(spark):
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.keep_known_languages(
            spark, documents(spark, [row[:2] for row in CLEAN_ROWS]), ""
        )
