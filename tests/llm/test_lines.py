from collections import defaultdict

from pyspark.sql import functions as F

from kitwright.llm.lines import ReprintCriteria, remove_boilerplate, find_frequent_lines
from kitwright.llm.queries import remove_document_boilerplate, read_table
from kitwright.llm.sql import DOCUMENTS_WITHOUT_BOILERPLATE_SQL
from tests.llm.corpus import (
    documents,
    query_duckdb,
    preserves_input_columns,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cases = [
        ((1, "Menu\nown\nown\n\nMenu", None, "a"), ("own\nown\n", 5, 2)),
        ((2, " Menu\r\nown\r\n", None, "b"), ("own\r\n", 3, 1)),
        ((3, "Menu\n\nmenu", None, ""), ("\nmenu", 3, 1)),
        ((3, "first\nMenu", None, "a"), ("first", 2, 1)),
        ((None, "own\nMenu", None, None), ("own", 2, 1)),
        ((5, "Menu", None, "a"), ("", 1, 1)),
        ((5, "Menu", None, "a"), ("", 1, 1)),
        ((6, "", None, "c"), ("", 0, 0)),
        ((None, None, None, "d"), (None, 0, 0)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "n_lines"
    )

    rows = remove_boilerplate(docs, min_sites=3).collect()

    actual = [(row.doc_id, row.text, row.n_lines, row.n_lines_removed) for row in rows]
    assert to_multiset(actual) == to_multiset(
        [(row[0], *expected) for row, expected in cases]
    )
    assert preserves_input_columns(rows)


def test_removes_only_lines_shared_with_other_pages_from_reprints(spark):
    article = f"{generate_text(1, 60)}\n{generate_text(2, 60)}"
    licence = generate_text(3, 80)
    cases = [(row, row[1]) for row in make_edge_case_rows()] + [
        ((30, licence, None, "a"), ""),
        ((31, "Menu", None, "a"), ""),
    ]
    for i, site in enumerate("abc"):
        unique_text = generate_text(10 + i, 100)
        edited = f"{article}\nSeen on {site}"
        cases += [
            ((40, f"Menu\n{article}", None, site), article),
            ((50 + i, edited, None, site), edited),
        ]
        # A page duplicated within one site still consists mostly of text unique to that site.
        cases += [
            ((60 + i, f"Menu\n{unique_text}\n{licence}", None, site), unique_text)
        ] * 2
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "line_bytes", "text_bytes"
    )

    rows = remove_boilerplate(docs, min_sites=3, reprints=ReprintCriteria()).collect()

    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(row[0], text) for row, text in cases]
    )
    assert preserves_input_columns(rows)
    assert {
        row.text
        for row in remove_boilerplate(docs, min_sites=3).collect()
        if row.doc_id == 40
    } == {""}


def test_preserves_reprints_of_any_length(spark):
    texts = ["a", "b\n\n\n \n\nc", "d" * 399, "e" * 400, generate_text(1, 2000)]
    rows = [
        (10 * i + site, text, None, f"site-{site}")
        for i, text in enumerate(texts)
        for site in range(10)
    ]

    cleaned = remove_boilerplate(documents(spark, rows), reprints=ReprintCriteria())

    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        [row[:2] for row in rows]
    )


def test_keeps_line_in_reprints_but_removes_it_from_quoting_pages(spark):
    article = generate_text(1, 20)
    unique_texts = [generate_text(2 + site, 60) for site in range(3)]
    cases = [
        (f"{unique_texts[site]}\n{article}", site, unique_texts[site])
        for site in range(3)
    ] + [(article, 0, article)] * 4
    docs = documents(
        spark,
        [
            (doc_id, text, None, f"site-{site}")
            for doc_id, (text, site, _) in enumerate(cases)
        ],
    )

    cleaned = remove_boilerplate(docs, min_sites=3, reprints=ReprintCriteria())

    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        [(doc_id, case[2]) for doc_id, case in enumerate(cases)]
    )


def test_query_matches_python_reference(spark, corpus, corpus_dir):
    sites_by_line = defaultdict(set)
    for _, text, _, source in corpus:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()] |= {source} - {None}

    def drop_frequent_lines(text):
        return "\n".join(
            text_line
            for text_line in text.split("\n")
            if not text_line.strip()
            or len(sites_by_line[text_line.encode().strip()]) < 10
        )

    actual = remove_document_boilerplate(spark, corpus_dir).select("doc_id", "text")

    assert to_multiset(actual) == to_multiset(
        [(doc_id, text and drop_frequent_lines(text)) for doc_id, text, *_ in corpus]
    )


def test_site_counts_are_exact_near_threshold(spark):
    # Line n appears on n sites unique to it, far more than a small HyperLogLog sketch can count exactly.
    lines = spark.range(1, 700).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("n")
    )
    lines = lines.withColumn("site", F.xxhash64("line", "n"))
    estimates = (
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 7)))
        .collect()
    )

    rows = find_frequent_lines(lines, 300, sketch_bits=7).collect()

    assert any((estimate >= 300) != (line >= 300) for line, estimate in estimates)
    assert sorted(row.line for row in rows) == list(range(300, 700))
    assert {row.is_exact for row in rows} == {True, False}
    assert all(row.sites == row.line for row in rows if row.is_exact)


def test_query_matches_sql_reference(spark, corpus_dir):
    rows = remove_document_boilerplate(spark, corpus_dir).collect()

    assert to_multiset(rows) == to_multiset(
        query_duckdb(
            DOCUMENTS_WITHOUT_BOILERPLATE_SQL, documents=read_table(spark, corpus_dir)
        )
    )
    assert any(row.n_lines_removed for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_numbered_documents(spark, [])).collect() == []
    assert (
        remove_boilerplate(
            make_numbered_documents(spark, []), reprints=ReprintCriteria()
        ).collect()
        == []
    )
