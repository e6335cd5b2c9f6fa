import random
from collections import Counter

from kitwright.distributed.scratch import materialize
from kitwright.llm.topics import with_term_vectors, with_topics
from tests.llm.corpus import (
    documents,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def assign_topics(docs):
    return with_topics(materialize(with_term_vectors(docs)))


def generate_topic_rows():
    """Yield documents on three subjects in two languages, with mostly language-specific and a few subject-specific words."""
    rng = random.Random(1)
    for id in range(600):
        words = rng.choices(generate_text(id % 2, 15).split(), k=80) + rng.choices(
            generate_text(10 + id % 3, 40).split(), k=15
        )
        yield id, " ".join(words), f"language {id % 2}"


def test_clusters_by_subject_not_language(spark):
    rows = assign_topics(documents(spark, generate_topic_rows())).collect()

    counts = Counter((row.topic, row.doc_id % 3) for row in rows)
    assert sum(
        max(counts[topic, subject] for subject in range(3)) for topic in range(8)
    ) >= 0.97 * len(rows)


def test_edge_case_topics_are_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(spark, [*generate_topic_rows(), *make_edge_case_rows()]),
        "topic",
        "term_vector",
    )

    rows = assign_topics(docs.coalesce(1)).collect()

    assert to_multiset(assign_topics(docs.repartition(5))) == to_multiset(rows)
    assert {row.topic for row in rows} <= set(range(8)) and preserves_input_columns(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_topics(documents(spark, [])).collect() == []
