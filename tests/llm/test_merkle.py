import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize
from kitwright.llm.bitmap_ranks import with_ranks
from kitwright.llm.merkle import compute_root_from_proof, leaf_digest, with_proofs
from kitwright.llm.queries import DOCUMENT_FIELDS, compute_proof_digests
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    preserves_input_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, make_df


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf(id, text, lang, source, n_chars=None):
    fields = [id, source, lang, n_chars, text]
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        ]
    )


def reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, proof in zip(positions, proofs):
            siblings, offset = sibling_groups[position // arity], position % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=16):
    """Yield each row with its position, subroot, root and proof, computed with a local sort."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf(*row))
    ):
        by_source[row[3]].append(row)
    groups = [
        by_source[name]
        for name in sorted(
            by_source, key=lambda name: [] if name is None else [name.encode()]
        )
    ]
    trees = [
        reference_tree([reference_leaf(*row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for position, (row, proof) in enumerate(zip(group, proofs)):
            yield row, position, subroot, root, proof + subroot_proof


def reference_digests(rows, get_received_text):
    for row, _, subroot, root, proof in reference_manifest(rows):
        computed_root = reference_leaf(row[0], get_received_text(row), *row[2:])
        for left, right in proof:
            computed_root = digest(left, computed_root, right)
        yield row[0], reference_leaf(*row), subroot, root, digest(
            *map("".join, proof)
        ), computed_root, computed_root == root


def rank_rows(spark, rows):
    return with_ranks(
        materialize(make_df(spark, "group string, id long, serial long", rows)),
        ["serial"],
    )


def reference_ranks(rows):
    groups = {
        name: sorted(row for row in rows if row[0] == name)
        for name in {row[0] for row in rows}
    }
    return [
        (*row, rank, len(group))
        for group in groups.values()
        for rank, row in enumerate(group)
    ]


def test_ranks_dense_and_sparse_ids_without_window_function(scattered):
    rng = random.Random(1)
    ids_by_group = {
        "dense": range(-4200, 4200),
        "sparse": {rng.randrange(-(2**63), 2**63) for _ in range(200)}
        | {-(2**63), -1, 0, 63, 64, 2**63 - 1},
        "gaps": rng.sample(range(2**21), 2000),
        "alone": [5],
    }
    rows = [
        (name, id, 0) for name, group_ids in ids_by_group.items() for id in group_ids
    ]

    ranked_df = rank_rows(scattered, rng.sample(rows, len(rows)))

    assert to_multiset(ranked_df) == to_multiset(reference_ranks(rows))
    assert "Window" not in get_final_plan(ranked_df)


def test_duplicate_ids_get_distinct_ranks(scattered):
    ids = [*[70] * 500, *range(200), 3, 5000, 5000]
    rows = [("ab"[serial % 7 == 0], id, serial) for serial, id in enumerate(ids)]

    assert to_multiset(rank_rows(scattered, rows)) == to_multiset(reference_ranks(rows))


def test_trees_of_varying_height_match_reference(scattered):
    sizes = {None: 4, "": 1, "Z": 2, "a": 3, "é": 9, "￮": 10, "🙂": 28}
    rows = [
        (id * 3, f"text {id}", "aa", source)
        for source, size in sizes.items()
        for id in range(size)
    ]
    docs = documents(scattered, rows).withColumn("leaf", leaf_digest(DOCUMENT_FIELDS))

    proofs_df = with_proofs(
        with_conflicting_columns(docs, "root", "proof", "index", "digest", "width"),
        arity=3,
    )

    result = proofs_df.withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    actual = [
        (row[:4], row.position, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(list(reference_manifest(rows, arity=3)))
    assert all(row.folded == row.root for row in result) and preserves_input_columns(
        result, "position"
    )


def test_only_modified_rows_fail_verification(spark, corpus):
    def get_received_text(row):
        # Simulate data corruption.
        return [row[1], f"{row[1]}!", None][(row[0] or 0) % 3]

    docs = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, received_text string",
        [(*row, None, get_received_text(row)) for row in corpus],
    )

    result = compute_proof_digests(docs).collect()

    assert to_multiset(result) == to_multiset(
        list(reference_digests(corpus, get_received_text))
    )
    assert sum(row.verified for row in result) == sum(
        get_received_text(row) == row[1] for row in corpus
    )


def test_single_leaf_is_the_root(spark):
    docs = documents(spark, [(None, None, None, None)]).withColumn(
        "received_text", F.col("text")
    )

    leaf = digest("-----")
    assert to_multiset(compute_proof_digests(docs)) == to_multiset(
        [(None, leaf, leaf, leaf, digest(), leaf, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_proof_digests(
            documents(spark, []).withColumn("received_text", F.col("text"))
        ).collect()
        == []
    )


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError):
        with_proofs(documents(spark, []), arity=1)
