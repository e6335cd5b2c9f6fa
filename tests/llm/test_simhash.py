import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kitwright.llm.queries import find_near_duplicate_groups
from kitwright.llm.simhash import (
    choose_block_size,
    drop_near_duplicates,
    group_near_duplicates,
    build_spanning_edges,
)
from tests.llm.corpus import (
    documents,
    preserves_input_columns,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63


def test_groups_match_brute_force(spark, corpus, corpus_dir):
    fingerprints = [(id, reference_fingerprint(text)) for id, text, *_ in corpus]
    components = reference_groups({value for _, value in fingerprints}, 4)

    def get_min_doc_id(value):
        return min(
            (
                id
                for id, other in fingerprints
                if other in components[value] and id is not None
            ),
            default=None,
        )

    assert any(len(group) > 1 for group in components.values())
    expected = [
        (id, f"{value:016x}", get_min_doc_id(value)) for id, value in fingerprints
    ]
    assert to_multiset(find_near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 1024), (4, 20), (0, 1024), (1, 5), (7, 1024)]
)
def test_finds_edges_at_hamming_threshold_but_not_beyond(spark, distance, block_rows):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            flip_bits(base, []),
            flip_bits(base, rng.sample(range(64), distance + rng.randint(0, 1))),
        }
    # Add a skewed bucket of fingerprints that share their first segment, with edges detectable only through it.
    skewed_base = rng.getrandbits(64)
    fingerprints |= {
        flip_bits(
            skewed_base, [*rng.sample(range(21, 28), 2), *rng.sample(range(42, 64), 4)]
        )
        for _ in range(200)
    }

    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )

    assert find_connected_components(
        fingerprints,
        build_spanning_edges(fingerprints_df, distance, block_rows).collect(),
    ) == reference_groups(fingerprints, distance)


def test_dense_group_yields_sparse_spanning_edges(spark):
    fingerprints = [flip_bits(0, bits) for bits in combinations(range(64), 2)]

    edges = build_spanning_edges(
        make_df(spark, "fingerprint long", [(value,) for value in fingerprints]), 4
    ).collect()

    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < 40 * len(fingerprints)


def test_oversized_tile_preserves_connected_components(spark):
    rng = random.Random(1)
    dense_group = {flip_bits(0, bits) for bits in combinations(range(21, 64), 2)}
    bases = [rng.getrandbits(43) << 21 for _ in range(400)]
    fingerprints = dense_group | {
        flip_bits(base, bits) for base in bases for bits in ([], [22, 23, 50, 51])
    }

    edges = build_spanning_edges(
        make_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
        4,
        1 << 16,
    ).collect()

    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, 4
    )


def test_block_size_scales_to_fit_random_signature_collisions():
    assert (
        choose_block_size(0, 4)
        == choose_block_size(10**8, 4)
        == choose_block_size(10**12, 0)
        == 1024
    )
    assert all(
        choose_block_size(count, 4) > 1.3 * count / 2**21
        for count in (10**9, 10**10, 10**11)
    )
    assert choose_block_size(10**13, 4) == choose_block_size(10**6, 63) == 1 << 16


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        (None, long_text),
        (9, long_text.upper().replace("É", "é").replace("Ü", "ü")),
        (7, long_text + " more"),
        (8, long_text),
    ]
    rows += [
        (7, second_text),
        (7, second_text),
        (None, third_text),
        (None, third_text),
        (4, None),
        (3, " "),
    ]

    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()

    assert to_multiset([row[:2] for row in deduplicated]) == to_multiset(
        [(7, long_text + " more"), (7, second_text), (None, third_text), (3, " ")]
    )
    assert (
        preserves_input_columns(deduplicated) and deduplicated[0].fingerprint == "mine"
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_numbered_documents(spark, [])).collect() == []
