import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitwright.llm.bwt import merge_transforms, find_repeated_runs, build_suffix_array
from kitwright.llm.queries import compute_repeat_removal_digests
from kitwright.llm.repeats import _segment_batches, _Level, remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    preserves_input_columns,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

SHARDS = st.lists(
    st.lists(st.integers(1, 3), max_size=60).map(lambda symbols: [*symbols, 0]),
    min_size=1,
    max_size=4,
)


def reference_remove_repeats(texts, window):
    """Yield the removed spans and remaining bytes of each text, computed by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [
            hash(data[offset : offset + window])
            for offset in range(len(data) - window + 1)
        ]
        for data in encoded_texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for data, hashes in zip(encoded_texts, hashes_by_text):
        keep_mask = bytearray(b"\1" * len(data))
        for offset in [
            offset
            for offset, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
        ]:
            keep_mask[offset : offset + window] = bytes(window)
        yield [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def run_remove_repeats(docs, **options):
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in remove_repeated_substrings(docs, **options).collect()
    ]


@settings(deadline=None)
@given(SHARDS, st.integers(1, 90))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    suffix_arrays = [build_suffix_array(np.array(shard)) for shard in shards]
    assert [list(sa) for sa in suffix_arrays] == [
        sorted(range(len(shard)), key=lambda offset: shard[offset:]) for shard in shards
    ]

    interleave, lcp = merge_transforms(
        [np.array(shard)[sa - 1] for shard, sa in zip(shards, suffix_arrays)], depth
    )

    prefixes = [
        (shard * (depth + 1))[offset : offset + depth]
        for shard, sa in zip(shards, suffix_arrays)
        for offset in sa
    ]
    assert list(interleave) == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    for prefix_length, (previous, current) in zip(lcp[1:], pairwise(interleave)):
        assert prefix_length == len(
            commonprefix([prefixes[previous], prefixes[current]])
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=50), st.sampled_from([1, 1, 2])), min_size=1
    ),
    st.integers(1, 12),
)
def test_repeated_windows_are_found_across_shards(strings, window):
    windows = {
        (n, offset): text[offset : offset + window]
        for n, (text, _) in enumerate(strings)
        for offset in range(len(text) - window + 1)
    }
    counts = Counter(
        substring for (n, _), substring in windows.items() for _ in range(strings[n][1])
    )

    runs = find_repeated_runs(
        [text.encode() for text, _ in strings],
        np.array([n for _, n in strings]),
        window,
        40,
    )

    actual = [
        (n, offset)
        for n, start, end in zip(*runs)
        for offset in range(start, end - window + 1)
    ]
    assert actual == [
        position for position, substring in windows.items() if counts[substring] > 1
    ]


def test_digests_match_brute_force(spark, corpus, corpus_dir):
    results = reference_remove_repeats([text for _, text, *_ in corpus], 200)
    expected = [
        (
            id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (id, text, *_), (spans, kept_bytes) in zip(corpus, results)
    ]

    assert to_multiset(
        compute_repeat_removal_digests(spark, corpus_dir)
    ) == to_multiset(expected)


def test_repeat_removal_boundary_cases(spark):
    rng = random.Random(1)
    full_window, too_short, split_text = [
        "".join(rng.choices("abcdef", k=length)) for length in (200, 199, 300)
    ]
    cases = {
        f"1{full_window}2": ([(1, 201)], b"12"),
        f"3{full_window}{full_window}4{full_window}": ([(1, 401), (402, 602)], b"34"),
        f"5{too_short}6": ([], f"5{too_short}6".encode()),
        f"7{too_short}é": ([(1, 201)], b"7\xa9"),
        f"8{too_short}è": ([(1, 201)], b"8\xa8"),
        split_text: ([], split_text.encode()),
        split_text[:150]: ([], split_text[:150].encode()),
        split_text[150:]: ([], split_text[150:].encode()),
        "x" * 200: ([], b"x" * 200),
        "y" * 201: ([(0, 201)], b""),
        "<" + "uvw" * 40_000 + ">": ([(1, 120_001)], b"<>"),
    }

    rows = remove_repeated_substrings(
        with_conflicting_columns(
            make_numbered_documents(spark, cases), "kept", "removed_spans"
        )
    ).collect()

    assert {
        row.text: (list(map(tuple, row.removed_spans)), row.kept) for row in rows
    } == cases
    assert preserves_input_columns(rows)


@pytest.mark.parametrize(("window", "anchor_bytes"), [(200, 400), (9, 60)])
def test_splitting_skewed_anchors_preserves_result(spark, window, anchor_bytes):
    passage = generate_text(0, 60)
    line = generate_text(1, 12)
    texts = [
        f"{generate_text(n, 30)} {[passage, line, line * 9][n % 3]} {generate_text(-n - 1000, 30)}"
        for n in range(2, 90)
    ]
    texts += [
        *texts[:9],
        *[f"{n}{'to and fro ' * n}{n}" for n in range(15, 45)],
        f"{generate_text(-1, 90)}|" * 3,
    ]
    docs = documents(
        spark, [(None if n % 2 else n // 4, text) for n, text in enumerate(texts)]
    )

    assert to_multiset(
        run_remove_repeats(docs, window=window, anchor_bytes=anchor_bytes)
    ) == to_multiset(list(reference_remove_repeats(texts, window)))


@pytest.mark.parametrize("anchor_length", [32, 179, 198, 200])
def test_periodic_text_yields_few_segments_covering_each_window_once(anchor_length):
    data = b"to and fro " * 9000
    batch = pa.record_batch(
        {"id_key": [1], "text_key": [2], "copies": [3], "data": [data]}
    )

    [segments] = _segment_batches([batch], _Level(200, anchor_length, 1000))

    assert len(segments) < 25
    window_offsets = [
        offset
        for segment in segments.to_pylist()
        for offset in range(
            segment["start"], segment["start"] + segment["length"] - 199
        )
    ]
    assert window_offsets == list(range(len(data) - 199))


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(make_numbered_documents(spark, [])) == []
