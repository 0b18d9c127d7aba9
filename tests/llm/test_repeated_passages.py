"""Test suffix arrays and repeated-passage removal against brute-force reference implementations."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_edge_case_rows,
    get_texts_by_id,
    documents,
    mutate_text,
    prose,
)
from tickertalk.llm.repeated_passages import remove_repeated_passages
from tickertalk.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tickertalk.llm.tables import load


def brute_force_passage_dedup(rows, length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_covered in zip(data, covered) if not is_covered
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", covered)],
            kept_bytes,
        )
    return results


def collect_results_by_id(result_df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abababab", b"\0" * 9]), max_size=30
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    assert build_suffix_array(data).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffix_array = build_suffix_array(data, depth=17)
    prefixes = [text[start : start + 17] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, 17).tolist() == expected_lcp


def test_suffix_array_handles_shard_too_large_for_packed_keys():
    data = np.random.default_rng(0).integers(0, 40, 2**21 + 5, np.uint8)
    text = data.tobytes()
    suffix_array = build_suffix_array(data)
    assert all(
        text[a : a + 30] < text[b : b + 30]
        for a, b in zip(suffix_array[::97], suffix_array[1::97])
    )


def test_merge_runs_returns_all_but_earliest_occurrence():
    def make_run(**positions: tuple[int, int]) -> SortedRun:
        return SortedRun(
            np.array(list(positions), "S1"), np.array(list(positions.values()))
        )

    duplicates = merge_runs(
        [
            make_run(a=(5, 0), c=(2, 9)),
            make_run(b=(1, 1), c=(2, 3)),
            make_run(a=(4, 7), c=(3, 0), d=(0, 0)),
        ]
    )
    assert sorted(map(tuple, duplicates.tolist())) == [(2, 9), (3, 0), (5, 0)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_matches_brute_force_on_duplicates_skew_and_edge_cases(spark, shard_bytes):
    passage = prose(1, 60)
    boundary = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        (n, f"{prose(n + 5, n % 30)} {passage} {prose(n + 500, n % 7)}")
        for n in range(150, 0, -1)
    ]
    rows += [
        (200 + seed, mutate_text(prose(2, 900), seed, seed % 4)) for seed in range(12)
    ]
    rows += [
        (300, boundary),
        (301, f"<{boundary}>"),
        (302, boundary[:99]),
        (303, boundary[50:]),
        (304, "é" * 51),
        (305, "ab " * 4000),
    ]
    expected = brute_force_passage_dedup(rows + make_edge_case_rows(), 100)
    assert [expected[doc_id][1] for doc_id in range(300, 305)] == [
        [],
        [(1, 101)],
        [],
        [],
        [(2, 102)],
    ]
    assert (
        collect_results_by_id(
            remove_repeated_passages(
                documents(spark, rows + make_edge_case_rows()), shard_bytes=shard_bytes
            )
        )
        == expected
    )


def test_matches_brute_force_on_two_character_alphabet(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("a\0", [3, 1], k=rng.randrange(200))))
        for doc_id in range(-40, 40)
    ]
    assert collect_results_by_id(
        remove_repeated_passages(documents(spark, rows), 21, shard_bytes=2000)
    ) == brute_force_passage_dedup(rows, 21)


def test_matches_brute_force_on_sample_documents(spark, sample_data):
    docs_df = load(spark, sample_data, "documents")
    assert collect_results_by_id(
        remove_repeated_passages(docs_df)
    ) == brute_force_passage_dedup(docs_df.select("doc_id", "text").collect(), 100)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
