"""Tests comparing phrase search, proximity search and contamination detection with pure-Python references."""

import random
import re

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    get_texts_by_id,
    documents,
    lowercase_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df
from tickertalk.llm.decontamination import compute_contamination
from tickertalk.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_minimal_spans(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return end <= len(words) and all(term in remaining for term in phrase)

    spans = [
        (start, start + len(phrase) + gap)
        for start in range(len(words))
        for gap in range(slop + 1)
    ]
    return [
        (a, b)
        for a, b in spans
        if contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_across_multiple_segments_and_blocks(
    spark, nothing_fits, tmp_path, slop
):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcde", k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    phrases = {" ".join(rng.choices("abcdez", k=rng.randint(1, 4))) for _ in range(60)}
    PositionalIndex.build(
        documents(spark, rows), f"{tmp_path}/index", segment_bytes=300
    )
    phrases_df = create_df(
        spark, "phrase string", [(phrase,) for phrase in [*phrases, *phrases, "", None]]
    )
    result_df = PositionalIndex.open(spark, f"{tmp_path}/index").search(
        phrases_df, slop, phrases_per_block=20
    )
    expected = [
        (phrase, doc_id, *span)
        for phrase in phrases
        for doc_id, text in rows
        for span in find_minimal_spans(text.split(), phrase.split(), slop)
    ]
    assert_same_rows(result_df, expected)


def test_contamination_with_injected_passages_and_edge_cases(spark):
    question = prose(1, 30)
    first = " ".join(question.split()[:9])
    second = " ".join(question.split()[9:18])
    benchmark_rows = [
        (10, question),
        (9, question),
        (9, question),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
        (None, "greater text"),
    ]
    rows = [
        (
            1,
            f"{prose(2, 20)} {question.replace(' ', ' - ').replace('a', 'A')} {prose(3, 20)}",
        ),
        (2, first),
        (3, second),
        (4, f"{first} {second} {prose(4, 3)} {first} {second}"),
        *make_edge_case_rows(),
    ]
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in benchmark_rows):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    expected = []
    for doc_id, words in (
        (doc_id, terms(text)) for doc_id, text in get_texts_by_id(rows).items()
    ):
        matched_positions, matched_item_ids = set(), set()
        for start, end in (
            (start, start + n)
            for n in (1, 2, 10)
            for start in range(len(words) - n + 1)
        ):
            if tuple(words[start:end]) in item_ids_by_ngram:
                matched_positions.update(range(start, end))
                matched_item_ids |= item_ids_by_ngram[tuple(words[start:end])] - {None}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    assert {row[0]: row[2] for row in expected if row[4]} == {
        1: 30,
        4: 36,
        9003: 1,
        9004: 1,
        9009: 2,
    }

    index = PositionalIndex.build(documents(spark, rows))
    assert_same_rows(
        compute_contamination(
            index,
            with_conflicting_columns(
                create_df(spark, BENCHMARK_SCHEMA, benchmark_rows)
            ),
        ),
        expected,
    )
    assert_same_rows(
        compute_contamination(index, create_df(spark, BENCHMARK_SCHEMA, [])),
        [(*row[:2], 0, [], False) for row in expected],
    )


def test_empty_input(spark):
    index = PositionalIndex.build(documents(spark, []))
    assert (
        compute_contamination(
            index, create_df(spark, BENCHMARK_SCHEMA, [(1, "a question")])
        ).collect()
        == []
    )
