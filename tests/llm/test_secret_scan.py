"""Test secret detection against a pure Python reference. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.support import make_edge_case_rows, documents, prose
from tickertalk.llm.queries import secret_spans
from tickertalk.llm.secret_scan import (
    EntropyRule,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
HIGH_ENTROPY_SECRET = "q7Zt+Lm2Xv9Rb/Kc4Wy8NdG3hJ6s"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def known_shapes(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_column(spark, texts, column) -> list:
    return [
        row[1]
        for row in sorted(
            documents(spark, enumerate(texts)).select("doc_id", column).collect()
        )
    ]


def test_finds_known_patterns_at_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "Z9Y8X7W6", HEX_SECRET]
    texts = [
        "".join(rng.choices([*fragments, HEX_SECRET[:16], "abc"], k=rng.randrange(40)))
        for _ in range(400)
    ]
    texts += [
        "token=secret: abcdefghij",
        f"{HEX_SECRET} " * 1500,
        *(text for _, text in make_edge_case_rows()),
    ]
    detected_spans = evaluate_column(spark, texts, find_secrets("text"))
    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "entropy"]
        for spans in detected_spans
    ]
    assert pattern_spans == list(map(known_shapes, texts))
    assert {span.kind for spans in detected_spans for span in spans} == {
        "assign",
        "access",
        "hex",
        "entropy",
    }


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are synthetic.
    cases = [
        (
            f'😀 Token = "{HEX_SECRET}"',
            (1, 0, 1),
            "assign:2:51,hex:11:51",
            ",entropy:11:51",
        ),
        ("my_API_KEY: AKIAZ9Y8X7W6Z9Y8", (1, 1, 0), "assign:3:28,access:12:28", ""),
        ("password=1234567 secret=12345678", (1, 0, 0), "assign:17:32", ""),
        ("0" * 31 + "apikey=12345678", (1, 0, 1), "hex:0:32,assign:31:46", ""),
        ("token=secret: abcdefghij", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, enumerate(text for text, *_ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(map(tuple, secret_spans(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + entropy_spans,
        )
        for doc_id, (_, counts, pattern_spans, entropy_spans) in enumerate(cases)
    ]


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.ascii_letters[:size], k=rng.randint(20, 90)))
        for size in range(1, 53)
    ]
    expected = [
        max(entropy(text[start : start + 20]) for start in range(len(text) - 19))
        for text in texts
    ]
    assert evaluate_column(
        spark, texts, max_window_entropy("text", string.ascii_letters, 20)
    ) == pytest.approx(expected)


def test_entropy_rule_finds_unlabeled_keys_and_skips_allow_listed_strings(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/2024/quick-brown-fox_jumps/V",
        "3f2b8c1e-9d47-4a65-b0e3-7c5a1d9f8e26",
        f"sha384-{HIGH_ENTROPY_SECRET}",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
        "40817293650918273645091827",
    ]
    texts = [
        f"é {HIGH_ENTROPY_SECRET}.",
        "z" * 300 + HIGH_ENTROPY_SECRET + "z" * 300,
        prose(1, 5000),
        *benign_texts,
    ]
    detected_spans = [
        [tuple(span) for span in spans]
        for spans in evaluate_column(spark, texts, find_secrets("text"))
    ]
    assert detected_spans == [[("entropy", 2, 30)], [("entropy", 0, 628)], *[[]] * 7]
    assert all(
        evaluate_column(
            spark, benign_texts, find_secrets("text", EntropyRule(allow_list=()))
        )
    )


def test_random_key_recall_meets_minimum_for_each_alphabet(spark):
    # These keys are synthetic.
    letter_sets = [
        "abcdef",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters + "+/_-",
    ]
    min_recall = {20: 0.93, 24: 0.97, 32: 0.99}
    num_trials = 1000
    rng = random.Random(2)
    cases = [
        (letters + string.digits, length)
        for letters in letter_sets
        for length in min_recall
    ] * num_trials
    keys = ["".join(rng.choices(alphabet, k=length)) for alphabet, length in cases]
    hits = Counter()
    for (alphabet, length), spans in zip(
        cases, evaluate_column(spark, keys, find_secrets("text")), strict=True
    ):
        hits[alphabet, length] += ("entropy", 0, length) in map(tuple, spans)
    assert {
        case: count / num_trials
        for case, count in hits.items()
        if count / num_trials < min_recall[case[1]]
    } == {}


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    clean_texts = [text for _, text in make_edge_case_rows()]
    texts = [
        f'😀 token = "{HEX_SECRET}" and {HIGH_ENTROPY_SECRET}',
        HEX_SECRET,
        f"password: ab.{HEX_SECRET}.cd é",
        *clean_texts,
    ]
    expected = [
        '😀 token = "[SECRET]" and [SECRET]',
        "[SECRET]",
        "password: [SECRET] é",
        *clean_texts,
    ]
    assert evaluate_column(spark, texts, mask_secrets("text")) == expected
    assert evaluate_column(spark, [], mask_secrets("text")) == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_data, capsys):
    secret_spans(spark, sample_data).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
