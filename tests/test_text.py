"""Test the text functions against hand-computed results and Python's regular expressions.

All texts are synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tests.support.brute_force import whole_word_count
from tests.support.odd_data import TEXT_FRAGMENTS
from tests.support.tables import create_df
from tickertalk.functions import entities, labels, text, times
from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"place bigint, value {data_type}", enumerate(values))
    return [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ]


@pytest.mark.parametrize(
    "function, value, expected",
    [
        (
            entities.user_mentions,
            "/u/ann /u/Ann u/bob /u/jo-ann /u/josé",
            ["ann", "Ann", "jo", "josé"],
        ),
        (entities.user_mentions, None, []),
        (entities.community_mentions, "https://x.test/r/stocks/u/bob", ["stocks"]),
        (entities.urls, "see (https://x.test/a?b=1).", ["https://x.test/a?b=1)."]),
        (
            entities.urls,
            "https://x.test/a#top https://x.test/~me HTTP://X",
            ["https://x.test/a", "https://x.test/"],
        ),
        (
            entities.urls,
            "[https://x.test](https://x.test)",
            ["https://x.test](https://x.test)"],
        ),
        (entities.url_host, "https://WWW.X.test..:80/a", "www.x.test"),
        (entities.url_host, "https://.../a", ""),
        (
            DEFAULT_TRACKED_TERMS.ticker_mentions,
            "GME $GME gme FBI FB, AAPL aapl",
            ["GME", "GME", "FB", "AAPL"],
        ),
        (DEFAULT_TRACKED_TERMS.ticker_mentions, "\U0001d400GME 🚀AMC", ["AMC"]),
        (
            Tracked(tickers=["BRK", "BRK.B", "^X"]).ticker_mentions,
            "BRK.B BRKxB BRK ^X",
            ["BRK.B", "BRK", "^X"],
        ),
        (
            lambda value: text.keyword_count(value, "NVDA"),
            "$NVDA nvda NVDA_x Nvidia",
            2,
        ),
        (
            lambda value: text.keyword_count(value, "Elon"),
            "Elon's ELON elongated éElon",
            2,
        ),
        (lambda value: text.keyword_count(value, "Café+"), "CAFÉ+ caféé café+x", 1),
        (text.tokens, "A GME_1 don't 42 ΟΔΟΣ", ["gme_1", "don", "42", "οδος"]),
        (
            text.cloud_tokens,
            "Elon's a's's 12's 12 12a x' 'tis",
            ["Elon", "a's", "12a", "x'", "tis"],
        ),
        (text.has_text, " \t\u00a0\u0085\u2028", False),
        (text.has_text, "\u200b", True),
        (labels.placeholder_sentiment, None, "negative"),
    ],
)
def test_functions_return_expected_values(spark, function, value, expected):
    assert apply_column_function(spark, function, [value]) == [expected]


def test_very_long_matches_are_not_truncated(spark):
    url = "https://" + "x" * 200_000
    word = "a'" * 100_000
    assert apply_column_function(spark, entities.urls, [url]) == [[url]]
    assert apply_column_function(spark, text.cloud_tokens, [word]) == [[word]]


def test_timestamps_use_utc_and_are_null_when_out_of_range(spark):
    epoch_seconds = [
        -1.0,
        -0.5,
        1_741_485_600.9,
        253_402_300_799.9,
        253_402_300_800.0,
        float("nan"),
        None,
    ]
    expected_dates = [
        None,
        "1970-01-01 00:00:00",
        "2025-03-09 02:00:00",
        "9999-12-31 23:59:59",
        None,
        None,
        None,
    ]
    assert (
        apply_column_function(spark, times.created_date, epoch_seconds, "double")
        == expected_dates
    )
    assert apply_column_function(
        spark, times.hour_start, [-1, 0, 7_199, -(2**63)], "bigint"
    ) == [-3_600, 0, 3_600, None]


@pytest.mark.parametrize(
    "settings",
    [
        {"tickers": []},
        {"tickers": ["GME", "GME"]},
        {"tickers": ["#posts"]},
        {"keywords": {"two words": "x"}},
        {"keywords": {"posts": "x"}},
        {"keywords": {"moon_count": ""}},
    ],
)
def test_rejects_invalid_tracked_terms(settings):
    with pytest.raises(ValueError):
        Tracked(**settings)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, *" \n'_$/s"]), max_size=12).map(
            "".join
        ),
        min_size=30,
        max_size=60,
    )
)
def test_functions_match_python_reference(spark, texts):
    def extract_features(value):
        return struct(
            entities.user_mentions(value),
            DEFAULT_TRACKED_TERMS.ticker_mentions(value),
            text.keyword_count(value, "Elon"),
            text.phrase_count(value, lit("a.a")),
            text.tokens(value),
            text.cloud_tokens(value),
        )

    for value, actual in zip(
        texts, apply_column_function(spark, extract_features, texts)
    ):
        words = [
            re.sub(r"'[sS]\Z", "", word) for word in re.findall(r"\w[\w']*", value)
        ]
        assert tuple(actual) == (
            re.findall(r"/u/(\w+)", value),
            [word for word in re.findall(r"\w+", value) if word in entities.TICKERS],
            sum(word.lower() == "elon" for word in re.findall(r"\w+", value)),
            whole_word_count("a.a", value),
            re.findall(r"\w\w+", value.lower()),
            [word for word in words if not word.isdecimal()],
        )
