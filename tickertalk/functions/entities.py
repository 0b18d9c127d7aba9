"""Extract users, communities, URLs, keywords and stock tickers from post text."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
    substr,
    when,
)

from tickertalk.functions.text import (
    WORD,
    find_all,
    keyword_count,
    build_whole_word_pattern,
)

# The keywords counted by default, keyed by metrics column name.
KEYWORDS = {"nvidia_count": "NVDA", "aapl_count": "AAPL", "elon_count": "Elon"}

# The stock tickers tracked by default.
TICKERS = ("GME", "AMC", "TSLA", "AAPL", "MSFT", "AMZN", "NFLX", "FB")

# Placeholder for the top stock when no ticker has been mentioned.
NO_DATA = "No data"

ENTITY_KINDS = ("user", "community", "url")

USER_PATTERN = f"/u/({WORD}+)"
COMMUNITY_PATTERN = f"/r/({WORD}+)"
URL_PATTERN = "https?://[!$-_a-z]+"


@dataclass(frozen=True)
class Tracked:
    """A small set of keywords and tickers that each get a dedicated metrics column.

    For a long list, use a watchlist table instead; see `tickertalk.operators.watchlist`.
    """

    keywords: Mapping[str, str] = field(default_factory=KEYWORDS.copy)
    tickers: Sequence[str] = TICKERS

    def __post_init__(self) -> None:
        if not self.tickers or len(set(self.tickers)) < len(self.tickers):
            raise ValueError("expected at least one ticker, and none twice")
        for ticker in self.tickers:
            if not ticker or ticker.startswith(("#", "/", "http")):
                raise ValueError(
                    f"{ticker!r} cannot be told apart from a mention or a counter"
                )
        for name, keyword in self.keywords.items():
            if not keyword or not re.fullmatch("[a-z][a-z0-9_]*_count", name):
                raise ValueError(
                    f"expected a keyword and a column name like moon_count, got {name}={keyword}"
                )

    def keyword_counts(self, text: Column | str) -> dict[str, Column]:
        """Return the whole-word, case-insensitive count of each keyword, keyed by column name."""
        return {
            name: keyword_count(text, keyword)
            for name, keyword in self.keywords.items()
        }

    def ticker_mentions(self, text: Column | str) -> Column:
        """Extract whole-word, case-sensitive ticker mentions in order of appearance."""
        return find_all(text, build_whole_word_pattern(self.tickers))


DEFAULT_TRACKED_TERMS = Tracked()


def user_mentions(text: Column | str) -> Column:
    """Extract every username following `/u/`, in order of appearance."""
    return find_all(text, USER_PATTERN, 1, needs="/u/")


def community_mentions(text: Column | str) -> Column:
    """Extract every community name following `/r/`, in order of appearance."""
    return find_all(text, COMMUNITY_PATTERN, 1, needs="/r/")


def urls(text: Column | str) -> Column:
    """Extract every http or https URL, including trailing punctuation that is valid in a URL."""
    return find_all(text, URL_PATTERN, needs="://")


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without trailing dots, or an empty string if it has none."""
    return lower(regexp_extract(url, "^https?://([A-Za-z0-9.-]*[A-Za-z0-9-])", 1))


def extract_mentions(text: Column | str) -> Column:
    """Extract all users, communities and URLs verbatim: `/u/ann`, `/r/stocks`, `https://...`.

    The prefix identifies the mention type, so one narrow string column serves as the shuffle key.
    """
    users = find_all(text, USER_PATTERN, needs="/u/")
    communities = find_all(text, COMMUNITY_PATTERN, needs="/r/")
    return concat(users, communities, urls(text))


def mention_kind(mention: Column) -> Column:
    """Classify a mention as `user`, `community` or `url`; return null for any other string."""
    return (
        when(mention.startswith("/u/"), "user")
        .when(mention.startswith("/r/"), "community")
        .when(mention.startswith("http"), "url")
    )


def mention_entity(mention: Column) -> Column:
    """Strip the prefix from a user or community mention; return URLs unchanged."""
    return when(mention.startswith("/"), substr(mention, lit(4))).otherwise(mention)


def top_stock(ticker_counts: Mapping[str, Column]) -> Column:
    """Return the most mentioned ticker as a (`top_stock`, `top_mentions`) struct, breaking ties by name."""
    max_count = greatest(lit(0).cast("long"), *ticker_counts.values())
    top_ticker = when(max_count == 0, NO_DATA)
    for ticker in sorted(ticker_counts):
        top_ticker = top_ticker.when(ticker_counts[ticker] == max_count, ticker)
    return struct(top_ticker.alias("top_stock"), max_count.alias("top_mentions"))
