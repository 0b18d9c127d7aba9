"""Brute-force Python reference implementations of exact queries that are hard to express in SQL."""

import json
import re
from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tests.support.tables import to_utc_datetime, read_rows
from tickertalk.sources.tables import (
    RAW_POSTS,
    SUBMISSIONS,
    WATCH_TERMS,
    WIRE_CHUNKS,
    WIRE_LINES,
)


def is_blank(line: str | None) -> bool:
    """Check for a null or whitespace-only line. Python treats U+001C-U+001F as whitespace, but Unicode does not."""
    return all(char.isspace() and char not in "\x1c\x1d\x1e\x1f" for char in line or "")


def _refuse(constant: str) -> None:
    raise ValueError(constant)


class _Number(NamedTuple):
    spelling: str


def parse_line(line: str) -> str | tuple:
    """Parse a JSON line into (title, epoch seconds, text, date), or return the rejection reason."""
    try:
        post = json.loads(
            line, parse_constant=_refuse, parse_float=_Number, parse_int=_Number
        )
    except ValueError:
        return "bad_json"
    if not isinstance(post, dict):
        return "not_object"
    created_utc = post.get("created_utc")
    if created_utc is not None and not isinstance(created_utc, _Number):
        return "bad_time"
    created_utc = created_utc and float(created_utc.spelling)
    seconds = (
        int(created_utc)
        if created_utc is not None and -1 < created_utc < 253_402_300_800
        else None
    )
    date = (
        None
        if seconds is None
        else to_utc_datetime(seconds).strftime("%Y-%m-%d %H:%M:%S")
    )
    return _as_text(post.get("title")), seconds, _as_text(post.get("text")), date


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else _as_json(value)


def _as_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_as_json(key)}:{_as_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value.spelling
        if isinstance(value, _Number)
        else json.dumps(value, ensure_ascii=False)
    )


def _read_parsed_lines(data_dir: str) -> list[tuple[dict, str | tuple]]:
    return [
        (row, parse_line(row["line"]))
        for row in read_rows(WIRE_LINES, data_dir)
        if not is_blank(row["line"])
    ]


def stream_ingest(data_dir: str) -> list[tuple]:
    return [
        (row["line_id"], *post)
        for row, post in _read_parsed_lines(data_dir)
        if isinstance(post, tuple)
    ]


def wire_rejects(data_dir: str) -> list[tuple]:
    rejects = [
        (row, reason)
        for row, reason in _read_parsed_lines(data_dir)
        if isinstance(reason, str)
    ]
    return [
        (row["line_id"], row["connection_id"], reason, row["line"])
        for row, reason in rejects
    ]


def parse_captured_lines(data_dir: str) -> list[tuple]:
    text_by_connection = defaultdict(str)
    for _, connection_id, payload in sorted(
        {tuple(row.values()) for row in read_rows(WIRE_CHUNKS, data_dir)}
    ):
        text_by_connection[connection_id] += payload
    return [
        (connection_id, line_number, parse_line(line))
        for connection_id, text in text_by_connection.items()
        for line_number, line in enumerate(text.split("\n"), 1)
        if not is_blank(line)
    ]


def capture_backfill(data_dir: str) -> list[tuple]:
    return [
        (*line_key, *post)
        for *line_key, post in parse_captured_lines(data_dir)
        if isinstance(post, tuple)
    ]


def whole_word_count(term: str, text: str) -> int:
    return (
        len(re.findall(rf"(?<!\w){re.escape(term)}(?!\w)", text))
        if term and term in text
        else 0
    )


def _read_post_texts(data_dir: str) -> list[str]:
    return [row["text"] or "" for row in read_rows(RAW_POSTS, data_dir)]


def _read_watchlist_tickers(data_dir: str) -> list[str]:
    return sorted(
        {
            row["term"]
            for row in read_rows(WATCH_TERMS, data_dir)
            if row["kind"] == "ticker" and row["term"]
        }
    )


def watchlist_counts(data_dir: str) -> list[tuple]:
    texts = _read_post_texts(data_dir)
    lowercase_texts = [text.lower() for text in texts]
    rows = []
    for row in read_rows(WATCH_TERMS, data_dir):
        term = row["term"] or ""
        search_term, search_texts = (
            (term, texts)
            if row["kind"] == "ticker"
            else (term.lower(), lowercase_texts)
        )
        counts = [
            whole_word_count(search_term, text)
            for text in search_texts
            if search_term in text
        ]
        rows.append((*row.values(), sum(counts), sum(count > 0 for count in counts)))
    return rows


def ticker_co_mentions(data_dir: str) -> list[tuple]:
    tickers = _read_watchlist_tickers(data_dir)
    baskets = [
        [t for t in tickers if t in text and whole_word_count(t, text)]
        for text in _read_post_texts(data_dir)
    ]
    ticker_counts = Counter(ticker for basket in baskets for ticker in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    return [
        (a, b, count, count / (ticker_counts[a] + ticker_counts[b] - count))
        for (a, b), count in pair_counts.items()
    ]


def stream_watchlist_alerts(data_dir: str) -> list[tuple]:
    tickers = _read_watchlist_tickers(data_dir)
    first_deliveries = {
        row["id"]: row
        for row in sorted(
            read_rows(SUBMISSIONS, data_dir), key=lambda row: -row["delivery_id"]
        )
    }
    return [
        (row["id"], ticker, row["community"], row["received_at"], count)
        for row in first_deliveries.values()
        for ticker in tickers
        if (count := whole_word_count(ticker, row["selftext"] or ""))
    ]


def _community_edges(data_dir: str) -> Counter:
    return Counter(
        (row["community"].lower(), target)
        for row in read_rows(RAW_POSTS, data_dir)
        if row["community"] is not None
        for target in {
            name.lower() for name in re.findall(r"/r/(\w+)", row["text"] or "")
        }
        if target != row["community"].lower()
    )


def page_rank(edges: dict[tuple, int]) -> list[tuple]:
    """Compute the PageRank fixed point by solving the linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    size = len(node_index)
    weights = np.zeros((size, size))
    for (source, target), weight in edges.items():
        weights[node_index[target], node_index[source]] = weight
    in_degrees = (weights > 0).sum(axis=1)
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0),
        np.full(size, 0.15) / max(size, 1),
    )
    return [
        (node, float(scores[i]), int(in_degrees[i])) for node, i in node_index.items()
    ]


def community_influence_rank(data_dir: str) -> list[tuple]:
    return page_rank(_community_edges(data_dir))


def community_reach(data_dir: str) -> list[tuple]:
    edges = sorted(_community_edges(data_dir))
    visited = {"wallstreetbets": (0, None)}
    for hops in range(len(edges)):
        for source, target in edges:
            if source in visited and visited[source][0] == hops:
                visited.setdefault(target, (hops + 1, source))
    return [(node, *hops_and_parent) for node, hops_and_parent in visited.items()]


def connected_components(cliques: list) -> list[tuple]:
    components = []
    for members in filter(None, map(set, cliques)):
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    return [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]


def user_comention_groups(data_dir: str) -> list[tuple]:
    return connected_components(
        [re.findall(r"/u/(\w+)", text) for text in _read_post_texts(data_dir)]
    )


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        stream_ingest,
        wire_rejects,
        capture_backfill,
        watchlist_counts,
        ticker_co_mentions,
        stream_watchlist_alerts,
        community_influence_rank,
        community_reach,
        user_comention_groups,
    )
}
