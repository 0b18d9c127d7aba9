"""Small test cases with hand-computed results. All posts and lines are synthetic test data."""

import math

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tests.support.tables import assert_same_rows, create_df, collect_rows
from tickertalk.functions.times import build_time_columns
from tickertalk.jobs.dashboard import Dashboard
from tickertalk.jobs.metrics import PolledMetrics
from tickertalk.operators.batch_text import concat_batch_texts
from tickertalk.operators.cloud import WordCloud
from tickertalk.operators.lines import decode_lines
from tickertalk.operators.metrics import REACTION_COLUMNS
from tickertalk.operators.repeats import first_copies

POSTS = [
    ("a1", 0, 1718000000.0, "GME and $GME to the moon /u/ann /u/Ann /r/stocks"),
    (
        "a2",
        0,
        1718000010.9,
        "Elon's nvda bet beats TSLA /u/ann https://x.test/r/options",
    ),
    ("a3", 1, 1718003600.0, ""),
    ("a4", 1, 1718003605.0, "aapl moon https://x.test/a#top https://x.test/a"),
    ("a5", 2, 1718003605.5, "AMC same second"),
    ("a6", 2, 1718000005.0, "AMC late"),
    ("a7", 2, 1718007200.0, "AAPL NVDA moon /u/ann"),
    ("a7", 2, 1718007200.0, "AAPL NVDA moon /u/ann"),
]


def get_panel_counts(panels_df, panel_name: str) -> dict[str, int]:
    return {
        label: count
        for panel, label, count in panels_df.collect()
        if panel == panel_name
    }


def test_end_to_end_from_raw_posts_to_dashboard_panels(spark, tmp_path):
    schema = "row_id bigint, post_id string, arrival_batch bigint, created_utc double, text string"
    posts_df = create_df(
        spark, schema, [(row_id, *post) for row_id, post in enumerate(POSTS)]
    )
    first_copies(posts_df.withColumns(build_time_columns("created_utc"))).write.parquet(
        f"{tmp_path}/raw"
    )
    metrics_job = PolledMetrics(spark, str(tmp_path))
    metrics_df = metrics_job.poll(f"{tmp_path}/raw")
    assert_same_rows(
        metrics_df.select(
            "arrival_batch",
            *REACTION_COLUMNS,
            "nvidia_count",
            "aapl_count",
            "elon_count",
            "high_water",
        ),
        [
            (0, 2, 2, 1, 1, 0, 1, "2024-06-10 06:13:30"),
            (1, 0, 0, 1, 0, 1, 0, "2024-06-10 07:13:25"),
            (2, 1, 0, 0, 1, 1, 0, "2024-06-10 08:13:20"),
        ],
    )

    dashboard = Dashboard(spark, str(tmp_path))
    stop_words_df = create_df(spark, "word string", [("and",), ("to",), ("the",)])
    kpi_names = (*REACTION_COLUMNS, "total_reactions")
    assert get_panel_counts(
        dashboard.refresh_polled(metrics_job, stop_words_df), "kpi"
    ) == dict(zip(kpi_names, (7, 6, 4, 17)))

    history_df = metrics_df.join(
        concat_batch_texts(metrics_job.accepted_texts(), "arrival_batch").drop("posts"),
        "arrival_batch",
    )
    unweighted_df = dashboard.refresh(history_df, stop_words_df, weighted=False)
    assert get_panel_counts(unweighted_df, "kpi") == dict(zip(kpi_names, (3, 2, 2, 7)))
    assert (
        get_panel_counts(unweighted_df, "stock"),
        get_panel_counts(unweighted_df, "top_stock"),
    ) == ({"GME": 2, "AAPL": 1, "TSLA": 1}, {"GME": 2})
    assert get_panel_counts(unweighted_df, "word") == dict(
        ann=4, https=3, moon=3, test=3, aapl=2, gme=2, nvda=2, beats=1, bet=1, elon=1
    )
    assert get_panel_counts(unweighted_df, "sentiment") == {"neutral": 1, "positive": 2}


def test_collocation_score_for_words_that_always_cooccur(spark):
    """Each word of the bigram accounts for 10 of 40 tokens, so the contingency table is 10, 0, 0, 30."""
    posts_df = create_df(
        spark,
        "text string",
        [("short squeeze",)] * 10 + [(f"word{n}",) for n in range(20)],
    )
    (phrase,) = (
        WordCloud.of_posts(posts_df, create_df(spark, "word string", []))
        .phrases()
        .collect()
    )
    assert 2 * (10 * math.log(4) + 30 * math.log(4 / 3)) == pytest.approx(
        44.9868, abs=1e-4
    )
    assert (phrase.phrase, phrase.n, phrase.score) == (
        "short squeeze",
        10,
        pytest.approx(44.9868, abs=1e-4),
    )


def test_decode_lines_preserves_values_without_parser_limits(spark):
    numbers = ("12345678901234567890.5", "1e400", "12345678.5", "1.50", "-0")
    titles_by_line = {f'{{"title": {number}}}': number for number in numbers}
    titles_by_line |= {
        '{"title": {"a": [1.0e2, "\\u00e9 x"]}}': '{"a":[1.0e2,"\\u00e9 x"]}',
        '{"title": "a", "x": ' + "[" * 1200 + "]" * 1200 + "}": "a",
        '{"x": ' + "7" * 1200 + ', "\\u0074itle": "\\ud83d\\ude80\\n"}': "🚀\n",
        '{"' + "k" * 60_000 + '": 1, "title": ""}': "",
    }
    lines = [
        *titles_by_line,
        '{"created_utc":{"a":1,"a":2},"created_utc":5}',
        '{"x": ' + "[" * 1200 + "]" * 1199 + "}",
    ]
    decoded_df = decode_lines(
        create_df(spark, "line_id bigint, line string", enumerate(lines))
    )
    expected = [(title, None, None) for title in titles_by_line.values()] + [
        (None, 5, None),
        (None, None, "bad_json"),
    ]
    assert (
        collect_rows(
            decoded_df.orderBy("line_id").select("title", "created_utc", "reason")
        )
        == expected
    )


def test_decode_lines_accepts_text_over_twenty_million_characters(spark):
    body = repeat(concat(lit("long text"), "id"), 2_000_001)
    lines_df = spark.range(1).select(
        "id", concat(lit('{"text": "'), body, lit('\\t"}')).alias("line")
    )
    assert collect_rows(
        decode_lines(lines_df).select("reason", col("text") == concat(body, lit("\t")))
    ) == [(None, True)]
