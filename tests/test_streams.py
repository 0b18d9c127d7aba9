"""Streaming jobs produce the same result regardless of micro-batch boundaries, restarts and crashes."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.crashes import run_with_injected_crashes
from tests.support.expected import assert_matches_reference
from tests.support.tables import (
    assert_same_rows,
    create_df,
    to_utc_datetime,
    read_rows,
    collect_rows,
    write_table,
)
from tickertalk.functions.entities import Tracked
from tickertalk.jobs.metrics import PolledMetrics
from tickertalk.sources.scratch import materialize
from tickertalk.sources.tables import (
    RAW_POSTS,
    STOP_WORDS,
    STORED_METRICS,
    SUBMISSIONS,
    WATCH_TERMS,
    WIRE_LINES,
)
from tickertalk.streaming import dashboard, feed, live, mentions, metrics, wire

# Maps each query name to its streaming job class and the static tables the job requires.
JOBS = {
    "feed_export": (feed.FeedExport,),
    "stream_dedup_posts": (feed.FirstDeliveries,),
    "stream_dedup_expiring": (feed.ExpiringDedup,),
    "stream_watchlist_alerts": (feed.WatchlistAlerts, WATCH_TERMS),
    "stream_line_assembly": (wire.LineAssembly,),
    "stream_ingest": (wire.Ingest,),
    "stream_batch_metrics": (metrics.BatchMetrics,),
    "stream_window_metrics": (metrics.WindowMetrics,),
    "stream_feed_to_dashboard": (metrics.LiveApplication,),
    "live_summary": (dashboard.LiveSummary, STOP_WORDS),
    "live_dashboard": (live.LiveDashboard, STOP_WORDS),
    "live_word_cloud": (live.LiveWordCloud, STOP_WORDS),
    "stream_top_words": (dashboard.DailyTopWords, STOP_WORDS),
    "stream_first_seen_entities": (mentions.FirstSeenEntities,),
    "stream_sliding_ticker_counts": (mentions.SlidingTickerCounts,),
    "stream_ticker_sessions": (mentions.TickerSessions,),
}


class LandingDirectory:
    """A streaming source directory that receives files in a deterministic order."""

    def __init__(self, base_dir: Path, table):
        self.path = str(base_dir / "landing")
        self.table = table
        self.files = 0
        os.mkdir(self.path)

    def add(self, rows) -> str:
        self.files += 1
        file_path = write_table(self.table, f"{self.path}/{self.files}.parquet", rows)
        os.utime(file_path, (self.files, self.files))
        return self.path


def split_rows(rows: list[dict], sort_key: str, num_parts: int) -> list[list[dict]]:
    """Sort and split the rows, ignoring batch boundaries and duplicates, then reverse each part."""
    rows = sorted(rows, key=lambda row: row[sort_key])
    return [
        rows[len(rows) * i // num_parts : len(rows) * (i + 1) // num_parts][::-1]
        for i in range(num_parts)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    spark, odd_data, tmp_path, monkeypatch, name
):
    job_class, *static_tables = JOBS[name]
    source = job_class.source

    def create_job():
        return job_class(
            spark,
            str(tmp_path / "job"),
            *[table.load(spark, odd_data) for table in static_tables],
        )

    first, second, third, fourth = split_rows(
        read_rows(source, odd_data), source.columns[0], 4
    )
    if source.name in ("submissions", "wire_chunks"):
        # These tables can contain exact duplicates, so redeliver some rows in the last file.
        fourth += first[:10] + third[:3]
    landing = LandingDirectory(tmp_path, source)
    create_job().catch_up(landing.add(first))
    landing.add(second)
    run_with_injected_crashes(monkeypatch, lambda: create_job().catch_up(landing.path))
    for part in ([], third, fourth):
        landing.add(part)
    result_df = create_job().catch_up(landing.path, max_files=1)
    assert_matches_reference(
        name,
        create_job().finish() if name == "stream_window_metrics" else result_df,
        odd_data,
    )


def test_summary_shows_no_data_until_first_ticker_and_rejects_wrong_schema(
    spark, tmp_path
):
    job = dashboard.LiveSummary(
        spark, str(tmp_path / "job"), create_df(spark, STOP_WORDS.schema, [])
    )
    landing = LandingDirectory(tmp_path, STORED_METRICS)

    def get_stock_rows(*new_rows: dict) -> list[tuple]:
        return sorted(
            collect_rows(
                job.catch_up(landing.add(new_rows)).filter("panel LIKE '%stock'")
            )
        )

    assert (
        get_stock_rows({"metric_id": 1, "post_text": "calm"})
        == get_stock_rows()
        == [("top_stock", "No data", 0)]
    )
    assert get_stock_rows({"metric_id": 2, "post_text": "GME"}) == [
        ("stock", "GME", 1),
        ("top_stock", "GME", 1),
    ]
    with pytest.raises(Exception, match="no metrics history"):
        get_stock_rows({"urls_shared": 1})


@pytest.mark.parametrize("weight", [1, 3])
def test_appending_to_batch_reweights_earlier_posts(spark, tmp_path, weight):
    def make_delivery(delivery_id: int, text: str) -> list[dict]:
        return [
            dict(
                delivery_id=delivery_id,
                id=str(delivery_id),
                community="c",
                received_at=to_utc_datetime(delivery_id),
                selftext=text,
            )
        ]

    job = live.LiveDashboard(
        spark,
        f"{tmp_path}/job",
        create_df(spark, STOP_WORDS.schema, []),
        "c",
        weighted=weight > 1,
    )
    landing = LandingDirectory(tmp_path, SUBMISSIONS)
    landing.add(make_delivery(1, "Rockets, Rockets!"))
    panels_df = job.catch_up(
        landing.add(make_delivery(2, "GME GME GME rocket")), max_files=1
    )
    assert ("word", "rockets", 2 * weight) in collect_rows(panels_df)
    assert_same_rows(
        job.cloud.read(),
        [("gme", "GME", 3 * weight, 1.0), ("rocket", "Rocket", 3 * weight, 1.0)],
    )


def test_first_seen_entities_scans_posts_once(spark, odd_data, tmp_path):
    query = mentions.FirstSeenEntities(spark, str(tmp_path)).follow(
        RAW_POSTS.path(odd_data)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        read_rows(RAW_POSTS, odd_data)
    )


def test_ingest_quarantines_exactly_the_rejected_lines(spark, odd_data, tmp_path):
    job = wire.Ingest(spark, str(tmp_path))
    job.catch_up(WIRE_LINES.path(odd_data))
    assert_same_rows(job.quarantine.read(), brute_force.wire_rejects(odd_data))


def test_windows_close_once_and_quarantine_late_posts(spark, tmp_path):
    def make_post(row_id, stored_at, created_utc, text):
        return dict(
            row_id=row_id,
            arrival_batch=0,
            stored_at=to_utc_datetime(stored_at),
            created_utc=created_utc,
            text=text,
        )

    job = metrics.WindowMetrics(spark, str(tmp_path / "job"))
    landing = LandingDirectory(tmp_path, RAW_POSTS)
    future_dated_post = make_post(2, 20, 36_000, "/u/z")
    assert job.catch_up(
        landing.add(
            [
                make_post(1, 10, 5, "/u/a"),
                future_dated_post,
                make_post(3, 4_200, None, ""),
            ]
        )
    ).isEmpty()

    closed_windows_df = job.catch_up(
        landing.add(
            [
                make_post(4, 4_200, 9, "/u/a /u/b NVDA"),
                make_post(5, 4_200.5, 9, "/u/late"),
            ]
        )
    )
    assert collect_rows(closed_windows_df) == [(0, 2, 2, 0, 0, 1, 0, 0)]

    out_of_order_post = make_post(6, 30, 9, "/u/c")
    assert collect_rows(job.catch_up(landing.add([out_of_order_post]))) == collect_rows(
        closed_windows_df
    )
    assert_same_rows(
        job.set_aside.read().select("row_id", "reason"),
        [(3, "undated"), (5, "late"), (6, "late")],
    )
    assert_same_rows(job.finish().select("hour_start", "posts"), [(0, 2), (36_000, 1)])
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up(landing.path)


def test_windows_scan_posts_once_and_cache_only_quarantined_text(
    spark, odd_data, tmp_path, monkeypatch
):
    cached_texts = []
    original_cached = metrics.cached
    has_text = "title IS NOT NULL OR text IS NOT NULL"

    @contextmanager
    def spy_on_cache(df, **options):
        with original_cached(df, **options) as cached_df:
            yield cached_df
            cached_texts.extend(
                cached_df.filter(has_text).select("title", "text").collect()
            )

    monkeypatch.setattr(metrics, "cached", spy_on_cache)
    job = metrics.WindowMetrics(spark, str(tmp_path))
    query = job.follow(RAW_POSTS.path(odd_data))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        read_rows(RAW_POSTS, odd_data)
    )
    assert_same_rows(
        job.set_aside.read().filter(has_text).select("title", "text"), cached_texts
    )


def test_windows_compute_watermark_without_extra_scan(
    spark, odd_data, tmp_path, monkeypatch
):
    job = metrics.WindowMetrics(spark, str(tmp_path))
    sc = spark.sparkContext
    spark_job_counts = []
    posts_df = materialize(
        RAW_POSTS.load(spark, odd_data).repartition(sc.defaultParallelism)
    )
    scheduler = sc._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    monkeypatch.setattr(
        job.set_aside,
        "commit",
        lambda *_: spark_job_counts.append(
            scheduler.numTotalJobs() - initial_job_count
        ),
    )
    job.store(job.transform(posts_df), 0)
    assert spark_job_counts == [1]


def test_micro_batch_without_timestamps_does_not_advance_watermark(spark, tmp_path):
    job = metrics.WindowMetrics(spark, str(tmp_path / "job"))
    landing = LandingDirectory(tmp_path, RAW_POSTS)

    def get_watermark_after(*timestamps) -> list[tuple]:
        job.catch_up(landing.add([dict(row_id=1, stored_at=ts) for ts in timestamps]))
        return collect_rows(job.clock.read())

    assert get_watermark_after() == get_watermark_after(None) == [(None,)]
    assert (
        get_watermark_after(None, to_utc_datetime(5_000), to_utc_datetime(10))
        == get_watermark_after()
        == get_watermark_after(None)
        == [(800,)]
    )


def test_windows_count_duplicates_and_null_text_and_quarantine_full_rows(
    spark, tmp_path
):
    # These posts are synthetic test data.
    valid_post = (
        1,
        0,
        to_utc_datetime(10),
        "a",
        "stocks",
        "/u/title",
        5,
        "/u/a /r/b http://c.test/u/d Moon moon",
        None,
    )
    null_text_post = (2, 0, to_utc_datetime(20), None, None, None, 6, None, None)
    null_stored_at_post = (3, 0, None, "a", None, None, 7, "/u/e", None)
    undated_post = (
        4,
        1,
        to_utc_datetime(30),
        None,
        "stocks",
        "no time",
        None,
        None,
        None,
    )
    late_post = (
        5,
        2,
        to_utc_datetime(9_000),
        "a",
        "stocks",
        "too late",
        8,
        "/u/late moon",
        "1970-01-01 00:00:08",
    )
    job = metrics.WindowMetrics(
        spark, str(tmp_path / "job"), tracked=Tracked(keywords={"moon_count": "moon"})
    )
    job.catch_up(
        LandingDirectory(tmp_path, RAW_POSTS).add(
            [
                valid_post,
                valid_post,
                null_text_post,
                null_stored_at_post,
                undated_post,
                late_post,
                late_post,
            ]
        )
    )
    assert collect_rows(job.finish()) == [(0, 4, 3, 1, 1, 4)]
    assert_same_rows(
        job.set_aside.read(),
        [(*undated_post, "undated"), (*late_post, "late"), (*late_post, "late")],
    )


def test_expiring_dedup_evicts_only_ids_past_ttl(spark, tmp_path):
    def make_deliveries(*entries):
        return [
            dict(
                delivery_id=delivery_id,
                connection_id=0,
                id=post_id,
                received_at=to_utc_datetime(ts),
            )
            for delivery_id, post_id, ts in entries
        ]

    job = feed.ExpiringDedup(spark, str(tmp_path / "job"))
    landing = LandingDirectory(tmp_path, SUBMISSIONS)
    job.catch_up(
        landing.add(make_deliveries((1, "old", 0), (2, "edge", 1), (3, "new", 3_601)))
    )
    assert_same_rows(job.seen.read().select("id"), [("edge",), ("new",)])
    deduplicated_df = job.catch_up(
        landing.add(
            make_deliveries((4, "old", 3_601), (5, "edge", 3_601), (6, "edge", 3_601.5))
        )
    )
    assert_same_rows(
        deduplicated_df.select("delivery_id"), [(1,), (2,), (3,), (4,), (6,)]
    )


def test_assembler_buffers_partial_line_and_quarantines_late_chunk(spark, tmp_path):
    job = wire.LineAssembly(spark, str(tmp_path / "job"))
    landing = LandingDirectory(tmp_path, job.source)
    assert collect_rows(job.catch_up(landing.add([(10, 0, "one\n\nthr")]))) == [
        (0, 1, "one")
    ]
    assert_same_rows(
        job.catch_up(landing.add([(5, 0, "late"), (20, 0, "ee\nfo")])),
        [(0, 1, "one"), (0, 3, "three")],
    )
    assert collect_rows(job.set_aside.read()) == [(5, 0, "late")]


def test_rejects_existing_tables_without_checkpoint(spark, odd_data, tmp_path):
    job = feed.FeedExport(spark, str(tmp_path))
    job.table.commit(spark.sql("SELECT '{}' AS line"), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up(SUBMISSIONS.path(odd_data))


def test_chained_stages_run_concurrently(spark, tmp_path):
    """A JSON feed flows through export and ingest into a table that the metrics job can poll."""
    landing = tmp_path / "landing"
    landing.mkdir()
    export = feed.FeedExport(spark, str(tmp_path / "export"), "c")
    ingest = wire.TextIngest(spark, str(tmp_path / "ingest"))
    queries = [
        export.follow(str(landing), "100 milliseconds", file_format="json"),
        ingest.follow(export.table.path, "100 milliseconds"),
    ]
    try:
        for n, post_id in enumerate("aab"):
            fields = f'"delivery_id": {n}, "connection_id": 0, "id": "{post_id}", "community": "c"'
            (tmp_path / "next").write_text(
                f'{{{fields}, "created_utc": 174221280{n}.5, "selftext": "/u/{post_id}"}}\n'
            )
            (tmp_path / "next").rename(landing / f"{n}.json")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    posts = collect_rows(
        ingest.result().orderBy("line_id").select("created_utc", "text")
    )
    assert posts == [(1_742_212_800, "/u/a"), (1_742_212_802, "/u/b")]
    metrics_df = PolledMetrics(spark, str(tmp_path / "metrics")).poll(ingest.table.path)
    assert collect_rows(metrics_df.select("posts", "mentioned_users")) == [
        (1, 1),
        (1, 1),
    ]


def test_job_leaves_spark_session_unchanged(spark, odd_data, tmp_path):
    original_conf = spark.conf.getAll
    mentions.SlidingTickerCounts(spark, str(tmp_path)).catch_up(
        RAW_POSTS.path(odd_data)
    )
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
