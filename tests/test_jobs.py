"""Tests for batch job idempotency, incremental processing and crash recovery."""

import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import brute_force
from tests.support.crashes import crash_after_commit, run_with_injected_crashes
from tests.support.expected import QUERIES, assert_matches_reference
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    write_table,
)
from tickertalk.functions.entities import Tracked
from tickertalk.jobs import raw_table, restatement
from tickertalk.jobs.application import Application
from tickertalk.jobs.dashboard import Dashboard
from tickertalk.jobs.ingest import CaptureBackfill, quarantine_lines
from tickertalk.jobs.metrics import PolledMetrics, UpsertedMetrics
from tickertalk.jobs.restatement import Restatement
from tickertalk.operators.batch_text import build_text_segments
from tickertalk.operators.lines import POST_SCHEMA
from tickertalk.operators.posts import with_post_hour
from tickertalk.operators.sentiment import predict, train
from tickertalk.sources.tables import (
    RAW_POSTS,
    STOP_WORDS,
    STORED_METRICS,
    SUBMISSIONS,
    WIRE_CHUNKS,
    WIRE_LINES,
)


def get_file_mtimes(directory: Path) -> dict[Path, float]:
    return {
        path: path.stat().st_mtime for path in directory.rglob("*") if path.is_file()
    }


def make_dated_post(row_id: int, batch: int, second: int, text: str = "") -> dict:
    return {
        "row_id": row_id,
        "arrival_batch": batch,
        "created_date": f"2025-03-17 12:00:{second:02}",
        "text": text,
    }


def test_backfill_adds_only_new_lines(spark, odd_data, tmp_path, monkeypatch):
    chunks = WIRE_CHUNKS.load(spark, odd_data)
    job = CaptureBackfill(spark, str(tmp_path))
    job.run(chunks.filter("connection_id = 1"))
    with crash_after_commit(monkeypatch), pytest.raises(RuntimeError):
        job.run(chunks)
    job.run(chunks)
    assert_matches_reference("capture_backfill", job.run(chunks), odd_data)
    expected_rejects = [
        line
        for line in brute_force.parse_captured_lines(odd_data)
        if isinstance(line[2], str)
    ]
    assert_same_rows(job.rejects().drop("line"), expected_rejects)


def test_backfill_reassembles_lines_across_runs_and_rejects_out_of_order_chunks(
    spark, tmp_path
):
    def create_chunk_df(chunk_id: int, payload: str):
        return create_df(spark, WIRE_CHUNKS.schema, [(chunk_id, 7, payload)])

    job = CaptureBackfill(spark, str(tmp_path))
    job.run(create_chunk_df(10, '{"text": "a"}\n{"text": "b"}\n{"te'))
    assert collect_rows(job.rejects()) == [(7, 3, "bad_json", '{"te')]
    posts = job.run(create_chunk_df(20, 'xt": "c"}\n{"text": "d"}'))
    assert_same_rows(posts.select("line_no", "text"), enumerate("abcd", 1))
    assert job.rejects().isEmpty()
    with pytest.raises(ValueError, match="chunk 15"):
        job.run(create_chunk_df(15, "\n"))


def test_lines_are_quarantined_once(spark, odd_data, tmp_path):
    lines = WIRE_LINES.load(spark, odd_data)
    quarantine_lines(lines.filter("connection_id = 0"), str(tmp_path))
    assert_matches_reference(
        "wire_rejects", quarantine_lines(lines, str(tmp_path)), odd_data
    )


def test_merge_is_idempotent_and_preserves_existing_files(spark, odd_data, tmp_path):
    target = raw_table.RawMerge(spark, str(tmp_path))
    target.seed(RAW_POSTS.load(spark, odd_data))
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        target.seed(RAW_POSTS.load(spark, odd_data))
        merged = target.merge(SUBMISSIONS.load(spark, odd_data))
    assert_matches_reference(
        "raw_merge_new_posts", merged.drop("arrival_batch", "stored_at"), odd_data
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_downstream_jobs_preserve_merged_posts(spark, odd_data, tmp_path):
    merged = raw_table.RawMerge(spark, f"{tmp_path}/merged").merge(
        SUBMISSIONS.load(spark, odd_data)
    )
    posts = collect_rows(merged.select("post_id", "title", "text"))
    deduplicated = raw_table.deduplicate_raw_table(
        spark, f"{tmp_path}/merged", f"{tmp_path}/kept"
    )
    assert_same_rows(deduplicated.select("post_id", "title", "text"), posts)

    segments = build_text_segments(merged, "arrival_batch", 300).collect()
    assert sum(len(row.post_text) + 1 for row in segments) == sum(
        len(text or "") + 1 for *_, text in posts
    )
    model = train(merged.withColumn("true_label", lit("neutral")))
    assert predict(merged, model).count() == len(posts)


def test_restatement_catches_up_and_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch
):
    posts = RAW_POSTS.load(spark, odd_data)
    feed = SUBMISSIONS.load(spark, odd_data)
    Restatement(spark, str(tmp_path)).run(posts.filter("arrival_batch < 40"), feed)
    daily_metrics = run_with_injected_crashes(
        monkeypatch, lambda: Restatement(spark, str(tmp_path)).run(posts, feed)
    )
    assert_matches_reference("metrics_restatement", daily_metrics, odd_data)
    mtimes_before = get_file_mtimes(tmp_path)
    Restatement(spark, str(tmp_path)).run(posts, feed)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_restatement_reads_feed_once(spark, odd_data, tmp_path, nothing_fits):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    feed = SUBMISSIONS.load(spark, odd_data)
    Restatement(spark, str(tmp_path)).run(
        RAW_POSTS.load(spark, odd_data), feed.mapInArrow(count_rows, feed.schema)
    )
    assert rows_read.value == feed.count()


def test_restatement_handles_empty_inputs_and_feed_only_updates(spark, tmp_path):
    job = Restatement(spark, str(tmp_path))

    def run_restatement(*deliveries: dict) -> list[tuple]:
        return collect_rows(
            job.run(
                create_df(spark, RAW_POSTS.schema, []),
                create_df(spark, SUBMISSIONS.schema, deliveries),
            )
        )

    assert run_restatement() == []
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_restatement() == [] and get_file_mtimes(tmp_path) == mtimes_before
    assert run_restatement({"delivery_id": 1, "id": "a"}) == [
        ("restated", None, 1, 0, 0, 0)
    ]


def test_restatement_skips_deduplication_of_newly_merged_posts(
    spark, odd_data, tmp_path, monkeypatch
):
    input_counts = []
    original_first_copies = restatement.first_copies

    def record_input_count(posts):
        input_counts.append(posts.count())
        return original_first_copies(posts)

    monkeypatch.setattr(restatement, "first_copies", record_input_count)
    job = Restatement(spark, str(tmp_path))
    posts = RAW_POSTS.load(spark, odd_data)
    job.run(posts, SUBMISSIONS.load(spark, odd_data))
    assert input_counts == [posts.count()]
    assert_same_rows(
        job.posts.read(),
        collect_rows(original_first_copies(job.merged.table.read()).drop("copies")),
    )


def test_restatement_keeps_null_ids_and_prefers_stored_rows_over_feed(spark, tmp_path):
    job = Restatement(spark, str(tmp_path))
    # Synthetic test posts.
    deliveries = [
        (9, "a", "known"),
        (8, "b", "second"),
        (7, "b", "first"),
        (7, "b", "first"),
        (6, "c", None),
    ]
    feed = create_df(
        spark,
        SUBMISSIONS.schema,
        [
            dict(delivery_id=n, id=post_id, selftext=text)
            for n, post_id, text in deliveries
        ],
    )

    def restate_posts(raw_rows: list[tuple]):
        job.run(
            create_df(
                spark,
                RAW_POSTS.schema,
                [
                    dict(row_id=n, post_id=post_id, text=text)
                    for n, post_id, text in raw_rows
                ],
            ),
            feed,
        )
        return job.posts.read().select("row_id", "post_id", "text")

    retained = [(1, "a", None), (3, None, "old"), (3, None, "old"), (4, None, None)]
    duplicate = (2, "a", "again")
    assert_same_rows(
        restate_posts([*retained, duplicate]),
        [*retained, (None, "b", "first"), (None, "c", None)],
    )
    assert_same_rows(
        restate_posts([*retained, duplicate, (5, "b", "stored")]),
        [*retained, (5, "b", "stored"), (None, "c", None)],
    )


def test_merge_rejects_target_with_unmanaged_data_files(spark, tmp_path):
    write_table(RAW_POSTS, tmp_path / "posts.parquet", [make_dated_post(1, 0, 0)])
    with pytest.raises(ValueError, match="seed"):
        raw_table.RawMerge(spark, str(tmp_path))


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    spark, odd_data, tmp_path
):
    posts = read_rows(RAW_POSTS, odd_data)
    for file_index in range(12):
        write_table(
            RAW_POSTS, tmp_path / "old" / f"{file_index}.parquet", posts[file_index::12]
        )
    mtimes_before = get_file_mtimes(tmp_path / "old")
    daily_stats = raw_table.compact(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).collect()
    assert {day.files for day in daily_stats} == {1}
    assert sum(day.posts for day in daily_stats) == len(posts)
    assert sum(day.text_chars for day in daily_stats) == sum(
        len(post["text"] or "") for post in posts
    )
    assert {None, datetime(9999, 12, 31).date()} < {day.post_day for day in daily_stats}
    assert_same_rows(
        RAW_POSTS.read(spark, str(tmp_path / "new")), [post.values() for post in posts]
    )
    assert get_file_mtimes(tmp_path / "old") == mtimes_before


def test_failed_compaction_does_not_publish_or_overwrite_files(spark, tmp_path):
    write_table(
        RAW_POSTS, tmp_path / "old" / "good.parquet", [make_dated_post(1, 0, 0)]
    )
    with pytest.raises(FileExistsError):
        raw_table.compact(spark, str(tmp_path / "old"), str(tmp_path / "old"))
    (tmp_path / "old" / "bad.parquet").write_text("deliberately corrupted for the test")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="bad.parquet"):
        raw_table.compact(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upgrade_reads_both_formats_and_repairs_dates(spark, tmp_path):
    new_format = {
        "row_id": 1,
        "post_id": "a",
        "created_utc": 86_400,
        "created_date": "1970-01-02 00:00:00",
    }
    write_table(RAW_POSTS, tmp_path / "old" / "new.parquet", [new_format])
    old_format = [
        (2, 86_400, "1970-01-01 19:00:00"),
        (3, None, None),
        (4, -5, "1969-12-31 23:59:55"),
    ]
    old_schema = "row_id bigint, created_utc bigint, created_date string"
    pq.write_table(
        arrow_table(old_schema, old_format), tmp_path / "old" / "old.parquet"
    )
    upgraded = raw_table.upgrade(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    utc_values = (datetime(1970, 1, 2), "1970-01-02 00:00:00")
    assert_same_rows(
        upgraded.select("row_id", "post_id", "event_time", "created_date", "repaired"),
        [
            (1, "a", *utc_values, False),
            (2, None, *utc_values, True),
            (3, None, None, None, False),
            (4, None, None, None, True),
        ],
    )


def test_polling_resumes_from_high_water_mark(spark, odd_data, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "job"

    def poll(**options):
        metrics = PolledMetrics(spark, str(output_dir)).poll(str(raw_dir), **options)
        return metrics.select(
            "arrival_batch", "posts", "high_water", *metrics.columns[3:9]
        )

    assert poll().isEmpty()
    posts = read_rows(RAW_POSTS, odd_data)
    write_table(
        RAW_POSTS,
        raw_dir / "early.parquet",
        [post for post in posts if post["arrival_batch"] < 40],
    )
    poll()
    write_table(
        RAW_POSTS,
        raw_dir / "late.parquet",
        [post for post in posts if post["arrival_batch"] >= 40],
    )
    assert_matches_reference(
        "incremental_metrics_load",
        run_with_injected_crashes(monkeypatch, poll),
        odd_data,
    )

    mtimes_before = get_file_mtimes(output_dir)
    poll()
    assert get_file_mtimes(output_dir) == mtimes_before
    assert_matches_reference("incremental_metrics_load", poll(replay_from=20), odd_data)
    accepted_ids = QUERIES["incremental_posts"](spark, odd_data).select("row_id")
    assert_same_rows(
        PolledMetrics(spark, str(output_dir)).accepted_texts().select("row_id"),
        collect_rows(accepted_ids),
    )


def test_plain_table_is_polled_incrementally(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "job"

    def append_and_poll(filename: str, *posts: dict):
        raw_dir.mkdir(exist_ok=True)
        pq.write_table(arrow_table(POST_SCHEMA, posts), raw_dir / filename)
        return run_with_injected_crashes(
            monkeypatch,
            lambda: PolledMetrics(spark, str(output_dir)).poll_plain(str(raw_dir)),
        )

    job = PolledMetrics(spark, str(output_dir))
    assert job.poll_plain(str(raw_dir)).isEmpty()
    append_and_poll(
        "1.parquet", make_dated_post(0, 0, 5, "/u/a"), make_dated_post(0, 0, 5, "/u/a")
    )
    metrics = append_and_poll(
        "2.parquet",
        make_dated_post(0, 0, 5, "same second"),
        make_dated_post(0, 0, 6, "/u/b /u/c"),
    )
    assert_same_rows(
        metrics.select("arrival_batch", "posts", "mentioned_users"),
        [(1, 2, 1), (2, 1, 2)],
    )
    assert_same_rows(
        job.accepted_texts().select("text"), [("/u/a",), ("/u/a",), ("/u/b /u/c",)]
    )
    mtimes_before = get_file_mtimes(output_dir)
    job.poll_plain(str(raw_dir))
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(Exception, match="plain"):
        PolledMetrics(spark, f"{tmp_path}/other").poll(str(raw_dir))


def test_replay_replaces_rows_and_removes_stale_rows(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    job = PolledMetrics(
        spark, str(tmp_path / "job"), Tracked({"moon_count": "moon"}, ["XYZ"])
    )
    write_table(
        RAW_POSTS,
        raw_dir / "1.parquet",
        [
            make_dated_post(1, 0, 1),
            make_dated_post(2, 1, 2, "Moon"),
            make_dated_post(3, 2, 3),
        ],
    )
    job.poll(str(raw_dir))
    write_table(
        RAW_POSTS, raw_dir / "2.parquet", [make_dated_post(4, 1, 9, "moon XYZ")]
    )
    replayed = job.poll(str(raw_dir), replay_from=1).select(
        "arrival_batch", "posts", "moon_count", "ticker_mentions"
    )
    assert_same_rows(replayed, [(0, 1, 0, 0), (1, 2, 2, 1)])


def test_upsert_writes_only_affected_hours_and_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch
):
    posts = with_post_hour(RAW_POSTS.load(spark, odd_data))
    is_early = col("stored_at") < datetime(2025, 3, 17, 18, 30, tzinfo=timezone.utc)
    metrics = UpsertedMetrics(spark, str(tmp_path), "hour_start", with_tickers=False)
    metrics.add(posts.filter(is_early), 3)
    run_with_injected_crashes(
        monkeypatch, lambda: metrics.add(posts.filter(~is_early), 7)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    metrics.add(posts.filter(~is_early), 7)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_reference("hourly_metrics_upsert", metrics.changes(7), odd_data)
    assert (
        metrics.table.read_loads([7]).count()
        == metrics.changes(7).filter("outcome != 'kept'").count()
    )
    with pytest.raises(ValueError, match="older"):
        metrics.add(posts, 5)


def test_application_catches_up_and_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch
):
    feed = SUBMISSIONS.load(spark, odd_data)
    Application(spark, str(tmp_path)).run(feed.filter(col("delivery_id") < 2**60 + 101))
    result = run_with_injected_crashes(
        monkeypatch, lambda: Application(spark, str(tmp_path)).run(feed)
    )
    assert_matches_reference("feed_to_dashboard", result, odd_data)
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_rows(Application(spark, str(tmp_path)).run(feed)) == collect_rows(
        result
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_replaces_panels_and_word_cloud(spark, odd_data, tmp_path):
    stop_words = STOP_WORDS.load(spark, odd_data)
    dashboard = Dashboard(spark, str(tmp_path))
    dashboard.refresh(STORED_METRICS.load(spark, odd_data), stop_words)
    assert_matches_reference(
        "dashboard_cloud_weights", dashboard.cloud().drop("spelling"), odd_data
    )

    metrics_without_text = create_df(
        spark, STORED_METRICS.schema, [{"metric_id": 1, "urls_shared": 2}]
    )
    panels = {
        (panel, label): n
        for panel, label, n in dashboard.refresh(
            metrics_without_text, stop_words
        ).collect()
    }
    assert panels == {
        ("kpi", "mentioned_users"): 0,
        ("kpi", "referenced_posts"): 0,
        ("kpi", "urls_shared"): 2,
        ("kpi", "total_reactions"): 2,
        ("top_stock", "No data"): 0,
        ("sentiment", "negative"): 1,
    }
    assert dashboard.cloud().isEmpty()


def test_sentiment_and_word_cloud_include_last_post_of_large_batch(spark, tmp_path):
    texts = ["filler " * 700_000, "the GME squeeze"]
    digests = [int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in texts]
    assert digests[-1] % 3
    write_table(
        RAW_POSTS,
        tmp_path / "raw.parquet",
        [make_dated_post(n, 0, n, text) for n, text in enumerate(texts)],
    )
    polled_metrics = PolledMetrics(spark, str(tmp_path))
    dashboard = Dashboard(spark, str(tmp_path))
    polled_metrics.poll(f"{tmp_path}/raw.parquet")
    panels = dashboard.refresh_polled(
        polled_metrics, create_df(spark, STOP_WORDS.schema, [("filler",), ("the",)])
    )
    expected_label = ["positive", "negative", "neutral"][sum(digests) % 3]
    assert collect_rows(panels.filter("panel = 'sentiment'")) == [
        ("sentiment", expected_label, 1)
    ]
    assert_same_rows(
        dashboard.cloud(), [("gme", "GME", 1, 1.0), ("squeeze", "squeeze", 1, 1.0)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "posts_since",
        "incremental_metrics_load",
        "batch_text_preview",
        "dashboard_refresh",
        "live_summary",
    ],
)
def test_missing_input_table_returns_empty_result(spark, tmp_path, name):
    write_table(STOP_WORDS, STOP_WORDS.path(str(tmp_path)), [("the",)])
    assert QUERIES[name](spark, str(tmp_path)).collect() == []
