"""Incremental dashboard refreshes from stored totals match a full recomputation."""

import pytest
from pyspark.sql.functions import expr

from tests.support.expected import assert_matches_reference
from tests.support.tables import assert_same_rows, create_df
from tickertalk.cli import main
from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.jobs.dashboard import Dashboard
from tickertalk.jobs.history_totals import HistoryTotals, compute_history_counts
from tickertalk.sources.loads import SnapshotTable
from tickertalk.sources.tables import STOP_WORDS, STORED_METRICS

TEXTS = {
    1: "the GME squeeze GME",
    2: "late AMC news",
    3: None,
    4: "GME squeeze again",
    None: "no id",
}


def create_history_df(spark, *ids):
    rows = [
        {"metric_id": metric_id, "urls_shared": 1, "post_text": TEXTS[metric_id]}
        for metric_id in ids
    ]
    return create_df(spark, STORED_METRICS.schema, rows)


def create_stop_words_df(spark, word="the"):
    return create_df(spark, STOP_WORDS.schema, [(word,)])


def assert_totals_match_recount(
    totals, metrics, stop_words, tracked_terms=DEFAULT_TRACKED_TERMS, weighted=True
):
    for actual, expected in zip(
        totals,
        compute_history_counts(metrics, stop_words, tracked_terms, weighted),
        strict=True,
    ):
        assert_same_rows(actual, expected.collect())


def test_incremental_refresh_matches_full_refresh(spark, odd_data, tmp_path):
    metrics = STORED_METRICS.load(spark, odd_data)
    dashboard = Dashboard(spark, str(tmp_path))
    first_half = metrics.orderBy("metric_id").limit(metrics.count() // 2)
    dashboard.refresh_appended(first_half, STOP_WORDS.load(spark, odd_data))
    input_args = [
        "--input",
        STORED_METRICS.path(odd_data),
        "--stop-words",
        STOP_WORDS.path(odd_data),
    ]
    main(["run", "refresh", "--appended", *input_args, "--output", str(tmp_path)])
    assert_matches_reference("dashboard_refresh", dashboard.panels(), odd_data)
    assert_matches_reference(
        "dashboard_cloud_weights", dashboard.cloud().drop("spelling"), odd_data
    )


def test_update_skips_already_processed_texts(spark, tmp_path):
    totals = HistoryTotals(spark, str(tmp_path))
    full_history = create_history_df(spark, 1, 3, 4)
    totals.update(create_history_df(spark, 1, 3), create_stop_words_df(spark), True)
    without_old_texts = full_history.withColumn(
        "post_text", expr("if(metric_id > 3, post_text, NULL)")
    )
    for _ in range(2):
        assert_totals_match_recount(
            totals.update(without_old_texts, create_stop_words_df(spark), True),
            full_history,
            create_stop_words_df(spark),
        )
    assert len(list(tmp_path.glob("counts/load=*"))) == 2


def test_changed_settings_or_historical_rows_trigger_recomputation(spark, tmp_path):
    only_amc = Tracked(tickers=["AMC"])
    refreshes = [
        ((), "the", DEFAULT_TRACKED_TERMS, True),
        ((1, 3), "the", DEFAULT_TRACKED_TERMS, True),
        ((1, 2, 3, None), "the", DEFAULT_TRACKED_TERMS, True),
        ((1, 2, 4), "the", DEFAULT_TRACKED_TERMS, True),
        ((1, 2, 4), "squeeze", DEFAULT_TRACKED_TERMS, True),
        ((1, 2, 4), "squeeze", DEFAULT_TRACKED_TERMS, False),
        ((1, 2, 4), "squeeze", only_amc, False),
    ]
    for ids, stop_word, tracked_terms, weighted in refreshes:
        metrics = create_history_df(spark, *ids)
        stop_words = create_stop_words_df(spark, stop_word)
        totals = HistoryTotals(spark, str(tmp_path), tracked_terms).update(
            metrics, stop_words, weighted
        )
        assert_totals_match_recount(
            totals, metrics, stop_words, tracked_terms, weighted
        )


def test_retry_after_interrupted_update_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    totals = HistoryTotals(spark, str(tmp_path))
    full_history = create_history_df(spark, 1, 4)
    original_commit = SnapshotTable.commit
    totals.update(create_history_df(spark, 1), create_stop_words_df(spark), True)

    def fail_on_progress_commit(table, df, load):
        if table.path.endswith("progress"):
            raise InterruptedError
        original_commit(table, df, load)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "commit", fail_on_progress_commit)
        totals.update(full_history, create_stop_words_df(spark), True)
    assert_totals_match_recount(
        HistoryTotals(spark, str(tmp_path)).update(
            full_history, create_stop_words_df(spark), True
        ),
        full_history,
        create_stop_words_df(spark),
    )
