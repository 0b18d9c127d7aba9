"""Test the command-line interface."""

import pytest

from tests.support.expected import QUERIES, assert_matches_reference
from tickertalk.cli import BATCH_JOBS, STREAM_JOBS, main
from tickertalk.sources import tables

INPUTS = {
    "application": tables.SUBMISSIONS,
    "merge": tables.SUBMISSIONS,
    "backfill": tables.WIRE_CHUNKS,
    "refresh": tables.STORED_METRICS,
}


def build_required_arguments(options, data_dir, model_path):
    args_by_option = {
        "stop_words": ["--stop-words", tables.STOP_WORDS.path(data_dir)],
        "watch_terms": ["--watch-terms", tables.WATCH_TERMS.path(data_dir)],
        "labels": ["--labels", tables.SENTIMENT_LABELS.path(data_dir)],
        "feed": ["--feed", tables.SUBMISSIONS.path(data_dir)],
        "model": ["--model", model_path],
        "span": [
            "--since",
            "2025-03-17",
            "--until",
            "2025-03-18T06:00+02:00",
            "--load",
            "0",
        ],
    }
    if "model" in options:
        main(
            [
                "run",
                "train",
                "--input",
                tables.RAW_POSTS.path(data_dir),
                "--output",
                model_path,
                *args_by_option["labels"],
            ]
        )
    return [
        argument for option in options for argument in args_by_option.get(option, [])
    ]


def count_printed_rows(capsys) -> int:
    return sum(line.startswith("|") for line in capsys.readouterr().out.split("\n")) - 1


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_query_writes_result_to_parquet(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "ticker_counts",
            "--data",
            odd_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_reference(
        "ticker_counts", spark.read.parquet(str(tmp_path / "result")), odd_data
    )


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_runs(spark, odd_data, tmp_path, capsys, job):
    input_path = INPUTS.get(job.__name__, tables.RAW_POSTS).path(odd_data)
    arguments = build_required_arguments(
        BATCH_JOBS[job], odd_data, str(tmp_path / "model")
    )
    main(
        [
            "run",
            job.__name__,
            "--input",
            input_path,
            "--output",
            str(tmp_path / "job"),
            *arguments,
        ]
    )
    assert count_printed_rows(capsys) > 0


@pytest.mark.parametrize(
    "name", ["application", "alerts", "summary", "sentiment", "dedup"]
)
def test_streaming_job_runs(spark, odd_data, tmp_path, capsys, name):
    job, options = STREAM_JOBS[name]
    arguments = build_required_arguments(options, odd_data, str(tmp_path / "model"))
    capsys.readouterr()
    main(
        [
            "stream",
            name,
            "--input",
            job.source.path(odd_data),
            "--output",
            str(tmp_path / "job"),
            *arguments,
        ]
    )
    assert count_printed_rows(capsys) > 0


def test_finish_flag_flushes_open_hourly_windows(spark, odd_data, tmp_path):
    input_path = tables.RAW_POSTS.path(odd_data)
    main(
        [
            "stream",
            "window-metrics",
            "--input",
            input_path,
            "--output",
            str(tmp_path),
            "--finish",
        ]
    )
    assert_matches_reference(
        "stream_window_metrics",
        spark.read.parquet(str(tmp_path / "hours")).drop("load"),
        odd_data,
    )


def test_custom_tickers_and_keywords_appear_in_dashboard(
    spark, odd_data, tmp_path, capsys
):
    tracking_args = ["--tickers", "BRK.B", "--keywords", "boss_count=boss"]
    main(
        [
            "run",
            "poll",
            "--input",
            tables.RAW_POSTS.path(odd_data),
            "--output",
            str(tmp_path),
            *tracking_args,
        ]
    )
    assert "boss_count" in capsys.readouterr().out
    main(
        [
            "run",
            "refresh",
            "--polled",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            *tracking_args,
        ]
    )
    assert "|top_stock|BRK.B|" in capsys.readouterr().out.replace(" ", "")
