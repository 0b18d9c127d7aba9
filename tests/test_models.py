"""Tests for the sentiment classifier and the topic model. Posts created here are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support.crashes import run_with_injected_crashes
from tests.support.expected import QUERIES
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    run_sql,
    write_dataset,
    write_table,
)
from tickertalk.jobs.models import SentimentModel
from tickertalk.operators.joins import MAX_BROADCAST_BYTES_KEY
from tickertalk.operators.posts import with_post_day
from tickertalk.operators.sentiment import cross_validate, predict, train
from tickertalk.operators.topics import TopicSettings, daily_topics
from tickertalk.plans import sql
from tickertalk.plans.sentiment import HELD_OUT_FROM
from tickertalk.session import configured
from tickertalk.sources.scratch import materialize_step
from tickertalk.sources.tables import RAW_POSTS, SENTIMENT_LABELS
from tickertalk.streaming.dashboard import SentimentScoring

LABELLED_SCHEMA = "row_id bigint, title string, text string, true_label string"


def accuracy_over_baseline(confusion_matrix: Counter) -> float:
    """Return accuracy minus the majority-class baseline, given counts keyed by (true, predicted) label."""
    label_counts = Counter(true_label for true_label, _ in confusion_matrix.elements())
    return (
        sum(confusion_matrix[label, label] for label in label_counts)
        - max(label_counts.values())
    ) / label_counts.total()


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_all_posts_are_scored_and_identical_posts_get_same_prediction(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    result = QUERIES["sentiment_model"](spark, data_dir)
    is_held_out = f"(true_label IS NOT NULL AND created_utc >= {HELD_OUT_FROM}) IS TRUE"
    expected_sql = f"SELECT row_id, true_label, {is_held_out} FROM raw_posts LEFT JOIN {sql.TRUE_LABELS} USING (row_id)"
    assert_same_rows(
        result.select("row_id", "true_label", "held_out"),
        run_sql(expected_sql, data_dir)[1],
    )

    content_by_id = {
        row["row_id"]: (row["title"] or "", row["text"] or "")
        for row in read_rows(RAW_POSTS, data_dir)
    }
    predictions_by_content = {}
    for row in result.collect():
        assert (
            row.predicted in ("positive", "negative", "neutral")
            and 0.33 < row.confidence <= 1
        )
        assert (
            predictions_by_content.setdefault(content_by_id[row.row_id], row[3:])
            == row[3:]
        )


def test_held_out_accuracy_beats_baseline_without_label_leakage(
    spark, sample_data, tmp_path
):
    result = QUERIES["sentiment_model"](spark, sample_data)
    held_out = {row.row_id: row for row in result.filter("held_out").collect()}
    assert (
        accuracy_over_baseline(
            Counter((row.true_label, row.predicted) for row in held_out.values())
        )
        >= 0.15
    )

    votes = read_rows(SENTIMENT_LABELS, sample_data)
    relabelled_votes = [
        vote | {"label": "neutral"} if vote["row_id"] in held_out else vote
        for vote in votes
    ]
    data_dir = write_dataset(
        tmp_path,
        {
            RAW_POSTS: read_rows(RAW_POSTS, sample_data),
            SENTIMENT_LABELS: relabelled_votes,
        },
    )
    prediction_cols = ["row_id", "predicted", "confidence"]
    assert_same_rows(
        QUERIES["sentiment_model"](spark, data_dir).select(prediction_cols),
        collect_rows(result.select(prediction_cols)),
        0,
    )


def test_model_learns_negation_and_uses_prior_for_unknown_words(spark):
    examples = [
        ("great", "positive"),
        ("not great", "negative"),
        ("flat", "neutral"),
        ("", "neutral"),
    ] * 20
    model = train(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [(i, None, *example) for i, example in enumerate(examples)],
        )
    )
    posts = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            (1, "GREAT", None),
            (2, None, "Not great"),
            (3, "unheard", "of"),
            (4, None, None),
        ],
    )
    predictions = predict(posts, model).select("row_id", "predicted")
    assert_same_rows(
        predictions, [(1, "positive"), (2, "negative"), (3, "neutral"), (4, "neutral")]
    )
    assert (
        predict(posts, train(create_df(spark, LABELLED_SCHEMA, [])))
        .filter("predicted IS NOT NULL")
        .count()
        == 4
    )


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_cross_validation_covers_all_labelled_posts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    confusion_matrix = QUERIES["sentiment_model_evaluation"](spark, data_dir).collect()
    label_counts_sql = f"SELECT true_label, count(*) FROM raw_posts JOIN {sql.TRUE_LABELS} USING (row_id) GROUP BY 1"
    assert len(confusion_matrix) == 9
    assert {(cell.true_label, cell.label_posts) for cell in confusion_matrix} == set(
        run_sql(label_counts_sql, data_dir)[1]
    )
    if data == "sample_data":
        assert (
            accuracy_over_baseline(
                Counter({cell[:2]: cell.posts for cell in confusion_matrix})
            )
            >= 0.15
        )


def test_cross_validation_does_not_leak_duplicates_across_folds(spark):
    labels = ("positive", "negative", "neutral")
    duplicates = [
        (i, None, f"word{i // 40}", labels[i // 40 % 3]) for i in range(2_400)
    ]
    confusion_matrix = cross_validate(
        create_df(spark, LABELLED_SCHEMA, duplicates)
    ).collect()
    assert (
        accuracy_over_baseline(
            Counter({cell[:2]: cell.posts for cell in confusion_matrix})
        )
        <= 0
    )


def test_streaming_daily_sentiment_shares_approximate_ground_truth(spark, larger_data):
    result = QUERIES["stream_sentiment_scoring"](spark, larger_data).collect()
    daily_counts = run_sql(
        f"SELECT post_day, count(*) FROM {sql.DATED_POSTS} GROUP BY 1", larger_data
    )[1]
    assert Counter((row.post_day, row.day_posts) for row in result) == {
        day_count: 3 for day_count in daily_counts
    }
    assert sum(row.posts for row in result) == sum(count for _, count in daily_counts)

    predicted_shares = {
        (row.post_day, row.sentiment): row.posts / row.day_posts for row in result
    }
    true_shares_sql = f"""
        SELECT post_day, true_label, count(*) / sum(count(*)) OVER day
        FROM {sql.DATED_POSTS} JOIN {sql.TRUE_LABELS} USING (row_id) GROUP BY 1, 2
        WINDOW day AS (PARTITION BY post_day) QUALIFY sum(count(*)) OVER day >= 200"""
    errors = [
        abs(predicted_shares[day, label] - share)
        for day, label, share in run_sql(true_shares_sql, larger_data)[1]
    ]
    assert errors and max(errors) <= 0.15


def test_scoring_resumes_with_original_model_after_retraining(
    spark, sample_data, tmp_path, monkeypatch
):
    posts = RAW_POSTS.load(spark, sample_data)
    votes = SENTIMENT_LABELS.load(spark, sample_data)
    model = SentimentModel(spark, str(tmp_path / "model"))
    model.train(posts, votes)
    expected = collect_rows(
        model.predict(with_post_day(posts), ["post_day"])
        .groupBy("post_day", "predicted")
        .count()
    )

    def run_scoring():
        return SentimentScoring(spark, str(tmp_path / "job"), model).catch_up(
            str(tmp_path / "raw")
        )

    rows = read_rows(RAW_POSTS, sample_data)
    write_table(RAW_POSTS, tmp_path / "raw" / "1.parquet", rows[::2])
    run_scoring()
    model.train(posts, votes.filter("label = 'neutral'"))
    write_table(RAW_POSTS, tmp_path / "raw" / "2.parquet", rows[1::2])
    assert_same_rows(
        run_with_injected_crashes(monkeypatch, run_scoring)
        .filter("posts > 0")
        .drop("day_posts"),
        expected,
    )


def test_topic_model_recovers_synthetic_topics_and_daily_shares(spark):
    rng = Random(3)
    topic_terms = [
        ["wafer", "chip", "foundry", "silicon"],
        ["barrel", "crude", "tanker", "refinery"],
    ]
    posts = [
        (
            i,
            86_400 * (i // 200),
            " ".join(rng.choices(topic_terms[i >= 150], k=12)) + " the",
        )
        for i in range(400)
    ]
    posts += [(400, 0, None), (401, 0, "the"), (402, None, "chip")]
    posts = with_post_day(
        create_df(spark, "row_id bigint, created_utc bigint, text string", posts)
    )
    settings = TopicSettings(topics=2, max_post_share=1.0, top_terms=4)
    result = daily_topics(
        posts, create_df(spark, "word string", [("the",)]), settings
    ).collect()
    assert [
        (row.post_day.day, row.posts, row.top_terms)
        for row in result
        if row.topic is None
    ] == [(1, 2, None)]
    result = [row for row in result if row.topic is not None]
    actual = {
        (row.post_day.day, min(row.top_terms.split())): (
            row.posts,
            pytest.approx(row.share, abs=0.05),
        )
        for row in result
    }
    assert {frozenset(row.top_terms.split()) for row in result} == set(
        map(frozenset, topic_terms)
    )
    assert actual == {
        (1, "chip"): (150, 0.75),
        (1, "barrel"): (50, 0.25),
        (2, "chip"): (0, 0),
        (2, "barrel"): (200, 1),
    }


def test_topic_model_recovers_rare_term_topic_in_large_vocabulary(spark, nothing_fits):
    rng = Random(4)
    common_terms = [f"common{n}" for n in range(5_200)]
    rare_terms = [f"rare{n}" for n in range(600)]
    common_texts = [" ".join(common_terms[n::4]) for n in range(4)] * 6 + [
        " ".join(rng.sample(common_terms, 2_600)) for _ in range(4)
    ]
    rare_texts = [" ".join(rng.sample(rare_terms, 500)) for _ in range(5)]
    rows = [
        (n, 86_400 * (n >= len(common_texts)), text)
        for n, text in enumerate(common_texts + rare_texts)
    ]
    posts = with_post_day(
        create_df(spark, "row_id bigint, created_utc bigint, text string", rows)
    )
    result = daily_topics(
        posts,
        create_df(spark, "word string", []),
        TopicSettings(topics=3, max_post_share=1.0, steps=6),
    )
    top_topic = max(
        result.filter("day(post_day) = 2").collect(), key=lambda row: row.posts
    )
    assert top_topic.posts == 5 and set(top_topic.top_terms.split()) < set(rare_terms)


def fit_topics_on_skewed_words(spark):
    rng = Random(5)
    words = [f"word{n}" for n in range(200)]
    weights = [1 / (n + 1) for n in range(200)]
    rows = [
        (n, 86_400 * (n % 2), " ".join(rng.choices(words, weights, k=n % 15)))
        for n in range(600)
    ]
    posts = with_post_day(
        create_df(spark, "row_id bigint, created_utc bigint, text string", rows)
    )
    return daily_topics(
        posts,
        create_df(spark, "word string", []),
        TopicSettings(topics=2, max_post_share=1.0, steps=2),
    )


def test_topic_fitting_iteration_shuffles_only_term_aggregates(spark, monkeypatch):
    shuffle_keys = []

    def record_shuffle_keys(df, step):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys.append(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
        return materialize_step(df, step)

    monkeypatch.setattr(
        "tickertalk.operators.topics.materialize_step", record_shuffle_keys
    )
    fit_topics_on_skewed_words(spark)
    assert shuffle_keys == [["term_id"], ["term_id"]]


def test_topics_are_independent_of_broadcast_threshold(spark):
    expected = collect_rows(fit_topics_on_skewed_words(spark))
    for threshold in ("4000", "-1"):
        with configured(spark, {MAX_BROADCAST_BYTES_KEY: threshold}):
            assert_same_rows(fit_topics_on_skewed_words(spark), expected)


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_topic_counts_sum_to_daily_post_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_day = defaultdict(list)
    for row in QUERIES["post_topics"](spark, data_dir).collect():
        rows_by_day[row.post_day].append(row)
    expected_counts = dict(
        run_sql(
            f"SELECT {sql.POST_DAY}, count(*) FROM raw_posts GROUP BY ALL", data_dir
        )[1]
    )
    assert {
        day: sum(row.posts for row in rows) for day, rows in rows_by_day.items()
    } == expected_counts
    for rows in rows_by_day.values():
        assert {row.topic for row in rows} >= set(range(10)) and sum(
            row.share for row in rows
        ) == pytest.approx(1)
