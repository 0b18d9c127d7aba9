"""Sentiment queries using placeholder labels, manual labels and a classifier trained on the manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertalk.functions.labels import placeholder_sentiment
from tickertalk.jobs.models import SentimentModel
from tickertalk.operators.posts import with_post_day
from tickertalk.operators.sentiment import (
    cross_validate,
    daily_shares,
    majority_vote_labels,
)
from tickertalk.operators.tickers import daily_net_sentiment
from tickertalk.plans import sql
from tickertalk.plans.inputs import load_repartitioned_posts
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import RAW_POSTS, SENTIMENT_LABELS
from tickertalk.streaming.dashboard import SentimentScoring

# 2025-03-19 00:00:00 UTC.
HELD_OUT_FROM = 1_742_342_400


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of the placeholder sentiment, derived from a deterministic hash of the text."""
    posts_df = with_post_day(RAW_POSTS.load(spark, data_dir))
    return daily_shares(posts_df.withColumn("sentiment", placeholder_sentiment("text")))


SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT *, posts / sum(posts) OVER (PARTITION BY post_day) AS share,
        row_number() OVER (PARTITION BY post_day ORDER BY posts DESC, sentiment)::INT AS place
    FROM (SELECT post_day, {sql.sentiment("text")} AS sentiment, count(*) AS posts
          FROM {sql.DATED_POSTS} GROUP BY ALL)"""


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily net sentiment from the manual labels of the posts that mention it."""
    labels_df = majority_vote_labels(SENTIMENT_LABELS.load(spark, data_dir))
    return daily_net_sentiment(
        with_post_day(RAW_POSTS.load(spark, data_dir)), labels_df
    )


TICKER_SENTIMENT_SQL = f"""
    SELECT stock, post_day,
        count(*) FILTER (true_label = 'positive') AS positive_posts,
        count(*) FILTER (true_label = 'negative') AS negative_posts,
        count(*) FILTER (true_label = 'neutral') AS neutral_posts,
        count(*) FILTER (true_label IS NULL) AS unlabelled_posts,
        (positive_posts - negative_posts) / nullif(count(true_label), 0) AS net_score
    FROM (SELECT DISTINCT row_id, stock, post_day FROM {sql.unnest_stocks(sql.DATED_POSTS)})
    LEFT JOIN {sql.TRUE_LABELS} USING (row_id) GROUP BY stock, post_day"""


def sentiment_model(
    spark: SparkSession, data_dir: str, held_out_from: int = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a classifier on labelled posts outside the holdout period, then score every post."""
    posts_df = load_repartitioned_posts(spark, data_dir).withColumn(
        "recent", (col("created_utc") >= held_out_from).eqNullSafe(True)
    )
    votes_df = SENTIMENT_LABELS.load(spark, data_dir)
    model = SentimentModel(spark, scratch_path(spark, "sentiment_model"))
    model.train(posts_df.filter("NOT recent"), votes_df)
    predictions_df = model.predict(posts_df, ["recent"]).join(
        majority_vote_labels(votes_df), "row_id", "left"
    )
    held_out_expr = "recent AND true_label IS NOT NULL AS held_out"
    return predictions_df.selectExpr(
        "row_id", "true_label", held_out_expr, "predicted", "confidence"
    )


def sentiment_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's confusion matrix using five-fold cross-validation."""
    labels_df = majority_vote_labels(SENTIMENT_LABELS.load(spark, data_dir))
    return cross_validate(
        load_repartitioned_posts(spark, data_dir).join(labels_df, "row_id")
    )


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier, then score the stream of posts and maintain daily counts per predicted label."""
    model = SentimentModel(spark, scratch_path(spark, "sentiment_model"))
    model.train(
        load_repartitioned_posts(spark, data_dir),
        SENTIMENT_LABELS.load(spark, data_dir),
    )
    return SentimentScoring(
        spark, scratch_path(spark, "sentiment_scoring"), model
    ).catch_up(RAW_POSTS.path(data_dir))
