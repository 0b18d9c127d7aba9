"""Loaders for the query input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.sources.tables import RAW_POSTS, STORED_METRICS, repartition_if_small


def load_repartitioned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw posts, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(RAW_POSTS.load(spark, data_dir), "row_id")


def load_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored metrics, or return an empty DataFrame if the metrics job has not run yet."""
    return STORED_METRICS.load(spark, data_dir, missing_ok=True)
