"""Read corpus tables and checkpoint intermediate results to storage that survives executor loss."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from tickertalk.operators.joins import shuffle_partitions
from tickertalk.session import configured
from tickertalk.sources.scratch import scratch_path

# Shuffle files are no longer needed once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_to_storage(
    df: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def reduce_partitions(narrow_df: DataFrame) -> DataFrame:
    """Coalesce a table of a few id columns, where per-partition overhead would outweigh the cost of the rows."""
    return narrow_df.coalesce(
        max(
            narrow_df.sparkSession.sparkContext.defaultParallelism,
            shuffle_partitions(narrow_df) // 16,
        )
    )


def checkpoint_narrow(narrow_df: DataFrame, name: str) -> DataFrame:
    """Coalesce before calling `checkpoint_to_storage` to avoid writing many small files."""
    return checkpoint_to_storage(reduce_partitions(narrow_df), name)


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a lookup table with one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate on the join key does not, so the lookup table is checkpointed first.
    """
    return fact_df.join(
        checkpoint_narrow(lookup_df, "lookup"),
        on if isinstance(on, str) else list(on),
        how,
    )


def join_on_doc_id(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `doc_id` with a shuffle hash join to avoid sorting the wide rows.

    The narrow side is never broadcast: it grows with the corpus, and its compressed files understate its size.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), "doc_id", how)


def apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply any callable to each group as an Arrow table. The caller must ensure that group sizes are bounded."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*group_cols).applyInArrow(apply, schema)


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row that sorts last by `order_cols`.

    Only the ids are shuffled unless duplicates exist.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_col)
        .agg(max_by(struct("*"), struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id, with null text replaced by an empty string."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def hash_bucket(num_buckets: Column | str | int, *key_cols: Column | str) -> Column:
    """Assign each row to one of `num_buckets` buckets by hashing its key columns."""
    return pmod(
        xxhash64(*key_cols),
        lit(num_buckets) if isinstance(num_buckets, int) else num_buckets,
    )
