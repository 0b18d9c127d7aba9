"""Rankings, running totals and row numbers that avoid sorting a whole table in a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from tickertalk.operators.joins import shuffle_partitions
from tickertalk.sources.scratch import materialize


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based rank in `place`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `place`.

    For `n` below 1,000, Spark applies the limit in each task before the shuffle, so a large group
    is not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key, plus any extra per-key aggregates.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    first_row = min_by(
        struct([name for name in df.columns if name not in key_cols]), order_by
    )
    grouped = df.groupBy(*key_cols).agg(first_row.alias("first"), *extra_aggs)
    original_cols = [
        name if name in key_cols else f"first.{name}" for name in df.columns
    ]
    return grouped.selectExpr(*original_cols, *grouped.columns[len(key_cols) + 1 :])


def with_preceding_sum(
    df: DataFrame,
    order_by: str,
    columns: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add sums over the preceding rows in each group, or 0 if none. `columns` maps output to input names."""
    zero = lit(0)
    return _aggregate_preceding_rows(
        df,
        order_by,
        columns,
        group_cols,
        F.sum,
        lambda a, b: coalesce(a, zero) + coalesce(b, zero),
    )


def with_preceding_max(
    df: DataFrame,
    order_by: str,
    columns: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add maximums over the preceding rows in each group. `columns` maps output to input names."""
    return _aggregate_preceding_rows(df, order_by, columns, group_cols, F.max, greatest)


def _aggregate_preceding_rows(
    df: DataFrame,
    order_by: str,
    columns: Mapping[str, str],
    group_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[str, str], Column],
) -> DataFrame:
    """Compute a running aggregate that excludes the current row.

    `order_by` must be numeric, non-null and unique within a group. Rows are split into range buckets
    of roughly equal size. Each bucket runs its own window and is then offset by the totals of the
    preceding buckets. Those totals are small: at most one row per shuffle partition for each group.
    """
    df = materialize(df)
    num_buckets = shuffle_partitions(df)
    quantiles = df.approxQuantile(
        order_by, [i / num_buckets for i in range(num_buckets)], 0.1 / num_buckets
    ) or [0.0]
    splits = [-float("inf"), *sorted(set(quantiles)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_by, outputCol="range"
    ).transform(df)
    bucketed = bucketed.withColumn("range", col("range").cast("int"))

    preceding_rows = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*group_cols, "range")
        .orderBy(order_by)
        .rowsBetween(*preceding_rows)
    )
    offset_window = (
        Window.partitionBy(*group_cols).orderBy("range").rowsBetween(*preceding_rows)
    )
    partial_aggs = bucketed.withColumns(
        {name: agg_fn(source).over(bucket_window) for name, source in columns.items()}
    )
    offset_cols = {f"{name}_offset": source for name, source in columns.items()}
    totals = bucketed.groupBy(*group_cols, "range").agg(
        *[agg_fn(src).alias(name) for name, src in offset_cols.items()]
    )
    bucket_offsets = totals.withColumns(
        {name: agg_fn(name).over(offset_window) for name in offset_cols}
    )
    return (
        partial_aggs.join(bucket_offsets, [*group_cols, "range"])
        .withColumns({name: combine_fn(name, f"{name}_offset") for name in columns})
        .drop("range", *offset_cols)
    )


def with_row_index(df: DataFrame, order_by: str, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by a unique column of any type."""
    # `monotonically_increasing_id` is the partition ID shifted left by 33 bits, plus the index within the partition.
    ordered = df.orderBy(order_by).withColumn(index_col, monotonically_increasing_id())
    ordered = materialize(ordered).withColumn("range", shiftright(index_col, 33))
    rows_before = F.sum("count").over(Window.orderBy("range")) - col("count")
    offset = rows_before - shiftleft("range", 33)
    partition_offsets = (
        ordered.groupBy("range").count().select("range", offset.alias("offset"))
    )
    with_offsets = ordered.join(broadcast(partition_offsets), "range")
    return with_offsets.withColumn(index_col, col(index_col) + col("offset")).drop(
        "range", "offset"
    )
