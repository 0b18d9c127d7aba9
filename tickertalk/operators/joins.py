"""Join a large, skewed fact table to a lookup table whose size depends on the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickertalk.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.tickertalk.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast hash table, excluding field data.
ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of scalar columns to check that it fits within `spark.tickertalk.maxBroadcastBytes`."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join(
        [f"{ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L", *string_sizes]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= max_bytes


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class LookupJoin:
    """A fact-to-lookup join strategy that is chosen once and can be reused across iterations.

    The lookup is broadcast if it fits. Otherwise both sides are shuffled, and keys with more fact
    rows than an average shuffle partition are salted: their fact rows are spread across salt values
    and their lookup rows are replicated for each one.
    """

    def __init__(self, lookup: DataFrame, on: Sequence[str], key_counts: DataFrame):
        """`key_counts` holds the join key columns and `count`, the number of fact rows per key."""
        self.on = list(on)
        self.hot_keys = (
            None if fits_broadcast(lookup) else self._find_hot_keys(key_counts)
        )

    def __call__(
        self, facts: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join. `salt_by` names a column that varies among fact rows with the same key."""
        if self.hot_keys is None:
            return facts.join(broadcast(lookup), self.on, how)
        num_salts = coalesce("salts", lit(1))
        facts = self._with_salts(facts).withColumn(
            "salt", pmod(xxhash64(salt_by), num_salts)
        )
        lookup = self._with_salts(lookup).withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            facts.drop("salts")
            .join(lookup.drop("salts"), [*self.on, "salt"], how)
            .drop("salt")
        )

    def narrowed(self, lookup: DataFrame, key_counts: DataFrame) -> "LookupJoin":
        """Return the strategy for a lookup with no more keys than this one.

        A broadcast strategy is reused without repeating the size check.
        """
        return (
            self if self.hot_keys is None else LookupJoin(lookup, self.on, key_counts)
        )

    def _find_hot_keys(self, key_counts: DataFrame) -> DataFrame:
        """Return the hash and salt count of each key with more rows than an average shuffle partition.

        There are always fewer such keys than partitions.
        """
        counts = materialize(
            key_counts.select(xxhash64(*self.on).alias("key_hash"), "count")
        )
        rows_per_partition = max(
            1.0,
            (counts.agg(F.sum("count")).first()[0] or 0) / shuffle_partitions(counts),
        )
        hot_key_groups = counts.filter(col("count") > rows_per_partition).groupBy(
            "key_hash"
        )
        return materialize(
            hot_key_groups.agg(ceil(F.max("count") / rows_per_partition).alias("salts"))
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("key_hash", xxhash64(*self.on))
        return hashed.join(broadcast(self.hot_keys), "key_hash", "left").drop(
            "key_hash"
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    fact_count: str | None = None,
) -> DataFrame:
    """Run a one-off `LookupJoin`. The lookup is read twice, so it should be cheap or materialized.

    `fact_count` names a lookup column holding the number of fact rows per key. Without it, a lookup
    too large to broadcast requires an extra pass over the fact table to count them.
    """
    if fact_count is None:
        key_counts = facts.groupBy(*on).count()
    else:
        key_counts = lookup.select(*on, col(fact_count).alias("count"))
    return LookupJoin(lookup, on, key_counts)(facts, lookup, salt_by, how)
