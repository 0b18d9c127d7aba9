"""Running totals over a metrics history, so that an incremental refresh reads only new texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.operators.cloud import count_bigrams
from tickertalk.operators.dashboard import (
    PANEL_SCHEMA,
    panel_counts,
    with_text_and_weight,
)
from tickertalk.sources.loads import SnapshotTable
from tickertalk.sources.tables import single_row_df


def compute_history_counts(
    metrics: DataFrame, stop_words: DataFrame, tracked: Tracked, weighted: bool
) -> tuple[DataFrame, DataFrame]:
    """Compute panel and bigram counts for metrics rows. Both are additive across any partitioning of the rows."""
    texts = with_text_and_weight(metrics, tracked)
    bigrams = count_bigrams(texts, stop_words, weight="weight" if weighted else "1")
    return panel_counts(metrics, tracked, weighted), bigrams


class HistoryTotals:
    """Maintains `compute_history_counts` totals for an append-only history under the output directory.

    The `progress` checkpoint is committed last and identifies the current totals, so a retry never double-counts.
    """

    def __init__(
        self, spark: SparkSession, output: str, tracked: Tracked = DEFAULT_TRACKED_TERMS
    ):
        self.spark = spark
        self.tracked = tracked
        self._totals = (
            SnapshotTable(spark, f"{output}/counts", PANEL_SCHEMA),
            SnapshotTable(
                spark, f"{output}/neighbours", "first string, second string, n bigint"
            ),
        )
        self._progress = SnapshotTable(
            spark,
            f"{output}/progress",
            "last_id bigint, counted bigint, settings string",
        )

    def update(
        self, metrics: DataFrame, stop_words: DataFrame, weighted: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Add the rows after the checkpointed `metric_id`, and return the totals for the full history.

        Falls back to a full recompute if the weighting, tickers, stop words or row count up to
        that id have changed.
        """
        settings = self._settings(stop_words, weighted)
        checkpoint = self._progress.read_loads(self._progress.loads()[-1:]).first()
        can_resume = (
            checkpoint
            and checkpoint.settings == settings
            and all(table.has(checkpoint.load) for table in self._totals)
        )
        is_new = col("metric_id") > lit(checkpoint.last_id if can_resume else None)
        last_id, row_count, new_row_count = metrics.agg(
            F.max("metric_id"), count("*"), count_if(is_new)
        ).first()

        if not can_resume or row_count - new_row_count != checkpoint.counted:
            previous_loads = []
        elif new_row_count:
            previous_loads = [checkpoint.load]
            metrics = metrics.filter(is_new)
        else:
            return self._read(checkpoint.load)

        load = max(table.next_load() for table in (*self._totals, self._progress))
        for table, new_counts in zip(
            self._totals,
            compute_history_counts(metrics, stop_words, self.tracked, weighted),
            strict=True,
        ):
            combined = new_counts.unionByName(
                table.read_loads(previous_loads).drop("load")
            )
            table.commit(
                combined.groupBy(*table.columns[:-1]).agg(F.sum("n").alias("n")), load
            )
        new_checkpoint = single_row_df(
            self.spark,
            lit(last_id).cast("long"),
            lit(row_count).cast("long"),
            lit(settings),
        )
        self._progress.commit(new_checkpoint.toDF(*self._progress.columns), load)
        return self._read(load)

    def _settings(self, stop_words: DataFrame, weighted: bool) -> str:
        """Return a fingerprint of the settings that affect the counts."""
        digest = (
            stop_words.select("word")
            .distinct()
            .agg(bit_xor(xxhash64("word")))
            .first()[0]
        )
        return f"weighted={weighted} tickers={sorted(self.tracked.tickers)} stop_words={digest}"

    def _read(self, load: int) -> tuple[DataFrame, DataFrame]:
        counts, bigrams = (
            table.read_loads([load]).drop("load") for table in self._totals
        )
        return counts, bigrams
