"""Jobs that incrementally update a metrics table from the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.operators.high_water import (
    INITIAL_HIGH_WATER_MARK,
    accepted_posts,
    filter_after_mark,
)
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.metrics import (
    POST_ITEM,
    merge_item_counts,
    metrics_schema,
    summarize_item_counts,
    count_items,
)
from tickertalk.sources.loads import AppendTable, KeyedTable
from tickertalk.sources.tables import RAW_POSTS, repartition_if_small


class PolledMetrics:
    """Maintains one metrics row per arrival batch, computed from posts that pass the high-water mark filter.

    Writes `metrics` and `texts`, which has one row per accepted post for the dashboard. The high-water mark
    is the maximum stored `high_water`, so it advances in the same commit as the metrics rows.
    """

    def __init__(
        self, spark: SparkSession, output: str, tracked: Tracked = DEFAULT_TRACKED_TERMS
    ):
        self.spark = spark
        self.tracked = tracked
        batch_schema = "arrival_batch bigint, high_water string"
        self.texts = AppendTable(
            spark,
            f"{output}/texts",
            f"{batch_schema}, row_id bigint, created_utc bigint, text string",
        )
        schema = f"{batch_schema}, {metrics_schema(tracked, with_tickers=True)}, texts_load bigint"
        self.table = KeyedTable(spark, f"{output}/metrics", schema, ["arrival_batch"])

    def poll(self, raw_path: str, replay_from: int | None = None) -> DataFrame:
        """Load any batches after the last stored one, and return the metrics table.

        If `replay_from` is set, reprocess that batch and all later ones, replacing their rows.
        """
        load = self._resume()
        posts, high_water = self._pending(
            RAW_POSTS.read(self.spark, raw_path, missing_ok=True), replay_from
        )
        if not posts.isEmpty():
            self.texts.commit(accepted_posts(posts, high_water), load)
            self._summarize(load)
        return self.read()

    def poll_plain(self, raw_path: str, batch_id: int | None = None) -> DataFrame:
        """Poll a table that has only `title`, `created_utc`, `text` and `created_date`, and return the metrics table.

        All posts after the high-water mark form one batch. `batch_id` defaults to the last stored batch plus one.
        """
        load = self._resume()
        last_batch, high_water = (
            self._current().agg(F.max("arrival_batch"), F.max("high_water")).first()
        )
        posts = filter_after_mark(
            RAW_POSTS.read(self.spark, raw_path, missing_ok=True),
            high_water or INITIAL_HIGH_WATER_MARK,
        )
        if new_high_water := posts.agg(F.max("created_date")).first()[0]:
            batch_id = (last_batch or 0) + 1 if batch_id is None else batch_id
            if last_batch is not None and batch_id <= last_batch:
                raise ValueError(
                    f"poll {batch_id} finds new posts, but poll {last_batch} is stored already"
                )
            batch_columns = {
                "arrival_batch": lit(batch_id).cast("long"),
                "high_water": lit(new_high_water),
            }
            self.texts.commit(
                posts.withColumns(
                    batch_columns | {"row_id": monotonically_increasing_id()}
                ),
                load,
            )
            self._summarize(load)
        return self.read()

    def add(
        self, raw_posts: DataFrame, load: int, replay_from: int | None = None
    ) -> None:
        """Process `raw_posts` like `poll`, using a caller-supplied load number."""
        self.texts.commit(accepted_posts(*self._pending(raw_posts, replay_from)), load)
        self._summarize(load)

    def read(self) -> DataFrame:
        return self._current().drop("texts_load")

    def accepted_texts(self) -> DataFrame:
        """Return the source posts of the current metrics rows, each with its batch's `ticker_mentions`."""
        current_metrics = self._current().selectExpr(
            "arrival_batch", "texts_load AS load", "posts", "ticker_mentions"
        )
        texts = self.texts.read_loads(self.texts.loads())
        texts = lookup_join(
            texts,
            current_metrics,
            ["arrival_batch", "load"],
            "row_id",
            fact_count="posts",
        )
        return texts.drop("load", "posts")

    def _resume(self) -> int:
        """Complete any poll interrupted between its two commits, and return the next load number."""
        if self.texts.has(load := self.table.next_load()):
            self._summarize(load)
            return load + 1
        return load

    def _current(self) -> DataFrame:
        return self.table.read().filter("posts IS NOT NULL")

    def _pending(
        self, posts: DataFrame, replay_from: int | None
    ) -> tuple[DataFrame, str]:
        """Return the candidate posts and the starting high-water mark for the next load."""
        last_batch, high_water = None, None
        if self.table.loads():
            is_retained = (
                lit(True) if replay_from is None else col("arrival_batch") < replay_from
            )
            last_batch, high_water = (
                self._current()
                .filter(is_retained)
                .agg(F.max("arrival_batch"), F.max("high_water"))
                .first()
            )
        if last_batch is None:
            return (
                filter_after_mark(posts, INITIAL_HIGH_WATER_MARK),
                INITIAL_HIGH_WATER_MARK,
            )
        return (
            filter_after_mark(posts, high_water).filter(
                col("arrival_batch") > last_batch
            ),
            high_water,
        )

    def _summarize(self, load: int) -> None:
        key_columns = ["arrival_batch", "high_water"]
        texts = self.texts.read_loads([load])
        item_counts = count_items(
            repartition_if_small(texts, "row_id"),
            key_columns,
            self.tracked,
            with_tickers=True,
        )
        metrics = summarize_item_counts(
            item_counts, key_columns, self.tracked, with_tickers=True
        )
        metrics = metrics.withColumn("texts_load", lit(load).cast("long"))
        if load:
            # A replayed batch with no accepted posts gets a tombstone (null metrics) that supersedes its old row.
            first_batch = texts.agg(F.min("arrival_batch")).first()[0]
            replayed_batches = (
                self._current()
                .filter(col("arrival_batch") >= lit(first_batch))
                .select("arrival_batch")
            )
            metrics = metrics.join(replayed_batches, "arrival_batch", "full")
        self.table.commit(metrics, load)


class UpsertedMetrics:
    """Upserts one metrics row per key, keeping it exact when later loads add posts for an existing key.

    Distinct counts are not additive, so each load also stores its item counts in `tallies`. A row's `loads` column
    lists the loads with counts for its key. An update reads only those loads and never rescans earlier posts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key: str,
        tracked: Tracked = DEFAULT_TRACKED_TERMS,
        with_tickers: bool = True,
    ):
        self.key = key
        self.tracked = tracked
        self.with_tickers = with_tickers
        self.tallies = AppendTable(
            spark, f"{output}/tallies", f"{key} bigint, item string, n bigint"
        )
        schema = f"{key} bigint, {metrics_schema(tracked, with_tickers)}, loads array<bigint>"
        self.table = KeyedTable(spark, f"{output}/metrics", schema, [key])

    def add(self, posts: DataFrame, load: int) -> None:
        """Upsert the posts' metrics as the given load. Loads must be in ascending order; repeating one is a no-op."""
        if self.table.has(load):
            return
        if load < self.table.next_load():
            raise ValueError(
                f"load {load} is older than the last load of {self.table.path}"
            )
        key_columns = [self.key]
        self.tallies.commit(
            count_items(posts, key_columns, self.tracked, self.with_tickers), load
        )
        item_counts = self.tallies.read_loads([load])
        affected_keys = item_counts.filter(col("item") == POST_ITEM).select(
            *key_columns
        )
        previous_loads = self._loads_of(affected_keys)
        if previous_loads:
            stored_counts = lookup_join(
                self.tallies.read_loads(previous_loads),
                affected_keys,
                key_columns,
                "item",
            )
            item_counts = merge_item_counts(
                item_counts.unionByName(stored_counts),
                key_columns,
                expr("sort_array(collect_list(load)) AS loads"),
            )
        else:
            item_counts = item_counts.withColumn("loads", array("load"))
        loads_agg = expr(f"max(loads) FILTER (WHERE item = '{POST_ITEM}') AS loads")
        self.table.commit(
            summarize_item_counts(
                item_counts, key_columns, self.tracked, self.with_tickers, [loads_agg]
            ),
            load,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("loads")

    def changes(self, load: int) -> DataFrame:
        """Return the table as of a load, with `outcome` showing whether it inserted, updated or kept each row."""
        outcome_sql = f"if(array_max(loads) < {load}, 'kept', if(size(loads) = 1, 'inserted', 'updated'))"
        return (
            self.table.read(before=load + 1)
            .withColumn("outcome", expr(outcome_sql))
            .drop("loads")
        )

    def _loads_of(self, keys: DataFrame) -> list[int]:
        """Return the numbers of the stored loads that contain item counts for these keys."""
        if not self.table.loads():
            return []
        matched_rows = self.table.read().join(keys, self.key, "left_semi")
        return [
            row.load
            for row in matched_rows.select(explode("loads").alias("load"))
            .distinct()
            .collect()
        ]
