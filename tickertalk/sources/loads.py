"""Parquet tables written in numbered loads, so that retries are idempotent.

Each load is an immutable partition directory, `load=<n>`, published with a single rename.
Committing the same load ID again is a no-op. Streams use the micro-batch ID as the load ID.
Each table supports a single writer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tickertalk.sources.files import Folder
from tickertalk.sources.tables import empty_df


class AppendTable:
    """An append-only table whose directory any Parquet reader can read directly."""

    file_format = "parquet"
    numbered_by = "load"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def loads(self, before: int | None = None) -> list[int]:
        """Return the committed load IDs in ascending order."""
        load_ids = sorted(
            int(name.partition("=")[2]) for name in self.folder.names(self._name("*"))
        )
        return [load_id for load_id in load_ids if before is None or load_id < before]

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def has(self, load_id: int) -> bool:
        return (self.folder / self._name(load_id)).exists()

    def commit(self, df: DataFrame, load_id: int) -> None:
        """Write the DataFrame as the given load, unless that load is already committed."""
        load_dir = self.folder / self._name(load_id)
        if not load_dir.exists():
            with load_dir.staged() as staging_path:
                df.selectExpr(*self.columns).write.format(self.file_format).save(
                    staging_path
                )
            self._committed(load_id, load_dir)

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads, with the load ID in the `load` column."""
        schema = f"{self.schema}, load bigint"
        if not load_ids:
            return empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load(
            [f"{self.path}/{self._name(load_id)}" for load_id in load_ids]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given load."""
        return self.read_loads(self.loads(before)).drop("load")

    def append_new(
        self, df: DataFrame, key: Sequence[str], allow_empty: bool = False
    ) -> bool:
        """Append rows whose key is not yet in the table as the next load, and return whether a load was added.

        If there are no new rows, nothing is written unless this is the first load. That check takes an
        extra pass over the keys of both sides; `allow_empty` skips it and always commits the load.
        """
        load_id = self.next_load()
        df = df.join(self.read().select(*key).distinct(), list(key), "left_anti")
        if allow_empty or not load_id or not df.isEmpty():
            self.commit(df, load_id)
        return self.has(load_id)

    def _name(self, load_id: int | str) -> str:
        return f"{self.numbered_by}={load_id}"

    def _committed(self, load_id: int, load_dir: Folder) -> None:
        """Post-commit hook, called for each load that this instance writes."""


class ArrivalTable(AppendTable):
    """A table partitioned by `arrival_batch`, one per load, so that polling can prune old batches."""

    numbered_by = "arrival_batch"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, arrival_batch bigint")

    def commit(self, df: DataFrame, load_id: int) -> None:
        super().commit(
            df.withColumn("arrival_batch", lit(load_id).cast("long")), load_id
        )

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        return super().read_loads(load_ids).withColumn("load", col("arrival_batch"))


class LineTable(AppendTable):
    """An append-only table of UTF-8 text lines."""

    file_format = "text"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "line string")


class SnapshotTable(AppendTable):
    """A table in which each load is a full snapshot. Intended for small results and state kept between batches.

    A running job retains the last `keep` loads it wrote so that in-flight reads can finish.
    Loads from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 10):
        super().__init__(spark, path, schema)
        self.keep = max(keep, 2)
        self._written: list[Folder] = []

    def _committed(self, load_id: int, load_dir: Folder) -> None:
        self._written.append(load_dir)
        if len(self._written) > self.keep:
            self._written.pop(0).discard()

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_loads(self.loads(before)[-1:]).drop("load")


class KeyedTable(AppendTable):
    """A table in which each load upserts rows by key.

    Every `fold_every`-th load compacts the table into a full snapshot, so a read opens at most
    `fold_every` loads. A running job deletes its own loads once two compactions have superseded them.
    Loads from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.fold_every = fold_every
        self._written: dict[int, Folder] = {}

    def _committed(self, load_id: int, load_dir: Folder) -> None:
        self._written[load_id] = load_dir
        compaction_ids = sorted(
            written_id
            for written_id in self._written
            if written_id % self.fold_every == 0
        )
        if len(compaction_ids) > 1:
            for superseded_id in [
                written_id
                for written_id in self._written
                if written_id < compaction_ids[-2]
            ]:
                self._written.pop(superseded_id).discard()

    def commit(self, df: DataFrame, load_id: int) -> None:
        if load_id and load_id % self.fold_every == 0:
            df = df.select(*self.columns, lit(load_id).alias("load"))
            df = self._latest(
                df.unionByName(self.read_loads(self._live_loads(load_id)))
            )
        super().commit(df, load_id)

    def read(self, before: int | None = None) -> DataFrame:
        load_ids = self._live_loads(before)
        df = self.read_loads(load_ids)
        return self._latest(df) if len(load_ids) > 1 else df.drop("load")

    def _live_loads(self, before: int | None) -> list[int]:
        load_ids = self.loads(before)
        last_compaction_id = max(
            (load_id for load_id in load_ids if load_id % self.fold_every == 0),
            default=0,
        )
        return [load_id for load_id in load_ids if load_id >= last_compaction_id]

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.columns), "load").alias("row")
        return df.groupBy(*self.key).agg(latest_row).select("row.*")
