"""Tests for load-partitioned tables, input tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.tables import assert_same_rows, create_df
from tickertalk.sources.files import Folder
from tickertalk.sources.loads import (
    AppendTable,
    ArrivalTable,
    KeyedTable,
    SnapshotTable,
)
from tickertalk.sources.scratch import scratch_path, get_checkpoint_dir
from tickertalk.sources.tables import RAW_POSTS
from tickertalk.streaming.metrics import BatchMetrics

SCHEMA = "name string, n bigint"


def test_commit_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for load_id, n in [(0, 1), (0, 2), (10, 3), (9, 4)]:
        table.commit(create_df(spark, SCHEMA, [("a", n)]), load_id)
    assert table.next_load() == 11
    assert_same_rows(table.read(before=10), [("a", 1), ("a", 4)])
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("n"), [(1,), (3,), (4,)])


def test_incremental_read_prunes_old_arrival_batch_partitions(spark, tmp_path):
    table = ArrivalTable(spark, str(tmp_path), "text string")
    for load_id in range(2):
        table.commit(create_df(spark, "text string", [(f"post {load_id}",)]), load_id)
    (tmp_path / "arrival_batch=0" / "bad.parquet").write_text(
        "deliberately corrupted for the test"
    )
    new_posts = RAW_POSTS.read(spark, table.path).filter("arrival_batch > 0")
    assert_same_rows(new_posts.select("arrival_batch", "text"), [(1, "post 1")])
    assert_same_rows(table.read_loads([1]), [("post 1", 1, 1)])


def test_failed_commit_leaves_no_visible_output(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="on purpose"):
        table.commit(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('on purpose'), 'a') AS name", "id AS n"
            ),
            0,
        )
    assert table.loads() == []
    assert not [path for path in tmp_path.iterdir() if not path.name.startswith("_")]


def test_keyed_table_compaction_preserves_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], fold_every=3)
    expected = {}
    for load_id, name in enumerate([None, "a", "b", "a", None]):
        table.commit(create_df(spark, SCHEMA, [(name, load_id)]), load_id)
        expected[name] = load_id
        assert_same_rows(table.read(), expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "load=3",
        "load=4",
    }


def test_keyed_table_retains_bounded_number_of_loads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], fold_every=16)
    for load_id in range(100):
        table.commit(
            spark.sql(f"SELECT '{load_id // 40}', {load_id}L").toDF(*table.columns),
            load_id,
        )
        assert len(table.loads()) <= 32
    assert_same_rows(table.read(), [("0", 39), ("1", 79), ("2", 99)])


def test_snapshots_of_earlier_runs_are_never_removed(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).commit(create_df(spark, SCHEMA, []), 0)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, keep=2)
    for load_id in range(5):
        table.commit(create_df(spark, SCHEMA, [("a", load_id)]), load_id)
    assert table.loads() == [0, 3, 4]
    assert_same_rows(table.read(), [("a", 4)])
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    assert (
        RAW_POSTS.load(spark, str(tmp_path), missing_ok=True).columns
        == RAW_POSTS.columns
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        RAW_POSTS.load(spark, str(tmp_path))


def test_stream_reads_partition_columns(spark, tmp_path):
    posts = create_df(
        spark, "arrival_batch bigint, text string", [(1, "a"), (2, "b"), (2, "c")]
    )
    posts.write.partitionBy("arrival_batch").parquet(str(tmp_path / "raw"))
    metrics = BatchMetrics(spark, str(tmp_path / "job")).catch_up(str(tmp_path / "raw"))
    assert_same_rows(metrics.select("arrival_batch", "posts"), [(1, 1), (2, 2)])


def fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch_path(configured_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session("yarn", {}))
