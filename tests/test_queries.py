"""Check every exact query against its SQL or brute-force reference implementation."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.expected import EXACT_QUERIES, QUERIES, assert_matches_reference

SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def computed_frames(spark, monkeypatch) -> list:
    """Record every DataFrame that a job writes or checkpoints while computing its result."""
    recorded_dfs = []

    def make_spy(method, get_df):
        def spy(self, *args, **kwargs):
            recorded_dfs.append(get_df(self))
            return method(self, *args, **kwargs)

        return spy

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", make_spy(df_class.checkpoint, lambda df: df)
    )
    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            make_spy(getattr(DataFrameWriter, name), lambda writer: writer._df),
        )
    return recorded_dfs


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_exact_query_matches_reference_and_avoids_slow_operators(
    spark, request, computed_frames, data, name
):
    data_dir = request.getfixturevalue(data)
    result = QUERIES[name](spark, data_dir)
    assert assert_matches_reference(name, result, data_dir) > 0
    for df in [result, *computed_frames]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_data, name):
    result = QUERIES[name](spark, empty_data)
    if name in EXACT_QUERIES:
        assert_matches_reference(name, result, empty_data)
    elif name == "sentiment_model_evaluation":
        assert [(row.posts, row.label_posts) for row in result.collect()] == [
            (0, 0)
        ] * 9
    else:
        assert result.collect() == []
