"""Tests for the corpus queries against their reference SQL, and for the pipeline on injected test cases."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import arrow_table, assert_same_rows
from tickertalk.llm import queries
from tickertalk.llm.tables import load, checkpoint_to_storage
from tickertalk.plans import get_reference_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.embedding_duplicates,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.register(name, pq.read_table(f"{sample_data}/{name}.parquet"))
        expected = connection.sql(get_reference_sql(query))
        result_df = query(spark, sample_data)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def write_corpus(data_dir, texts, labels, benchmark_rows) -> str:
    rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, quality bigint", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        arrow_table("item_id bigint, text string", benchmark_rows),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_pipeline_stage_affects_only_its_target_documents(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    high_quality = {seed: prose(seed, 80 + 5 * seed) for seed in range(60)}
    low_quality = {
        100 + seed: prose(seed, 90 + 9 * seed).upper().replace(" ", "### ")
        for seed in range(20)
    }
    injected = {
        200: high_quality[3],
        201: mutate_text(high_quality[40], 1, 2),
        202: f"{prose(70, 150)} {prose(71, 12)}",
    }
    injected[203] = f"{prose(72, 300)} password=Tr0ub4dor-3"
    labels = [
        *((doc_id, 1) for doc_id in range(50)),
        *((doc_id, 0) for doc_id in range(100, 115)),
    ]
    data_dir = write_corpus(
        tmp_path,
        [*(high_quality | low_quality | injected).items(), *make_edge_case_rows()],
        labels,
        [(1, prose(71, 12))],
    )

    docs, expected_texts = (
        with_conflicting_columns(load(spark, data_dir, "documents")),
        high_quality | low_quality | injected,
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, {200, 201}, {202}, {}]
    ):
        input_dtypes = docs.dtypes
        docs = checkpoint_to_storage(stage(spark, docs, data_dir), name)
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if stage is corpus_pipeline.redact_secrets:
            expected_texts[203] = expected_texts[203].replace("Tr0ub4dor-3", "[SECRET]")
        assert docs.dtypes == input_dtypes
        regular_df = docs.filter("doc_id BETWEEN 0 AND 999").select(
            "doc_id", "text", "n_chars"
        )
        assert_same_rows(
            regular_df,
            [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), docs.select("doc_id").collect()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
