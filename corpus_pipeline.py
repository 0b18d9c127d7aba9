"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory containing the
labels and benchmark tables. Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct

from tickertalk.llm.decontamination import drop_contaminated
from tickertalk.llm.near_duplicates import drop_near_duplicates
from tickertalk.llm.packing import pack_documents
from tickertalk.llm.quality import filter_by_quality
from tickertalk.llm.queries import (
    END_ID,
    QUALITY_THRESHOLD,
    SEQUENCE_IDS,
    TOKENIZER_FILE,
)
from tickertalk.llm.secret_scan import mask_secrets
from tickertalk.llm.tables import load, checkpoint_to_storage
from tickertalk.llm.token_ids import read_tokenizer
from tickertalk.sources.tables import repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    return filter_by_quality(docs, load(spark, sf_dir, "labels"), QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for the affected documents. Other documents are unchanged."""
    masked_df = docs.select(
        struct("*").alias("row"), mask_secrets("text").alias("masked")
    )
    n_chars = expr("if(masked <=> row.text, row.n_chars, length(masked))")
    return masked_df.select(
        inline(
            array(
                col("row")
                .withField("text", col("masked"))
                .withField("n_chars", n_chars)
            )
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a training sequence and offset."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), END_ID, SEQUENCE_IDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = repartition_if_small(load(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
