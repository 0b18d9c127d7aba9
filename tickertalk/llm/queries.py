"""Named queries for the corpus operators. Each takes a SparkSession and a data directory, and reads full tables.

Each `*_SQL` constant is the DuckDB reference implementation that the tests compare the matching query against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tickertalk.llm import quality
from tickertalk.llm.decontamination import compute_contamination
from tickertalk.llm.embedding_duplicates import group_embeddings
from tickertalk.llm.language_model import score_texts
from tickertalk.llm.main_text import extract_main_text
from tickertalk.llm.near_duplicates import group_near_duplicates
from tickertalk.llm.packing import pack_documents
from tickertalk.llm.positional_index import PositionalIndex
from tickertalk.llm.repeated_passages import remove_repeated_passages
from tickertalk.llm.secret_scan import find_secrets
from tickertalk.llm.tables import load, checkpoint_to_storage
from tickertalk.llm.token_ids import read_tokenizer
from tickertalk.llm.warc import read_archive, write_archive
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import repartition_if_small

QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_IDS = 4096


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "documents"), "doc_id")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles at Jaccard similarity >= 0.75, and mark one per cluster as kept."""
    return group_near_duplicates(_load_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page by removing its host's boilerplate."""
    texts = extract_main_text(
        repartition_if_small(load(spark, data_dir, "pages"), "page_id")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on 90% of the documents."""
    return score_texts(_load_documents(spark, data_dir), held_out=_in_fold(10, 0))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as the planner can find, splitting only oversized documents."""
    return pack_documents(
        _load_documents(spark, data_dir),
        read_tokenizer(TOKENIZER_FILE),
        END_ID,
        SEQUENCE_IDS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out from training."""
    features = _load_documents(spark, data_dir).select(
        "doc_id", quality.extract_features("text").alias("statistics")
    )
    features = checkpoint_to_storage(features, "statistics")
    held_out = _in_fold(4, 2)
    model = quality.fit_classifier(
        features, load(spark, data_dir, "labels").filter(~held_out)
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of those that match known patterns."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("found", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detected_spans = find_secrets("text", whole_assignments=True)
    scanned = load(spark, data_dir, "documents").select(
        "doc_id", detected_spans.alias("found")
    )
    return scanned.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("found", lambda span: span.kind != "entropy")), 256
        ).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by a benchmark 10-gram and the matching benchmark items for each document."""
    report = compute_contamination(
        PositionalIndex.build(_load_documents(spark, data_dir)),
        load(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS place,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 10)),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS hit
    FROM windows d JOIN windows b ON d.phrase = b.phrase AND NOT d.is_item AND b.is_item)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(hit) > 0 AS contaminated
FROM (SELECT id, len(w) AS n_words FROM words WHERE NOT is_item) LEFT JOIN hits USING (id) GROUP BY id, n_words
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes from each document, and summarise the remaining text."""
    return remove_repeated_passages(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, and mark one per cluster as kept."""
    return group_embeddings(load(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b, a.v AS u, b.v FROM usable a JOIN usable b
    ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id != b.vec_id),
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE list_cosine_similarity(u, v) >= 0.98),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with payload deduplication, then read back the record metadata."""
    path = scratch_path(spark, "archive")
    write_archive(load(spark, data_dir, "pages"), path)
    return read_archive(spark, path).drop("url", "payload")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM originals
"""
