"""A positional inverted index for phrase and proximity search over a corpus.

The corpus is split into segments of bounded size, with one posting list per term and segment. Building
the index therefore needs no shuffle, and the postings of even the most frequent term are distributed
across all tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    split,
    struct,
    translate,
)

from tickertalk.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_range_ids,
    range_sums,
    concat_ranges,
)
from tickertalk.llm.tables import (
    skew_safe_join,
    hash_bucket,
    checkpoint_to_storage,
    get_document_texts,
)
from tickertalk.llm.text import (
    ASCII_NON_ALPHANUMERIC,
    from_byte_buffer,
    limit_batch_bytes,
    balanced_slices,
    split_words,
    to_byte_buffer,
)
from tickertalk.operators.joins import fits_broadcast
from tickertalk.sources.scratch import scratch_path

SEGMENT_BYTES = 16 << 20
PHRASES_PER_BLOCK = 200_000

_CANDIDATE_BATCH_SIZE = 1 << 20
# Each segment has one directory row, with a null term, that lists its document ids and their word counts.
_SCHEMA = "segment long, term string, count long, gaps binary, doc_ids array<long>, lengths array<long>"


def extract_terms(text: Column | str) -> Column:
    """Tokenise text into index terms: runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be reused across searches."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index documents (`doc_id`, `text`), writing to a new `path` or by default to the shared scratch directory.

        Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum
        text, and other columns are ignored.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_bytes(batches, segment_bytes):
                yield _build_segment_rows(batch)

        path = path or scratch_path(docs.sparkSession, "index")
        numbered_docs = get_document_texts(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        writer = numbered_docs.mapInArrow(build_segments, _SCHEMA).write.option(
            "parquet.enable.dictionary", False
        )
        writer.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every indexed document."""
        doc_lengths = self.rows.filter("term IS NULL").select(
            inline(arrays_zip("doc_ids", "lengths"))
        )
        return doc_lengths.toDF("doc_id", "n_words")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find all matches of each `phrase`, given as space-separated terms.

        Returns `phrase`, `doc_id` and the word offsets `start` and `end` (exclusive).

        Terms must appear in order, with at most `slop` intervening words in total. A match that contains
        a shorter one is not reported. The number of phrases is unbounded: each is routed only to the
        segments containing its rarest term, and a task processes one block of phrases at a time.
        """
        phrases = phrases.select("phrase").filter("phrase != ''").distinct()
        n_blocks = phrases.count() // phrases_per_block + 1
        term = explode(array_distinct(split("phrase", " "))).alias("term")
        phrase_terms = checkpoint_to_storage(
            phrases.select(
                "phrase", hash_bucket(n_blocks, "phrase").alias("block"), term
            ),
            "phrases",
        )

        terms = checkpoint_to_storage(
            phrase_terms.select("term", "block").distinct(), "terms"
        )
        postings = self.rows.join(
            broadcast(terms) if fits_broadcast(terms) else terms, "term"
        )
        segment_terms = checkpoint_to_storage(
            postings.select("term", "block", "segment", "count"), "held"
        )
        term_counts = segment_terms.groupBy("term", "block").agg(
            F.sum("count").alias("total")
        )
        rarest_term = F.min(struct(coalesce("total", lit(0)), "term"))["term"].alias(
            "term"
        )
        lead_terms = (
            skew_safe_join(phrase_terms, term_counts, ["term", "block"], "left")
            .groupBy("phrase", "block")
            .agg(rarest_term)
        )
        routed_phrases = segment_terms.join(lead_terms, ["term", "block"]).select(
            "segment", "block", "phrase"
        )

        all_blocks = explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
        index_rows = postings.unionByName(
            self.rows.filter("term IS NULL").withColumn("block", all_blocks)
        )

        def search_segment(phrase_rows: pa.Table, segment_rows: pa.Table) -> pa.Table:
            return _Segment(segment_rows).search(
                phrase_rows["phrase"].combine_chunks(), slop
            )

        cogrouped = routed_phrases.groupBy("segment", "block").cogroup(
            index_rows.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(
            search_segment, "phrase string, doc_id long, start long, end long"
        )


def _build_segment_rows(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment's directory row, followed by one row per term with its delta-encoded positions."""
    words = split_words(docs["text"], ASCII_NON_ALPHANUMERIC)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<u4")
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    offsets = lengths_to_offsets(counts)
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    def build_directory_column(values: np.ndarray) -> pa.Array:
        list_type = pa.list_(pa.int64())
        return pa.concat_arrays(
            [pa.array([values], list_type), pa.nulls(len(counts), list_type)]
        )

    return pa.record_batch(
        {
            "segment": np.full(len(counts) + 1, docs["row"][0].as_py()),
            "term": pa.concat_arrays(
                [pa.nulls(1, pa.string()), words.spellings().cast(pa.string())]
            ),
            "count": np.append(0, counts),
            "gaps": from_byte_buffer(gaps, np.append(0, offsets * gaps.itemsize)).cast(
                pa.binary()
            ),
            "doc_ids": build_directory_column(docs["doc_id"].to_numpy()),
            "lengths": build_directory_column(np.diff(words.offsets)),
        }
    )


class _Segment:
    """One segment's posting lists, flattened into a sorted array of (term, position) keys for binary search."""

    _STRIDE = 1 << 40

    def __init__(self, rows: pa.Table):
        directory = rows.filter(pc.is_null(rows["term"]))
        postings = rows.filter(pc.is_valid(rows["term"]))
        self.doc_ids = unpack_list_array(directory["doc_ids"])[0]
        self.doc_starts = lengths_to_offsets(unpack_list_array(directory["lengths"])[0])
        self.terms = postings["term"].combine_chunks()
        self.counts = postings["count"].to_numpy()
        self.offsets = lengths_to_offsets(self.counts)
        prefix_sums = lengths_to_offsets(
            to_byte_buffer(postings["gaps"])[0].view("<u4")
        )
        self.keys = prefix_sums[1:] + np.repeat(
            np.arange(len(postings)) * self._STRIDE - prefix_sums[self.offsets[:-1]],
            self.counts,
        )
        self.keys = np.concatenate(
            [[-self._STRIDE], self.keys, [len(postings) * self._STRIDE]]
        )

    def search(self, phrases: pa.Array, slop: int) -> pa.Table:
        words = pc.split_pattern(phrases, " ")
        term_ids = (
            pc.index_in(words.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = words.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        has_all_terms = range_sums(term_ids < 0, offsets) == 0

        match_batches = [np.empty((3, 0), np.int64)]
        for length in np.unique(lengths[has_all_terms]):
            phrase_ids = np.flatnonzero(has_all_terms & (lengths == length))
            term_matrix = term_ids[offsets[phrase_ids, None] + np.arange(length)]
            for rows in balanced_slices(
                self.counts[term_matrix].min(axis=1), _CANDIDATE_BATCH_SIZE
            ):
                row, first, last = self._match(term_matrix[rows], slop)
                match_batches.append(
                    np.unique([phrase_ids[rows][row], first, last], axis=1)
                )
        matched_phrase_ids, first, last = np.hstack(match_batches)

        doc_index = np.searchsorted(self.doc_starts, first, "right") - 1
        start = first - self.doc_starts[doc_index]
        end = last + 1 - self.doc_starts[doc_index]
        matches = pa.table(
            {
                "phrase": phrases.take(matched_phrase_ids),
                "doc_id": self.doc_ids[doc_index],
                "start": start,
                "end": end,
            }
        )
        return matches.filter(last < self.doc_starts[doc_index + 1])

    def _match(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and first and last positions of every match, given one row of term ids per phrase."""
        rarest_first = np.argsort(self.counts[phrases], axis=1)
        lead_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        row = offsets_to_range_ids(lengths_to_offsets(self.counts[lead_terms]))
        start = (
            self.keys[
                concat_ranges(self.offsets[lead_terms] + 1, self.counts[lead_terms])
            ]
            % self._STRIDE
            - rarest_first[row, 0]
        )
        for term_offsets in rarest_first.T[1:]:
            expected = start + term_offsets[row]
            is_candidate = (
                self._first_from(phrases[row, term_offsets[row]], expected - slop)
                <= expected + slop
            )
            row = row[is_candidate]
            start = start[is_candidate]
        if not slop:
            return row, start, start + phrases.shape[1] - 1

        # All terms are within the slop; scan forwards and then backwards to find the minimal in-order spans.
        last = concat_ranges(start - slop - 1, np.full(len(row), slop + 1))
        row = np.repeat(row, slop + 1)
        for term_ids in phrases.T:
            last = self._first_from(term_ids[row], last + 1)
            row = row[last < self._STRIDE]
            last = last[last < self._STRIDE]
        first = last + 1
        for term_ids in phrases.T[::-1]:
            first = self._last_before(term_ids[row], first)
        within_slop = last - first < phrases.shape[1] + slop
        return row[within_slop], first[within_slop], last[within_slop]

    def _first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value beyond all positions if none."""
        return (
            self.keys[np.searchsorted(self.keys, term_ids * self._STRIDE + positions)]
            - term_ids * self._STRIDE
        )

    def _last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.keys[
                np.searchsorted(self.keys, term_ids * self._STRIDE + positions) - 1
            ]
            - term_ids * self._STRIDE
        )
