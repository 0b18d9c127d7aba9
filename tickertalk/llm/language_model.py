"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus itself.

In the Chinese restaurant representation, each context word has a restaurant whose customers are the words
that follow it. Each of its tables contributes one customer to a root restaurant shared by all contexts.
The root's base distribution is uniform over the vocabulary plus one unknown word (Teh 2006,
"A hierarchical Bayesian language model based on Pitman-Yor processes").

The model is fully distributed. Words are hash-partitioned into buckets and bigrams into shards, so even
the most frequent context is spread across all tasks. Each Gibbs sweep has two phases: buckets resample
the root's table counts and weights, then shards resample the contexts conditioned on them. A bigram that
occurs once has exactly one table, so only repeated bigrams are resampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickertalk.llm.arrays import (
    factorize,
    group_sums,
    mix64,
    lengths_to_offsets,
    range_sums,
    run_offsets,
    run_starts,
)
from tickertalk.llm.blocks import (
    Block,
    BlockGroup,
    partition_into_blocks,
    map_text_partitions,
    keep,
    plan_partitions,
    filter_by_kind,
    shuffle_to_blocks,
    store,
    shuffle_to_rows,
    unpack_columns,
)
from tickertalk.llm.restaurants import PitmanYorPrior
from tickertalk.llm.tables import deduplicate_by_id
from tickertalk.llm.text import split_words

PART_BYTES = 8 << 20
BASE_PSEUDO_COUNT = 0.1

# A single boundary token marks the end of a text and serves as the context of the next text's first word.
_BOUNDARY_HASH = 0
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors for both levels, burn-in sweeps, and number of samples to average."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.75, strength=1.0)
    root: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def random(self, *key: int) -> np.random.Generator:
        """Return a generator determined only by the seed and key, so task retries are deterministic."""
        return np.random.default_rng([self.seed, *key])


class _CorpusStats(NamedTuple):
    types: int
    tokens: int

    @property
    def uniform(self) -> float:
        return 1 / (self.types + 1)


class _RootStats(NamedTuple):
    customers: float
    tables: float
    weight: float


def score_texts(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Train on the (`doc_id`, `text`) rows that are not held out, then score all rows.

    Texts are split on ASCII whitespace and terminated with an end token. Tokens are ASCII-lowercased and
    identified by a 64-bit hash. The output has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, and two log10 probabilities of the whole text: `base_score` from additively
    smoothed unigram counts, and `score` from predictions averaged over the Gibbs samples, with its `perplexity`.

    Null and empty texts contain only the end token, and a null `held_out` is treated as false. Rows with a null
    id are dropped, duplicate ids keep the greatest text, and other columns are ignored. With no training rows,
    every token is the unknown word, so both scores are 0.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), held_out
    )
    texts = deduplicate_by_id(texts, "doc_id", "text", "held_out")
    part_bytes, shards = plan_partitions(texts, part_bytes)
    buckets = shards // 4 + 1

    tokenized = map_text_partitions(
        texts, part_bytes, partial(_tokenize_partition, buckets)
    )
    words = store(shuffle_to_blocks(_count_words, filter_by_kind(tokenized, "words")))
    corpus = _CorpusStats(*map(int, _sum_bucket_totals(words, 2)))
    encoded = filter_by_kind(tokenized, "tokens").unionByName(
        filter_by_kind(words, "ranks")
    )
    bigrams = store(
        shuffle_to_blocks(
            partial(_count_bigrams, buckets),
            shuffle_to_blocks(partial(_emit_bigram_counts, buckets, shards), encoded),
        )
    )

    roots, root_samples, context_samples = zip(
        *_run_gibbs_sampler(sampler, corpus, words, bigrams), strict=True
    )
    word_stats = shuffle_to_blocks(
        _emit_word_stats, filter_by_kind(words, "counts", "askers"), *root_samples
    )
    bigram_stats = shuffle_to_blocks(
        partial(_emit_bigram_stats, len(roots)),
        filter_by_kind(bigrams, "pairs", "askers"),
        *context_samples
    )
    score_fn = partial(_score_partition, sampler, corpus, roots, buckets, shards)
    scores = shuffle_to_rows(
        score_fn, _SCORES_SCHEMA, encoded, word_stats, bigram_stats
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _run_gibbs_sampler(
    sampler: SamplerConfig, corpus: _CorpusStats, words: DataFrame, bigrams: DataFrame
) -> Iterator[tuple[_RootStats, DataFrame, DataFrame]]:
    """Yield the root totals, root table counts and context table counts for each sweep after burn-in.

    The chain is initialized with one table per word type in each restaurant, which is the Kneser-Ney model.
    The root weights are large and incompressible, so they are recomputed from the same seeds rather than stored.
    """
    rng = sampler.random(0)
    context_state = bigrams
    root_tables = corpus.types
    num_sweeps = sampler.burn_in + sampler.samples
    for sweep in range(1, num_sweeps + 1):
        rate = sampler.root.draw_openness(root_tables, rng) * corpus.uniform
        resample_root = partial(_resample_root, sampler, sweep, rate)
        root_blocks = shuffle_to_blocks(
            resample_root,
            filter_by_kind(words, "counts"),
            filter_by_kind(context_state, "sharers"),
        )
        root_state = store(filter_by_kind(root_blocks, "seating", "summary"))
        root = _RootStats(*_sum_bucket_totals(root_state, 3))
        if sweep > sampler.burn_in:
            yield root, filter_by_kind(root_state, "seating"), filter_by_kind(
                context_state, "tables"
            )
        if sweep < num_sweeps:
            unseated = rng.gamma(
                sampler.root.strength + sampler.root.discount * root.tables
            )
            resample_contexts = partial(
                _resample_contexts,
                sampler,
                sweep,
                unseated * corpus.uniform,
                unseated + root.weight,
            )
            context_state = store(
                shuffle_to_blocks(
                    resample_contexts,
                    filter_by_kind(bigrams, "pairs"),
                    filter_by_kind(root_blocks, "weights"),
                )
            )
            root_tables = root.tables


def _sum_bucket_totals(blocks: DataFrame, width: int) -> np.ndarray:
    """Collect the per-bucket summary vectors and sum them element-wise."""
    return sum(
        (
            unpack_columns(row.payload)[0]
            for row in filter_by_kind(blocks, "summary").collect()
        ),
        np.zeros(width),
    )


def _tokenize_partition(buckets: int, part: int, docs: pa.Table) -> Iterator[Block]:
    """Tokenize a partition, keep its tokens, and send each distinct word and its training count to its bucket."""
    words = split_words(docs["text"])
    hashes = np.append(words.hashes(), _BOUNDARY_HASH)
    tokens = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
    lengths = np.diff(words.offsets) + 1
    held_out = docs["held_out"].to_numpy()
    counts = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(hashes))
    yield keep(
        "tokens",
        part,
        docs["doc_id"].to_numpy(),
        held_out,
        lengths,
        tokens,
        hashes % buckets,
    )
    yield from partition_into_blocks("words", part, hashes % buckets, hashes, counts)


def _count_words(bucket: BlockGroup) -> Iterator[Block]:
    """Aggregate a bucket's word counts and rank by descending frequency, so frequent words get small ids."""
    partition_ids, hashes, counts = bucket.with_sources("words")
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    totals = group_sums(codes, counts, len(unique_hashes))
    order = np.argsort(-totals, kind="stable")
    ranks = np.argsort(order)[codes]
    yield keep("counts", bucket.number, totals[order])
    yield keep("askers", bucket.number, partition_ids, ranks)
    yield keep(
        "summary", bucket.number, np.array([np.count_nonzero(totals), totals.sum()])
    )
    yield from partition_into_blocks("ranks", bucket.number, partition_ids, ranks)


class _TokenizedPartition:
    """A partition's dictionary-encoded tokens, with a mapping from local codes to global word ids."""

    def __init__(self, part: BlockGroup, buckets: int):
        self.doc_ids, self.held_out, self.lengths, self.tokens, self.word_buckets = (
            part["tokens"]
        )
        self.ids = (
            part.replies("ranks", self.word_buckets)[0] * buckets + self.word_buckets
        )
        self.pairs = np.roll(self.tokens, 1) << 31 | self.tokens

    @staticmethod
    def ends(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bigrams >> 31, bigrams & (2**31 - 1)


def _hash_bigrams(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) + next_words)


def _emit_bigram_counts(
    buckets: int, shards: int, group: BlockGroup
) -> Iterator[Block]:
    """Send each distinct bigram in a partition, with its training count, to its shard."""
    part = _TokenizedPartition(group, buckets)
    flagged_bigrams = np.sort(
        part.pairs << 1 | np.repeat(1 - part.held_out, part.lengths)
    )
    offsets = run_offsets(run_starts(flagged_bigrams >> 1))
    contexts, next_words = (
        part.ids[codes] for codes in part.ends(flagged_bigrams[offsets[:-1]] >> 1)
    )
    counts = range_sums(flagged_bigrams & 1, offsets)
    yield from partition_into_blocks(
        "asked",
        group.number,
        _hash_bigrams(contexts, next_words) % shards,
        contexts,
        next_words,
        counts,
    )


class _RepeatedBigrams(NamedTuple):
    """A shard's bigrams with a count above 1. `contexts` and `dishes` (next words) index `buckets` and `ranks`."""

    customers: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    buckets: np.ndarray
    ranks: np.ndarray

    def seated_at(self, tables: np.ndarray, shard: int, sweep: int) -> Iterator[Block]:
        """Keep a sweep's table counts, and send customers minus tables, summed per word, to both words' buckets."""
        excess_customers = (
            group_sums(indices, self.customers - tables, len(self.ranks))
            for indices in (self.contexts, self.dishes)
        )
        yield keep("tables", shard, tables)._replace(source=sweep)
        yield from partition_into_blocks(
            "sharers", shard, self.buckets, self.ranks, *excess_customers
        )


def _count_bigrams(buckets: int, shard: BlockGroup) -> Iterator[Block]:
    """Aggregate a shard's bigram counts. Each lookup is encoded as its count (0 or 1), or 2 + its index if repeated."""
    partition_ids, contexts, next_words, counts = shard.with_sources("asked")
    unique_hashes, codes = factorize(_hash_bigrams(contexts, next_words))
    totals = group_sums(codes, counts, len(unique_hashes))
    example_rows = np.empty(len(unique_hashes), np.int64)
    example_rows[codes] = np.arange(len(codes))
    repeated = np.flatnonzero(totals > 1)
    repeated = repeated[
        np.lexsort((contexts[example_rows[repeated]], -totals[repeated]))
    ]

    word_ids, word_indices = np.unique(
        [contexts[example_rows[repeated]], next_words[example_rows[repeated]]],
        return_inverse=True,
    )
    bigrams = _RepeatedBigrams(
        totals[repeated],
        *np.split(word_indices.ravel(), 2),
        word_ids % buckets,
        word_ids // buckets
    )
    totals[repeated] = 2 + np.arange(len(repeated))
    yield keep("askers", shard.number, partition_ids, totals[codes])
    yield keep("pairs", shard.number, *bigrams)
    yield from bigrams.seated_at(np.ones_like(repeated), shard.number, 0)


def _resample_root(
    sampler: SamplerConfig, sweep: int, rate: float, bucket: BlockGroup
) -> Iterator[Block]:
    """Resample the root's table counts, then sample each word's root weight and its new-table rate as a context."""
    rng, (counts,) = sampler.random(1, sweep, bucket.number), bucket["counts"]
    shard_ids, ranks, *excess_customers = (
        bucket.with_sources("sharers")
        if "sharers" in bucket
        else np.empty((4, 0), np.int64)
    )
    context_tables, customers = (
        counts - group_sums(ranks, column, len(counts)) for column in excess_customers
    )

    tables = sampler.root.draw_tables(customers, np.full(len(counts), rate), rng)
    weights = rng.gamma(customers - sampler.root.discount * tables)
    new_table_rates = sampler.contexts.draw_openness(context_tables, rng)
    yield keep("seating", bucket.number, context_tables, customers, tables)._replace(
        source=sweep
    )
    yield keep(
        "summary",
        bucket.number,
        np.array([customers.sum(), tables.sum(), weights.sum()]),
    )
    yield from partition_into_blocks(
        "weights",
        bucket.number,
        shard_ids,
        *np.array([new_table_rates[ranks], weights[ranks]], np.float32)
    )


def _resample_contexts(
    sampler: SamplerConfig, sweep: int, unseated: float, total: float, shard: BlockGroup
) -> Iterator[Block]:
    """Resample a shard's bigram table counts. `unseated` is each word's equal share of the root's residual weight."""
    bigrams = _RepeatedBigrams(*shard["pairs"])
    new_table_rates, weights = (
        shard.replies("weights", bigrams.buckets)
        if "weights" in shard
        else np.empty((2, 0))
    )
    rates = (
        new_table_rates[bigrams.contexts] * (weights[bigrams.dishes] + unseated) / total
    )
    tables = sampler.contexts.draw_tables(
        bigrams.customers, rates, sampler.random(2, sweep, shard.number)
    )
    yield from bigrams.seated_at(tables, shard.number, sweep)


def _emit_word_stats(bucket: BlockGroup) -> Iterator[Block]:
    """Send requesting partitions each word's count and per-sample context tables, root customers and root tables."""
    (counts,), (partition_ids, ranks) = bucket["counts"], bucket["askers"]
    sample_stats = np.concatenate(bucket["seating"]).reshape(-1, len(counts))
    yield from partition_into_blocks(
        "word_replies",
        bucket.number,
        partition_ids,
        counts[ranks],
        *(column[ranks] for column in sample_stats)
    )


def _emit_bigram_stats(samples: int, shard: BlockGroup) -> Iterator[Block]:
    """Send requesting partitions each bigram's count and per-sample number of tables beyond the first."""
    partition_ids, lookup_indices = shard["askers"]
    customers = np.concatenate([[0, 1], _RepeatedBigrams(*shard["pairs"]).customers])
    extra_tables = (
        np.concatenate([[0, 0], tables - 1])
        for tables in np.split(shard["tables"][0], samples)
    )
    yield from partition_into_blocks(
        "pair_replies",
        shard.number,
        partition_ids,
        customers[lookup_indices],
        *(column[lookup_indices] for column in extra_tables)
    )


def _score_partition(
    sampler: SamplerConfig,
    corpus: _CorpusStats,
    roots: tuple[_RootStats, ...],
    buckets: int,
    shards: int,
    group: BlockGroup,
) -> pa.Table:
    part = _TokenizedPartition(group, buckets)
    unique_bigrams, token_to_bigram = np.unique(part.pairs, return_inverse=True)
    contexts, next_words = part.ends(unique_bigrams)
    customers, *extra_tables = group.replies(
        "pair_replies", _hash_bigrams(part.ids[contexts], part.ids[next_words]) % shards
    )
    counts, *sample_stats = group.replies("word_replies", part.word_buckets)

    prob_sums = np.zeros(len(unique_bigrams))
    context_customers = counts[contexts]
    for sample, root in enumerate(roots):
        context_tables, root_customers, root_tables = sample_stats[sample :: len(roots)]
        root_probs = sampler.root.predict(
            root_customers, root_tables, root.customers, root.tables, corpus.uniform
        )
        tables = extra_tables[sample] + (customers > 0)
        prob_sums += sampler.contexts.predict(
            customers,
            tables,
            context_customers,
            context_tables[contexts],
            root_probs[next_words],
        )
    base_probs = (counts + BASE_PSEUDO_COUNT) / (
        corpus.tokens + BASE_PSEUDO_COUNT * (corpus.types + 1)
    )

    offsets = lengths_to_offsets(part.lengths)
    return pa.table(
        {
            "doc_id": part.doc_ids,
            "held_out": part.held_out.astype(bool),
            "n_tokens": part.lengths,
            "n_known": range_sums(counts[part.tokens] > 0, offsets),
            "train_tokens": np.full(len(part.lengths), corpus.tokens),
            "base_score": np.add.reduceat(
                np.log10(base_probs)[part.tokens], offsets[:-1]
            ),
            "score": np.add.reduceat(
                np.log10(prob_sums / len(roots))[token_to_bigram], offsets[:-1]
            ),
        }
    )
