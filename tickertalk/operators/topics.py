"""Topic modelling on document-term counts, using a mixture of multinomials fitted by tempered EM.

The model is a table with one row per term and one column per topic. Each iteration joins it to all posts
and re-aggregates it. Only one total per topic is collected, so driver memory does not limit the model size.

Posts are partitioned once and never reshuffled. Model rows for the most frequent terms are broadcast, and
only the counts of rare terms that do not fit in the broadcast are shuffled to join the rest of the model.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tickertalk.functions.text import tokens
from tickertalk.operators.joins import LookupJoin, fits_broadcast
from tickertalk.operators.ordering import top_n_per_group
from tickertalk.operators.terms import post_term_counts, term_frequencies, term_lists
from tickertalk.sources.scratch import (
    materialize,
    materialize_partitioned,
    materialize_step,
)

# Additive smoothing applied to every topic-term count.
PSEUDO_COUNT = 0.05

# Approximate maximum number of document-term matrix cells per task, which bounds its hash table sizes.
CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TopicSettings:
    topics: int = 10
    min_posts: int = 3
    # Terms in more than this fraction of posts are too common to distinguish topics.
    max_post_share: float = 0.05
    steps: int = 10
    # Cap on effective post length for tempering. Without it, long posts stay stuck in their initial topic.
    telling_words: int = 8
    top_terms: int = 8
    seed: int = 1


def build_vocabulary(
    posts: DataFrame,
    stop_words: DataFrame,
    settings: TopicSettings,
    tokenize: Callable[[str], Column] = tokens,
) -> DataFrame:
    """Return each `term` that contains a letter and is within the document frequency limits, with its post `count`."""
    max_posts = max(settings.max_post_share * posts.count(), settings.min_posts)
    candidate_terms = term_frequencies(posts, stop_words, tokenize).filter(
        col("posts").between(settings.min_posts, max_posts)
    )
    return candidate_terms.filter(col("term").rlike(r"\p{L}")).selectExpr(
        "term", "posts AS count"
    )


def daily_topics(
    posts: DataFrame, stop_words: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit the model and return `top_terms`, assigned `posts` and mean probability (`share`) per `post_day` and `topic`.

    Posts with no vocabulary terms get a null topic, so every post is counted and each day's shares sum to 1.
    """
    topic_cols = [f"topic_{i}" for i in range(settings.topics)]
    tokenized = _tokenize_posts(posts, stop_words)
    vocabulary = _with_term_ids(
        build_vocabulary(tokenized, stop_words, settings, tokenize=col), topic_cols
    )
    initial_counts = (
        expr(
            f"1 + pmod(xxhash64(term, '{name}', {settings.seed}), 1000) / 1000 AS {name}"
        )
        for name in topic_cols
    )
    topic_term_counts = vocabulary.select("term_id", *initial_counts)
    matrix = _DocumentTermMatrix(
        _vectorize_posts(tokenized, vocabulary), vocabulary, topic_term_counts
    )

    def infer_mixtures(model: DataFrame) -> DataFrame:
        return _topic_mixtures(
            matrix.sums_by_post(_term_log_probabilities(model, topic_cols), topic_cols),
            topic_cols,
            settings.telling_words,
        )

    for step in range(1, settings.steps + 1):
        topic_term_counts = materialize_step(
            matrix.sums_by_term(infer_mixtures(topic_term_counts), topic_cols), step
        )
    daily_stats = _aggregate_topics_by_day(
        infer_mixtures(topic_term_counts), posts.groupBy("post_day").count(), topic_cols
    )
    counts_with_terms = topic_term_counts.join(vocabulary.hint("merge"), "term_id")
    stats_with_top_terms = daily_stats.join(
        broadcast(_top_terms(counts_with_terms, topic_cols, settings.top_terms)),
        "topic",
        "left",
    )
    return stats_with_top_terms.select(
        "post_day", "topic", "top_terms", "posts", "share"
    )


class _DocumentTermMatrix:
    """A sparse document-term count matrix that supports multiplication by per-term or per-post weights."""

    def __init__(self, rows: DataFrame, vocabulary: DataFrame, model: DataFrame):
        self.cells = rows.select("post", "post_day", inline(arrays_zip("term_id", "n")))
        self.rare_cells = self.join_rare = None
        rare_terms = vocabulary.filter("term_id < 0")
        if not rare_terms.isEmpty():
            self.rare_cells = materialize(
                self.cells.filter("term_id < 0").drop("post_day")
            )
            self.join_rare = LookupJoin(
                model.filter("term_id < 0"), ["term_id"], rare_terms
            )

    def sums_by_post(self, weights: DataFrame, weight_cols: list[str]) -> DataFrame:
        """Return the word count (`words`) and summed term weights per `post` and `post_day`."""
        broadcast_joined = self.cells.join(
            broadcast(weights.filter("term_id >= 0")), "term_id", "left"
        )
        sums = broadcast_joined.groupBy("post", "post_day").agg(
            F.sum("n").alias("words"), *_weighted_sums(weight_cols)
        )
        if self.rare_cells is None:
            return sums
        rare_joined = self.join_rare(
            self.rare_cells, weights.filter("term_id < 0"), "post"
        )
        rare_sums = (
            rare_joined.groupBy("post")
            .agg(*_weighted_sums(weight_cols))
            .select("post", struct(*weight_cols).alias("rare"))
        )
        total_exprs = (
            f"ifnull({name}, 0) + ifnull(rare.{name}, 0) AS {name}"
            for name in weight_cols
        )
        return sums.join(rare_sums.hint("shuffle_hash"), "post", "left").selectExpr(
            "post", "post_day", "words", *total_exprs
        )

    def sums_by_term(self, weights: DataFrame, weight_cols: list[str]) -> DataFrame:
        """Sum the post weights over all occurrences of each `term_id`."""
        return (
            self.cells.join(weights.hint("shuffle_hash"), "post")
            .groupBy("term_id")
            .agg(*_weighted_sums(weight_cols))
        )


def _weighted_sums(weight_cols: list[str]) -> list[Column]:
    return [expr(f"sum(n * {name}) AS {name}") for name in weight_cols]


def _tokenize_posts(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `post`, `post_day` and `text` (tokens excluding stop words), materialized to avoid re-tokenizing."""
    posts_with_ids = posts.select(
        struct(monotonically_increasing_id().alias("post"), "post_day").alias("row_id"),
        "text",
    )
    tokenized = term_lists(posts_with_ids, stop_words.filter("word IS NOT NULL"))
    return materialize(tokenized.selectExpr("row_id.*", "terms AS text"))


def _with_term_ids(vocabulary: DataFrame, topic_cols: list[str]) -> DataFrame:
    """Add a `term_id`, using negative ids for rare terms that do not fit in the model broadcast."""
    vocabulary = materialize(
        vocabulary.withColumn("term_id", monotonically_increasing_id())
    )
    model_cols = ["term_id", *(lit(0.0).alias(name) for name in topic_cols)]
    min_count, max_count = vocabulary.selectExpr(
        "ifnull(min(count), 1)", "ifnull(max(count), 0)"
    ).first()
    while min_count <= max_count and not fits_broadcast(
        vocabulary.filter(col("count") >= min_count).select(*model_cols)
    ):
        min_count *= 4
    return vocabulary.withColumn(
        "term_id", expr(f"if(count >= {min_count}, term_id, -1 - term_id)")
    )


def _vectorize_posts(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return `post_day` and the `term_id` and `n` arrays for each `post` with vocabulary terms, partitioned by post."""
    counts = post_term_counts(tokenized, ["post", "post_day"], tokenize=col)
    term_ids = vocabulary.select("term", "term_id")
    cells = LookupJoin(term_ids, ["term"], vocabulary)(counts, term_ids, "post")

    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        1
        + vocabulary.selectExpr("ifnull(sum(count), 0)").first()[0]
        // (parallelism * CELLS_PER_TASK)
    )
    by_post = cells.repartition(num_partitions, "post").groupBy("post", "post_day")
    vectors = by_post.agg(collect_list(struct("term_id", "n")).alias("cells"))
    return materialize_partitioned(
        vectors.select("post", "post_day", "cells.term_id", "cells.n")
    )


def _term_log_probabilities(
    topic_term_counts: DataFrame, topic_cols: list[str]
) -> DataFrame:
    """Convert topic-term counts to smoothed log probabilities, log P(term | topic)."""
    totals = topic_term_counts.selectExpr(
        *(f"ifnull(sum({name} + {PSEUDO_COUNT}D), 1)" for name in topic_cols)
    ).first()
    log_probs = (
        f"ln(({name} + {PSEUDO_COUNT}D) / {total!r}D) AS {name}"
        for name, total in zip(topic_cols, totals)
    )
    return topic_term_counts.selectExpr("term_id", *log_probs)


def _topic_mixtures(
    log_likelihoods: DataFrame, topic_cols: list[str], max_effective_words: int
) -> DataFrame:
    """Compute topic probabilities per `post` and `post_day` as a softmax of the tempered log likelihoods."""
    tempered_scores = (
        f"{name} * least({max_effective_words} / words, 1) AS {name}"
        for name in topic_cols
    )
    return (
        log_likelihoods.selectExpr("post", "post_day", *tempered_scores)
        .withColumn("most", array_max(array(*topic_cols)))
        .selectExpr(
            "post",
            "post_day",
            *(f"exp({name} - most) AS {name}" for name in topic_cols),
        )
        .withColumn("odds", expr(" + ".join(topic_cols)))
        .selectExpr(
            "post", "post_day", *(f"{name} / odds AS {name}" for name in topic_cols)
        )
    )


def _aggregate_topics_by_day(
    mixtures: DataFrame, daily_post_counts: DataFrame, topic_cols: list[str]
) -> DataFrame:
    mixture = f"array({', '.join(topic_cols)})"
    assignments = mixtures.withColumn(
        "leader", expr(f"array_position({mixture}, array_max({mixture})) - 1")
    )
    topic_structs = [
        f"struct({i}, count_if(leader = {i}), ifnull(sum({name}), 0))"
        for i, name in enumerate(topic_cols)
    ]
    topic_structs.append(
        "struct(int(NULL), sum(count) - count(post), double(sum(count) - count(post)))"
    )
    by_day = assignments.unionByName(
        daily_post_counts, allowMissingColumns=True
    ).groupBy("post_day")
    return (
        by_day.agg(
            F.sum("count").alias("day_posts"),
            expr(f"array({', '.join(topic_structs)}) AS rows"),
        )
        .selectExpr("post_day", "day_posts", "inline(rows) AS (topic, posts, mass)")
        .filter("topic IS NOT NULL OR posts > 0")
        .selectExpr("post_day", "topic", "posts", "mass / day_posts AS share")
    )


def _top_terms(
    topic_term_counts: DataFrame, topic_cols: list[str], limit: int
) -> DataFrame:
    """Return one row per `topic` with its `top_terms` as a space-separated string in rank order."""
    long_form = topic_term_counts.select(
        "term", posexplode(array(*topic_cols)).alias("topic", "uses")
    )
    ranked = top_n_per_group(long_form, ["topic"], limit, desc("uses"), "term")
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return ranked.groupBy("topic").agg(array_join(sorted_terms, " ").alias("top_terms"))
