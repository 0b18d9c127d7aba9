"""Compute word and phrase frequencies for the word cloud.

Case variants and plurals are normalized, and a bigram is treated as a phrase when its
log-likelihood ratio is high (Dunning 1993, "Accurate Methods for the Statistics of Surprise and
Coincidence"). The text is scanned once; all later steps operate on the vocabulary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
)

from tickertalk.functions.text import cloud_tokens, quote_sql_string
from tickertalk.operators.joins import LookupJoin
from tickertalk.operators.terms import (
    MAX_INLINE_STOP_WORDS,
    count_space_delimited_chunks,
    token_counts,
    remove_stop_words,
)
from tickertalk.sources.scratch import materialize

PHRASE_THRESHOLD = 30.0
CLOUD_SIZE = 200
CLOUD_SCHEMA = "term string, spelling string, n bigint, weight double"


def _strip_plural_suffix(word_col: str) -> Column:
    """Strip a trailing "s" unless the word ends in "ss"."""
    return regexp_replace(word_col, r"(?<!s)s\z", "")


def _normalize_plurals(
    counts: DataFrame, word_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `stem` and `folded`. `folded` is the singular form if that also occurs, otherwise the word itself."""
    shortest_form = F.min(word_col).over(Window.partitionBy(*partition_cols, "stem"))
    return counts.withColumn("stem", _strip_plural_suffix(word_col)).withColumn(
        "folded", shortest_form
    )


def count_normalized_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the count `n` and most frequent spelling `word` for each normalized `word_key`."""
    spellings = token_counts(
        count_space_delimited_chunks(posts), tokenize=cloud_tokens, weight="count"
    ).toDF("spelling", "count")
    spellings = remove_stop_words(
        spellings.withColumn("form", lower("spelling")), stop_words, "form"
    )
    singular = expr(
        "if(folded = form, spelling, left(spelling, length(spelling) - 1)) AS word"
    )
    return (
        _normalize_plurals(spellings, "form")
        .groupBy("stem", "folded", singular)
        .agg(F.sum("count").alias("uses"))
        .groupBy("stem", "folded")
        .agg(
            expr("min_by(word, struct(-uses, word)) AS word"), F.sum("uses").alias("n")
        )
        .selectExpr("folded AS word_key", "word", "n")
    )


def _log_likelihood(k: str, n: str, p: str) -> str:
    return f"(({k}) * ln(greatest({p}, 1e-10)) + (({n}) - ({k})) * ln(greatest(1 - {p}, 1e-10)))"


def _collocation_score() -> Column:
    """Return a bigram's log-likelihood ratio from its count `n`, word counts `a` and `b`, and corpus size `total`."""
    alt_ll = _log_likelihood("n", "a", "n / a"), _log_likelihood(
        "b - n", "total - a", "(b - n) / (total - a)"
    )
    null_ll = _log_likelihood("n", "a", "b / total"), _log_likelihood(
        "b - n", "total - a", "b / total"
    )
    return expr(
        f"if(total IN (a, b), 0, 2 * ({alt_ll[0]} + {alt_ll[1]} - {null_ll[0]} - {null_ll[1]}))"
    )


def count_bigrams(
    posts: DataFrame,
    stop_words: DataFrame,
    group_cols: Sequence[str] = (),
    weight: str = "1",
    spelled: bool = True,
) -> DataFrame:
    """Return the count `n` of each (`first`, `second`) bigram per group. `second` is null at the end of a post.

    The result provides both unigram and bigram counts, and results can be merged by summing. `weight` names
    a column giving the number of times each text is counted. Tokens are lowercased unless `spelled` is true.
    """
    # Stop words are pre-filtered only to reduce the shuffle; `WordCloud` applies the full list.
    stop_words_sql = ", ".join(
        quote_sql_string(word)
        for word in ["", *(row.word for row in stop_words.take(MAX_INLINE_STOP_WORDS))]
    )
    first_expr, second_expr = (
        ("lower(first)", "lower(second)") if spelled else ("first", "second")
    )
    words = (
        cloud_tokens("text")
        if spelled
        else split(lower(array_join(cloud_tokens("text"), " ")), " ")
    )
    return (
        posts.select(*group_cols, expr(weight).alias("weight"), words.alias("first"))
        .selectExpr(
            *group_cols, "weight", "first", "slice(first, 2, size(first)) AS second"
        )
        .selectExpr(*group_cols, "weight", "inline(arrays_zip(first, second))")
        .filter(f"{first_expr} NOT IN ({stop_words_sql})")
        .groupBy(
            *group_cols,
            "first",
            expr(f"if({second_expr} IN ({stop_words_sql}), NULL, second) AS second"),
        )
        .agg(F.sum("weight").alias("n"))
    )


class WordCloud:
    """Normalized words and scored bigrams of a corpus, built from the output of `count_bigrams`."""

    @classmethod
    def of_posts(
        cls, posts: DataFrame, stop_words: DataFrame, weight: str = "1"
    ) -> "WordCloud":
        """Build a word cloud from lowercased posts, which is cheaper than preserving case."""
        return cls(
            count_bigrams(posts, stop_words, weight=weight, spelled=False), stop_words
        )

    def __init__(self, bigram_counts: DataFrame, stop_words: DataFrame):
        bigrams = bigram_counts.selectExpr(
            "lower(first) AS first",
            "lower(second) AS second",
            "n",
            "struct(first, second) AS as_spelled",
        )
        self._words = materialize(remove_stop_words(bigrams, stop_words, "first"))
        self._pairs = remove_stop_words(
            self._words.filter("second IS NOT NULL"), stop_words, "second"
        )

        forms = self._words.groupBy(col("first").alias("form")).agg(
            F.sum("n").alias("count")
        )
        stem_count = F.sum("count").over(Window.partitionBy("stem"))
        self._forms = materialize(
            _normalize_plurals(forms, "form")
            .withColumn("folded_count", stem_count)
            .drop("stem")
        )

    def phrases(self, threshold: float = PHRASE_THRESHOLD) -> DataFrame:
        """Return bigrams scoring above `threshold`, with `phrase`, `n`, `score` and both normalized words."""
        total = self._forms.agg(F.sum("count")).first()[0] or 0
        bigrams = (
            _normalize_plurals(self._pairs, "second", ["first"])
            .groupBy("first", "stem", "folded")
            .agg(F.sum("n").alias("n"))
            .selectExpr(
                "concat(first, ' ', folded) AS phrase", "first", "folded AS second", "n"
            )
        )
        lookup_join = LookupJoin(self._forms, ["form"], self._forms)
        for word_col, count_col in (("first", "a"), ("second", "b")):
            word_counts = self._forms.selectExpr(
                "form", f"folded AS {word_col}_word", f"folded_count AS {count_col}"
            )
            bigrams = lookup_join(
                bigrams.withColumnRenamed(word_col, "form"), word_counts, "phrase"
            ).drop("form")
        scored = bigrams.withColumn("total", lit(total).cast("long")).withColumn(
            "score", _collocation_score()
        )
        return scored.filter(col("score") > threshold).select(
            "phrase", "n", "score", "first_word", "second_word"
        )

    def weights(
        self, max_terms: int = CLOUD_SIZE, threshold: float = PHRASE_THRESHOLD
    ) -> DataFrame:
        """Return the top words and phrases as `term`, `n` and `weight`. Phrase counts are subtracted from their words."""
        word_counts = self._forms.selectExpr("folded AS term", "count AS n")
        deltas = self.phrases(threshold).selectExpr(
            "stack(3, phrase, n, first_word, -n, second_word, -n) AS (term, n)"
        )
        term_counts = (
            word_counts.unionByName(deltas)
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )
        top_terms = term_counts.orderBy(desc("n"), "term").limit(max_terms)
        return top_terms.withColumn("weight", expr("n / max(n) OVER ()"))

    def spelled_weights(self, max_terms: int = CLOUD_SIZE) -> DataFrame:
        """Return `weights` with each term's most frequent `spelling`. Normalized plurals count as their singular."""
        top_terms = materialize(self.weights(max_terms))
        word_spellings = self._words.selectExpr("as_spelled.first AS spelling", "n")
        spellings = word_spellings.union(
            self._pairs.selectExpr(
                "concat(as_spelled.first, ' ', as_spelled.second)", "n"
            )
        )
        variants = array_distinct(
            array("spelling", regexp_replace("spelling", r"(?<![sS])[sS]\z", ""))
        )
        return (
            spellings.select(
                explode(variants).alias("spelling"), col("n").alias("uses")
            )
            .join(broadcast(top_terms), lower("spelling") == col("term"))
            .groupBy("term", "n", "weight", "spelling")
            .agg(F.sum("uses").alias("uses"))
            .groupBy("term", "n", "weight")
            .agg(expr("min_by(spelling, struct(-uses, spelling)) AS spelling"))
            .select("term", "spelling", "n", "weight")
        )
