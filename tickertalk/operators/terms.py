"""Term counts: the document-term matrix, top terms and trending terms."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from tickertalk.functions.entities import DEFAULT_TRACKED_TERMS, Tracked
from tickertalk.functions.text import find_all, tokens
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ordering import with_row_index, top_n, top_n_per_group
from tickertalk.sources.tables import single_row_df

# Maximum number of stop words to inline into the query plan as a literal set.
MAX_INLINE_STOP_WORDS = 10_000


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for users without a custom list."""
    return single_row_df(
        spark,
        explode(lit(StopWordsRemover.loadDefaultStopWords("english"))).alias("word"),
    )


def remove_stop_words(
    counts: DataFrame, stop_words: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Drop stop words from term counts.

    Spark pushes the anti join below the aggregation when the list is small enough to broadcast.
    Otherwise it runs after aggregation, where a frequent word is one row and cannot skew the join.
    """
    stop_word_keys = stop_words.select(col("word").alias("stop_word"))
    return counts.join(stop_word_keys, col(term_col) == col("stop_word"), "left_anti")


def term_lists(
    posts: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Return the `token_count` and `terms` (tokens in text order, excluding stop words) per `row_id`."""
    tokenized = posts.select("row_id", tokens("text").alias("tokens"))
    stop_word_rows = stop_words.limit(max_inline + 1).collect()
    if len(stop_word_rows) <= max_inline:
        inline_stop_words = [row.word for row in stop_word_rows]
        terms = F.filter("tokens", lambda token: ~token.isin(inline_stop_words))
        return tokenized.select(
            "row_id", size("tokens").alias("token_count"), terms.alias("terms")
        )

    exploded = tokenized.select(
        "row_id", posexplode_outer("tokens").alias("pos", "word")
    )
    flagged = lookup_join(
        exploded, stop_words.withColumn("stop", lit(True)), ["word"], "row_id", "left"
    )
    term_with_pos = when(isnull("stop") & isnotnull("word"), struct("pos", "word"))
    return flagged.groupBy("row_id").agg(
        count("word").cast("int").alias("token_count"),
        sort_array(collect_list(term_with_pos))["word"].alias("terms"),
    )


def token_counts(
    posts: DataFrame,
    group_cols: Sequence[str] = (),
    tokenize: Callable[[str], Column] = tokens,
    weight: str = "1",
) -> DataFrame:
    """Count occurrences (`n`) of each `term` per group in a single, streaming-compatible aggregation."""
    terms = posts.withColumn("term", explode(tokenize("text")))
    return terms.groupBy(*group_cols, "term").agg(expr(f"sum({weight}) AS n"))


def count_space_delimited_chunks(
    posts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Split posts on spaces and return each distinct chunk as `text`, with its `count` per group.

    Splitting on spaces costs a third as much as tokenizing, and no token spans a space. With few
    groups, chunks repeat often, so tokenizing each distinct chunk once halves the work.
    """
    return (
        posts.select(*group_cols, explode(split("text", " ")).alias("text"))
        .groupBy(*group_cols, "text")
        .count()
    )


def term_counts(
    posts: DataFrame,
    stop_words: DataFrame,
    group_cols: Sequence[str] = (),
    few_groups: bool = True,
) -> DataFrame:
    """Count occurrences (`n`) per group and `term`, excluding stop words. `few_groups` only affects performance."""
    if few_groups:
        return remove_stop_words(
            token_counts(
                count_space_delimited_chunks(posts, group_cols),
                group_cols,
                weight="count",
            ),
            stop_words,
        )
    return remove_stop_words(token_counts(posts, group_cols), stop_words)


def term_frequencies(
    posts: DataFrame, stop_words: DataFrame, tokenize: Callable[[str], Column] = tokens
) -> DataFrame:
    """Return the total count (`n`) and document frequency (`posts`) of each `term`, excluding stop words."""
    # Append each post's distinct tokens to its token array, so both counts come from one aggregation
    # by term with no shuffle by post.
    terms = posts.select(tokenize("text").alias("tokens")).selectExpr(
        "size(tokens) AS size",
        "posexplode(concat(tokens, array_distinct(tokens))) AS (pos, term)",
    )
    counts = terms.groupBy("term").agg(
        expr("count_if(pos < size) AS n"), expr("count_if(pos >= size) AS posts")
    )
    return remove_stop_words(counts, stop_words)


def post_term_counts(
    posts: DataFrame,
    keep_cols: Sequence[str],
    tokenize: Callable[[str], Column] = tokens,
) -> DataFrame:
    """Count occurrences (`n`) per post and `term`, including stop words, without a shuffle."""
    # Sorting makes identical tokens adjacent, so one regex match captures each run.
    sorted_text = concat(array_join(sort_array(tokenize("text")), " "), lit(" "))
    runs = posts.select(
        *keep_cols, explode(find_all(sorted_text, r"([^ ]++ )\1*+")).alias("run")
    )
    runs = runs.withColumn("term", substring_index("run", " ", 1))
    return runs.selectExpr(
        *keep_cols, "term", "octet_length(run) DIV (octet_length(term) + 1) AS n"
    )


def document_term_matrix(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build a sparse matrix of counts (`n`) by `row_id` and `term`. `term_index` follows code-point order."""
    totals = term_counts(posts, stop_words).withColumnRenamed("n", "total")
    vocabulary = with_row_index(totals, "term", "term_index")
    cells = lookup_join(
        post_term_counts(posts, ["row_id"]),
        vocabulary,
        ["term"],
        "row_id",
        fact_count="total",
    )
    return cells.select("row_id", "term", "term_index", "n")


def top_n_terms(
    counts: DataFrame, group_cols: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the top terms by `n`, overall or per group, breaking ties by ascending term."""
    sort_cols = (desc("n"), "term")
    ranked = (
        top_n_per_group(counts, group_cols, limit, *sort_cols)
        if group_cols
        else top_n(counts, limit, *sort_cols)
    )
    return ranked.select(*group_cols, "place", "term", "n")


def find_trending_terms(
    posts: DataFrame, stop_words: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top terms per `post_day` by smoothed lift over the previous calendar day."""
    term_window = Window.partitionBy("term").orderBy("post_day")
    is_consecutive_day = datediff("post_day", lag("post_day").over(term_window)) == 1
    growth = (
        term_counts(posts, stop_words, ["post_day"])
        .withColumn(
            "previous_n",
            when(is_consecutive_day, lag("n").over(term_window)).otherwise(0),
        )
        .withColumn("lift", expr("(n + 1) / (previous_n + 1)"))
    )
    ranked = top_n_per_group(
        growth, ["post_day"], limit, desc("lift"), desc("n"), "term"
    )
    return ranked.select("post_day", "place", "term", "n", "previous_n", "lift")


def top_ticker_context_terms(
    posts: DataFrame,
    stop_words: DataFrame,
    limit: int = 10,
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
) -> DataFrame:
    """Return the most frequent terms in posts mentioning each `stock`, excluding the ticker itself."""
    ticker_posts = posts.select(
        "text", explode(array_distinct(tracked.ticker_mentions("text"))).alias("stock")
    )
    counts = term_counts(ticker_posts, stop_words, ["stock"]).filter(
        "term != lower(stock)"
    )
    return top_n_terms(counts, ["stock"], limit)
