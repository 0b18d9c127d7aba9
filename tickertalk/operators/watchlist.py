"""Match posts against a watch list of any size.

Checking every term against every post would require a cross join. Instead, each term gets a blocking
key, its *anchor*, which must appear as a token in any matching text. The anchor is the term's rarest
word across the watch list, or its first character if it has no words. An equi-join on anchors counts
single-word terms directly and narrows phrases down to a few candidates to verify per post.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    sort_array,
    when,
)

from tickertalk.functions.arrays import evaluate_once
from tickertalk.functions.text import WORD, WORD_LOOKBEHIND, find_all, phrase_count
from tickertalk.operators.entities import explode_with_first_flag
from tickertalk.operators.joins import (
    LookupJoin,
    fits_broadcast,
    lookup_join,
    shuffle_partitions,
)
from tickertalk.sources.scratch import materialize

CASHTAG_PATTERN = rf"\$(?<!{WORD_LOOKBEHIND}.)([A-Z]{{1,5}})(?!{WORD})"

# Maximum number of tickers from one post that a task pairs with the subsequent tickers.
PAIRING_BLOCK_SIZE = 32


def watched_tickers(watch_terms: DataFrame) -> DataFrame:
    """Return the distinct tickers of a watch list in a `needle` column."""
    return (
        watch_terms.filter("kind = 'ticker' AND term != ''")
        .selectExpr("term AS needle")
        .distinct()
    )


def with_anchors(search_terms: DataFrame, match_cols: Sequence[str] = ()) -> DataFrame:
    """Add each search term's `anchor` (its rarest word, preferring the longest on ties) and an `is_word` flag."""
    words = array_distinct(find_all("needle", f"{WORD}+"))
    candidates = search_terms.withColumn("anchor", explode_outer(words))
    candidates = candidates.withColumn(
        "anchor", expr("coalesce(anchor, left(needle, 1))")
    )
    candidates_with_counts = candidates.join(
        candidates.groupBy("anchor").count(), "anchor"
    )
    rarest_anchor = expr("min(struct(count, -length(anchor), anchor)).anchor AS anchor")
    is_word = col("needle").rlike(rf"\A{WORD}+\z")
    return (
        candidates_with_counts.groupBy(*match_cols, "needle")
        .agg(rarest_anchor)
        .withColumn("is_word", is_word)
    )


def _candidate_tokens(search_terms: DataFrame, match_cols: Sequence[str]) -> Column:
    """Return a text's sorted words and symbols, skipping those whose ASCII initial matches no applicable anchor."""
    tokens = array().cast("array<string>")
    ascii_initials = expr(
        "collect_set(ascii(anchor)) FILTER (WHERE ascii(anchor) < 128)"
    )
    for *match_values, ascii_codes in (
        search_terms.groupBy(*match_cols).agg(ascii_initials).collect()
    ):
        initials = "".join(rf"\x{code:02x}" for code in sorted(ascii_codes))
        group_tokens = find_all(
            "text",
            rf"(?s)[{initials}\x80-\x{{10ffff}}](?<!{WORD_LOOKBEHIND}.)(?:(?<={WORD_LOOKBEHIND}){WORD}*)?",
        )
        tokens = (
            when(array(*match_cols) == lit(match_values), group_tokens).otherwise(
                tokens
            )
            if match_cols
            else group_tokens
        )
    return sort_array(tokens)


def find_term_matches(
    texts: DataFrame,
    search_terms: DataFrame,
    id_col: str,
    match_cols: Sequence[str] = (),
) -> DataFrame:
    """Find matches of each search term (`needle`) in each text, preserving the text's other columns.

    Per text and term, `mentions` sums to the whole-word occurrence count and one row is flagged `first_in_text`.
    The boolean `match_cols` are additional join keys, and together with `id_col` they uniquely identify a text.
    Search terms are matched literally and must be distinct and non-empty.
    """
    search_terms = materialize(with_anchors(search_terms, match_cols))
    join_keys = [*match_cols, "anchor"]
    tokenized = texts.withColumn("tokens", _candidate_tokens(search_terms, match_cols))
    exploded = tokenized.selectExpr("*", "posexplode(tokens) AS (pos, anchor)")
    is_first = expr("pos = 0 OR get(tokens, pos - 1) != anchor")
    is_candidate = "first_in_text OR is_word"
    if fits_broadcast(search_terms):
        candidates = (
            exploded.join(broadcast(search_terms), join_keys)
            .withColumn("first_in_text", is_first)
            .filter(is_candidate)
        )
    else:
        # Shuffle only the keys by anchor, then join each full text back once.
        anchor_matches = lookup_join(
            exploded.select(id_col, *join_keys, is_first.alias("first_in_text")),
            search_terms,
            join_keys,
            id_col,
        )
        candidates = texts.join(
            anchor_matches.filter(is_candidate), [id_col, *match_cols]
        )

    mentions = when(col("is_word"), 1).otherwise(phrase_count("text", col("needle")))
    mention_counts = candidates.withColumn(
        "mentions", evaluate_once(mentions.cast("long"))
    )
    return mention_counts.filter("mentions > 0").drop("text", "tokens", "pos", "anchor")


def term_counts(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Add `mentions` and `posts` counts to each watch list term. Only tickers are case-sensitive."""
    terms = watch_terms.withColumn("exact", expr("kind <=> 'ticker'"))
    terms = terms.withColumn("needle", expr("if(exact, term, lower(term))"))
    search_terms = terms.filter("needle != ''").select("exact", "needle").distinct()
    texts = posts.selectExpr(
        "row_id", "explode(map(true, text, false, lower(text))) AS (exact, text)"
    )
    counts = (
        find_term_matches(texts, search_terms, "row_id", ["exact"])
        .groupBy("exact", "needle")
        .agg(
            F.sum("mentions").alias("mentions"),
            count_if("first_in_text").alias("posts"),
        )
    )
    terms_with_counts = terms.join(counts, ["exact", "needle"], "left").fillna(
        0, ["mentions", "posts"]
    )
    return terms_with_counts.select(*watch_terms.columns, "mentions", "posts")


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each sorted `stocks` array into pairs where `stock_a` precedes `stock_b`, keeping its `count`."""
    return (
        baskets.filter("size(stocks) > 1")
        .selectExpr(
            "stocks",
            "count",
            f"explode(sequence(1, size(stocks) - 1, {PAIRING_BLOCK_SIZE})) AS start",
        )
        .selectExpr("slice(stocks, start, size(stocks)) AS stocks", "count")
        .repartition(shuffle_partitions(baskets), "stocks")
        .selectExpr(
            "stocks",
            "count",
            f"posexplode(slice(stocks, 1, {PAIRING_BLOCK_SIZE})) AS (pos, stock_a)",
        )
        .selectExpr(
            "stock_a",
            "explode(slice(stocks, pos + 2, size(stocks))) AS stock_b",
            "count",
        )
    )


def co_mentions(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return pairs of watched tickers that co-occur in posts, with their Jaccard similarity.

    Generating the pairs is unavoidable, but posts are first grouped by their set of tickers, so a
    repeated set is expanded only once. The expansion is split into blocks and distributed across tasks.
    """
    baskets = materialize(
        find_term_matches(
            posts.select("row_id", "text"), watched_tickers(watch_terms), "row_id"
        )
        .filter("first_in_text")
        .groupBy("row_id")
        .agg(sort_array(collect_list("needle")).alias("stocks"))
        .groupBy("stocks")
        .count()
    )
    ticker_counts = baskets.select(explode("stocks").alias("stock"), "count").groupBy(
        "stock"
    )
    ticker_counts = ticker_counts.agg(F.sum("count").alias("count"))
    pairs = (
        basket_pairs(baskets)
        .groupBy("stock_a", "stock_b")
        .agg(F.sum("count").alias("posts"))
    )
    join_totals = LookupJoin(ticker_counts, ["stock"], ticker_counts)
    for side, other_side in (("a", "b"), ("b", "a")):
        totals = ticker_counts.withColumnRenamed("count", f"posts_{side}")
        pairs = join_totals(
            pairs.withColumn("stock", col(f"stock_{side}")),
            totals,
            f"stock_{other_side}",
        ).drop("stock")
    return pairs.selectExpr(
        "stock_a", "stock_b", "posts", "posts / (posts_a + posts_b - posts) AS jaccard"
    )


def unlisted_cashtags(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return mention statistics for cashtags (`$SYMBOL`) that are not on the watch list."""
    cashtags = posts.select(
        "community",
        "created_utc",
        find_all("text", CASHTAG_PATTERN, 1, needs="$").alias("found"),
    )
    by_symbol = explode_with_first_flag(cashtags, "found", "symbol").groupBy("symbol")
    counts = by_symbol.agg(
        count("*").alias("mentions"),
        count_if("first_in_post").alias("posts"),
        count_distinct("community").alias("communities"),
        F.min("created_utc").alias("first_seen_utc"),
    )
    return counts.join(
        watch_terms.filter("kind = 'ticker'"), expr("symbol = term"), "left_anti"
    )
