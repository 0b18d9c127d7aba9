"""Compute dashboard aggregates from the metrics history.

Aggregates are unweighted or *mention-weighted*. In the weighted view, a metrics row's weight is the number
of ticker mentions in its text, with a minimum of 1. Values are multiplied by it; rows are never duplicated.

Use `panel_counts` for a history that stores each batch's concatenated text. Jobs that retain individual
posts use `batch_panel_counts`, which never concatenates texts, regardless of batch size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tickertalk.functions.arrays import count_occurrences, evaluate_once
from tickertalk.functions.entities import (
    DEFAULT_TRACKED_TERMS,
    NO_DATA,
    Tracked,
    top_stock,
)
from tickertalk.functions.labels import sentiment_from_digest, placeholder_sentiment
from tickertalk.functions.text import tokens
from tickertalk.operators.metrics import REACTION_COLUMNS, TOTAL_REACTIONS_EXPR
from tickertalk.operators.ordering import with_preceding_sum, top_n_per_group

PANEL_SCHEMA = "panel string, label string, n bigint"


def mention_weight(mention_count: Column | str, weighted: bool = True) -> Column:
    """Return a metrics row's weight: its ticker mention count (at least 1), or 1 if unweighted."""
    return greatest(mention_count, lit(1)) if weighted else lit(1)


def with_text_and_weight(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Add the mention `weight` column and rename `post_text` to `text`."""
    weight = mention_weight(size(tracked.ticker_mentions("post_text")))
    return metrics.withColumn("weight", evaluate_once(weight)).withColumnRenamed(
        "post_text", "text"
    )


def explode_ticker_mentions(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Return one row per ticker mention, with placeholder sentiment. Rows with no mentions appear once, with `pos` 0."""
    labelled = metrics.select(
        "metric_id",
        *REACTION_COLUMNS,
        tracked.ticker_mentions("post_text").alias("found"),
        evaluate_once(placeholder_sentiment("post_text")).alias("sentiment"),
    )
    exploded = labelled.select(
        "*", posexplode_outer("found").alias("pos", "mentioned_stocks")
    )
    return exploded.selectExpr(
        "metric_id",
        "coalesce(pos + 1, 0) AS pos",
        "mentioned_stocks",
        *REACTION_COLUMNS,
        "sentiment",
    )


def totals(metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS) -> DataFrame:
    """Sum the stored counts into one `plain` row and one `mention_weighted` row."""
    count_exprs = {"metric_rows": "1"} | {
        name: name for name in (*REACTION_COLUMNS, *tracked.keywords)
    }

    def build_row_sql(weighting: str, weight: str) -> str:
        sums = ", ".join(
            f"coalesce(sum({expr} * {weight}), 0) AS {name}"
            for name, expr in count_exprs.items()
        )
        return f"struct('{weighting}' AS weighting, {sums})"

    agg_expr = F.expr(
        f"array({build_row_sql('plain', '1')}, {build_row_sql('mention_weighted', 'weight')}) AS rows"
    )
    return (
        with_text_and_weight(metrics, tracked)
        .agg(agg_expr)
        .select(inline("rows"))
        .selectExpr("*", TOTAL_REACTIONS_EXPR)
    )


def running_totals(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS
) -> DataFrame:
    """Return the unweighted running totals and the most mentioned stock as of each metrics row."""
    ticker_cols = {
        ticker: f"stock_{index}" for index, ticker in enumerate(tracked.tickers)
    }
    counts = metrics.withColumn("found", tracked.ticker_mentions("post_text")).select(
        "metric_id",
        *REACTION_COLUMNS,
        *[
            count_occurrences("found", ticker).alias(name)
            for ticker, name in ticker_cols.items()
        ],
    )
    sum_cols = [*REACTION_COLUMNS, *ticker_cols.values()]
    preceding = with_preceding_sum(
        counts.fillna(0, REACTION_COLUMNS),
        "metric_id",
        {f"{name}_before": name for name in sum_cols},
    )
    cumulative = preceding.selectExpr(
        "metric_id", *[f"{name}_before + {name} AS {name}" for name in sum_cols]
    )
    top_ticker = top_stock({ticker: col(name) for ticker, name in ticker_cols.items()})
    return cumulative.withColumn("leader", top_ticker).selectExpr(
        "metric_id", *REACTION_COLUMNS, TOTAL_REACTIONS_EXPR, "leader.*"
    )


def panel_counts(
    metrics: DataFrame, tracked: Tracked = DEFAULT_TRACKED_TERMS, weighted: bool = False
) -> DataFrame:
    """Aggregate all candidate panel values into sums `n` by `panel` and `label`.

    Uses a single scan and aggregation, so it also supports streaming DataFrames. Each row is exploded
    from an array of labels (fixed metrics, then tickers, then words), and a label's position determines
    its panel and the amount it contributes.
    """
    count_exprs = [f"coalesce({name}, 0)" for name in REACTION_COLUMNS]
    fixed_entries = [
        *[
            ("kpi", lit(name), expr)
            for name, expr in zip(REACTION_COLUMNS, count_exprs)
        ],
        ("kpi", lit("total_reactions"), " + ".join(count_exprs)),
        ("sentiment", placeholder_sentiment("post_text"), "1"),
        ("stock", lit(NO_DATA), "0"),
    ]
    panels, labels, amounts = zip(*fixed_entries)
    exploded = metrics.withColumn("found", tracked.ticker_mentions("post_text")).select(
        size("found").alias("stocks"),
        mention_weight(size("found"), weighted).alias("weight"),
        F.expr(f"array({', '.join(amounts)}) AS amounts"),
        posexplode(concat(array(*labels), "found", tokens("post_text"))).alias(
            "pos", "label"
        ),
    )
    pos, weight = col("pos"), col("weight")
    is_fixed = pos < len(fixed_entries)
    is_stock = pos < len(fixed_entries) + col("stocks")
    panel = (
        when(is_fixed, get(lit(list(panels)), pos))
        .when(is_stock, "stock")
        .otherwise("word")
    )
    amount = (
        when(is_fixed, get("amounts", pos) * weight).when(is_stock, 1).otherwise(weight)
    )
    return exploded.groupBy(panel.alias("panel"), "label").agg(F.sum(amount).alias("n"))


def batch_panel_counts(
    batches: DataFrame, term_counts: DataFrame, weighted: bool
) -> DataFrame:
    """Compute `panel_counts` from metrics rows with `tickers` and `digest`, plus counts `n` per `term`.

    A batch's digest is the sum of its posts' `text_digest`. `term_counts` must already be weighted.
    """
    weight = mention_weight("ticker_mentions", weighted)

    def build_entry(panel: str, label: Column | str, amount: Column) -> Column:
        return struct(
            lit(panel).alias("panel"),
            lit(label).alias("label"),
            amount.cast("long").alias("n"),
        )

    fixed_entries = array(
        *(
            build_entry("kpi", name, col(name) * weight)
            for name in (*REACTION_COLUMNS, "total_reactions")
        ),
        build_entry("sentiment", sentiment_from_digest(col("digest")), weight),
        build_entry("stock", NO_DATA, lit(0)),
    )
    stock_entries = transform(
        map_entries("tickers"),
        lambda entry: build_entry("stock", entry["key"], entry["value"]),
    )
    entries = batches.selectExpr("*", TOTAL_REACTIONS_EXPR).select(
        inline(concat(fixed_entries, stock_entries))
    )
    return (
        entries.groupBy("panel", "label")
        .agg(F.sum("n").alias("n"))
        .union(term_counts.selectExpr("'word'", "term", "n"))
    )


def select_panels(
    counts: DataFrame,
    stop_words: DataFrame,
    max_words: int = 10,
    tracked: Tracked = DEFAULT_TRACKED_TERMS,
) -> DataFrame:
    """Filter `panel_counts` output for display, keeping only the top words and adding a `top_stock` panel."""
    counts = counts.join(
        stop_words, F.expr("panel = 'word' AND label = word"), "left_anti"
    )
    max_panel_rows = max(max_words, len(tracked.tickers), len(REACTION_COLUMNS) + 1)
    ranked = top_n_per_group(counts, ["panel"], max_panel_rows, desc("n"), "label")
    target_panels = F.expr(
        "if(panel = 'stock' AND place = 1, array(panel, 'top_stock'), array(panel))"
    )
    return (
        ranked.filter(f"panel != 'word' OR place <= {max_words}")
        .select(explode(target_panels).alias("panel"), "label", "n")
        .filter("n > 0 OR panel IN ('kpi', 'top_stock')")
    )
