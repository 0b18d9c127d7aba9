"""A sentiment classifier trained on manually labelled posts.

The model is multinomial naive Bayes over binary word features, with negations attached to the
following word and chi-squared feature selection. It is stored as a small table with one row per
feature. The weights depend only on counts, so training is a single aggregation, and all
cross-validation models are derived from that same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tickertalk.functions.labels import SENTIMENTS
from tickertalk.functions.text import WORD, find_all, null_to_empty
from tickertalk.operators.joins import lookup_join
from tickertalk.sources.scratch import materialize
from tickertalk.sources.tables import single_row_df

LABELS = tuple(sorted(SENTIMENTS))
MODEL_SCHEMA = "feature string, " + ", ".join(f"{label} bigint" for label in LABELS)

# Added to every post, so its counts are the label totals and its weights are the class priors.
PRIOR_FEATURE = ""
FEATURE_PATTERN = f"(?:(?:not|no|never) )?{WORD}{{2,}}"

# Chi-squared critical value for two degrees of freedom at p = 0.01.
MIN_CHI_SQUARED = 9.21

# Natural-log weights are stored as fixed-point integers so that sums do not depend on row order.
WEIGHT_SCALE = 1_000_000


def majority_vote_labels(votes: DataFrame) -> DataFrame:
    """Return the `true_label` with the most valid votes per `row_id`, breaking ties alphabetically."""
    valid_votes = votes.filter(col("label").isin(*LABELS))
    counts = valid_votes.groupBy("row_id").agg(
        *[expr(f"count_if(label = '{label}') AS {label}") for label in LABELS]
    )
    return counts.select("row_id", _argmax_label().alias("true_label"))


def _argmax_label() -> Column:
    """Return the label whose column has the highest value, breaking ties alphabetically."""
    cases = " ".join(f"WHEN {label} THEN '{label}'" for label in LABELS)
    return expr(f"CASE greatest({', '.join(LABELS)}) {cases} END")


def _extract_features(posts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    words = find_all(lower(concat_ws("\n", "title", "text")), FEATURE_PATTERN)
    return posts.select(
        *keep_cols,
        explode(array_union(words, array(lit(PRIOR_FEATURE)))).alias("feature"),
    )


def _feature_counts(labelled: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the posts containing each feature per group, with one column per label."""
    grouped = _extract_features(labelled, [*group_cols, "true_label"]).groupBy(
        *group_cols, "feature"
    )
    return grouped.agg(
        *[expr(f"count_if(true_label = '{label}') AS {label}") for label in LABELS]
    )


def _with_totals(counts: DataFrame) -> DataFrame:
    """Add each `model`'s number of `features` and its smoothed word total for every label."""
    is_word = f"feature != '{PRIOR_FEATURE}'"
    model_totals = counts.groupBy("model").agg(
        expr(f"count_if({is_word}) AS features"),
        *[
            expr(f"sum(if({is_word}, {label}, 0)) + 1D AS {label}_total")
            for label in LABELS
        ],
    )
    return counts.join(broadcast(model_totals), "model")


def _chi_squared() -> Column:
    """Return the chi-squared statistic of a feature's label distribution against that of all words."""
    feature_total = " + ".join(LABELS)
    grand_total = " + ".join(f"{label}_total" for label in LABELS)
    scaled_squares = " + ".join(f"pow({label}, 2) / {label}_total" for label in LABELS)
    return expr(
        f"try_divide(({scaled_squares}) * ({grand_total}), {feature_total}) - ({feature_total})"
    )


def _compute_log_weights(counts: DataFrame) -> DataFrame:
    """Select features per `model` and convert their counts to Laplace-smoothed log weights."""
    is_prior = col("feature") == PRIOR_FEATURE
    selected_features = _with_totals(materialize(counts)).filter(
        is_prior | (_chi_squared() >= MIN_CHI_SQUARED)
    )
    likelihoods = {
        label: f"({label} + 1) / if(feature = '{PRIOR_FEATURE}', 1, {label}_total + features)"
        for label in LABELS
    }
    weights = [
        f"bigint({WEIGHT_SCALE} * ln({likelihood})) AS {label}"
        for label, likelihood in likelihoods.items()
    ]
    return _with_totals(selected_features.select(*counts.columns)).selectExpr(
        "model", "feature", *weights
    )


def train(labelled: DataFrame) -> DataFrame:
    """Train a model on posts with `title`, `text` and `true_label` columns."""
    counts = _feature_counts(labelled)
    # Include the prior even without labelled posts, so that every post gets a prediction.
    default_prior = single_row_df(
        labelled.sparkSession, lit(PRIOR_FEATURE), *[lit(0) for _ in LABELS]
    )
    counts = (
        counts.union(default_prior)
        .groupBy("feature")
        .agg(*[F.sum(label).alias(label) for label in LABELS])
    )
    return _compute_log_weights(counts.withColumn("model", lit(0))).drop("model")


def predict(
    posts: DataFrame,
    model: DataFrame,
    keep_cols: Sequence[str] = (),
    model_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the `predicted` label and its `confidence` per `row_id` and `keep_cols`.

    If the table contains several models, `model_keys` are the join keys that select each post's model.
    Posts with a null `row_id`, as produced by a merge, are scored individually.
    """
    posts = posts.withColumn(
        "unnumbered", when(isnull("row_id"), monotonically_increasing_id())
    )
    features = _extract_features(
        posts, ["row_id", "unnumbered", *keep_cols, *model_keys]
    )
    weighted = lookup_join(features, model, [*model_keys, "feature"], "row_id")
    scores = weighted.groupBy("row_id", "unnumbered", *keep_cols).agg(
        *[F.sum(label).alias(label) for label in LABELS]
    )
    softmax_denominator = " + ".join(
        f"exp(({label} - greatest({', '.join(LABELS)})) / {WEIGHT_SCALE})"
        for label in LABELS
    )
    return scores.select(
        "row_id",
        *keep_cols,
        _argmax_label().alias("predicted"),
        expr(f"1 / ({softmax_denominator}) AS confidence"),
    )


def cross_validate(labelled: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return the k-fold cross-validation confusion matrix. Duplicate posts are assigned to the same fold."""
    fold = pmod(
        xxhash64(null_to_empty("title"), null_to_empty("text")), lit(num_folds)
    ).cast("int")
    labelled = materialize(
        labelled.select("row_id", "title", "text", "true_label", fold.alias("fold"))
    )
    training_counts = (
        _feature_counts(labelled, ["fold"])
        .withColumn("model", explode(sequence(lit(0), lit(num_folds - 1))))
        .groupBy("model", "feature")
        .agg(
            *[
                expr(f"sum(if(fold != model, {label}, 0)) AS {label}")
                for label in LABELS
            ]
        )
    )
    models = materialize(_compute_log_weights(training_counts))
    predictions = predict(
        labelled.withColumnRenamed("fold", "model"), models, ["true_label"], ["model"]
    )

    labels = explode(lit(list(LABELS)))
    label_pairs = single_row_df(
        labelled.sparkSession, labels.alias("true_label")
    ).select("*", labels.alias("predicted"))
    return (
        predictions.unionByName(label_pairs, allowMissingColumns=True)
        .groupBy("true_label", "predicted")
        .agg(count("row_id").alias("posts"))
        .withColumn(
            "label_posts", F.sum("posts").over(Window.partitionBy("true_label"))
        )
    )


def daily_shares(labelled: DataFrame) -> DataFrame:
    """Return the `posts` count, daily `share` and rank (`place`) of each observed `sentiment` per `post_day`."""
    day_window = Window.partitionBy("post_day")
    return (
        labelled.groupBy("post_day", "sentiment")
        .agg(count("*").alias("posts"))
        .withColumn("share", col("posts") / F.sum("posts").over(day_window))
        .withColumn(
            "place", row_number().over(day_window.orderBy(desc("posts"), "sentiment"))
        )
    )


def daily_counts(counts: DataFrame) -> DataFrame:
    """Sum `posts` per `post_day` and `sentiment`, returning three rows per day with the total in `day_posts`."""
    pivoted = counts.groupBy("post_day").agg(
        F.sum("posts").alias("day_posts"),
        *[
            expr(f"sum(if(sentiment = '{label}', posts, 0)) AS {label}")
            for label in LABELS
        ],
    )
    unpivoted = pivoted.unpivot(
        ["post_day", "day_posts"], list(LABELS), "sentiment", "posts"
    )
    return unpivoted.select("post_day", "sentiment", "posts", "day_posts")
