"""Sentiment labels."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, get, lit, md5, substring

from tickertalk.functions.text import null_to_empty

# The sentiment labels, in the index order used by `placeholder_sentiment`.
SENTIMENTS = ("positive", "negative", "neutral")


def text_digest(text: Column | str) -> Column:
    """Return the first eight hex digits of the text's MD5 hash, modulo the number of labels."""
    return conv(substring(md5(null_to_empty(text)), 1, 8), 16, 10).cast("long") % len(
        SENTIMENTS
    )


def sentiment_from_digest(digest: Column) -> Column:
    """Map a digest, or the sum of a batch's digests, to a sentiment label."""
    return get(lit(list(SENTIMENTS)), (digest % len(SENTIMENTS)).cast("int"))


def placeholder_sentiment(text: Column | str) -> Column:
    """Assign a deterministic label from the text's MD5 hash, unrelated to its actual sentiment.

    See `tickertalk.operators.sentiment` for a real classifier trained on manual labels.
    """
    return sentiment_from_digest(text_digest(text))
