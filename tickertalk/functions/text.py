"""Word matching, blank detection and tokenization for post text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)

# A word character is any Unicode letter, number or underscore; Java's \w is ASCII only.
WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"

# Java's lookbehind steps back one UTF-16 code unit unless the pattern contains a character above U+FFFF.
# Including one such letter makes it step back a full code point.
WORD_LOOKBEHIND = f"[{WORD_CHARS}\U00010000]"


def quote_sql_string(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains anything other than Unicode whitespace; never null."""
    return null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def find_all(
    text: Column | str, pattern: str, group: int = 0, needs: str | None = None
) -> Column:
    """Return all regex matches in order of appearance, or an empty array for null text.

    `needs` is a substring that every match must contain. It acts as a cheap prefilter: the
    regex is skipped for text that does not contain it.
    """
    text = null_to_empty(text)
    matches = regexp_extract_all(text, lit(pattern), group)
    return (
        matches
        if needs is None
        else when(contains(text, lit(needs)), matches).otherwise(array())
    )


def build_whole_word_pattern(words: Sequence[str]) -> str:
    """Build a case-sensitive regex that matches any of the given literals as a whole word.

    The pattern starts with a character class of their first letters, so the expensive Unicode
    lookbehind runs only after a word has matched rather than at every position.
    """
    first_chars = "".join(
        re.escape(char) for char in sorted({word[0] for word in words})
    )
    suffix_patterns = [
        f"(?<={re.escape(word[0])}){re.escape(word[1:])}(?<!{WORD_LOOKBEHIND}.{{{len(word)}}})"
        for word in sorted(words, key=len, reverse=True)
    ]
    return f"(?s)[{first_chars}](?:{'|'.join(suffix_patterns)})(?!{WORD})"


def keyword_count(text: Column | str, keyword: str) -> Column:
    """Count whole-word, case-insensitive occurrences of a literal keyword."""
    # Searching lowercased text, which all keywords share, is twice as fast as case-insensitive
    # matching. Replace the dotted I first: it is the only letter that lowercases to two code points.
    lower_text = lower(replace(text, lit("İ"), lit("i")))
    lower_keyword = keyword.replace("İ", "i").lower()
    return size(
        find_all(
            lower_text,
            f"{re.escape(lower_keyword)}(?s)(?<!{WORD_LOOKBEHIND}.{{{len(lower_keyword)}}})(?!{WORD})",
            needs=lower_keyword,
        )
    )


def phrase_count(text: Column | str, phrase: Column | str) -> Column:
    """Count whole-word, case-sensitive occurrences of a literal phrase that can vary per row."""
    escaped_phrase = regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = concat(lit(f"(?<!{WORD_LOOKBEHIND})"), escaped_phrase, lit(f"(?!{WORD})"))
    return when(contains(text, phrase), regexp_count(text, pattern)).otherwise(0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens of two or more word characters."""
    return find_all(lower(text), WORD + "{2,}")


def cloud_tokens(text: Column | str) -> Column:
    """Tokenize for the word cloud, keeping case and apostrophes but dropping trailing 's and numeric tokens."""
    token_char = f"[{WORD_CHARS}']"
    number_pattern = rf"\p{{Nd}}++(?:'[sS])?(?!{token_char})"
    # The capture group backtracks until it excludes both characters of a trailing 's.
    word_pattern = f"({WORD}{token_char}*)(?:(?<!'[sS])|'[sS])(?!{token_char})"
    return array_remove(find_all(text, f"{number_pattern}|{word_pattern}", 1), "")
