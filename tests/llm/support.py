"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count row value start end root hub home kept score length rank cell shard host term found".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def prose(seed: int, num_words: int) -> str:
    """Generate reproducible text from a mix of stop words and random pseudo-words."""
    rng = random.Random(seed)
    stop_words = "the of and a to in is it".split()
    syllables = "ba ko mi su re lé ta no vi ch ün po da ge".split()

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(stop_words) if rng.random() < 0.35 else rare_word
        ) + rng.choice([""] * 12 + [".", ","])

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long text, special characters, duplicate rows and IDs, and a null ID."""
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "oNE"),
        (9005, "É é \x00 😀 İ"),
        (2**62, prose(9006, 60_000)),
        (9007, "x" * 5000),
        (9008, prose(9008, 40)),
        (9008, prose(9008, 40)),
        (9009, "a lesser text"),
        (9009, "the greater text"),
        (None, prose(9008, 40)),
    ]


def get_texts_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the lowest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
