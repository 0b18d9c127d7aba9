"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, find_component_roots, words_of
from tests.support.tables import assert_same_rows, create_df
from tickertalk.llm.blocks import pack_columns, unpack_columns
from tickertalk.llm.components import find_connected_components
from tickertalk.llm.text import split_words


def tokenize_to_strings(texts: pa.Array) -> list[list[str]]:
    words = split_words(texts)
    vocabulary = np.array(words.spellings().to_pylist(), object)
    return [
        vocabulary[codes].tolist()
        for codes in np.split(words.codes, words.offsets[1:])[:-1]
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \n\x0baZÉ \x00😀", max_size=12), max_size=6))
def test_split_words_matches_regex_reference(texts):
    assert tokenize_to_strings(
        pa.array(["sliced off", *texts], pa.string())[1:]
    ) == list(map(words_of, texts))


def test_split_words_across_multiple_slices():
    texts = [prose(seed, 70_000) for seed in range(5)]
    assert tokenize_to_strings(pa.array(texts)) == list(map(words_of, texts))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=9),
        max_size=4,
    )
)
def test_pack_columns_round_trip(columns):
    arrays = [
        *(np.array(column, np.int64) for column in columns),
        np.array([0.5, -3e200]),
    ]
    assert [column.tolist() for column in unpack_columns(pack_columns(*arrays))] == [
        column.tolist() for column in arrays
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
        (500, 100),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result_df = find_connected_components(
        create_df(spark, "node bigint, other bigint", edges)
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
