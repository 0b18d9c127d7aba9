"""Tests for sequence packing: token ID round trips, and plan quality against known optima and best-fit decreasing."""

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_edge_case_rows, get_texts_by_id, documents, prose
from tickertalk.llm.configurations import solve_pricing_knapsack, plan_configurations
from tickertalk.llm.packing import assemble_sequences, pack_documents
from tickertalk.llm.queries import TOKENIZER_FILE
from tickertalk.llm.token_ids import Encoder, read_tokenizer


def count_planned_sequences(lengths: list[int], capacity: int) -> int:
    configurations = plan_configurations(Counter(lengths), capacity)
    packed_counts = Counter()
    for length_counts, num_sequences in configurations:
        assert (
            sum(length * count for length, count in length_counts.items()) <= capacity
        )
        packed_counts.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )
    assert packed_counts == Counter(lengths)
    return sum(configuration.sequences for configuration in configurations)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    rng = random.Random(0)
    fragments = [*" \n ́^'sAΣİ9😀\x1c", "<|endoftext|>", "word"]
    texts = [text for _, text in make_edge_case_rows()] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(300)
    ]
    slices = Encoder(read_tokenizer(name)).encode(pa.array(texts))
    actual = [
        token_ids.tolist()
        for ids, offsets in slices
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    rows = [
        (seed, prose(seed % 150, seed % 150)) for seed in range(300)
    ] + make_edge_case_rows()
    tokenizer_json = read_tokenizer(TOKENIZER_FILE)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_json, end_id=1, capacity=256, with_ids=True
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = {}
    for doc_id, text in get_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected |= {
            (doc_id, start // 256, start): ids[start : start + 256]
            for start in range(0, len(ids), 256)
        }
    assert len(chunks) == len(expected)
    for chunk in chunks:
        ids = expected[chunk.doc_id, chunk.piece, chunk.start]
        assert (
            sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
            == ids
        )
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    total_tokens = sum(map(len, expected.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= 1.005 * total_tokens / 256 + 1


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), read_tokenizer(TOKENIZER_FILE), 1, 256
        ).collect()
        == []
    )


def test_plan_is_optimal_on_best_fit_worst_case():
    lengths = [65] * 600 + [34] * 600 + [33] * 600 + [30] * 1200
    assert (
        count_planned_sequences(lengths, 128),
        best_fit_decreasing(lengths, 128),
    ) == (900, 1100)


@pytest.mark.parametrize(
    "low, high",
    [(1, 4096), (1025, 2048), (600, 2700), (2049, 2049), (1, 9), (4096, 4096)],
)
def test_plans_match_or_beat_best_fit(low, high):
    rng = random.Random(low)
    lengths = [rng.randint(low, high) for _ in range(8000)]
    assert count_planned_sequences(lengths, 4096) <= 1.002 * best_fit_decreasing(
        lengths, 4096
    )


def test_knapsack_finds_maximum_value_configuration():
    multisets = (
        sizes
        for count in range(9)
        for sizes in combinations_with_replacement(range(1, 9), count)
    )
    feasible = [sizes for sizes in multisets if sum(sizes) <= 8]
    for prices in np.random.default_rng(0).integers(0, 4, (50, 9)) * np.arange(9.0):
        sizes = solve_pricing_knapsack(prices)
        assert sum(sizes) <= 8 and prices[list(sizes)].sum() == max(
            prices[list(candidate)].sum() for candidate in feasible
        )
