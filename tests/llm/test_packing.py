"""Tests that packing places every token exactly once, in a near-minimal number of sequences."""

import math
import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm.packing import pack_documents, assign_pieces_to_sequences
from shelfwatch.llm.packing_plan import plan_sequences
from shelfwatch.llm.queries import packed_pieces, piece_layout
from shelfwatch.llm.tokenizer import TOKEN_ID, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    checksum,
    create_df_with_conflicting_columns,
    validate_and_count_sequences,
    documents,
    reference_token_ids,
    generate_random_text,
)
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

BYTE_BPE = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_valid_packing(layout_df, rows):
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_BPE, [text for _, text in rows], 0)
    ):
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, checksum(ids[start:end])] += 1
    pieces = collect_dicts(layout_df)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= math.ceil(sum(piece["length"] for piece in pieces) / 2048) + 1
    )


@pytest.mark.parametrize("seed", range(40))
def test_plan_places_every_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 64, 300])
    counts = [1, 2, 3, 50, 10**12]
    histogram = {
        rng.randint(1, capacity): rng.choice(counts) for _ in range(rng.randint(1, 60))
    }
    placed_counts = Counter()
    for pattern in plan_sequences(histogram, capacity):
        assert (
            pattern.gap
            == capacity - sum(length * count for length, count in pattern.parts)
            >= 0
        )
        for length, count in pattern.parts:
            placed_counts[length] += count * pattern.sequences
    assert placed_counts == histogram


def test_exact_complements_use_fewer_sequences_than_best_fit():
    # Best-fit decreasing pairs 51 with 27 and needs 11 sequences for this input.
    patterns = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert sum(pattern.sequences for pattern in patterns) == 9


def reference_best_fit_bin_count(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_fit_index)
                if best_fit_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize(
    ("count", "distribution", "parameters"),
    [
        (20_000, "gauss", (700, 150)),
        (5000, "uniform", (1, 2048)),
        (5000, "uniform", (600, 1499)),
        (5000, "lognormvariate", (6, 1)),
        (300, "triangular", (200, 1200)),
    ],
)
def test_plan_is_no_worse_than_best_fit_decreasing(count, distribution, parameters):
    sample_length = getattr(random.Random(1), distribution)
    lengths = [
        min(max(round(sample_length(*parameters)), 1), 2048) for _ in range(count)
    ]
    assert sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 2048)
    ) <= reference_best_fit_bin_count(lengths, 2048)


def test_packs_edge_case_long_and_duplicate_rows(spark):
    boundary_texts = [" a" * count for count in (2046, 2047, 2048, 4095)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_random_text(1, 50_000), *boundary_texts]
        ),
        (3, "one"),
        (None, "x"),
    ]
    assert_valid_packing(piece_layout(documents(spark, rows)), rows)


def test_assignment_handles_skewed_lengths_regardless_of_partitioning(spark):
    pieces_df = create_df_with_conflicting_columns(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, 3 if doc_id % 3 else 4) for doc_id in range(6000)],
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, 10)
    assert validate_and_count_sequences(collect_dicts(assigned_df), 10) == 2000
    assert collect_sorted_tuples(
        assign_pieces_to_sequences(pieces_df.repartition(7), 10)
    ) == collect_sorted_tuples(assigned_df)
    with pytest.raises(ValueError):
        assign_pieces_to_sequences(pieces_df, 3)


def test_sequences_contain_document_token_ids(spark):
    texts = [generate_random_text(seed, seed) for seed in range(12)]
    expected = reference_token_ids(BYTE_BPE, texts, 0)
    sequences = collect_dicts(
        pack_documents(
            documents(spark, enumerate(texts)), Vocabulary.load(spark, BYTE_BPE), 0, 64
        )
    )
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(12)
    )
    for row in sequences:
        assert np.frombuffer(row["ids"], TOKEN_ID).tolist() == sum(
            (expected[doc_id] for doc_id in row["doc_ids"]), []
        )


def test_empty_table(spark):
    assert collect_dicts(piece_layout(documents(spark, []))) == []


def test_sample_documents(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_records(data_dir, "documents")
    ]
    assert_valid_packing(packed_pieces(spark, data_dir), rows)
