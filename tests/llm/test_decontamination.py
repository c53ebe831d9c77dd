"""Tests for benchmark contamination detection against a reference n-gram search."""

import hashlib

import pytest

from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.queries import benchmark_contamination
from shelfwatch.operators.slices import Slices
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    documents,
    reference_contamination_hits,
    generate_random_text,
)
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_edge_case_rows_with_saturated_and_sparse_filters(spark, filter_bits):
    question = generate_random_text(1, 25)
    small_vocab_items = [
        (100 + seed, generate_random_text(seed, 8 + seed, 2)) for seed in range(6)
    ]
    items = [
        (1, question),
        (1, question),
        (2, question[:90]),
        (3, None),
        (4, "?!"),
        (5, "ONE"),
        (6, "Two, words"),
    ]
    items += [(None, "a a a"), (7, "ünï"), (8, "日本語 😀"), *small_vocab_items]
    words = question.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        "-".join(words[3:13]).upper(),
        " ".join([*words[:12], "gap", *words[12:]]),
        f"{generate_random_text(2, 100_000)} {question} {question}",
        *(generate_random_text(seed, 300, 2) for seed in range(10, 20)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "clean"), (None, "one")]
    result_df = find_contamination(
        documents(spark, rows),
        create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, items),
        filter_bits=filter_bits,
    )
    actual = []
    for row in collect_dicts(result_df):
        hit_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        ]
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        actual.append((row["doc_id"], row["n_words"], hit_positions, row["item_ids"]))
    assert sorted(actual, key=repr) == sorted(
        reference_contamination_hits(rows, items), key=repr
    )


def test_repeated_ngram_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts, original_join = [], Slices.join
    monkeypatch.setattr(
        Slices,
        "join",
        lambda *args: join_row_counts.append(
            (joined_df := original_join(*args)).count()
        )
        or joined_df,
    )
    items_df = create_df_with_conflicting_columns(
        spark, ITEMS_SCHEMA, [(item_id, "0 " * 10) for item_id in range(1000)]
    )
    result_df = find_contamination(documents(spark, [(1, "0 " * 20_000)]), items_df)
    assert (
        collect_sorted_tuples(result_df, "n_hit", "item_ids")
        == [(20_000, list(range(1000)))]
        and max(join_row_counts) <= 20_000
    )


def test_empty_tables(spark):
    assert (
        collect_dicts(
            find_contamination(
                documents(spark, []),
                create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, [(1, "a")]),
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(
            documents(spark, [(1, "a")]),
            create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, []),
        )
    ) == [(1, 1, 0, [], [], False)]


def test_sample_documents_match_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_records(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_input_records(data_dir, "benchmark")
    ]
    expected = []
    for doc_id, n_words, hit_positions, item_ids in reference_contamination_hits(
        rows, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_tuples(benchmark_contamination(spark, data_dir)) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
