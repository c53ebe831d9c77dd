"""Tests for near-duplicate clustering against an all-pairs reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import chosen_paths, near_duplicates, tasks
from shelfwatch.llm.chosen_paths import build_trees, num_trees_for_recall
from shelfwatch.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from shelfwatch.llm.queries import near_duplicate_groups
from shelfwatch.llm.shingle_sets import ShingleSets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_duplicate_clusters,
    generate_random_text,
)
from tests.support import (
    collect_dicts,
    read_input_records,
    create_df,
    collect_sorted_tuples,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}n{i}" for i in range(start, stop))


def test_edge_case_rows_transitive_chains_and_pairs_at_threshold(spark):
    at_threshold = [
        make_numbered_words(f"a{pair}", 0, stop)
        for pair in range(300)
        for stop in (41, 51)
    ]
    below_threshold = [
        make_numbered_words(f"b{pair}", 0, stop)
        for pair in range(50)
        for stop in (80, 101)
    ]
    chain = [
        make_numbered_words("c", start, start + 100) for start in range(0, 300, 10)
    ]
    long_text = generate_random_text(1, 300_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *at_threshold,
                *below_threshold,
                *chain,
                long_text,
                replace_random_words(long_text, 1, 900),
            ],
            -9,
        )
    )
    expected = reference_duplicate_clusters(texts, 2)
    rows = [*texts.items(), *[(-6, "one")] * 5000, (None, "one")]
    actual = collect_sorted_tuples(
        find_near_duplicates(
            documents(spark, rows), NearDuplicateConfig(shingle_words=2)
        )
    )
    assert actual == [
        *sorted([*expected, *[(-6, 1, -6, True)] * 5000]),
        (None, 1, None, True),
    ]


def test_large_clusters_with_borderline_members_and_shared_passage(spark):
    base_text = generate_random_text(1, 150)
    passage = generate_random_text(2, 60)
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 12) for seed in range(500)
    ]
    second_order_variants = [
        replace_random_words(text, 1000 + seed, 6)
        for seed, text in enumerate(variants[:120])
    ]
    shared_passage_texts = [
        f"{passage} {generate_random_text(seed, 4 + seed % 60)}"
        for seed in range(10, 400)
    ]
    texts = dict(
        enumerate(
            [
                *second_order_variants,
                *variants,
                *[base_text] * 200,
                *shared_passage_texts,
            ]
        )
    )
    result_df = find_near_duplicates(
        documents(spark, texts.items()),
        NearDuplicateConfig(shingle_words=2, node_size=24),
    )
    assert collect_sorted_tuples(result_df) == reference_duplicate_clusters(texts, 2)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of documents assigned to each tile."""
    sizes = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(tiles_df, *args):
        sizes.extend(
            count
            for (count,) in collect_sorted_tuples(
                tiles_df.groupBy("tile").count(), "count"
            )
        )
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return sizes


def test_finds_duplicates_in_templated_pages_with_linear_cost(spark, tile_sizes):
    tile_rows_per_run = []
    for n_pages in (2000, 8000):
        pages = [
            f"{generate_random_text(0, 85)} {generate_random_text(seed, 15)}"
            for seed in range(1, n_pages + 1)
        ]
        duplicates = [
            replace_random_words(page, seed, 3)
            for seed, page in enumerate(pages[: n_pages // 20])
        ]
        result_df = find_near_duplicates(
            documents(spark, enumerate(pages + duplicates)),
            NearDuplicateConfig(shingle_words=2),
        )
        assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
            (doc_id, doc_id % n_pages) for doc_id in range(n_pages + len(duplicates))
        ]
        tile_rows_per_run.append(sum(tile_sizes) - sum(tile_rows_per_run))
    assert tile_rows_per_run[1] <= 5 * tile_rows_per_run[0] <= 5 * 2 * 2000


@pytest.mark.parametrize(
    "family", ["own text of any length", "slots with few values", "excerpts"]
)
def test_partially_connected_templated_pages_match_reference(spark, family):
    rng = random.Random(1)
    template = generate_random_text(0, 90).split()

    def generate_page(seed: int) -> list[str]:
        if family == "slots with few values":
            return [
                word if pos % 4 else f"{word}v{rng.randrange(2)}"
                for pos, word in enumerate(template)
            ]
        if family == "excerpts":
            return [
                *template[rng.randrange(12) : 90 - rng.randrange(12)],
                generate_random_text(seed, rng.randint(7, 10)),
            ]
        return [*template, generate_random_text(seed, rng.randint(8, 20))]

    texts = {seed: " ".join(generate_page(seed)) for seed in range(1, 700)}
    expected = reference_duplicate_clusters(texts, 2)
    result_df = find_near_duplicates(
        documents(spark, texts.items()),
        NearDuplicateConfig(shingle_words=2, node_size=16),
    )
    assert (
        collect_sorted_tuples(result_df) == expected
        and 1 < sum(is_representative for *_, is_representative in expected) < 600
    )


def test_tile_size_is_bounded_for_long_documents(spark, tile_sizes):
    texts = {
        seed: replace_random_words(generate_random_text(seed // 60, 1000), seed, 5)
        for seed in range(80)
    }
    result_df = find_near_duplicates(
        documents(spark, texts.items()),
        NearDuplicateConfig(node_size=32, block_shingles=2000),
    )
    assert (
        collect_sorted_tuples(result_df) == reference_duplicate_clusters(texts, 5)
        and max(tile_sizes) <= 10
    )


def test_pairs_at_threshold_share_a_leaf_at_max_depth(spark, monkeypatch):
    # No node qualifies as small or dense, which forces every pair down to the maximum depth.
    monkeypatch.setattr(chosen_paths, "_DENSE_SHARE", 2)
    texts = [
        make_numbered_words(f"p{pair}", 0, stop)
        for pair in range(1000)
        for stop in (80, 100)
    ]
    rows = enumerate(map(bytes, ShingleSets.of(pa.array(texts), 1).signatures()))
    signatures_df = create_df(spark, "doc_id bigint, signature binary", rows)
    leaves_df = build_trees(
        signatures_df, signatures_df, 0.8, num_trees_for_recall(0.999, 0.8), node_size=1
    ).dense
    pair_counts_df = leaves_df.groupBy("node", F.expr("doc_id DIV 2 AS pair")).agg(
        F.count_distinct("doc_id").alias("count")
    )
    assert pair_counts_df.filter("count = 2").select("pair").distinct().count() >= 990


def test_empty_table(spark):
    assert collect_dicts(find_near_duplicates(documents(spark, []))) == []


def test_sample_documents_match_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_records(data_dir, "documents")
    }
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, data_dir)
    ) == reference_duplicate_clusters(texts, 2)


def test_signature_collision_rate_matches_independent_minhashes():
    texts = [
        make_numbered_words(f"p{pair}", 0, stop)
        for pair in range(500)
        for stop in (80, 100)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures()
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        abs(collision_rates.mean() - 0.8) < 0.005
        and abs(collision_rates.std() - 0.025) < 0.004
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        num_trees_for_recall(0.999, 1.0)
        == 1
        < num_trees_for_recall(0.9, 0.8)
        < num_trees_for_recall(0.999, 0.8)
        < num_trees_for_recall(0.999, 0.6)
    )


def test_groups_are_not_split_across_batches():
    keys = np.repeat(np.arange(6), [1, 9, 2, 4, 1, 7])
    for batch_size in (1, 3, 4, 24):
        batches = (
            pa.record_batch({"key": keys[start : start + batch_size]})
            for start in range(0, len(keys), batch_size)
        )
        regrouped = [
            batch["key"].to_pylist() for batch in tasks.whole_groups(batches, "key")
        ]
        assert (
            sum(regrouped, []) == keys.tolist()
            and sum(len(set(batch)) for batch in regrouped) == 6
        )
