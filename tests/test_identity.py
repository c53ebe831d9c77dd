"""Tests for connected components, near-duplicate name detection and cross-shop product matching."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from shelfwatch.operators.components import connected_components
from shelfwatch.operators.containment import find_containment_candidates
from shelfwatch.operators.matching import match_across_shops
from shelfwatch.operators.similarity import find_near_duplicate_names
from shelfwatch.queries.identity import match_products_across_shops
from tests import plain_documents as plain
from tests.support import (
    timestamp_at,
    read_input_records,
    create_df,
    collect_sorted_tuples,
)


def create_catalog_df(spark, listings):
    rows = [
        (
            product_id,
            f"https://{host}/products/{product_id}",
            str(product_id),
            name,
            "EUR",
            cents,
            True,
            timestamp_at(),
        )
        for product_id, (host, name, cents) in enumerate(listings)
    ]
    return create_df(spark, "products", rows)


def collect_groups(labeled_members) -> list[list]:
    groups = defaultdict(list)
    for member, label in labeled_members:
        groups[label].append(member)
    return sorted(groups.values())


def test_connected_components_handles_long_chains_and_star_graphs(spark, slice_rows):
    slice_rows(100)
    ordered_chain = range(200)
    shuffled_chain = random.Random(1).sample(range(200, 400), 200)
    leaves = range(400, 700)
    star_edges = [(leaf, 700) for leaf in leaves]
    edges = [
        *pairwise(ordered_chain),
        *pairwise(shuffled_chain),
        *star_edges,
        (-1, -2),
        (-2, -1),
        (900, 900),
    ]
    components_df = connected_components(
        create_df(spark, "left bigint, right bigint", edges)
    )
    assert collect_groups(collect_sorted_tuples(components_df)) == [
        [-2, -1],
        list(ordered_chain),
        sorted(shuffled_chain),
        [*leaves, 700],
    ]


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.8, 10_000), (0.8, 0), (0.8, 60), (0.5, 0), (1.0, 60)]
)
def test_near_duplicates_match_brute_force_jaccard(spark, threshold, crowded):
    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("aaabb🌵", k=rng.randrange(14))) for _ in range(400)}
    )
    trigram_sets = [
        {name[start : start + 3] for start in range(len(name) - 2)} for name in names
    ]
    expected = [
        (left_id, right_id, "a.example", len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(trigram_sets), 2
        )
        if left and len(left & right) / len(left | right) >= threshold
    ]
    listings = [("a.example", name, 1) for name in names] + [
        ("A.example", name.upper(), 1) for name in names
    ]
    actual_df = find_near_duplicate_names(
        create_catalog_df(spark, [*listings, ("b.example", names[-1], 1)]),
        threshold,
        crowded,
    )
    assert collect_sorted_tuples(actual_df) == expected != []


def test_matches_name_variants_but_not_different_colors_sizes_or_prices(spark):
    listings = [
        ("a.example", "Lámpara Zorvex Blanco", 5000),
        ("b.example", "ZORVEX lampara, blanco", 5200),
        ("c.example", "Lámpara Zorvex Blanco nueva", 4800),
        ("d.example", "Lámpara Zorvex Blancos", 5100),
        ("e.example", "Lámpara Zorvex Verde", 5000),
        ("f.example", "Taza Lámpara Zorvex Blanco", 300),
        ("a.example", "Taza Quilmo 500", 900),
        ("b.example", "Taza Quilmo 600", 900),
        ("a.example", "Gorra Tavira", 1500),
        ("www.a.example", "Gorra Tavira", 1500),
        ("a.example", "¡¿?!", 100),
        ("b.example", "", 100),
    ]
    common_prefixes = ["Lámpara Blanco", "Taza Verde nueva", "Gorra 500 600"]
    filler_listings = [
        ("z.example", f"{common_prefixes[i % 3]} marca{i:04d}", 1000)
        for i in range(150)
    ]
    captures = [
        (1, 2, timestamp_at(days=1), 4000, False, "EUR", "u"),
        (2, 1, timestamp_at(days=1), 4900, True, "EUR", "u"),
    ]
    matches_df = match_across_shops(
        create_catalog_df(spark, listings + filler_listings),
        create_df(spark, "captures", captures),
    )
    assert collect_sorted_tuples(
        matches_df,
        "product_id",
        "article_id",
        "shop_count",
        "price_cents",
        "available",
        "best_cents",
    ) == [
        (0, 0, 4, 5000, True, 4900),
        (1, 0, 4, 4900, True, 4900),
        (2, 0, 4, 4000, False, 4900),
        (3, 0, 4, 5100, True, 4900),
    ]


def test_matches_typo_despite_high_frequency_shared_token(spark):
    rng = random.Random(3)
    filler_listings = [
        ("z.example", "gorra " + "".join(rng.choices("bcdfghjklm", k=12)), 1500)
        for _ in range(3000)
    ]
    listings = [
        ("a.example", "gorra zanzibar", 1500),
        ("b.example", "gorra zanzibor", 1500),
        *filler_listings,
    ]
    matches_df = match_across_shops(
        create_catalog_df(spark, listings), create_df(spark, "captures")
    )
    assert collect_sorted_tuples(matches_df, "product_id", "article_id") == [
        (0, 0),
        (1, 0),
    ]


def test_containment_candidates_scale_near_linearly_with_full_recall(spark):
    def count_candidates(num_sets: int) -> int:
        rng, set_ids = random.Random(num_sets), {}
        while len(set_ids) < num_sets:
            tokens = rng.sample(
                "abcdefghijklmnopqrstuvwxyz0123456789", rng.randint(3, 5)
            )
            set_ids.setdefault(tuple(sorted(tokens)), len(set_ids))
        df = create_df(spark, "tokens array<string>, id bigint", set_ids.items())
        pairs = collect_sorted_tuples(
            find_containment_candidates(df, df), "id", "other_id"
        )
        subset_pairs = (
            (subset, superset)
            for superset in set_ids
            for length in (3, 4, 5)
            for subset in combinations(superset, length)
        )
        assert {
            (set_ids[subset], set_ids[superset])
            for subset, superset in subset_pairs
            if subset in set_ids
        } <= set(pairs)
        return len(pairs)

    assert count_candidates(20_000) < 20 * count_candidates(2_000)


def test_matching_precision_and_recall_against_held_out_handles(spark, large_data_dir):
    products = {
        row["id"]: row for row in read_input_records(large_data_dir, "products")
    }
    article_ids = dict(
        collect_sorted_tuples(
            match_products_across_shops(spark, large_data_dir),
            "product_id",
            "article_id",
        )
    )

    def get_name_variant_pairs(groups):
        pairs = (
            (products[left_id], products[right_id])
            for group in groups
            for left_id, right_id in combinations(group, 2)
        )
        return [
            (left, right)
            for left, right in pairs
            if plain.normalize_name(left["name"]) != plain.normalize_name(right["name"])
            and left["url"].split("/")[2] != right["url"].split("/")[2]
        ]

    same_handle_pairs = get_name_variant_pairs(
        collect_groups(
            (product_id, row["handle"]) for product_id, row in products.items()
        )
    )
    recall_hits = [
        article_ids.get(left["id"], "none") == article_ids.get(right["id"])
        for left, right in same_handle_pairs
    ]
    assert sum(recall_hits) >= 0.9 * len(recall_hits) > 0

    matched_pairs = get_name_variant_pairs(collect_groups(article_ids.items()))
    precision_hits = [
        left["handle"].split("-")[:2] == right["handle"].split("-")[:2]
        for left, right in matched_pairs
    ]
    assert sum(precision_hits) >= 0.9 * len(precision_hits) > 0


def test_catalog_tokens_are_never_broadcast(spark, measure):
    # Each synthetic name contains a unique token.
    rng = random.Random(5)
    filler_listings = [
        ("z.example", "taza " + "".join(rng.choices("bcdfghjklm", k=12)), 900)
        for _ in range(200)
    ]
    products_df = create_catalog_df(
        spark,
        [
            ("a.example", "taza zanzibar", 900),
            ("b.example", "taza zanzibor", 900),
            *filler_listings,
        ],
    )
    with measure() as metrics:
        matches = collect_sorted_tuples(
            match_across_shops(products_df, create_df(spark, "captures")),
            "product_id",
            "article_id",
        )
    assert matches == [(0, 0), (1, 0)]
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", "\n".join(metrics.plans)
    )
    assert broadcast_inputs
    assert [
        columns
        for columns in broadcast_inputs
        if re.search(r"(tokens?|word|pattern)#", columns)
    ] == []
