"""Tests that the Bloom filter has no false negatives and stays within its false positive rate and size limit."""

import pytest

from shelfwatch.sources import key_filter
from shelfwatch.sources.key_filter import KeyFilter
from tests.support import create_df, collect_sorted_tuples

NUM_KEYS = 20_000


@pytest.mark.parametrize(
    ("keys_per_block", "most_errors"), [(32, 0.002), (48, 0.012), (2000, 1)]
)
def test_size_capped_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, keys_per_block, most_errors
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", NUM_KEYS // keys_per_block)
    df = spark.range(11 * NUM_KEYS).selectExpr(
        "'https://shop.example/products/' || id AS url", "id % 11 = 0 AS is_key"
    )
    bloom_filter = KeyFilter.of(df.filter("is_key").select("url"), NUM_KEYS)
    pass_counts = dict(
        collect_sorted_tuples(bloom_filter.passing(df).groupBy("is_key").count())
    )
    assert (
        pass_counts[True] == NUM_KEYS
        and pass_counts.get(False, 0) <= most_errors * 10 * NUM_KEYS
    )
    assert bloom_filter.failing(df).count() == 11 * NUM_KEYS - sum(pass_counts.values())
    assert bloom_filter.blocks.count() <= key_filter.MAX_BLOCKS


def test_composite_keys_with_nulls_duplicates_and_narrower_integer_types(spark):
    keys = [(1, "EUR"), (1, "EUR"), (-2, ""), (3, None)]
    absent_keys = [(1, "eur"), (2, ""), (2**40, "EUR")]
    bloom_filter = KeyFilter.of(create_df(spark, "id int, currency string", keys))
    df = create_df(spark, "id bigint, currency string", keys + absent_keys)
    assert (
        collect_sorted_tuples(bloom_filter.passing(df)) == sorted(keys)
        and collect_sorted_tuples(bloom_filter.failing(df)) == absent_keys
    )


def test_empty_filter_rejects_all_rows(spark):
    bloom_filter = KeyFilter.of(spark.range(0), 0)
    df = spark.range(5)
    assert bloom_filter.passing(df).isEmpty() and bloom_filter.failing(df).count() == 5
