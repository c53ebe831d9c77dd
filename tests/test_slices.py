"""Check that sliced scans and joins match unsliced results for any boundaries and distribute skewed keys."""

import random
import time
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import slices
from shelfwatch.operators.slices import Slices, skew_join
from shelfwatch.sources.workspace import write_and_read
from tests.support import timestamp_at, create_df, collect_sorted_tuples

SCHEMA = "shop string, product bigint, seen timestamp, id bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shops = rng.choices(["a", "a", 'ñ"\n', ""], k=300)
    values = rng.choices(range(-50, 50), k=300)
    return [
        (
            shops[row_id],
            rng.choice([1, 1, 1, 2, row_id]),
            timestamp_at(microseconds=row_id % 7),
            row_id,
            values[row_id],
        )
        for row_id in range(300)
    ]


def reference_scan(rows, key_count):
    sorted_rows = sorted(rows, key=lambda row: (row[:key_count], row[2:4]))
    for _, group in groupby(sorted_rows, key=lambda row: row[:key_count]):
        ids, values = zip(*(row[3:] for row in group), strict=True)
        for index, row_id in enumerate(ids):
            preceding = values[:index]
            following = values[index + 1 :]
            lag_and_lead = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            extremes = (
                max(preceding, default=None),
                min(preceding, default=None),
                min(following, default=None),
            )
            yield row_id, index + 1, *lag_and_lead, sum(
                values[: index + 1]
            ), *extremes, sum(values), min(values)


@pytest.mark.parametrize("size", [1, 9, 40, 1000])
@pytest.mark.parametrize("keys", [[], ["shop"], ["shop", "product"]], ids=len)
def test_scan_is_independent_of_slice_boundaries(spark, rows, keys, size):
    df = create_df(spark, SCHEMA, rows)
    slice_plan = Slices.of(df, keys, ["seen", "id"], size=size)
    assert (slice_plan.cuts is None) == (size == 1000)

    step_names = "previous following running_sum max_before min_before min_after overall_sum overall_min".split()
    steps = {"position": slices.position()} | {
        name: getattr(slices, name)("value") for name in step_names
    }
    # Filtering after the boundaries are computed leaves some slices empty.
    scanned_df = slice_plan.scan(df.filter("value > -30"), **steps)
    filtered_rows = [row for row in rows if row[-1] > -30]
    assert collect_sorted_tuples(scanned_df, "id", *steps) == sorted(
        reference_scan(filtered_rows, len(keys))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_native_join(spark, rows, slice_rows, how):
    slice_rows(5)
    left_df = create_df(spark, SCHEMA, [*rows, (None, 1, timestamp_at(), -1, 0)])
    right_df = create_df(
        spark,
        "shop string, note string",
        [("a", "x"), ("a", "y"), ("", "z"), ("b", "z"), (None, "z")],
    )
    assert collect_sorted_tuples(
        skew_join(left_df, right_df, ["shop"], "id", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "shop", how))


def test_join_many_matches_native_join_and_distributes_output(spark, rows, slice_rows):
    slice_rows(100)
    small_df = create_df(
        spark, "shop string, line bigint", [("a", 1), ("a", 2), ("b", 3)]
    )
    large_df = create_df(spark, SCHEMA, rows)
    joined_df = Slices.of(small_df, ["shop"], ["line"]).join_many(
        small_df, large_df, spread_other_by="id"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        small_df.join(large_df, "shop")
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() >= 4


def test_skew_join_rejects_outer_join_on_replicated_side(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    with pytest.raises(ValueError, match="full join"):
        skew_join(df, df, ["shop"], "id", "full")


def test_splits_skewed_key_evenly_without_splitting_other_keys(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 100) AS key", "0 AS instant", "id"
    )
    labelled_df = Slices.of(df, ["key"], ["instant", "id"], size=5000).label(df)
    slice_sizes_df = labelled_df.groupBy("key", labelled_df.columns[-1]).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * 5000
    assert slice_sizes_df.filter("key >= 0").count() == 3000


def test_boundary_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 50)
    assert Slices.of(spark.range(100_000), [], ["id"], size=1).cuts.count < 60


def test_query_planning_is_fast_at_max_boundary_count(spark, tmp_path):
    materialized_df = write_and_read(
        spark.range(200_000).selectExpr("id", "id % 2 AS key"), str(tmp_path / "rows")
    )
    slice_plan = Slices.of(materialized_df, ["key"], ["id"], size=1)
    assert slice_plan.cuts.count > 0.9 * slices.MAX_SLICES

    misnumbered_df = slice_plan.scan(materialized_df, pos=slices.position()).filter(
        "pos != id DIV 2 + 1"
    )
    start_time = time.monotonic()
    misnumbered_df.explain()
    assert time.monotonic() - start_time < 20
    assert misnumbered_df.isEmpty()
