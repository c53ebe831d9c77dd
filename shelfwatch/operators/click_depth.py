"""Compute each URL's click depth from its shop's home page, using the pages fetched in one run.

Each run is a separate graph. Nearly all are small enough for a breadth-first search (BFS) within one task,
which costs a single shuffle regardless of depth. The few that exceed the slice size are processed together
by a distributed BFS that uses joins to expand one level at a time.
"""

import sys
from collections import defaultdict, deque
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let
from shelfwatch.functions.links import extract_links
from shelfwatch.functions.text import trim
from shelfwatch.functions.urls import (
    JSON_SUFFIX,
    PRODUCT_MARKER,
    extract_authority,
    canonical_url,
    is_web_url,
    strip_trailing_slash,
)
from shelfwatch.operators.fetches import is_successful
from shelfwatch.operators.slices import Slices, get_slice_rows
from shelfwatch.sources.tables import repartition_small_scan
from shelfwatch.sources.workspace import materialize, scratch_path, write_and_read

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEPTH_SCHEMA = "run_id bigint, url string, depth int"


def page_click_depth(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the minimum click depth of every URL reachable from the home page, for runs that fetched that page."""
    url = F.col("request_url")
    fetched = responses.filter(
        is_successful()
        & ~url.endswith(JSON_SUFFIX)
        & ~url.contains(".xml")
        & is_web_url(trim(url))
    )
    slices = Slices.of(fetched, ["run_id"], ["response_id"])
    page_links = repartition_small_scan(fetched).select(
        "run_id", "response_id", url, extract_links("body", url).alias("links")
    )
    internal_links = F.filter(
        "links",
        lambda link: is_web_url(link) & (extract_authority(link) == F.col("shop_host")),
    )
    pages = slices.join(page_links.dropDuplicates(["response_id"]), runs).select(
        "run_id",
        "response_id",
        _normalize_url(url).alias("url"),
        (_normalize_url(url) == F.concat(F.lit("https://"), "shop_host")).alias(
            "is_home"
        ),
        F.array_distinct(F.transform(internal_links, _normalize_url)).alias("targets"),
    )
    pages = materialize(pages, "pages")

    sizes = pages.groupBy("run_id").agg(
        F.expr("sum(size(targets) + 1) AS size"), F.bool_or("is_home").alias("rooted")
    )
    is_small = F.col("size") <= get_slice_rows(runs.sparkSession)
    small, large = (
        slices.join(pages, sizes.filter(F.col("rooted") & cond), "semi")
        for cond in (is_small, ~is_small)
    )
    depths = (
        small.groupBy("run_id")
        .applyInArrow(_bfs_single_run, _DEPTH_SCHEMA)
        .unionByName(_bfs_distributed(large))
    )
    return depths.withColumn("is_product", F.col("url").contains(PRODUCT_MARKER))


def _normalize_url(url: Column) -> Column:
    return strip_trailing_slash(let(trim(url), canonical_url))


def _bfs_single_run(pages: pa.Table) -> pa.Table:
    adjacency, depths = defaultdict(list), {}
    for page in pages.to_pylist():
        adjacency[page["url"]] += page["targets"]
        if page["is_home"]:
            depths[page["url"]] = 0
    queue = deque(depths)
    while queue:
        source = queue.popleft()
        for target in adjacency[source]:
            if target not in depths:
                depths[target] = depths[source] + 1
                queue.append(target)
    run_ids = pa.repeat(pages["run_id"][0], len(depths))
    return pa.table(
        {
            "run_id": run_ids,
            "url": list(depths),
            "depth": pa.array(depths.values(), pa.int32()),
        }
    )


def _bfs_distributed(pages: DataFrame) -> DataFrame:
    """Run a join-based BFS, writing each level as a table partition so the query plan does not grow with depth."""
    table_path = scratch_path(pages.sparkSession, "depths")
    level = pages.filter("is_home").select("run_id", "url").distinct()
    for depth in count():
        frontier = write_and_read(level, f"{table_path}/depth={depth}")
        visited = pages.sparkSession.read.schema(_DEPTH_SCHEMA).parquet(table_path)
        if frontier.isEmpty():
            return visited
        neighbours = pages.join(frontier, ["run_id", "url"], "semi").select(
            "run_id", F.explode("targets").alias("url")
        )
        level = neighbours.distinct().join(visited, ["run_id", "url"], "anti")
