"""Deterministic entity resolution for products, using exact matches on normalized URL, name or handle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import name_key
from shelfwatch.functions.urls import bare_host
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.slices import Slices, min_before, overall_min, overall_sum
from shelfwatch.sources.workspace import materialize


def find_url_aliases(products: DataFrame, captures: DataFrame) -> DataFrame:
    """Return products whose URLs differ only in scheme, host case, ``www.`` or default port, with capture counts."""
    path = F.regexp_replace("url", r"\Ahttps?://[^/]*", "")
    keyed_products = products.filter(F.col("url").rlike(r"\Ahttps?://")).select(
        F.col("id").alias("product_id"),
        "url",
        F.concat(bare_host("url"), path).alias("alias_key"),
    )
    capture_counts = captures.groupBy("product_id").agg(
        F.count("*").alias("capture_count")
    )
    groups = Slices.of(keyed_products, ["alias_key"], ["product_id"]).scan(
        keyed_products.join(capture_counts, "product_id", "left").fillna(
            0, ["capture_count"]
        ),
        group_size=overall_sum(F.lit(1)),
        main_product_id=overall_min("product_id"),
        group_capture_count=overall_sum("capture_count"),
    )
    return groups.filter("group_size > 1").select(
        "product_id",
        "url",
        "alias_key",
        "main_product_id",
        "capture_count",
        "group_capture_count",
    )


def assign_identity_groups(products: DataFrame) -> DataFrame:
    """Assign each product to a group of products transitively linked by a shared name or handle."""
    match_keys = (
        products.select("id", name_key("name").alias("name"), "handle")
        .unpivot("id", ["name", "handle"], "kind", "value")
        .filter("value != ''")
    )
    # Linking each product to the smallest id with the same match key gives the same components as linking all pairs.
    linked = Slices.of(match_keys, ["kind", "value"], ["id"]).scan(
        match_keys, first_id=min_before("id")
    )
    edges = linked.filter("first_id IS NOT NULL").selectExpr(
        "id AS left", "first_id AS right"
    )

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "id"), "components"
    )
    groups = Slices.of(members, ["component"], ["id"]).scan(
        members, group_id=overall_min("id"), group_size=overall_sum(F.lit(1))
    )
    return products.join(groups, "id", "left").selectExpr(
        "id AS product_id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
