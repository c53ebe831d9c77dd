"""Detect schema drift in a shop's product JSON, which the parsers' default values would otherwise mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.json_shapes import (
    ROOT_PATH,
    infer_json_schema,
    json_schema_fields,
)
from shelfwatch.functions.urls import JSON_SUFFIX
from shelfwatch.operators.fetches import is_successful
from shelfwatch.operators.slices import skew_join
from shelfwatch.sources.keys import Keys
from shelfwatch.sources.tables import repartition_small_scan
from shelfwatch.sources.workspace import materialize


def json_structure_changes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the document count, first and last run, and ``status`` for each shop, JSON path and type.

    Every product JSON fetched in ``runs`` counts as a document, including retries. Among a shop's runs with documents,
    the status is ``gone`` if the latest lacks the field, ``new`` if only the latest of several has it, and ``present``
    otherwise. A type change therefore appears as one ``gone`` row and one ``new`` row.

    Response bodies are reduced to their schemas as they are read. Most documents in a run share a few schemas, so
    schemas are counted before being exploded into fields.
    """
    documents = repartition_small_scan(
        responses.filter(F.col("request_url").endswith(JSON_SUFFIX) & is_successful())
    )
    run_fields = (
        Keys.of(runs, "run_id")
        .prune(documents)
        .select("response_id", "run_id", infer_json_schema("body").alias("shape"))
        .distinct()
        .groupBy("run_id", "shape")
        .count()
        .select("run_id", F.inline(json_schema_fields("shape")), "count")
        .groupBy("run_id", "path", "json_type")
        .agg(F.sum("count").alias("count"))
    )
    fields_with_host = skew_join(
        materialize(run_fields, "run-fields"),
        runs.select("run_id", "shop_host"),
        ["run_id"],
        "path",
    )
    shop_fields = fields_with_host.groupBy("shop_host", "path", "json_type").agg(
        F.sum("count").alias("document_count"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )
    shop_fields = materialize(shop_fields, "shop-fields")

    # Every document has exactly one root, so summing the root counts gives the shop's document count.
    shop_totals = (
        shop_fields.filter(F.col("path") == ROOT_PATH)
        .groupBy("shop_host")
        .agg(
            F.sum("document_count").alias("documents"),
            F.min("first_run_id").alias("oldest_run"),
            F.max("last_run_id").alias("newest_run"),
        )
    )
    return skew_join(shop_fields, shop_totals, ["shop_host"], "path").selectExpr(
        *("shop_host", "path", "json_type", "document_count"),
        "document_count / documents AS share",
        *("first_run_id", "last_run_id"),
        """CASE WHEN last_run_id < newest_run THEN 'gone'
                WHEN first_run_id = newest_run AND oldest_run < newest_run THEN 'new' ELSE 'present' END AS status""",
    )
