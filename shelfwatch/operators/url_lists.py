"""Validate and deduplicate the input URL lists of scrape runs.

Within a list, URLs passed directly are ordered before lines read from a file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import trim
from shelfwatch.functions.urls import (
    canonical_url,
    is_product_url,
    is_blank_or_comment,
    is_web_url,
    strip_trailing_slash,
)
from shelfwatch.operators.picks import first_per_key
from shelfwatch.operators.slices import Slices, skew_join, position

_LIST_ORDER = ("from_file", "line_id")


def _classify_lines(lines: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("from_file") & is_blank_or_comment(F.col("url")), "skipped")
        .when(F.col("url") == "", "empty")
        .when(is_web_url("url"), "valid")
        .otherwise("invalid")
    )
    return lines.withColumn("url", trim(F.coalesce("raw_line", F.lit("")))).withColumn(
        "verdict", verdict
    )


def _canonicalize_lines(lines: DataFrame) -> DataFrame:
    return (
        _classify_lines(lines)
        .filter(is_web_url("url"))
        .select("list_id", *_LIST_ORDER, canonical_url("url").alias("url"))
    )


def combine_urls(
    spark: SparkSession,
    list_id: int,
    direct_urls: Sequence[str],
    file_urls: DataFrame | None = None,
) -> DataFrame:
    """Build one URL list from a small number of direct URLs followed by the output of ``read_url_files``."""
    urls = spark.createDataFrame(
        list(enumerate(direct_urls, 1)), "line_id bigint, url string"
    )
    if file_urls is not None:
        numbered = Slices.of(file_urls, [], ["file", "pos"]).scan(
            file_urls, number=position()
        )
        urls = urls.union(numbered.select(F.col("number") + len(direct_urls), "url"))
    return urls.select(
        "line_id",
        F.lit(list_id).cast("bigint").alias("list_id"),
        (F.col("line_id") > len(direct_urls)).alias("from_file"),
        F.col("url").alias("raw_line"),
    )


def validate_lists(lines: DataFrame) -> DataFrame:
    """Return one row per list with a ``has_urls`` flag and its first ``bad_line``, if any."""
    is_bad_line = F.col("verdict").isin("empty", "invalid")
    return (
        _classify_lines(lines)
        .groupBy("list_id")
        .agg(
            F.expr("bool_or(verdict = 'valid') AS has_urls"),
            F.min(F.when(is_bad_line, F.struct(*_LIST_ORDER, "verdict", "url"))).alias(
                "bad_line"
            ),
        )
    )


def validate_urls(lines: DataFrame) -> DataFrame:
    """Classify each line as ``valid``, ``skipped``, ``empty`` or ``invalid``, and flag whether its list is valid."""
    list_status = validate_lists(lines).selectExpr(
        "list_id", "bad_line IS NULL AS list_ok"
    )
    return skew_join(
        _classify_lines(lines), list_status, on=["list_id"], spread_by="line_id"
    ).select("line_id", "list_id", "url", "verdict", "list_ok")


def canonicalize_urls(lines: DataFrame) -> DataFrame:
    """Return the canonical URL of each valid line and whether it is a product or a listing page."""
    return _canonicalize_lines(lines).select(
        "line_id", "list_id", "url", is_product_url("url").alias("is_product")
    )


def distinct_list_urls(lines: DataFrame) -> DataFrame:
    """Keep the first line per list and page, with the number of occurrences in ``copies``."""
    pages = _canonicalize_lines(lines).withColumn("page", strip_trailing_slash("url"))
    return first_per_key(
        pages, ["list_id", "page"], _LIST_ORDER, copies=F.count("*")
    ).drop("page")


def dedupe_list_urls(lines: DataFrame) -> DataFrame:
    """Deduplicate each list with ``distinct_list_urls`` and number the remaining URLs in input order."""
    return (
        Slices.of(lines, ["list_id"], _LIST_ORDER)
        .scan(distinct_list_urls(lines), pos=position())
        .select("line_id", "list_id", "pos", "url", "copies")
    )
