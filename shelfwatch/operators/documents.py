"""Parse the final response of each request.

Bodies make up nearly all of the responses table. They are parsed in the task that reads them, so only
the few extracted fields are shuffled or stored. Product pages are the largest and are rarely needed, so a
scrape first selects only their ids and parses them on demand with ``read_pages``.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.json_values import allow_duplicate_json_keys
from shelfwatch.functions.links import extract_links
from shelfwatch.functions.markup import has_json_ld
from shelfwatch.functions.products import (
    no_product,
    read_product_json,
    read_product_page,
)
from shelfwatch.functions.sitemaps import (
    INDEX_PATH,
    PRODUCT_SITEMAP_MARKER,
    parse_sitemap,
)
from shelfwatch.functions.urls import JSON_SUFFIX, PRODUCT_MARKER, is_product_url
from shelfwatch.operators.fetches import get_last_attempts, is_successful


class _Reader(NamedTuple):
    applies_to: Callable[[Column], Column]
    read: Callable[[str, str], Column]


def _read_page(body: str, request_url: str) -> Column:
    """Parse a product page if its body contains JSON-LD.

    A product handle may end in the JSON suffix, so the URL alone cannot distinguish a page from product JSON.
    """
    return F.when(
        has_json_ld(F.col(body)), read_product_page(body, request_url)
    ).otherwise(no_product())


_READERS = {
    "sitemap": _Reader(
        lambda url: url.endswith(INDEX_PATH) | url.contains(PRODUCT_SITEMAP_MARKER),
        lambda body, url: parse_sitemap(body),
    ),
    "links": _Reader(
        lambda url: ~is_product_url(url),
        lambda body, url: extract_links(body, url, PRODUCT_MARKER),
    ),
    "json": _Reader(lambda url: url.endswith(JSON_SUFFIX), read_product_json),
    "page": _Reader(lambda url: url.contains(PRODUCT_MARKER), _read_page),
    "page_id": _Reader(
        lambda url: url.contains(PRODUCT_MARKER), lambda body, url: F.col("response_id")
    ),
}
SCRAPE_PARSED_COLUMNS = ("sitemap", "links", "json", "page_id")


def read_documents(responses: DataFrame, *parsed_columns: str) -> DataFrame:
    """Return one row per successful request, with its ``fetched_at`` and the requested ``parsed_columns``.

    ``sitemap`` holds a sitemap's entries, ``links`` holds a listing page's product links, and ``json`` and
    ``page`` hold the product parsed from each format. ``page_id`` is the ``response_id`` of an unparsed product
    page. Each column is null for URLs it does not apply to. The default columns are ``SCRAPE_PARSED_COLUMNS``.
    """
    readers = {name: _READERS[name] for name in parsed_columns or SCRAPE_PARSED_COLUMNS}
    url = F.col("request_url")
    has_reader = reduce(or_, (reader.applies_to(url) for reader in readers.values()))
    attempts = allow_duplicate_json_keys(responses).filter(has_reader)
    for name, reader in readers.items():
        # Spark evaluates Python UDFs on every row, even inside a conditional, so mask the body as well.
        attempts = (
            attempts.withColumn("wanted", is_successful() & reader.applies_to(url))
            .withColumn("wanted_body", F.expr("if(wanted, body, NULL)"))
            .withColumn(
                name, F.when(F.col("wanted"), reader.read("wanted_body", "request_url"))
            )
        )
    last_attempts = get_last_attempts(attempts.drop("body", "wanted", "wanted_body"))
    return last_attempts.filter(is_successful()).select(
        "run_id", "request_url", "fetched_at", *readers
    )


def read_pages(responses: DataFrame) -> DataFrame:
    """Parse the given responses as product pages, returning ``page`` and ``fetched_at`` once per ``response_id``."""
    parsed = allow_duplicate_json_keys(responses).withColumn(
        "page", _read_page("body", "request_url")
    )
    return parsed.select("response_id", "fetched_at", "page").distinct()
