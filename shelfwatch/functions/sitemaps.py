"""Extraction of URLs from sitemaps.

This uses Python's XML parser because Spark's cannot do the required validation: ``xpath`` fails the
job on a malformed document, and ``from_xml`` does not resolve namespaces.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.urls import PRODUCT_MARKER

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The sitemap index path, the substring that identifies product sitemaps, and the namespace URI suffix.
INDEX_PATH = "/sitemap.xml"
PRODUCT_SITEMAP_MARKER = "/sitemap_products_"
_NAMESPACE_SUFFIX = "/schemas/sitemap/0.9"


def parse_sitemap(xml: Column | str) -> Column:
    """Return ``product_sitemaps`` and ``product_urls`` in document order, or null unless the XML is well-formed."""

    @F.arrow_udf("struct<product_sitemaps: array<string>, product_urls: array<string>>")
    def parse_sitemaps(documents: pa.Array) -> pa.Array:
        url_list_type = pa.list_(pa.string())
        parsed = [
            _parse_sitemap_xml(document) if document else None
            for document in documents.to_pylist()
        ]
        return pa.array(
            parsed,
            pa.struct(
                {"product_sitemaps": url_list_type, "product_urls": url_list_type}
            ),
        )

    return parse_sitemaps(xml)


def _parse_sitemap_xml(document: str) -> tuple[list[str], list[str]] | None:
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return _extract_locations(
        root, "sitemap", PRODUCT_SITEMAP_MARKER
    ), _extract_locations(root, "url", PRODUCT_MARKER)


def _extract_locations(
    root: ElementTree.Element, entry_name: str, marker: str
) -> list[str]:
    first_locations = (
        location
        for entry in _find_children(root, entry_name)
        for location in _find_children(entry, "loc")[:1]
    )
    return [
        location.text.strip()
        for location in first_locations
        if marker in (location.text or "")
    ]


def _find_children(parent: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    return [
        child for child in parent if child.tag.endswith(f"{_NAMESPACE_SUFFIX}}}{name}")
    ]
