"""Validation and canonicalization of shop URLs.

These functions use regexes rather than ``parse_url``, which rejects the spaces and other unescaped characters
that occur in real shop URLs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let

# The substring that identifies a product URL, and the suffix of the product's JSON endpoint.
PRODUCT_MARKER = "/products/"
JSON_SUFFIX = ".js"

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+"


def is_blank_or_comment(line: Column) -> Column:
    """Check whether a trimmed line of a URL file is blank or a comment."""
    return F.substring(line, 1, 1).isin("", "#")


def is_web_url(url: Column | str) -> Column:
    """Check whether a trimmed string is an HTTP or HTTPS URL with an authority."""
    return F.rlike(url, F.lit(r"\A(?i:https?)://[^/?#]"))


def extract_authority(url: Column | str) -> Column:
    """Return the unmodified authority of an absolute URL, or an empty string if it has none."""
    return F.regexp_extract(url, rf"\A{_SCHEME}://([^/?#]*)", 1)


def is_product_url(url: Column | str) -> Column:
    """Check whether a URL's path points to a product. Any other URL is treated as a listing page."""
    return F.rlike(url, F.lit(rf"\A{_SCHEME}://[^/?#]*+[^?#]*?{PRODUCT_MARKER}"))


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL that passes ``is_web_url``.

    Removes the query, fragment and trailing ``;parameters``. For product paths, also removes empty segments
    and any prefix before the ``products`` segment, such as a locale or a collection. The authority is left
    unchanged, because only the shop knows whether two variants of its host are the same site.
    """

    def normalize_path(host_and_path: Column) -> Column:
        def replace_path(product_path: Column) -> Column:
            normalized = F.concat(
                F.substring_index(host_and_path, "/", 1),
                F.regexp_replace(product_path, r"/(?=/|\z)", ""),
            )
            return F.when(product_path == "", host_and_path).otherwise(normalized)

        return let(
            F.regexp_extract(host_and_path, r"(?s)/products(?:/.*|\z)", 0), replace_path
        )

    scheme = F.when(F.substring(url, 5, 1) == ":", "http://").otherwise("https://")
    with_parameters = F.regexp_extract(url, r"://([^?#]*)", 1)
    return F.concat(
        scheme,
        let(
            F.regexp_replace(with_parameters, r"(/[^/;]*+);[^/]*+\z", "$1"),
            normalize_path,
        ),
    )


def strip_trailing_slash(url: Column | str) -> Column:
    """Strip trailing slashes so that canonical URLs of the same page compare equal."""
    return F.rtrim(url, F.lit("/"))


def extract_last_segment(url: Column | str) -> Column:
    """Return the last non-empty segment of a URL, which for a product is its handle."""
    return F.substring_index(strip_trailing_slash(url), "/", -1)


def json_url(url: Column | str) -> Column:
    """Return the JSON endpoint for a canonical product URL, or null for other URLs."""
    return F.when(
        is_product_url(url), F.concat(strip_trailing_slash(url), F.lit(JSON_SUFFIX))
    )


def strip_json_suffix(url: Column | str) -> Column:
    """Convert a JSON endpoint URL back to its page URL."""
    return F.left(url, F.length(url) - len(JSON_SUFFIX))


def extract_raw_host(url: Column | str) -> Column:
    """Return the third ``/``-separated component of a stored URL, or an empty string if there is none."""
    return F.substring_index(
        F.substring_index(F.concat(url, F.lit("//")), "/", 3), "/", -1
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a stored URL, including any port."""
    return F.lower(extract_raw_host(url))


def bare_host(url: Column | str) -> Column:
    """Return the host without ``www.`` or a default port, so that variants of a shop's host compare equal."""
    return F.regexp_replace(extract_host(url), r"\Awww\.|:(?:443|80)\z", "")
