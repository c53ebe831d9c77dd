"""Extraction of links and structured data from HTML pages.

Each page is scanned once, in the JVM, by a regex that consumes comments, raw-text elements and whole tags
in turn. Links inside a comment, a script or another tag's attribute are therefore never matched. All quantifiers
are possessive and every construct may stop at the end of input, so truncated pages are scanned in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)"
_TAG_NAME_END = r"(?=[\s/>])"

_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
# These two tags can be self-closing in inline SVG, in which case there is no content to skip.
_SELF_CLOSING_TAG = rf"<(?:style|title){_TAG_NAME_END}{_ATTRIBUTE}*+(?<=/)>"
_RAW_TEXT = rf"<(?<raw>script|style|textarea|title){_TAG_NAME_END}{_ATTRIBUTE}*+.*?(?:</\k<raw>{_TAG_NAME_END}|\z)"
_ANY_TAG = rf"<[a-z][^\s/>]*+{_ATTRIBUTE}*+"


def _build_start_tag_pattern(tag: str, attribute: str, value_pattern: str) -> str:
    """Build a regex for a complete start tag whose first occurrence of ``attribute`` matches ``value_pattern``."""
    other_attribute = rf"(?:(?!{attribute}[\s/>=]){_ATTRIBUTE})"
    return rf"<{tag}{_TAG_NAME_END}{other_attribute}*+{attribute}\s*+=\s*+{value_pattern}{_ATTRIBUTE}*+>"


_ANCHOR = _build_start_tag_pattern("a", "href", f"({_ATTRIBUTE_VALUE})")
_JSON_LD_TYPE = r"""(?-i:"application/ld\+json"|'application/ld\+json'|application/ld\+json(?=[\s>]))"""
_JSON_LD = (
    _build_start_tag_pattern("script", "type", _JSON_LD_TYPE)
    + rf"(.*?)(?:</script{_TAG_NAME_END}|\z)"
)


def _find_all(html: Column | str, target_pattern: str) -> Column:
    """Return the non-empty matches of the single capture group in ``target_pattern``, in document order."""
    pattern = f"(?is)(?=<)(?:{target_pattern}|{_COMMENT}|{_SELF_CLOSING_TAG}|{_RAW_TEXT}|{_ANY_TAG})"
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pattern), 1), ""
    )


def raw_hrefs(html: Column | str) -> Column:
    """Return the distinct raw ``href`` values of a page's anchors, preserving quotes and entities."""
    return F.array_distinct(_find_all(html, _ANCHOR))


def has_json_ld(html: Column) -> Column:
    """Check whether a page may contain a JSON-LD script. This is a cheap prefilter with no false negatives."""
    return html.contains("application/ld+json")


def extract_json_ld_blocks(html: Column) -> Column:
    """Return the contents of a page's JSON-LD scripts."""
    return F.when(has_json_ld(html), _find_all(html, _JSON_LD)).otherwise(F.array())
