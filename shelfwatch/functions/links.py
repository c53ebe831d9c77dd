"""Resolution of a page's links to absolute URLs. Only the hrefs are sent to Python workers, never the page body."""

import html
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.markup import raw_hrefs

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Groups: scheme, authority with its two slashes, path.
_URL_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)")
# A quoted absolute or root-relative link with nothing to decode, strip or normalize before its query or fragment.
_SIMPLE_LINK = (
    r"""^"(?P<origin>https?://[\w.:-]+)?(?P<path>(?:/[\w~%-][\w.~%-]*)+/?)(?:[?#]|"$)"""
)
_ORIGIN = r"^(?P<origin>[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
_TABS_AND_NEWLINES = re.compile(r"[\t\n\r]")
# Eight digits already exceed the Unicode range, and thousands would make ``html.unescape`` raise and fail the job.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_links(
    page: Column | str, page_url: Column | str, substring: str = ""
) -> Column:
    """Return the absolute URLs, without query or fragment, of links whose decoded href contains ``substring``.

    Links are resolved against the request URL; ``<base>`` is ignored.
    """

    @F.arrow_udf("array<string>")
    def resolve_links(base_urls: pa.Array, href_lists: pa.Array) -> pa.Array:
        urls = _resolve_links(
            base_urls,
            pc.list_parent_indices(href_lists),
            href_lists.flatten(),
            substring,
        )
        return pa.ListArray.from_arrays(
            pc.subtract(href_lists.offsets, href_lists.offsets[0]), urls
        )

    return F.array_compact(resolve_links(page_url, raw_hrefs(page)))


def _resolve_links(
    base_urls: pa.Array, page_indices: pa.Array, hrefs: pa.Array, substring: str
) -> pa.Array:
    """Resolve each href to a URL, or null if filtered out. Nearly all links take the vectorized Arrow fast path."""
    origin, path = pc.extract_regex(hrefs, _SIMPLE_LINK).flatten()
    (base_origin,) = pc.extract_regex(base_urls, _ORIGIN).flatten()
    simple_urls = pc.binary_join_element_wise(
        pc.if_else(pc.equal(origin, ""), base_origin.take(page_indices), origin),
        path,
        "",
    )
    simple_urls = pc.if_else(pc.match_substring(path, substring), simple_urls, None)

    needs_fallback = pc.and_(
        simple_urls.is_null(),
        pc.or_(pc.match_substring(hrefs, substring), pc.match_substring(hrefs, "&")),
    )
    unresolved = zip(
        base_urls.take(page_indices.filter(needs_fallback)).to_pylist(),
        map(_decode_href, hrefs.filter(needs_fallback).to_pylist()),
    )
    resolved = [
        _resolve(base_url, link) if substring in link else None
        for base_url, link in unresolved
    ]
    return pc.replace_with_mask(
        simple_urls, needs_fallback, pa.array(resolved, simple_urls.type)
    )


def _decode_href(href: str) -> str:
    unquoted = href[1:-1] if href[0] in "\"'" else href
    return html.unescape(_OVERLONG_ENTITY.sub(r"&#\1", unquoted))


def _resolve(base_url: str, link: str) -> str:
    """Resolve a link as in RFC 3986, section 5.2. ``urljoin`` rejects some hosts and keeps some dot segments."""
    scheme, authority, path = _URL_PARTS.match(
        _TABS_AND_NEWLINES.sub("", link).strip(" \f")
    ).groups()
    if scheme is None:
        scheme, base_authority, base_path = _URL_PARTS.match(base_url).groups("")
        if authority is None:
            authority = base_authority
            if not path.startswith("/"):
                path = f"{base_path.rpartition('/')[0]}/{path}" if path else base_path
    return f"{scheme}:{authority or ''}{_remove_dot_segments(path) if '/.' in path else path}"


def _remove_dot_segments(path: str) -> str:
    root, *segments = path.split("/")
    normalized = []
    for segment in segments:
        if segment == "..":
            del normalized[-1:]
        elif segment != ".":
            normalized.append(segment)
    if segments[-1] in (".", ".."):
        normalized.append("")
    return "/".join([root, *normalized])
