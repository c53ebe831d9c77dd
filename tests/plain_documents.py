"""Pure-Python reference implementations for parsing URLs and fetched documents, one value at a time.

These use standard library parsers wherever the Spark code uses regexes, so the two share no logic.
"""

import json
import re
from fractions import Fraction
from html.parser import HTMLParser
from itertools import dropwhile
from urllib.parse import urljoin
from xml.dom import minidom
from xml.parsers.expat import ExpatError

INVALID_JSON = object()
EMPTY_PRODUCT = dict.fromkeys(
    ["handle", "name", "price_cents", "currency", "available"]
)
INT64_RANGE = range(-(2**63), 2**63)


def normalize_name(name: str) -> str:
    return re.sub(r"\s+", " ", name).strip().casefold()


def extract_host(url: str) -> str:
    return "".join(url.split("/")[2:3]).lower()


def split_url(url: str) -> list[str]:
    """Split a URL into [scheme, "", authority, *path segments], or return [] if it has no authority."""
    parts = re.split("[?#]", url.strip())[0].split("/")
    return parts if len(parts) > 2 and not parts[1] and parts[2] else []


def canonical(url: str) -> str | None:
    parts = split_url(url)
    if not parts or parts[0].lower() not in ("http:", "https:"):
        return None
    path = parts[3:-1] + [
        last_segment.partition(";")[0] for last_segment in parts[3:][-1:]
    ]
    product_path = list(filter(None, dropwhile("products".__ne__, path)))
    return "/".join([parts[0].lower(), "", parts[2], *(product_path or path)])


def is_product(url: str) -> bool:
    return "products" in split_url(url)[3:-1]


def succeeded(response: dict) -> bool:
    return response["status"] is not None and response["status"] not in range(400, 600)


def load_json(text: str | None):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return INVALID_JSON


def price_in_cents(value) -> int | None:
    if isinstance(value, str):
        separator_map = str.maketrans(",", ".", "." if "," in value else "")
        amount = re.sub("€", "", value).strip().translate(separator_map)
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", amount, re.ASCII):
            return None
        value = Fraction(amount) * 100
    return (
        round(value)
        if isinstance(value, int | float | Fraction) and round(value) in INT64_RANGE
        else None
    )


def read_json(body: str | None, request_url: str) -> dict:
    document = load_json(body)
    match document:
        case {"variants": [dict() as variant, *_]}:
            pass
        case dict() if not document.get("variants"):
            variant = {}
        case _:
            return EMPTY_PRODUCT | {
                "outcome": "fallback" if document is INVALID_JSON else "error"
            }

    match next(
        (source["price"] for source in (document, variant) if source.get("price")), 0
    ):
        case list() | dict():
            return EMPTY_PRODUCT | {"outcome": "error"}
        case str() as text if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return EMPTY_PRODUCT | {"outcome": "fallback"}
        case price if (cents := int(price)) not in INT64_RANGE:
            return EMPTY_PRODUCT | {"outcome": "fallback"}

    string_fields = {
        "handle": request_url.rpartition("/")[2].removesuffix(".js"),
        "currency": "EUR",
    }
    string_fields |= {
        key: document[key]
        for key in ("handle", "currency", "title")
        if document.get(key)
    }
    if not all(isinstance(text, str) for text in string_fields.values()):
        return EMPTY_PRODUCT | {"outcome": "error"}
    name = string_fields.pop("title", string_fields["handle"]).strip()
    available = bool((document | variant).get("available"))
    return string_fields | {
        "outcome": "ok",
        "name": name,
        "price_cents": cents,
        "available": available,
    }


class PageParser(HTMLParser):
    def __init__(self, body: str | None):
        super().__init__()
        self.hrefs = []
        self.blocks = []
        self._in_block = False
        self.feed(body or "")

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        self._in_block = (
            tag == "script" and attributes.get("type") == "application/ld+json"
        )
        if tag == "a" and attributes.get("href") is not None:
            self.hrefs.append(attributes["href"])

    def handle_endtag(self, tag):
        self._in_block = False

    def handle_data(self, data):
        if self._in_block:
            self.blocks.append(load_json(data.strip()))


def read_page(body: str | None, request_url: str) -> dict:
    handle = list(filter(None, request_url.split("/")))[-1]
    for block in PageParser(body).blocks:
        match block:
            case {
                "@type": "Product",
                "offers": {"price": price} as offer,
            } if price_in_cents(price) is not None and isinstance(
                name := block.get("name") or handle, str
            ):
                availability = offer.get("availability")
                currency = offer.get("priceCurrency") or "EUR"
                return {
                    "outcome": "ok",
                    "handle": handle,
                    "name": name.strip(),
                    "price_cents": price_in_cents(price),
                    "currency": (
                        currency
                        if isinstance(currency, str)
                        else json.dumps(currency, separators=(",", ":"))
                    ),
                    "available": isinstance(availability, str)
                    and availability[-7:].lower() == "instock",
                }
            case {"@type": "Product"}:
                return EMPTY_PRODUCT | {"outcome": "bad_product"}
    return EMPTY_PRODUCT | {"outcome": "no_product"}


def extract_product_links(
    body: str | None, request_url: str, shop_host: str
) -> list[str] | str:
    """Return the deduplicated canonical product links on a listing page, or a failure reason."""
    resolved_urls = [
        urljoin(request_url, href)
        for href in PageParser(body).hrefs
        if "/products/" in href
    ]
    links = [
        canonical(url)
        for url in resolved_urls
        if split_url(url) and split_url(url)[2].endswith(shop_host)
    ]
    if None in links:
        return "bad_link"
    return list(dict.fromkeys(links)) or "no_links"


def extract_sitemap_locations(
    body: str | None, entry_tag: str, url_substring: str
) -> list[str] | None:
    def find_children(node, name):
        candidates = (child for child in node.childNodes if child.localName == name)
        return [
            child
            for child in candidates
            if (child.namespaceURI or "").endswith("/schemas/sitemap/0.9")
        ]

    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    locations = (
        loc_nodes[0]
        for node in find_children(root, entry_tag)
        if (loc_nodes := find_children(node, "loc"))
    )
    urls = (
        "".join(part.data for part in location.childNodes).strip()
        for location in locations
    )
    return [url for url in urls if url_substring in url]
