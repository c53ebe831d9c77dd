"""Parsing of products from JSON responses and HTML pages.

Both parsers return a struct of an ``outcome`` and a ``product``, which is null unless the outcome is ``ok``.
They take column names as input. The expressions are large, so each is built once and cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let
from shelfwatch.functions.json_values import (
    null_if_falsy,
    is_truthy,
    kind,
    extract_fields,
    parse_json_fields,
    parse_json_value,
    string_or_default,
)
from shelfwatch.functions.markup import extract_json_ld_blocks
from shelfwatch.functions.money import price_in_cents
from shelfwatch.functions.text import trim
from shelfwatch.functions.urls import extract_last_segment, strip_json_suffix

DEFAULT_CURRENCY = "EUR"


@cache
def read_product_json(body: str, request_url: str) -> Column:
    """Parse a product's JSON, in which prices are in cents.

    The outcome is ``fallback`` when the body or its price cannot be parsed, so the product page can be tried
    instead, and ``error`` when valid JSON has an unexpected schema. Only the first product variant is used.
    """

    def parse_object(root: Column) -> Column:
        first_variant = extract_fields(root.variants, "price", "available", path="$[0]")
        return (
            F.when(
                root.isNotNull(),
                let(
                    first_variant,
                    lambda variant: _parse_product_fields(root, variant, request_url),
                ),
            )
            .when(parse_json_value(body).isNotNull(), _build_parse_result("error"))
            .otherwise(_build_parse_result("fallback"))
        )

    return let(
        parse_json_fields(
            body, "title", "handle", "price", "currency", "available", "variants"
        ),
        parse_object,
    )


def _parse_product_fields(root: Column, variant: Column, request_url: str) -> Column:
    handle = string_or_default(
        root.handle, strip_json_suffix(F.substring_index(request_url, "/", -1))
    )

    def validate_product(product: Column) -> Column:
        has_non_string_field = (
            product.handle.isNull()
            | product["name"].isNull()
            | product.currency.isNull()
        )
        return (
            F.when(product.price_cents.isNull(), _build_parse_result("fallback"))
            .when(has_non_string_field, _build_parse_result("error"))
            .otherwise(_build_parse_result("ok", product))
        )

    def parse_with_price(price: Column) -> Column:
        product = _build_product_struct(
            handle=handle,
            name=trim(string_or_default(root.title, handle)),
            price_cents=_parse_integer_cents(price),
            currency=string_or_default(root.currency, F.lit(DEFAULT_CURRENCY)),
            available=is_truthy(F.coalesce(variant.available, root.available)),
        )
        has_invalid_schema = (variant.isNull() & is_truthy(root.variants)) | kind(
            price
        ).isin("ARRAY", "OBJECT")
        return F.when(has_invalid_schema, _build_parse_result("error")).otherwise(
            let(product, validate_product)
        )

    return let(
        F.coalesce(null_if_falsy(root.price), null_if_falsy(variant.price)),
        parse_with_price,
    )


def _parse_integer_cents(price: Column) -> Column:
    """Parse cents from a number (truncated) or an integer string. Return 0 if missing and null if invalid."""
    digits = F.regexp_extract(trim(price.cast("string")), r"\A[+-]?[0-9]+\z", 0)
    return (
        F.when(price.isNull(), 0)
        .when(kind(price) == "STRING", digits.try_cast("bigint"))
        .otherwise(price.try_cast("bigint"))
    )


@cache
def read_product_page(body: str, request_url: str) -> Column:
    """Parse a page's first JSON-LD ``Product`` block. Later blocks describe other items and are ignored.

    The outcome is ``no_product`` if there is no such block, and ``bad_product`` if it has no valid price or name.
    A non-string currency is kept as its JSON representation.
    """
    raw_blocks = F.transform(extract_json_ld_blocks(F.col(body)), trim)
    blocks = F.transform(
        raw_blocks, lambda text: parse_json_fields(text, "@type", "name", "offers")
    )
    first_product = F.get(
        F.filter(blocks, lambda block: block["@type"].cast("string") == "Product"), 0
    )

    def parse_block(block: Column) -> Column:
        offers = extract_fields(block.offers, "price", "priceCurrency", "availability")
        handle = extract_last_segment(request_url)
        product = _build_product_struct(
            handle=handle,
            name=trim(string_or_default(block["name"], handle)),
            price_cents=let(offers.price, price_in_cents),
            currency=F.coalesce(
                null_if_falsy(offers.priceCurrency).cast("string"),
                F.lit(DEFAULT_CURRENCY),
            ),
            available=F.coalesce(
                F.lower(offers.availability.cast("string")).endswith("instock"),
                F.lit(False),
            ),
        )

        def validate_product(parsed: Column) -> Column:
            is_invalid = parsed.price_cents.isNull() | parsed["name"].isNull()
            return F.when(is_invalid, _build_parse_result("bad_product")).otherwise(
                _build_parse_result("ok", parsed)
            )

        return F.when(block.isNull(), no_product()).otherwise(
            let(product, validate_product)
        )

    return let(first_product, parse_block)


def no_product() -> Column:
    """Return the parse result for a page without a ``Product`` block."""
    return _build_parse_result("no_product")


def _build_product_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_parse_result(outcome: str, product: Column | None = None) -> Column:
    return F.struct(F.lit(outcome).alias("outcome"), F.lit(product).alias("product"))
