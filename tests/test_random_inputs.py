"""Check column expressions against the Python reference implementation on thousands of random strings."""

import json
import random

from pyspark.sql import functions as F

from shelfwatch.functions import urls
from shelfwatch.functions.json_values import parse_json_value
from shelfwatch.functions.markup import raw_hrefs
from shelfwatch.functions.money import price_in_cents
from tests import plain_documents as plain
from tests.support import timestamp_at, evaluate_column_function, create_df


def generate_random_texts(
    tokens: list[str], max_tokens: int, count: int = 20_000
) -> list[str]:
    rng = random.Random(5)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
            for _ in range(count)
        }
    )


def test_url_functions_match_reference(spark):
    def canonicalize_and_classify(url):
        canonical = urls.canonical_url(url)
        return F.when(
            urls.is_web_url(url),
            F.array(canonical, urls.is_product_url(canonical).cast("string")),
        )

    texts = [
        "hTTps://" + suffix
        for suffix in generate_random_texts(
            ["a", "/", "/", "/products", "products", ";", "?", "#"], 9
        )
    ]
    canonical = {text: plain.canonical(text) for text in texts}
    expected = {
        text: url and [url, json.dumps(plain.is_product(url))]
        for text, url in canonical.items()
    }
    assert evaluate_column_function(spark, canonicalize_and_classify, texts) == expected


def test_price_parsing_matches_reference(spark):
    texts = generate_random_texts([*"0015", "25", "999", "000000", *".,.-+€ "], 7)
    values = [
        json.dumps(text + exponent) for text in texts for exponent in ("", "e-3", "E2")
    ]
    expected = {value: plain.price_in_cents(json.loads(value)) for value in values}
    assert (
        evaluate_column_function(
            spark, lambda value: price_in_cents(parse_json_value(value)), values
        )
        == expected
    )


def test_href_extraction_matches_reference(spark):
    # HTML comments start with a letter because Python's parser differs from browsers on ``<!-->`` and ``-- >``.
    tokens = [
        "<a ",
        "<A ",
        "<p ",
        ">",
        ">",
        " ",
        "href=x ",
        "href=y ",
        "t='",
        "'",
        't="',
        '"',
        "<!--c",
        "-->",
        "/",
    ]
    pages = generate_random_texts([*tokens, "<script>", "</script>", "<a href=z>"], 10)
    expected = {
        page: list(dict.fromkeys(plain.PageParser(page).hrefs)) for page in pages
    }
    assert evaluate_column_function(spark, raw_hrefs, pages) == expected
