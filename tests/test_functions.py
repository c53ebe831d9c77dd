"""Edge case tests for the column expressions, with hand-computed expected values."""

import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import dates, money, text, urls
from shelfwatch.functions.json_values import parse_json_value
from tests import plain_documents as plain
from tests.support import SHOP_URL, evaluate_column_function


def test_name_key_applies_full_unicode_case_folding(spark):
    assigned_chars = [
        char
        for char in map(chr, range(0x1F000))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    names = [f"{char}a{char}" for char in assigned_chars]
    assert evaluate_column_function(spark, text.name_key, names) == {
        name: plain.normalize_name(name) for name in names
    }


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.trim,
            {
                "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\n": "a b",
                "\N{BOM}a": "\N{BOM}a",
            },
        ),
        (
            text.name_key,
            {" Straße \t Tee ": "strasse tee", "ΟΔΟΣ": "οδοσ", "Iı": "iı", " ": ""},
        ),
        (text.fold_ascii, {"CINTURÓN": "cinturÓn"}),
        (
            text.slug,
            {
                "Cinturón  marrón / 2": "Cinturón__marrón__2",
                "!!!": "reporte",
                "_ 2½ m²-": "2½_m²-",
            },
        ),
        (
            text.words,
            {"Rojo, CAÑA (can\N{COMBINING TILDE}a) 2": ["2", "cana", "rojo"], "¡!": []},
        ),
        (text.trigrams, {"aaaa🌵": ["aaa", "aa🌵"], "ab": [], "": []}),
        (
            urls.is_web_url,
            {
                "HtTp://a b": True,
                "shop.example/a": False,
                "ftp://a": False,
                "https:///a": False,
                "https://?a": False,
            },
        ),
        (
            urls.canonical_url,
            {
                f"{SHOP_URL}/es-es/products/tee/?variant=1#top": f"{SHOP_URL}/products/tee",
                f"{SHOP_URL}/collections/all/products/tee": f"{SHOP_URL}/products/tee",
                f"{SHOP_URL}//products//tee;v=1;w=2": f"{SHOP_URL}/products/tee",
                f"{SHOP_URL}/products/tee;v=1/": f"{SHOP_URL}/products/tee;v=1",
                f"{SHOP_URL}/products/a/products/b": f"{SHOP_URL}/products/a/products/b",
                f"{SHOP_URL}/products-new/products/a b\nc": f"{SHOP_URL}/products/a b\nc",
                f"{SHOP_URL}/es/Products/tee/": f"{SHOP_URL}/es/Products/tee/",
                f"{SHOP_URL}/es/products/": f"{SHOP_URL}/products",
                f"{SHOP_URL}/es/products;x": f"{SHOP_URL}/products",
                f"{SHOP_URL}/collections/all/?page=/products/2": f"{SHOP_URL}/collections/all/",
                f"{SHOP_URL};x#/products/a": f"{SHOP_URL};x",
                "HTTP://Shop.Example:443/products/Tee": "http://Shop.Example:443/products/Tee",
                "https://products/a/": "https://products/a/",
            },
        ),
        (
            urls.json_url,
            {
                f"{SHOP_URL}/products/a": f"{SHOP_URL}/products/a.js",
                f"{SHOP_URL}/products": None,
                "https://products/a": None,
            },
        ),
        (
            urls.bare_host,
            {
                "http://WWW.www.A.example:80/x": "www.a.example",
                "https://a:8080": "a:8080",
                "a/b": "",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "cases"),
)
def test_text_function(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == cases


def test_parses_prices_to_cents(spark):
    valid_cases = {
        **{
            '"29.95"': 2995,
            '" 29,95 €"': 2995,
            '"1.234,56"': 123456,
            '"1,234.56"': 123,
            '"1.234"': 123,
        },
        **{
            '"0.125"': 12,
            '"0.135"': 14,
            '"-0.125"': -12,
            '"0.005"': 0,
            '"0.0051"': 1,
            '"0.0009"': 0,
        },
        **{
            '"0.125' + "0" * 60 + '1"': 13,
            '"0.134' + "9" * 60 + '"': 13,
            '"' + "0" * 60 + '7"': 700,
        },
        **{
            '"5."': 500,
            '".5"': 50,
            '"+5"': 500,
            '"1e2"': 10000,
            '"25E-3"': 2,
            '"1e-999999999999"': 0,
            '"0e999"': 0,
        },
        **{
            "2995": 2995,
            "29.95": 30,
            "2.5": 2,
            "3.5": 4,
            "1e2": 100,
            " true ": 1,
            "false": 0,
        },
        **{
            '"92233720368547758.07"': 2**63 - 1,
            '"-92233720368547758.08"': -(2**63),
            str(2**53 + 1): 2**53 + 1,
        },
    }
    invalid_inputs = [
        *(
            None,
            "null",
            '""',
            '"."',
            '"e5"',
            '"$5"',
            '"1.234.567"',
            '"NaN"',
            '"1_0"',
            '"١٢"',
            '"1 000"',
            "[1]",
            "{}",
        ),
        *(
            '"92233720368547758.075"',
            '"1e999999999999"',
            str(2**63),
            "1e400",
            "NaN",
            "12 €",
            "1,2",
            "1] x",
            "",
        ),
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_column_function(
            spark, lambda value: money.price_in_cents(parse_json_value(value)), cases
        )
        == cases
    )


def test_format_euros_is_exact_without_thousands_separators(spark):
    cases = {
        123450: "€1234.50",
        0: "€0.00",
        -5: "€-0.05",
        2**63 - 1: "€92233720368547758.07",
    }
    assert evaluate_column_function(spark, money.format_euros, cases, "bigint") == cases


def test_date_functions_use_utc(spark):
    def get_date_and_week_start(timestamp):
        return F.array(dates.to_utc_date(timestamp), dates.week_start(timestamp))

    date_cases = {
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC): [
            date(2025, 3, 9),
            date(2025, 3, 3),
        ],
        datetime(2025, 3, 10, tzinfo=UTC): [date(2025, 3, 10), date(2025, 3, 10)],
        datetime(1969, 12, 31, 12, tzinfo=UTC): [
            date(1969, 12, 31),
            date(1969, 12, 29),
        ],
    }
    assert (
        evaluate_column_function(
            spark, get_date_and_week_start, date_cases, "timestamp"
        )
        == date_cases
    )
    # This wall-clock time falls in a DST gap in the session time zone.
    label_cases = {datetime(2025, 3, 9, 2, 30, 5, 900000, UTC): "20250309_023005"}
    assert (
        evaluate_column_function(spark, dates.time_label, label_cases, "timestamp")
        == label_cases
    )
