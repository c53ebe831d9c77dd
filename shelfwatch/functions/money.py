"""Parsing and formatting of prices stored as integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import json_values
from shelfwatch.functions.binding import let
from shelfwatch.functions.text import trim

# Groups: sign, integer digits, fraction digits, exponent.
_DECIMAL = r"\A([+-]?+)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_SHORT_DECIMAL = r"\A[0-9]{1,9}(?:\.[0-9]{1,5})?\z"
_LONG_DIGITS = 19


def format_euros(cents: Column) -> Column:
    """Format cents as ``€1234.50``: two decimals, no thousands separator and no loss of precision."""
    return F.concat(
        F.lit("€"), (cents.cast("decimal(19,0)") * F.expr("0.01BD")).cast("string")
    )


def mean_euros(cents: Column) -> Column:
    """Aggregate prices to their mean in euros, summing as decimals to avoid overflow."""
    return (
        F.try_divide(F.sum(cents.cast("decimal(19,0)")).cast("double"), F.count(cents))
        / 100
    )


def price_in_cents(price: Column) -> Column:
    """Parse a structured-data offer's price, a variant, into cents. Return null if it is invalid or exceeds 64 bits.

    Strings are amounts in euros. A comma, if present, is the decimal separator, and dots are then thousands separators.
    Numbers are treated as cents, and booleans as 0 or 1. Fractional cents are rounded half to even.
    """

    def parse_price(value: Column) -> Column:
        is_string = value.kind == "STRING"
        amount = trim(F.replace(value.written, F.lit("€")))
        decimal_text = (
            F.when(
                is_string & value.written.contains(","), F.translate(amount, ",.", ".")
            )
            .when(is_string, amount)
            .when(value.kind == "BOOLEAN", price.cast("int").cast("string"))
            .otherwise(value.written)
        )
        return let(
            decimal_text,
            lambda text: _scale_and_round(
                text, shift=F.when(is_string, 2).otherwise(0)
            ),
        )

    return let(
        F.struct(
            json_values.kind(price).alias("kind"), price.cast("string").alias("written")
        ),
        parse_price,
    )


def is_ambiguous_price(price: Column) -> Column:
    """Check whether ``price_in_cents`` may misparse a price: a number could be euros, and ``1,234.56`` US format."""
    return (json_values.kind(price) != "STRING") | price.cast("string").rlike(
        r"\A[^,]*+,[^.]*+\."
    )


def _scale_and_round(text: Column, shift: Column) -> Column:
    """Multiply a decimal string by ``10 ** shift`` and round half to even.

    Short decimals, which cover nearly all prices, are cast directly. Otherwise the decimal point is moved with
    string operations, because a cast would double-round a long fraction and hang on an extreme exponent.
    """
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in range(1, 5)
    )
    power = (
        F.coalesce(exponent.try_cast("double"), F.lit(0)) + shift - F.length(fraction)
    )

    def round_half_even(number: Column) -> Column:
        point_pos = F.length(number.digits) + number.power
        integer_digits = F.rpad(number.digits, point_pos.cast("int"), "0")
        fraction_digits = F.rtrim(
            F.substr(number.digits, point_pos.cast("int") + 1), F.lit("0")
        )
        # After the first fractional digit, rounding only depends on whether any non-zero digit follows.
        sticky_digit = F.when(F.length(fraction_digits) > 1, "1").otherwise("0")
        truncated = F.concat(
            sign,
            F.lit("0"),
            integer_digits,
            F.lit("."),
            F.substring(fraction_digits, 1, 1),
            sticky_digit,
        )
        return F.when((number.digits == "") | (point_pos < 0), 0).when(
            point_pos <= _LONG_DIGITS,
            F.bround(truncated.cast("decimal(22,2)")).try_cast("bigint"),
        )

    parts = F.struct(
        F.ltrim(F.concat(integer, fraction), F.lit("0")).alias("digits"),
        power.alias("power"),
    )
    fast_path = F.bround(
        text.cast("decimal(14,5)") * F.pow(10, shift).cast("decimal(3,0)")
    ).cast("bigint")
    return F.when(text.rlike(_SHORT_DECIMAL), fast_path).when(
        text.rlike(_DECIMAL), let(parts, round_half_even)
    )
