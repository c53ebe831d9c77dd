"""Parsing of loosely typed JSON with Spark's variant type, which distinguishes ``29.95`` from ``"29.95"``.

Spark's JSON functions stop after the first value, so they parse ``12 euros`` as 12. To reject trailing content, the
input is parsed as the first element of an array whose second element, a checksum of the input, is then verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let

# JSON values that are treated as missing, as Spark serializes them.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Make duplicate JSON keys resolve to their last value instead of invalidating the document.

    Spark only exposes this as a session config, so every operator that parses JSON calls this on its input.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _wrap_with_checksum(text: Column | str) -> Column:
    return F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(',{"seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]}"),
    )


def _build_struct_schema(keys: tuple[str, ...]) -> str:
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"


def parse_json_value(text: Column | str) -> Column:
    """Parse a string into a variant, or return null if it is not exactly one JSON value."""

    def unwrap_if_valid(wrapped: Column) -> Column:
        is_valid = F.try_variant_get(wrapped, "$.pair[1].seal", "bigint") == F.xxhash64(
            text
        )
        return F.when(is_valid, F.try_variant_get(wrapped, "$.pair[0]", "variant"))

    return let(F.try_parse_json(_wrap_with_checksum(text)), unwrap_if_valid)


def parse_json_fields(text: Column | str, *keys: str) -> Column:
    """Parse ``keys`` from a single JSON object, like ``extract_fields``. The rest is validated but not materialized."""

    def unwrap_if_valid(wrapped: Column) -> Column:
        # ``from_json`` continues after a syntax error in a field and reports it only in the corrupt-record column.
        is_valid = wrapped.broken.isNull() & (
            F.get(wrapped.pair, 1).seal.try_cast("bigint") == F.xxhash64(text)
        )
        return F.when(is_valid, F.get(wrapped.pair, 0))

    schema = f"pair array<{_build_struct_schema((*keys, 'seal'))}>, broken string"
    return let(
        F.from_json(_wrap_with_checksum(text), schema, _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def extract_fields(value: Column, *keys: str, path: str = "$") -> Column:
    """Extract ``keys`` from the object at ``path`` as a struct of variants, or return null if there is no object.

    A missing key is SQL null, while a key set to JSON null is a variant.
    """
    return F.try_variant_get(value, path, _build_struct_schema(keys))


def kind(value: Column) -> Column:
    """Return a variant's type: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT; null if missing."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def is_truthy(value: Column) -> Column:
    """Check whether a value is present and is not null, false, zero or empty."""
    return value.isNotNull() & ~F.to_json(value).isin(*_FALSY_JSON_VALUES)


def null_if_falsy(value: Column) -> Column:
    """Replace a falsy value with null so that ``coalesce`` can supply a default."""
    return F.when(is_truthy(value), value)


def string_or_default(value: Column, default: Column) -> Column:
    """Return a variant's string value, ``default`` if it is falsy, or null if it is truthy but not a string."""
    return F.when(~is_truthy(value), default).when(
        kind(value) == "STRING", value.cast("string")
    )
