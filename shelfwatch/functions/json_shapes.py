"""JSON schema inference: the value types found at each path of a document.

Spark's built-in functions only traverse JSON to a depth fixed in the query plan, so this uses an Arrow UDF. It is
defined in a closure and does not depend on this package, so executors do not need the package installed.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_PATH = "$"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def infer_json_schema(body: Column | str) -> Column:
    """Return a document's schema as a canonical string, independent of values, key order and array lengths."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def infer_fields(text: str | None) -> frozenset[tuple[str, str]]:
        try:
            stack = [
                (
                    ROOT_PATH,
                    json.loads(
                        text or "", parse_int=float, parse_constant=reject_constant
                    ),
                )
            ]
        except (ValueError, RecursionError):
            return frozenset({(ROOT_PATH, "invalid")})
        fields = set()
        while stack:
            path, value = stack.pop()
            fields.add((path, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        return frozenset(fields)

    @F.arrow_udf("string")
    def infer_schemas(bodies: pa.Array) -> pa.Array:
        schemas = [infer_fields(text.as_py()) for text in bodies]
        serialized = {schema: json.dumps(sorted(schema)) for schema in set(schemas)}
        return pa.array(map(serialized.get, schemas), pa.string())

    return infer_schemas(body)


def json_schema_fields(schema: Column | str) -> Column:
    """Parse the output of ``infer_json_schema`` into an array of ``path`` and ``json_type`` structs.

    Object fields append ``.key`` to the path and array elements append ``[]``, as in ``$.variants[].price``. A body that
    is null or not exactly one JSON value has only the root path, of type ``invalid``. Duplicate keys use the last value.
    """
    pairs = F.array_distinct(F.from_json(schema, "array<array<string>>"))
    return F.transform(
        pairs, lambda pair: F.struct(pair[0].alias("path"), pair[1].alias("json_type"))
    )
