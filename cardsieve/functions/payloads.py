"""JSON payload parsing and serialization."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The field name is random so that producers cannot forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a value's first character to its JSON type. Strings are tagged with 's' beforehand.
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode(payload: Column, schema: DataType) -> Column:
    """Parse a JSON object. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(payload, schema, _JSON_OPTIONS)


def parse_json_strict(payload: Column, schema: DataType) -> Column:
    """Parse a payload and capture any corrupt record for ``valid_object_or_null`` to check.

    ``from_json`` ignores content after the first value, so the payload is wrapped in an array
    between two sentinels. A payload that closes the array or opens another displaces a sentinel.
    """
    sentinel_json = f'{{"{_SENTINEL}":""}}'
    wrapped = F.concat(
        F.lit(f'{{"items":[{sentinel_json},'), payload, F.lit(f",{sentinel_json}]}}")
    )
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL, StringType())])
    wrapper_schema = StructType().add("items", ArrayType(schema)).add("fault", "string")
    return F.from_json(
        wrapped, wrapper_schema, _JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    )


def valid_object_or_null(parsed: Column, schema: DataType) -> Column:
    """Unwrap a ``parse_json_strict`` result; null unless it is one object matching the schema."""
    items = parsed["items"]
    has_sentinels = (
        F.get(items, 0)[_SENTINEL].isNotNull() & F.get(items, 2)[_SENTINEL].isNotNull()
    )
    item = (
        F.get(items, 1).dropFields(_SENTINEL)
        if isinstance(schema, StructType)
        else F.get(items, 1)
    )
    return F.when(parsed["fault"].isNull() & (F.size(items) == 3) & has_sentinels, item)


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one valid JSON object of any schema. Never null."""
    empty_schema = StructType()
    return parse_json_strict(payload, empty_schema).eqNullSafe(
        parse_json_strict(F.lit("{}"), empty_schema)
    )


def encode(*fields: Column | str) -> Column:
    """Serialize fields to JSON that round-trips via ``decode``, keeping nulls and microseconds."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def tag_json_strings(payload: Column) -> Column:
    """Prefix the content of each JSON string with 's' to distinguish "7" from 7 after parsing."""
    return F.regexp_replace(payload, _STRING_TOKEN, '"s$1"')


def unmarked(text: Column) -> Column:
    """Remove the prefix added by ``tag_json_strings``."""
    return F.substr(text, F.lit(2))


def json_type(tagged_value: Column) -> Column:
    """Infer the JSON type from the first character of a tagged value parsed as a string."""
    type_expr = F.when(tagged_value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(tagged_value.startswith(prefix), type_name)
    return type_expr.otherwise("number")
