"""Parse and serialize schemaless JSON.

JSON is parsed into variants, which preserve every field and its type and distinguish missing fields from nulls.
It is serialized from *fragments*: the JSON text of zero or more fields, without the enclosing braces.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_filter,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    str_to_map,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_WHOLE_FLOAT_END = r"\.0++(?![0-9eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_WHOLE_FLOAT = (
    rf'\G((?:{_STRING}|[^".]++|(?!{_WHOLE_FLOAT_END})\.)*+{_WHOLE_FLOAT_END})'
)


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, keep_whole_floats: bool = True
) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless the text is exactly one JSON value.

    This works around two quirks of Spark's parser. It parses 7.0 as the integer 7, so ``keep_whole_floats``
    rewrites such numbers as 7.0e0. It also ignores trailing content after the first value, so the text is
    wrapped in an array with its own hash as the second element, and that checksum is verified after parsing.
    """
    normalized = col("_spelled")
    is_flat = col("_is_whole")
    parsed = col(output_col)
    checksum = xxhash64(normalized)
    wrapped = concat(lit("["), normalized, lit(","), checksum.cast("string"), lit("]"))
    unwrapped = when(
        try_variant_get(parsed, "$[1]", "bigint") == checksum,
        try_variant_get(parsed, "$[0]", "variant"),
    )
    if keep_whole_floats:
        text = when(
            text.rlike(_WHOLE_FLOAT_END),
            regexp_replace(text, _UP_TO_WHOLE_FLOAT, "$1e0"),
        ).otherwise(text)
    return (
        df.withColumn("_spelled", text)
        .withColumn("_is_whole", is_flat_object(normalized))
        .withColumn(
            output_col, try_parse_json(when(is_flat, normalized).otherwise(wrapped))
        )
        .withColumn(output_col, when(is_flat, parsed).otherwise(unwrapped))
        .drop("_spelled", "_is_whole")
    )


def is_flat_object(text: Column) -> Column:
    """Check whether the text starts with ``{`` and ends at its first ``}``, which rules out trailing content."""
    return text.startswith("{") & (
        octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    )


def member(value: Column, path: str, data_type: str = "variant") -> Column:
    """Return the field at a dotted path, or null if it is missing. As a variant, JSON ``null`` is not SQL null."""
    return try_variant_get(value, f"$.{path}", data_type)


def members(value: Column) -> Column:
    """Return an object's fields as a map of variants, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_json_object(value: Column) -> Column:
    """Check whether the value is a JSON object. The result is never null."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.

    The variant must not be SQL null.
    """
    type_names = str_to_map(
        lit("STRING:string,BOOLEAN:boolean,VOID:null,ARRAY:array,OBJECT:object")
    )
    return coalesce(
        type_names[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def extract_name(value: Column, path: str) -> Column:
    """Extract a string or integer field as a name string. Return null for any other type."""
    is_string_or_int = schema_of_variant(member(value, path)).rlike(
        r"^(?:STRING|BIGINT|DECIMAL\(\d+,0\))$"
    )
    return when(is_string_or_int, member(value, path, "string"))


def build_json_object(*fragments: Column) -> Column:
    """Concatenate fragments into a JSON object string, skipping null and empty fragments."""
    return concat(
        lit("{"), concat_ws(",", array_remove(array(*fragments), "")), lit("}")
    )


def to_json_fragment(value: Column) -> Column:
    """Serialize a struct or map as a fragment, including null fields."""
    # Compact JSON contains no newlines, so one serves as an end marker. Slicing by length would serialize twice.
    terminated = concat(to_json(value, {"ignoreNullFields": "false"}), lit("\n"))
    return substr(substring_index(terminated, "}\n", 1), lit(2))


def fields_fragment(fields: Mapping[str, Column]) -> Column:
    """Serialize a mapping of field names to columns as a fragment."""
    return to_json_fragment(
        struct(*(value.alias(name) for name, value in fields.items()))
    )


def numeric_fields_fragment(
    fields: Mapping[str, Column], missing_token: str | None
) -> Column:
    """Serialize numbers or numeric arrays as a fragment, replacing nulls with ``missing_token`` unless it is None."""
    if missing_token is None:
        return fields_fragment(fields)
    return replace(
        fields_fragment(fields),
        lit("null"),
        lit(json.dumps(missing_token, ensure_ascii=False)),
    )


def raw_field_fragment(name: str, value_json: Column) -> Column:
    """Build a single-field fragment from a value that is already serialized as JSON."""
    return concat(lit(f"{json.dumps(name)}:"), value_json)


def fragment_excluding(value: Column, excluded_keys: Iterable[str]) -> Column:
    """Serialize an object's fields as a fragment, omitting ``excluded_keys``. Non-objects contribute no fields."""
    return to_json_fragment(
        map_filter(members(value), lambda key, _: ~key.isin(*excluded_keys))
    )
