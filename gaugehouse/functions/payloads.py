"""Encode and parse raw row payloads: flat JSON objects of export fields by normalised name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from gaugehouse.functions.fields import OBSERVATION_COLUMN_ALIASES
from gaugehouse.functions.parsing import bind_once, parse_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SAFE_PATTERN = r'\A[^"\\\x00-\x1f]*+\z'
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'

# Maps variant type names to JSON types. All unlisted types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string."""
    escaped = btrim(to_json(array(text)), lit("[]"))
    quote = lit('"')
    return when(text.rlike(_JSON_SAFE_PATTERN), concat(quote, text, quote)).otherwise(
        escaped
    )


def with_json_keys(columns: Column) -> Column:
    """Convert ``(name, index)`` to ``(key, index)``, so that names are escaped once per header."""
    return transform(
        columns,
        lambda c: struct(
            json_string(c["name"]).alias("key"), c["index"].alias("index")
        ),
    )


def encode_string_fields(
    fields: Column, keyed_columns: Column, missing: Sequence[str]
) -> Column:
    """Encode each ``(key, index)`` column as ``"key":"value"``; null if absent or ``missing``."""

    def encode_field(column: Column) -> Column:
        text = get(fields, column["index"])
        return when(
            ~text.isin(*missing), concat(column["key"], lit(":"), json_string(text))
        )

    return transform(keyed_columns, encode_field)


def encode_number_field(name: Column, number: Column) -> Column:
    """Encode ``"name":number``, or null if the number is null. ``name`` must not need escaping."""
    return concat(lit('"'), name, lit('":'), number.cast("string"))


def build_json_object(*encoded_fields: Column) -> Column:
    """Build a JSON object from non-null `encode_string_fields` and `encode_number_field` output."""
    return concat(lit("{"), concat_ws(",", *encoded_fields), lit("}"))


def parse_payload(payload: Column) -> Column:
    """Parse top-level fields into a map of variants; null unless the payload is one JSON object.

    For duplicate keys, the last value is kept.
    """
    return coalesce(_parse_payload_fast(payload), _parse_payload_fallback(payload))


def _parse_payload_fast(payload: Column) -> Column:
    """Parse a JSON object with no ``]`` and no duplicate keys; return null otherwise.

    Spark's parser ignores trailing content after the first value. Wrapping the payload in an array
    that it cannot close forces the parser to consume all of it.
    """

    def extract_single_object(objects: Column) -> Column:
        keys = map_keys(get(objects, 0))
        is_valid = (size(objects) == 1) & (size(array_distinct(keys)) == size(keys))
        return when(is_valid, get(objects, 0))

    document = when(~payload.contains("]"), concat(lit("["), payload, lit("]")))
    return bind_once(
        from_json(document, "array<map<string,variant>>", _STRICT_JSON_OPTIONS),
        extract_single_object,
    )


def _parse_payload_fallback(payload: Column) -> Column:
    """Parse any complete JSON object. Slower than `_parse_payload_fast`.

    An appended sentinel detects trailing content. It is the payload's own hash, so the payload
    cannot forge it. Values are read as text, with strings prefixed by ``s`` to mark their type.
    """
    sentinel = xxhash64(payload)
    prefixed = regexp_replace(payload, f'"{_STRING_CONTENT_PATTERN}"', '"s$1"')
    document = format_string('[%s,{"%d":0}]', prefixed, sentinel)

    def extract_single_object(objects: Column) -> Column:
        entries = map_entries(get(objects, 0))
        keys = map_keys(get(objects, 0))
        deduplicated = F.filter(
            entries, lambda e, i: array_position(reverse(keys), e.key) == size(keys) - i
        )
        typed_entries = transform(
            deduplicated,
            lambda e: struct(substr(e.key, lit(2)), _parse_variant(e.value)),
        )
        is_complete = (size(objects) == 2) & get(objects, 1)[
            sentinel.cast("string")
        ].isNotNull()
        return when(is_complete, map_from_entries(typed_entries))

    return bind_once(
        from_json(document, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        extract_single_object,
    )


def _parse_variant(prefixed: Column) -> Column:
    """Convert a value from `_parse_payload_fallback` to a variant.

    Variants cannot hold duplicate keys, so a value that has them becomes an empty object or array.
    """
    unprefixed = regexp_replace(prefixed, f'"s{_STRING_CONTENT_PATTERN}"', '"$1"')
    text = when(prefixed.startswith("s"), json_string(substr(prefixed, lit(2))))
    empty = when(prefixed.startswith("{"), "{}").when(prefixed.startswith("["), "[]")
    return coalesce(*map(try_parse_json, (text, unprefixed, empty, lit("null"))))


def json_type(field: Column) -> Column:
    """Return a field's JSON type, or null if the field is absent."""
    variant_type = substring_index(schema_of_variant(field), "<", 1)
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return when(
        field.isNotNull(),
        coalesce(try_element_at(type_map, variant_type), lit("number")),
    )


def get_number_field(parsed: Column, *names: str) -> Column:
    """Return the first present field in ``names`` if it is a number or a numeric string."""
    return parse_number(coalesce(*(parsed[name] for name in names)).cast("string"))


def get_string_field(parsed: Column, name: str) -> Column:
    """Return the named field if it is a string, otherwise null."""
    return when(json_type(parsed[name]) == "string", parsed[name].cast("string"))


def get_measure(parsed: Column, role: str) -> Column:
    """Return a payload's ``temperature`` or ``precipitation``, resolving column aliases."""
    return get_number_field(parsed, *OBSERVATION_COLUMN_ALIASES[role])


def get_loaded_measure(parsed: Column, role: str) -> Column:
    """Return the value the ETL selected for a role: the only one it wrote as a JSON number.

    Unlike `get_measure`, this does not fall back to a lower-priority column alias.
    """
    candidates = (parsed[name] for name in OBSERVATION_COLUMN_ALIASES[role])
    numbers = (when(json_type(field) == "number", field) for field in candidates)
    return coalesce(*numbers).cast("double")
