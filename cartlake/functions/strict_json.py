"""Strict JSON parsing, and object editing that preserves unmodified members."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    overlay,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.functions.columns import bind_once
from cartlake.schemas import Columns, to_ddl

CORRUPT_RECORD_COLUMN = "_corrupt_record"
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_CHECKSUM_FIELD = "_cartlake_seal"
_NUMBER_MARKER = "_cartlake_number:"
# Group 2 is the next unquoted number that is not a plain integer; group 1 is the text before it.
_NEXT_NON_INTEGER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)([\d.eE+-]++)'
)
# Maps prefixes of Spark's variant type names to JSON value types.
_TYPES_BY_PREFIX = {
    "STR": "string",
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
}


def parse_fields(text: Column, fields: Columns) -> Column:
    """Parse JSON into a typed struct, setting ``CORRUPT_RECORD_COLUMN`` on syntax or type errors."""
    return from_json(
        text, to_ddl({**fields, CORRUPT_RECORD_COLUMN: "string"}), STRICT_OPTIONS
    )


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    null_string = lit(None).cast("string")
    # Valid input parses to an object with no checksum field, the checksum, and no corrupt record.
    items = array(
        struct(null_string.alias(_CHECKSUM_FIELD)),
        struct(_checksum(text).alias(_CHECKSUM_FIELD)),
    )
    expected = struct(items.alias("items"), null_string.alias(CORRUPT_RECORD_COLUMN))
    return _parse_with_checksum(text, f"struct<{_CHECKSUM_FIELD}: string>").eqNullSafe(
        expected
    )


def is_parsed_object(text: Column, parsed_cleanly: Column) -> Column:
    """Run a cheaper ``is_object`` check on text already parsed by ``parse_fields``.

    If the text parsed cleanly and its first ``}`` is its last character, it has no trailing
    content. This fast path covers nearly all events, and only the rest are parsed again.
    """
    is_flat = text.endswith("}") & (size(split(text, "}")) == 2)
    return when(parsed_cleanly & is_flat, True).otherwise(is_object(text))


def parse_variant_map(text: Column) -> Column:
    """Map top-level keys to variants, or return null unless ``text`` is exactly one JSON object."""

    def extract_if_valid(parsed: Column) -> Column:
        checksum_matches = get(parsed["items"], 1)[_CHECKSUM_FIELD].try_cast(
            "string"
        ) == _checksum(text)
        return when(
            parsed[CORRUPT_RECORD_COLUMN].isNull() & checksum_matches,
            get(parsed["items"], 0),
        )

    return bind_once(
        _parse_with_checksum(text, "map<string, variant>"), extract_if_valid
    )


def get_variant_type(value: Column) -> Column:
    """Return a variant's type: string, bigint, double, boolean, array or struct.

    JSON null yields null. Only a 64-bit integer written without a fraction or exponent is a bigint.
    """
    lookup = map_from_arrays(
        lit(list(_TYPES_BY_PREFIX)), lit(list(_TYPES_BY_PREFIX.values()))
    )
    # Call schema_of_variant only on scalars; it overflows the stack on deeply nested values.
    return (
        when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(value.try_cast("map<string, variant>").isNotNull(), "struct")
        .otherwise(try_element_at(lookup, substring(schema_of_variant(value), 1, 3)))
    )


def is_type_compatible(actual_type: Column, declared_type: Column) -> Column:
    """Check whether a value of ``actual_type`` is valid for a field of ``declared_type``."""
    return (actual_type == declared_type) | (
        (declared_type == "double") & (actual_type == "bigint")
    )


def extract_typed_value(value: Column, declared_type: str) -> Column:
    """Cast a variant to ``declared_type``, returning null instead of coercing incompatible types."""
    return when(
        is_type_compatible(get_variant_type(value), lit(declared_type)),
        value.try_cast(declared_type),
    )


def quote_numbers(text: Column) -> Column:
    """Replace non-integer numbers in well-formed JSON with marker-prefixed strings.

    Spark parses these numbers as doubles even when reading them as strings, so ``1.50`` would
    become ``1.5``. Use ``unquote_numbers`` to restore them in any extracted value.
    """
    return regexp_replace(text, _NEXT_NON_INTEGER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    return regexp_replace(text, rf'"?{_NUMBER_MARKER}([\d.eE+-]++)"?', "$1")


def extract_raw_values(text: Column, field_names: Collection[str]) -> Column:
    """Map keys to string values, preserving the original formatting of numbers.

    Returns null without parsing unless one of ``field_names`` may be or contain a number.
    """
    # Also match Unicode escapes, since a key may be written with them.
    candidate_pattern = (
        rf'"(?=\s*:\s*[-\d\[{{])(?<="(?:{"|".join(field_names)})")|\\u00[5-7]'
    )
    values = from_json(quote_numbers(text), "map<string, string>")
    raw_values = transform_values(values, lambda _, value: unquote_numbers(value))
    return when(text.rlike(candidate_pattern), raw_values)


def parse_json_text_map(text: Column) -> Column:
    """Parse a well-formed object into a map from key to JSON text, preserving key order.

    The input is parsed twice: parsing values as strings strips their quotes, so the variant type
    is needed to tell which ones were quoted.
    """

    def to_json_text(_: Column, string_value: Column, variant_value: Column) -> Column:
        is_string = get_variant_type(variant_value) == "string"
        non_string_json = coalesce(unquote_numbers(string_value), lit("null"))
        return when(is_string, to_json_string(string_value)).otherwise(non_string_json)

    string_map = from_json(quote_numbers(text), "map<string, string>")
    return map_zip_with(
        string_map, from_json(text, "map<string, variant>"), to_json_text
    )


def to_json_string(value: Column) -> Column:
    """Serialize a string as a quoted and escaped JSON literal."""
    return btrim(to_json(array(value)), lit("[]"))


def to_json_object(json_text_map: Column) -> Column:
    """Serialize a map from key to JSON text as a single-line JSON object."""
    pairs = transform(
        map_entries(json_text_map),
        lambda entry: concat(to_json_string(entry["key"]), lit(":"), entry["value"]),
    )
    return concat(lit("{"), array_join(pairs, ","), lit("}"))


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge two compact, non-empty JSON object strings with disjoint keys."""
    return overlay(right, regexp_replace(left, r"\}\z", ","), 1, 1)


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_checksum(text: Column, element_type: str) -> Column:
    """Parse ``text`` as the first element of an ``items`` array, followed by its checksum.

    Spark stops after the first JSON value and ignores trailing content. The checksum, a hash of
    the text, is parsed as the second element only if the text was exactly one value.
    """
    checksum_json = concat(lit(f'{{"{_CHECKSUM_FIELD}":"'), _checksum(text), lit('"}'))
    wrapped_json = concat(lit('{"items":['), text, lit(","), checksum_json, lit("]}"))
    return parse_fields(wrapped_json, {"items": f"array<{element_type}>"})
