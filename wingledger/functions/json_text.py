"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, and converts numbers in string
fields through a double, which can lose precision. These expressions fix both problems.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from wingledger.functions.binding import let
from wingledger.schemas import STRING, build_schema

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the start of numbers that may not round-trip exactly: everything except plain integers.
_LOSSY_NUMBER = r"(?:-0|-?[0-9]++[.eE])"
_WHITESPACE = r"[ \t\r\n]*+"

# Keys of the wrapper object that ``parse`` adds around its input; unlikely to collide with payload keys.
_VALUE, _END = "value-5c1e9b7d", "end-5c1e9b7d"
# Prefix for numbers that are temporarily encoded as strings during parsing.
_NUMBER_MARKER = "number-5c1e9b7d:"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a single JSON value of ``data_type``. Return null on malformed input or a schema mismatch.

    The text is parsed inside a wrapper object that ends with a sentinel key. The sentinel is parsed as the
    wrapper's second key only if the text is exactly one value.
    """
    return F.get(_parse_with_sentinel(text, data_type), 0)


def is_well_formed(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, of any type."""
    return _parse_with_sentinel(text, STRING).isNotNull()


def is_container(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON array or object. The result is never null."""
    return is_well_formed(text) & text.rlike(rf"\A{_WHITESPACE}[\[{{]")


def parse_variant(text: Column) -> Column:
    """Parse a single JSON value as a VARIANT. Return null if ``text`` is malformed."""
    return F.when(is_well_formed(text), F.try_parse_json(text))


def _parse_with_sentinel(text: Column, data_type: DataType) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"frame":{{"{_VALUE}":'), text, F.lit(f',"{_END}":null}}}}')
    )
    parsed = F.from_json(
        wrapped,
        build_schema(frame=MapType(STRING, data_type), error=STRING),
        _STRICT_OPTIONS,
    )

    def extract_values(result: Column) -> Column:
        is_valid = result["error"].isNull() & (
            F.map_keys(result["frame"]) == F.lit([_VALUE, _END])
        )
        return F.when(is_valid, F.map_values(result["frame"]))

    return let(parsed, extract_values)


def refusal(text: Column) -> Column:
    """Return the error code for text rejected by ``parse``: ``blank``, ``malformed`` or ``wrong_shape``."""
    return (
        F.when(text.isNull() | text.rlike(rf"\A{_WHITESPACE}\z"), "blank")
        .when(~is_well_formed(text), "malformed")
        .otherwise("wrong_shape")
    )


def may_have_lossy_numbers(text: Column) -> Column:
    """Return whether ``text`` may contain a number that would not round-trip. This check is cheap and rarely true."""
    return text.rlike(rf"[:,\[]{_WHITESPACE}{_LOSSY_NUMBER}")


def parse_lossless(
    text: Column, data_type: DataType, parser: Callable[[Column], Column] | None = None
) -> Column:
    """Parse JSON, preserving numbers in string fields exactly as written.

    Uses ``parse`` unless given a custom ``parser``, which must return the same ``data_type``. Lossy numbers at
    any depth are encoded as marked strings before parsing and restored afterwards.
    """
    skip_pattern = rf'(?:[^"0-9-]++|{_STRING}|(?!{_LOSSY_NUMBER})-?[0-9]++)*+'
    marked = F.regexp_replace(
        text,
        rf"\G({skip_pattern})({_NUMBER})(?={_WHITESPACE}[,\]}}])",
        f'$1"{_NUMBER_MARKER}$3"',
    )

    def parse_marked(is_lossy: Column) -> Column:
        value = let(
            F.when(is_lossy, marked).otherwise(text),
            parser or (lambda source: parse(source, data_type)),
        )
        return let(
            value,
            lambda parsed: F.when(
                is_lossy, _strip_number_markers(parsed, data_type)
            ).otherwise(parsed),
        )

    return let(may_have_lossy_numbers(text), parse_marked)


def _strip_number_markers(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _strip_number_markers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _strip_number_markers(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, entry: _strip_number_markers(entry, data_type.valueType)
        )
    return F.regexp_replace(value, f'"?{_NUMBER_MARKER}({_NUMBER})"?', "$1")


def get_object_flags(text: Column, key: str) -> Column:
    """Return one boolean per element of the array at ``key``, true where the element is a JSON object."""
    # Elements are parsed as strings, so prefix every JSON string to distinguish "{}" from {}.
    parsed = F.from_json(
        F.regexp_replace(text, _STRING, '"s$1"'),
        build_schema(**{f"s{key}": ArrayType(STRING)}),
    )
    return F.transform(parsed[f"s{key}"], lambda element: element.startswith("{"))


def top_level_values(text: Column) -> Column:
    """Return an array's elements, or a single object, as an array of JSON strings; null for any other input."""
    array_text = F.when(
        text.rlike(rf"\A{_WHITESPACE}\{{"), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    elements = parse(array_text, ArrayType(STRING))
    # Parsing strips the quotes from string elements. Identify them by parsing again with every string emptied.
    masked_elements = F.from_json(
        F.regexp_replace(array_text, _STRING, '""'), ArrayType(STRING)
    )

    def serialize_element(element: Column, masked_element: Column) -> Column:
        requoted = F.regexp_extract(F.to_json(F.array(element)), r"(?s)\A\[(.*)\]\z", 1)
        return F.when(element.isNull() | (masked_element == ""), requoted).otherwise(
            element
        )

    is_array_or_single_value = text.rlike(rf"\A{_WHITESPACE}\[") | is_well_formed(text)
    return F.when(
        is_array_or_single_value,
        F.zip_with(elements, masked_elements, serialize_element),
    )


def field_types(text: Column) -> Column:
    """Return the distinct top-level (field_name, json_type) pairs of a JSON object; null for any other input."""
    # Values are parsed as strings, so prefix every JSON string to distinguish "1" from 1.
    fields = parse(F.regexp_replace(text, _STRING, '"s$1"'), MapType(STRING, STRING))

    def infer_field_type(entry: Column) -> Column:
        first_char = F.left(entry["value"], F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    return F.array_distinct(F.transform(F.map_entries(fields), infer_field_type))


def to_json_with_nulls(record: Column | str) -> Column:
    """Serialize a struct to a JSON object, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})
