"""Parsing for CSV text whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_MULTILINE_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+'


def strip_bom(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors add at the start of a file."""
    return F.regexp_replace(text, r"\A\ufeff", "")


def lines(file_text: Column) -> Column:
    """Split a file into lines, dropping the leading BOM and line terminators."""
    return F.split(strip_bom(file_text), r"\r?\n")


def records(file_text: Column) -> Column:
    """Split like ``lines``, but allow line breaks in properly quoted fields. A stray quote affects only its line."""
    record_pattern = rf"\G((?:{_MULTILINE_FIELD})(?:,(?:{_MULTILINE_FIELD}))*+|[^\r\n]*+)(?:[\r\n]++|\z)"
    return F.regexp_extract_all(strip_bom(file_text), F.lit(record_pattern), 1)


def get_header_error(header: Column, required_columns: Column) -> Column:
    """Return an error code if ``header`` is malformed, or omits or repeats a required column; otherwise null."""
    matched_columns = F.filter(
        header, lambda name: F.array_contains(required_columns, name)
    )
    return (
        F.when(header.isNull(), "broken_header")
        .when(F.size(F.array_except(required_columns, header)) > 0, "missing_column")
        .when(F.size(matched_columns) > F.size(required_columns), "repeated_column")
    )


def get_line_error(values: Column, width: Column) -> Column:
    """Return an error code if a line has invalid quoting or does not have ``width`` fields; otherwise null."""
    return F.when(values.isNull(), "broken_quotes").when(
        F.size(values) != width, "wrong_field_count"
    )


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if its quotes are unclosed or misplaced."""
    has_balanced_quotes = (
        F.length(line) - F.length(F.replace(line, F.lit('"')))
    ) % 2 == 0
    is_well_formed = has_balanced_quotes & line.rlike(
        rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
