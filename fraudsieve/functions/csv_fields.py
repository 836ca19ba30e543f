"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader pads short lines and accepts values such as ``NaN`` or ``1d``. These
expressions validate each line against the exact expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    forall,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NOT_FINITE = r"NaN|Inf|-Inf"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# Field types, from narrowest to widest. A column's inferred type is the widest type among its fields.
EMPTY, INTEGER, DOUBLE, STRING = range(4)


def _field_pattern(value_pattern: str) -> str:
    """Build a regex for a field matching ``value_pattern``, with optional double quotes and space padding."""
    return rf' *+(?:{value_pattern}|" *+{value_pattern} *+") *+'


def is_valid_labelled_line(line: Column, num_features: int) -> Column:
    """Check whether a line consists of ``num_features`` decimal numbers followed by a class label of 0 or 1."""
    return line.rlike(
        rf"\A(?:{_field_pattern(_DECIMAL)},){{{num_features}}}+{_field_pattern('[01]')}\z"
    )


def parse_numeric_fields(line: Column) -> Column:
    """Parse an all-numeric line into an array of doubles."""
    return split(replace(line, lit('"')), ",").try_cast("array<double>")


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted, trimmed fields. Quoted fields may contain commas."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"( *+{_QUOTED} *+|[^,]*+),"), 1
    )
    has_quotes_or_spaces = line.contains('"') | line.contains(" ")
    return when(has_quotes_or_spaces, transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    trimmed = trim(field)
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.rlike(rf"\A{_QUOTED}\z"), trim(unquoted)).otherwise(trimmed)


def field_kind(field: Column) -> Column:
    """Infer the narrowest type of an unquoted, trimmed field."""
    return (
        when(field == "", EMPTY)
        .when(~field.rlike(rf"\A(?:{_DECIMAL}|{_NOT_FINITE})\z"), STRING)
        .when(field.rlike(rf"\A{_INTEGER}\z"), INTEGER)
        .otherwise(DOUBLE)
    )


def get_rejection_reason(line: Column, num_features: int) -> Column:
    """Return the reason a line is not ``num_features`` finite numbers and a label. Assumes the line is invalid."""
    fields = parse_fields(line)
    field_count = array_size(fields)
    return (
        when(trim(line) == "", "blank line")
        .when(
            field_count != num_features + 1,
            format_string(f"expected {num_features + 1} fields, got %d", field_count),
        )
        .when(
            forall(fields, lambda field: field_kind(field) == STRING),
            "repeated header or text",
        )
        .when(~get(fields, num_features).isin("0", "1"), "class is not 0 or 1")
        .otherwise("a feature is not a finite decimal number")
    )
