"""Strict parsers for the string fields of an export. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName, as_column

# Regex patterns for exported values.
DIGITS = "[0-9]+"
INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?[0-9]+(\.[0-9]*)?"
TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
VERSION = r"[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}"

# Bit flags for the column types a value is compatible with, narrowest first.
INT, BIGINT, DOUBLE, TIMESTAMP = 1, 2, 4, 8
TYPE_NAMES = {INT: "int", BIGINT: "bigint", DOUBLE: "double", TIMESTAMP: "timestamp"}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))


def parse_time(text: ColumnOrName) -> Column:
    """A UTC time written like ``2024-03-01 12:00:00``, kept without a zone as in the stored tables."""
    return parse_as(text, f"(?!0000){TIME}", "timestamp_ntz")


def parse_version(text: ColumnOrName) -> Column:
    """Parse a version into an integer array, so that ``3.10.1`` sorts after ``3.9.0``."""
    return F.when(matches(text, VERSION), F.split(text, r"\.").cast("array<int>"))


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of a string's compatible types (null if null). Use ``bit_and`` to get a whole column's mask."""
    integer_value = value.try_cast("decimal(19,0)")
    integer_mask = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), INT | BIGINT | DOUBLE)
        .when(integer_value.between(-(2**63), 2**63 - 1), BIGINT | DOUBLE)
        .otherwise(DOUBLE)
    )
    return (
        F.when(matches(value, INTEGER), integer_mask)
        .when(matches(value, DECIMAL), DOUBLE)
        .when(parse_time(value).isNotNull(), TIMESTAMP)
        .when(value.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, falling back to ``string``."""
    return F.coalesce(
        *[F.when(mask.bitwiseAND(bit) != 0, name) for bit, name in TYPE_NAMES.items()],
        F.lit("string"),
    )
