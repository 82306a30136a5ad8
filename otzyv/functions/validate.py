"""Validation of numeric text fields, as anchored regular expressions.

Parsing stays strict: a field is accepted only when the whole field matches,
so a trailing carriage return, a decimal comma or a stray letter rejects the
line instead of silently truncating it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with '.' as the decimal separator, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Optional minus sign followed by ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# One or more ASCII digits, nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"


def is_decimal(field: Column) -> Column:
    """True when ``field`` is a decimal number; false for null."""
    return F.coalesce(field.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(field: Column) -> Column:
    """True when ``field`` is an integer that fits a 32-bit int; false for null."""
    return F.coalesce(
        field.rlike(INTEGER_PATTERN) & field.try_cast("int").isNotNull(),
        F.lit(False),
    )


def to_double(field: Column) -> Column:
    """The decimal value of a validated field, null when it is not a decimal."""
    return F.when(is_decimal(field), field.try_cast("double"))


def to_int(field: Column) -> Column:
    """The integer value of a validated field, null when it is not an integer."""
    return F.when(is_integer(field), field.try_cast("int"))
