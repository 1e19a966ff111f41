"""Strict string parsers. Unlike Spark's casts, they reject `12d`, `NaN`, `yes` and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
EXPONENT_PATTERN = "([eE][+-]?[0-9]{1,2})?"


def is_non_empty(text: Column) -> Column:
    """Return whether `text` is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer; return null for invalid input such as `2.0` or `two`."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column, allow_exponent: bool = True) -> Column:
    """Parse a decimal number as a double; return null for invalid input."""
    pattern = DECIMAL_PATTERN + EXPONENT_PATTERN if allow_exponent else DECIMAL_PATTERN
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case; return null for any other input."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))
