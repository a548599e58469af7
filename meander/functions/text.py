"""Strict parsing of ids and numbers. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"

# Spark's casts also accept padding, "NaN", "1d" and hexadecimal. Restricting input to these
# characters allows only plain decimal notation.
_ID_CHARACTERS = r"0-9+\-"
_NUMBER_CHARACTERS = r"0-9+\-.eE"


def _contains_only(text: Column, allowed_chars: str) -> Column:
    return text.rlike(rf"\A[{allowed_chars}]++\z")


def strip_space(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def parse_id(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(_contains_only(text, _ID_CHARACTERS), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double. Overflow yields infinity."""
    return F.when(_contains_only(text, _NUMBER_CHARACTERS), text.try_cast("double"))


def parse_ids(text: Column) -> Column:
    """Parse whitespace-separated ids. An invalid token may produce a null element."""
    ids = F.split(text, r"\s+").try_cast("array<bigint>")
    return F.when(_contains_only(text, _ID_CHARACTERS + r"\s"), ids)


def parse_floats(text: Column) -> Column:
    """Parse comma-separated floats. An invalid token may produce a null element."""
    numbers = F.split(text, ",").try_cast("array<float>")
    return F.when(_contains_only(text, _NUMBER_CHARACTERS + ","), numbers)


def join_values(values: Column, separator: str) -> Column:
    """Format an array as a delimited string. Numbers round-trip without loss of precision."""
    return F.array_join(values.cast("array<string>"), separator)


def evaluate_once(expr: Column) -> Column:
    """Ensure an expensive expression is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter on it. Wrapping
    the expression in a generator prevents this. Use at most one per ``select``.
    """
    return F.explode(F.array(expr))
