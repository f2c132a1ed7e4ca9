"""Null tokens, typed-text checks and conformed keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All forms end in \z: a $ would also match before a final line break.
# Optionally signed base-10 integer.
INTEGER_FORM = r"^[+-]?[0-9]+\z"
# Optionally signed decimal number: digits, optional fraction, optional exponent.
DECIMAL_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Calendar date written yyyy-MM-dd.
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Wall-clock time written HH:mm:ss.
TIME_FORM = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A JSON number, or a string holding one.
NUMBER_TEXT_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_tokens_to_null(c: Column, tokens: Iterable[str]) -> Column:
    """NULL when the text is exactly one of the tokens; no trimming or re-casing."""
    return F.when(~c.isin(list(tokens)), c)


def parse_integer(c: Column) -> Column:
    """bigint of a signed integer text, NULL for NULL or any other text."""
    return F.when(c.rlike(INTEGER_FORM), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """double of a signed decimal-number text, NULL otherwise."""
    return F.when(c.rlike(DECIMAL_FORM), c.try_cast("double"))


def parse_date(c: Column) -> Column:
    """date of a real calendar date written yyyy-MM-dd, NULL otherwise."""
    return F.when(c.rlike(DATE_FORM), c.try_cast("date"))


def store_key(c: Column) -> Column:
    """Conformed store key: trimmed and upper-cased store id."""
    return F.upper(F.trim(c))


def category_key(c: Column) -> Column:
    """Conformed category key: trimmed and lower-cased category."""
    return F.lower(F.trim(c))


def round_half_away(c: Column) -> Column:
    """Round a double to a whole number, halves away from zero, as bigint."""
    return F.round(c, 0).cast("bigint")
