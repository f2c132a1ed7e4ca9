"""Cleaning rules of point-of-sale lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tezgah.functions.text import TIME_FORM
from tezgah.settings import PAYMENT_CODES


def clamp_negative(c: Column) -> Column:
    """Negative numbers become 0; NULL stays NULL (unlike greatest(c, 0))."""
    return F.when(c < 0, F.lit(0)).otherwise(c)


def transaction_ts(date: Column, time: Column) -> Column:
    """Sale date and HH:mm:ss time as a wall-clock timestamp; NULL if either is missing or the time is invalid."""
    return F.when(
        time.rlike(TIME_FORM),
        F.concat(date.cast("string"), F.lit(" "), time).try_cast("timestamp_ntz"),
    )


def line_total(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity * unit_price * (1 - discount_pct / 100) on cleaned inputs; NULL if any is NULL."""
    return quantity * unit_price * (F.lit(1) - discount_pct / F.lit(100))


def payment_code(c: Column, codes: Mapping[str, str] = PAYMENT_CODES) -> Column:
    """Short code for known payment spellings, compared in lower case without trimming."""
    out = None
    for spelling, code in codes.items():
        cond = F.lower(c) == F.lit(spelling)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return c if out is None else out.otherwise(c)
