"""Arithmetic on wall-clock times (`timestamp_ntz`) that no session time zone changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same clock."""
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    minutes = F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + second


def hour_start(ts: Column) -> Column:
    """The full hour that a time lies in."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))
