"""Reading numbers and dates that rejected point-of-sale lines write in another notation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.operators.bronze import audit_clock, classify_pos
from tezgah.settings import POS_FIELDS, POS_NULL_TOKENS

# An integer with a fraction of zeros, a decimal with a comma, and a day written dd.MM.yyyy.
INTEGER_WITH_ZEROS = r"^([+-]?[0-9]+)\.0+\z"
DECIMAL_WITH_COMMA = r"^([+-]?[0-9]+),([0-9]+)\z"
DAY_FIRST = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"

_NOTATIONS = {
    **dict.fromkeys(("quantity", "discount_pct", "loyalty_points"), (INTEGER_WITH_ZEROS, "$1")),
    **dict.fromkeys(("unit_price", "total_amount"), (DECIMAL_WITH_COMMA, "$1.$2")),
    "transaction_date": (DAY_FIRST, "$3-$2-$1"),
}


def repair_lines(rejected: DataFrame, clock: Column | None = None) -> DataFrame:
    """Each rejected line with `line`, its bronze row once the other notations are read, or NULL if it still fails.

    Nothing is trimmed or guessed, and a line cut short stays as it is.
    """
    fields = [F.regexp_replace(f, *_NOTATIONS[f]).alias(f) if f in _NOTATIONS else F.col(f) for f in POS_FIELDS]
    as_landed = F.struct(*POS_FIELDS, "file_name", "landed_at", "reason").alias("rejected")
    typed = classify_pos(rejected.select(*fields, "file_name", "landed_at", as_landed), POS_NULL_TOKENS)
    line = F.struct(*[F.col(f"__typed_{f}").alias(f) for f in POS_FIELDS], audit_clock(clock).alias("load_timestamp"), "file_name", "landed_at")
    return typed.select("rejected", F.when(F.col("__reason").isNull(), line).alias("line"))
