"""Bronze loads: typed feed rows with file lineage, and their quarantines.

Each load is a narrow projection over the landed rows (no shuffle): it runs
inside one scan stage whatever the data size, so it scales with the number
of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.events import (
    JSON_OBJECT_START,
    ends_there,
    field_texts,
    key_text,
    parse_event,
    parse_with_end,
    repeated_keys,
    wall_clock,
)
from tezgah.functions.text import (
    null_tokens_to_null,
    parse_date,
    parse_decimal,
    parse_integer,
)
from tezgah.settings import ERP_FIELDS, FEED_PREFIXES, POS_FIELDS, POS_NULL_TOKENS

# Typed POS fields, in the order a failing field is reported.
_POS_TYPED: tuple[tuple[str, callable], ...] = (
    ("transaction_date", parse_date),
    ("quantity", parse_integer),
    ("unit_price", parse_decimal),
    ("discount_pct", parse_integer),
    ("total_amount", parse_decimal),
    ("loyalty_points", parse_integer),
)


def audit_clock(clock: Column | None = None) -> Column:
    """The run's load or processing time as a wall-clock timestamp; callers may fix it."""
    return clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")


def classify_pos(lines: DataFrame, tokens: Iterable[str]) -> DataFrame:
    """POS lines with their token-mapped fields, typed values and first failing reason."""
    tokens = list(tokens)
    lines = lines.where(F.col("file_name").startswith(FEED_PREFIXES["pos"]))
    short = None
    for f in POS_FIELDS:
        cond = F.col(f).isNull()
        short = cond if short is None else short | cond
    cleaned = {f: null_tokens_to_null(F.col(f), tokens) for f in POS_FIELDS}
    typed = {f: parse(cleaned[f]) for f, parse in _POS_TYPED}
    reason = F.when(short, F.lit("short_line"))
    for f, _ in _POS_TYPED:
        reason = reason.when(cleaned[f].isNotNull() & typed[f].isNull(), F.lit(f"{f}_invalid"))
    values = [typed.get(f, cleaned[f]).alias(f"__typed_{f}") for f in POS_FIELDS]
    return lines.select("*", *values, reason.alias("__reason"))


def load_pos_bronze(lines: DataFrame, clock: Column | None = None,
                    null_tokens: Iterable[str] = POS_NULL_TOKENS) -> DataFrame:
    """Typed bronze POS rows from raw CSV lines (19 text fields, file_name, landed_at).

    Lines that are short or hold a field of the wrong form are left out; see
    `pos_rejected_lines`. Repeated lines stay repeated.
    """
    c = classify_pos(lines, null_tokens).where(F.col("__reason").isNull())
    return c.select(
        *[F.col(f"__typed_{f}").alias(f) for f in POS_FIELDS],
        audit_clock(clock).alias("load_timestamp"),
        "file_name",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


def pos_rejected_lines(lines: DataFrame, null_tokens: Iterable[str] = POS_NULL_TOKENS) -> DataFrame:
    """Raw POS lines that the bronze load sets aside, with the first reason each fails."""
    c = classify_pos(lines, null_tokens).where(F.col("__reason").isNotNull())
    return c.select(*POS_FIELDS, "file_name",
                    F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
                    F.col("__reason").alias("reason"))


def load_erp_bronze(orders: DataFrame, clock: Column | None = None) -> DataFrame:
    """Bronze ERP rows: the 19 extract fields by name, unchanged, with lineage."""
    return orders.where(F.col("source_file").startswith(FEED_PREFIXES["erp"])).select(
        *ERP_FIELDS,
        audit_clock(clock).alias("load_time"),
        "source_file",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


# Name of the parsed event an in-plan bronze IoT table may carry for later steps.
PAYLOAD_COL = "__payload"
# Where the event is in what `parse_with_end` gives.
_EVENT_ROOT = "$[0]"


def _parsed_objects(events: DataFrame) -> DataFrame:
    """Events whose text is a JSON object, with the parsed value at `$[0]` of `__w`.

    The object check and every field read share one parse: the parse sits
    in a generator over a one-element array, which the optimizer does not
    push a filter through (a plain filter on the parsed value would be
    pushed below the projection and parse each event twice).
    """
    text = F.col("event_json")
    events = events.where(F.col("source_file").startswith(FEED_PREFIXES["iot"]) & text.rlike(JSON_OBJECT_START))
    with repeated_keys(events.sparkSession):
        parsed = events.select("*", F.explode(F.array(parse_with_end(text))).alias("__w"))
    return parsed.where(ends_there(text, F.col("__w")))


def load_iot_bronze(events: DataFrame, clock: Column | None = None, keep_payload: bool = False) -> DataFrame:
    """Bronze IoT rows: key event fields read from the JSON object, the event text kept whole.

    With `keep_payload` the parsed event is kept as a last VARIANT column
    (`__payload`), so steps in the same plan that flatten the event do not
    parse its text again; see `event_payload`.
    """
    text = F.col("event_json")
    head = field_texts(F.col("__w"), _EVENT_ROOT, ("event_id", "event_type", "store_id", "store_name", "timestamp", "device_id"))
    # In a generator for the same reason as the parse: filters on ids would read the fields once more.
    return _parsed_objects(events).select("*", F.explode(F.array(head)).alias("__h")).select(
        key_text(F.col("__h.event_id"), "event_id", text).alias("event_id"),
        key_text(F.col("__h.event_type"), "event_type", text).alias("event_type"),
        key_text(F.col("__h.store_id"), "store_id", text).alias("store_id"),
        key_text(F.col("__h.store_name"), "store_name", text).alias("store_name"),
        wall_clock(F.col("__h.timestamp")).alias("event_ts"),
        key_text(F.col("__h.device_id"), "device_id", text).alias("device_id"),
        F.col("event_json").alias("raw_payload"),
        "source_file",
        audit_clock(clock).alias("loaded_at"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        *([F.col("__w").alias(PAYLOAD_COL)] if keep_payload else []),
    )


def event_payload(bronze: DataFrame) -> tuple[Column, str]:
    """The parsed event of a bronze IoT row and its path there: the carried VARIANT when present, else its text parsed."""
    return (F.col(PAYLOAD_COL), _EVENT_ROOT) if PAYLOAD_COL in bronze.columns else (parse_event(F.col("raw_payload")), "$")


def iot_rejected_events(events: DataFrame) -> DataFrame:
    """Sensor events set aside by the bronze load: not JSON, or JSON that is not an object."""
    text = F.col("event_json")
    with repeated_keys(events.sparkSession):
        parsed = events.where(F.col("source_file").startswith(FEED_PREFIXES["iot"])).select(
            "*", F.explode(F.array(parse_with_end(text))).alias("__w"))
    reason = F.when(~ends_there(text, F.col("__w")), F.lit("not_json")).when(~text.rlike(JSON_OBJECT_START), F.lit("not_object"))
    return parsed.select("event_json", "source_file",
                         F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def rows_as_of(bronze: DataFrame, as_of, landed_col: str = "landed_at",
               drop: Iterable[str] = ("load_timestamp",)) -> DataFrame:
    """The append-only table as it stood at `as_of`, judged by when rows landed."""
    out = bronze.where(F.col(landed_col) <= F.lit(as_of).cast("timestamp_ntz"))
    return out.drop(*drop)
