"""Reading fields of sensor events kept as JSON text.

An event is parsed once into a VARIANT value; fields are then read by path
without re-parsing. Paths are case-sensitive and a missing path gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tezgah.functions.text import NUMBER_TEXT_FORM

# Wall-clock date and time, 'T' or a space between, an optional fraction
# (first six digits kept) and an optional zone offset that is ignored.
WALL_CLOCK_FORM = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:(\.[0-9]{1,6})[0-9]*)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# The same form with all that counts in one group, so that one match reads it.
_WALL_CLOCK_WHOLE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:(?<=\.[0-9]{6})[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)
# First non-blank character of a JSON object.
JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Plans built inside accept JSON objects that repeat a key; the last value counts."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def parse_event(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text doesn't start with valid JSON."""
    return F.try_parse_json(text)


def parse_with_end(text: Column) -> Column:
    """VARIANT array of a JSON text and an end mark; see `ends_there`.

    The parser stops after the first value and ignores what follows. In an
    array before a mark, anything that follows the text's value shows.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def ends_there(text: Column, parsed: Column) -> Column:
    """True when `parsed`, from `parse_with_end`, holds the text as exactly one JSON value; never NULL."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def field_text(v: Column, path: str) -> Column:
    """Field as text: a string's content, another value's JSON text, NULL when missing or JSON null."""
    return F.try_variant_get(v, path, "string")


def key_text(value: Column, key: str, text: Column) -> Column:
    """A top-level field's text, a number with the digits that the event's text has."""
    written = F.regexp_extract_all(text, F.lit(rf'"{key}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike("^-?[0-9]"), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def text_number(t: Column) -> Column:
    """Double of a field's text when that is a number; NULL otherwise."""
    return F.when(t.rlike(NUMBER_TEXT_FORM), t.try_cast("double"))


def field_number(v: Column, path: str) -> Column:
    """Field as double when it is a number or a string holding a number; NULL otherwise."""
    return text_number(field_text(v, path))


def _texts(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{n}: string' for n in names)}>"


def field_texts(v: Column, path: str, names: Iterable[str]) -> Column:
    """Struct of an object's named fields, each as `field_text` gives it; NULL when there is no object."""
    return F.try_variant_get(v, path, _texts(names))


def field_rows(v: Column, path: str, names: Iterable[str]) -> Column:
    """Array with the `field_texts` of each element of an array; NULL when missing, JSON null or not an array.

    It costs far less than an array of VARIANT values, each of which is encoded anew.
    """
    return F.try_variant_get(v, path, f"array<{_texts(names)}>")


def wall_clock(text: Column) -> Column:
    """timestamp_ntz of an ISO-like text as written; zone offsets are ignored, not applied."""
    # A text of another form gives the empty text, which is no time.
    return F.regexp_extract(text, _WALL_CLOCK_WHOLE, 1).try_cast("timestamp_ntz")
