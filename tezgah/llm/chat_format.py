r"""Chat formatting that is checked by reading the result back.

A conversation is written as its turns in order, each by one rule:

    turn = "<s>" role line-feed text "</s>"

A parser for this rule recovers the turns. A text that would be read back
differently, because it holds a control string or looks escaped, is escaped:
`</s>` becomes `<\/s>`, `<\/s>` becomes `<\\/s>`, and so on. Each further
backslash is taken off again when reading, so every text survives exactly.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"


def escape(text: Column) -> Column:
    """Make control strings harmless by one more backslash inside them."""
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    """Undo `escape`; text without an escaped control string stays as it is."""
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", r"<$1$2")


def _write_role(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _read_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, in order."""
    turns = F.filter(F.split(formatted, END, -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        _read_role(F.substring_index(F.substr(t, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, F.lit("\n")) + 1)).alias("text")))


def format_conversations(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conv_id: segments, formatted and turns.

    `turns` has conv_id, turn, role and text, in any order; a null role or text
    counts as empty, rows of a null conv_id form one conversation, and rows
    that share a turn number all stay, ordered by role and text. `segments`
    holds the pieces of the formatted text with their loss mask: only texts of
    `learn_roles` are learned, without their markers. `turns` is what the
    parser recovers; a conversation that it would not recover exactly is an error.
    """
    header = F.concat(F.lit(BEGIN), _write_role(F.col("source.role")), F.lit("\n"))
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = turns.select("conv_id", "turn", source.alias("source"))
    survives = parse(F.concat(header, F.col("source.text"), F.lit(END))) == F.array("source")
    body = F.when(survives, F.col("source.text")).otherwise(escape(F.col("source.text")))
    written = plain.select("conv_id", F.struct("turn", "source", header.alias("header"), body.alias("body")).alias("t"))
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    segments = F.flatten(F.transform("t", lambda t: F.array(
        F.struct(t["header"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), t["source"]["role"].isin(*learn_roles).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    done = (whole.select("conv_id", "t.source", segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", parse(F.col("formatted"))))
    checked = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.concat(F.lit("not read back as written: conversation "), F.col("conv_id").cast("string"))))
    return done.select("conv_id", "segments", "formatted", checked.alias("turns"))


def loss_text(segments: str | Column) -> Column:
    """All text under the loss mask, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read from the output alone."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("loss_text", loss_text("segments")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
