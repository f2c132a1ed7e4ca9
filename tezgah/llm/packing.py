"""Packing by powers of two: training sequences that never cross a document.

A document's tokens are cut into pieces whose lengths are the binary digits
of its token count, the largest first, with whole context windows before
them. Each piece is a sequence of its own and needs no padding. Sequences of
one length form a bucket, from which batches of one shape are drawn.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.tokens import encoder


def token_ids(text: str | Column, tokenizer: str) -> Column:
    """Ids of the whole text, each as four little-endian bytes; empty for a null or empty text."""

    @F.arrow_udf("binary")
    def ids(batch: pa.Array) -> pa.Array:
        enc = encoder(tokenizer)
        # One text at a time is copied out of the batch.
        return pa.array((enc.encode(t.as_py()) for t in batch.cast(pa.large_binary())), pa.binary(), size=len(batch))

    return ids(text)


def _pieces(n: Column, window: int) -> Column:
    """(start, length) of each piece of a document of `n` tokens; `window` is a power of two."""
    digits = window.bit_length() - 1
    whole = F.transform(F.when(n >= window, F.sequence(F.lit(0), (n / window).cast("int") - 1)).otherwise(
        F.array().cast("array<int>")), lambda i: F.struct((i * window).cast("long").alias("start"),
                                                         F.lit(window).cast("long").alias("length")))
    # The piece of digit b starts where the higher digits end.
    rest = [F.struct(F.shiftleft(F.shiftright(n, b + 1), b + 1).cast("long").alias("start"),
                     F.lit(1 << b).cast("long").alias("length"), (n.bitwiseAND(1 << b) != 0).alias("set"))
            for b in reversed(range(digits))]
    rest = F.transform(F.filter(F.array(*rest), lambda p: p["set"]),
                       lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return F.concat(whole, rest)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of at most `window` tokens, without padding.

    A document is its token ids followed by `end_id`; a null or empty text is
    `end_id` alone. One row per piece: doc_id, start (ids before it in its
    document), length, doc_tokens, sequence_id, offset (always 0, as a
    sequence holds one piece), and ids (four little-endian bytes each).
    Repeated rows are packed as often as they occur.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    encoded = docs.select("doc_id", F.concat(F.coalesce(token_ids("text", tokenizer), F.lit(bytearray())), end).alias("ids"))
    n = (F.octet_length("ids") / 4).cast("long")
    cut = F.transform(_pieces(n, window), lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.col("ids").substr((p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids")))
    return (encoded.select("doc_id", n.alias("doc_tokens"), F.explode(cut).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "piece.ids"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, so that a reader can draw batches of one shape."""
    sequences.write.partitionBy("length").parquet(path)
