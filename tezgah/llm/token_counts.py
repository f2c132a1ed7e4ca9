"""Token counts of whole texts, encoded in Arrow batches that return only lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.tokens import TextEncoder, encoder

# Bytes of text handed to the tokenizer in one call.
LOT_BYTES = 4 << 20


def lots(texts: list[bytes], size: int = LOT_BYTES):
    """Consecutive texts in lots of about `size` bytes; a longer text is a lot of its own."""
    lot, held = [], 0
    for text in texts:
        if lot and held + len(text) > size:
            yield lot
            lot, held = [], 0
        lot.append(text)
        held += len(text)
    if lot:
        yield lot


def count_tokens(texts: list[bytes | None], enc: TextEncoder) -> list[int]:
    """Tokens of each text. Texts are cut at white space where the tokenizer allows it, else kept whole."""
    if enc.by_word:
        return [enc.count(t) for t in texts]
    encode = enc.tokenizer.encode_batch_fast
    return [len(e) for lot in lots([t or b"" for t in texts])
            for e in encode([t.decode("utf-8", "replace") for t in lot], add_special_tokens=False)]


def token_count(text: str | Column, tokenizer: str) -> Column:
    """Number of tokens of a text column by the tokenizer file at `tokenizer`.

    Null and empty texts have none. The file must lie at the same path on every node.
    """

    @F.arrow_udf("bigint")
    def lengths(batch: pa.Array) -> pa.Array:
        return pa.array(count_tokens(batch.cast(pa.large_binary()).to_pylist(), encoder(tokenizer)), pa.int64())

    return lengths(text)


def measure_documents(docs: DataFrame, tokenizer: str, context: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, and over_limit: more tokens than `context`.

    One row for each input row, repeated rows included; an empty table gives none.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count("text", tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > context))
