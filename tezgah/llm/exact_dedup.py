"""Exact deduplication against a persistent index of text digests.

The index is a catalog table, bucketed and sorted by digest. A batch of
documents is reduced to one row per distinct digest, anti-joined with the
index in digest order, and what is new is appended. Only the batch is
shuffled; the index is read bucket by bucket as it lies.

Two texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) became one
space. A null text counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space normalised, as lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def create_index(spark: SparkSession, table: str, buckets: int | None = None) -> str:
    """Create an empty digest index; `buckets` defaults to the session's shuffle partitions.

    Choose buckets so that one holds at most a few hundred MB of 32-byte
    digests once the corpus is complete.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n} BUCKETS")
    return table


def _buckets(spark: SparkSession, table: str) -> int:
    return int(next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
                    if r.col_name == "Num Buckets"))


def _match(docs: DataFrame, table: str, batch: str, whole_rows: bool) -> DataFrame:
    """Stage the batch, append what is new to the index, and tell each row its group.

    The staged rows carry a row number, which tells repeated rows apart that
    share both text and id.
    """
    spark = docs.sparkSession
    content = F.struct("*") if whole_rows else F.struct("doc_id")
    staged = stored(docs.select(content.alias("doc"), F.col("doc_id").alias("id"),
                                F.unhex(text_digest(F.col("text"))).alias("digest"),
                                F.monotonically_increasing_id().alias("row_no")), "dedup_batch")
    # A null id sorts behind every other, so such a row stays only among its like.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")).alias("first")
    groups = stored(staged.groupBy("digest").agg(first, F.count("*").alias("group_size")), "dedup_groups")

    n = _buckets(spark, table)
    new = (groups.hint("merge").join(spark.table(table), "digest", "left_anti")
           .select("digest", F.col("first.id").alias("keep_id"), F.lit(batch).alias("batch")))
    (new.repartition(n, "digest").write.mode("append").format("parquet")
     .bucketBy(n, "digest").sortBy("digest").saveAsTable(table))

    spark.catalog.refreshTable(table)
    own = F.col("batch") == F.lit(batch)
    verdicts = stored(groups.hint("merge").join(spark.table(table), "digest")
                      .select("digest", "keep_id", "group_size", F.when(own, F.col("first.row_no")).alias("keep_row")),
                      "dedup_verdicts")
    # Both sides are plain scans here, so adaptive execution can split a digest that holds many rows.
    return staged.join(verdicts, "digest").withColumn("kept", F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)))


def match_documents(docs: DataFrame, table: str, batch: str | None = None) -> DataFrame:
    """One row per document of a batch: what the index decides about it.

    Columns: doc_id, keep_id (id of the row that stays for this text, perhaps
    from an earlier batch), group_size (rows of this batch with the text),
    kept, text_sha256. Of equal texts in one batch the smallest doc_id stays;
    a text that an earlier batch brought is dropped. Of repeated rows with one
    doc_id exactly one is kept. An empty table gives no rows.

    `batch` names the batch. Running a batch again under its name gives the
    same answer, so a job that failed after the append can simply be repeated.
    """
    return _match(docs.select("doc_id", "text"), table, batch or uuid.uuid4().hex, whole_rows=False).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, table: str, batch: str | None = None) -> DataFrame:
    """The documents that stay, with all columns of `docs`; rules as in `match_documents`."""
    return _match(docs, table, batch or uuid.uuid4().hex, whole_rows=True).filter("kept").select("doc.*")
