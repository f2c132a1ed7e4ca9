"""A look at what the next merge would do, without doing it.

A merge remembers in its checkpoint which bronze files it has taken. The
preview runs on a copy of that checkpoint, so it sees exactly the rows that
wait, and the merge itself still takes all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.plans.storage import new_location, write_table
from tezgah.streaming.common import read_batch_stream, read_batches, run, table_exists, write_batch
from tezgah.streaming.merge import Merge, known_keys, rows_to_insert


def pending_rows(spark: SparkSession, merge: Merge, bronze_table: str, checkpoint: str) -> DataFrame:
    """The bronze rows that the merge with this checkpoint has not taken yet, copied to a new location."""
    position, pending = new_location(spark, "preview_position"), new_location(spark, "preview_rows")
    if table_exists(spark, checkpoint):
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        source, target = hadoop.Path(checkpoint), hadoop.Path(position)
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf)
    stream = read_batch_stream(spark, bronze_table, merge.bronze_schema)
    run(stream, lambda batch, batch_id: write_batch(batch, pending, batch_id), position).awaitTermination()
    return read_batches(spark, pending, merge.bronze_schema)


def preview_merge(spark: SparkSession, merge: Merge, bronze_table: str, silver_table: str, checkpoint: str) -> DataFrame:
    """Per landed file with waiting rows: source_file, landed_at, pending_rows, would_insert and would_skip.

    Candidates are the silver rows that the waiting rows turn into, so an event
    with three readings counts three times. Files whose rows give no candidate
    still appear.
    """
    pending = pending_rows(spark, merge, bronze_table, checkpoint)
    path = "file_name" if "file_name" in pending.columns else "source_file"
    # The candidates are read several times, so what counts of them is prepared and written once.
    candidates_at = new_location(spark, "preview_candidates")
    prepared = merge.prepare(pending).select(*merge.keys, "landed_at", path)
    write_table(prepared, candidates_at)
    prepared = spark.read.schema(prepared.schema).parquet(candidates_at)
    fresh = rows_to_insert(merge, prepared, known_keys(spark, merge, silver_table, prepared))
    zero = F.lit(0).cast("long")
    waiting = pending.groupBy(F.col(path).alias("source_file")).agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("pending_rows"))
    candidates = prepared.groupBy(F.col(path).alias("source_file")).agg(F.count("*").alias("candidates"))
    inserted = fresh.groupBy(F.col(path).alias("source_file")).agg(F.count("*").alias("would_insert"))
    return waiting.join(candidates, "source_file", "left").join(inserted, "source_file", "left").select(
        "source_file", "landed_at", "pending_rows", F.coalesce("would_insert", zero).alias("would_insert"),
        (F.coalesce("candidates", zero) - F.coalesce("would_insert", zero)).alias("would_skip"))
