"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def batch_path(table: str, batch_id: int) -> str:
    """Location of one micro-batch's rows inside a batch-partitioned table."""
    return f"{table.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows once.

    A failed attempt is replaced. A finished one stays untouched when the
    batch is replayed, so streams that read this table do not see its files
    under new names and take their rows twice.
    """
    path = batch_path(table, batch_id)
    if not table_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_batches(spark: SparkSession, table: str, schema, before: int | None = None,
                 keep_batch: bool = False) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches before `before`.

    With `keep_batch` the batch column stays, so callers can select the
    batches written after a known one (partition pruning does the rest).
    """
    if not table_exists(spark, table):
        return spark.createDataFrame([], with_batch_col(schema) if keep_batch else schema)
    df = spark.read.schema(with_batch_col(schema)).parquet(table)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(before))
    return df if keep_batch else df.drop(BATCH_COL)


def with_batch_col(schema: T.StructType) -> T.StructType:
    """The schema of a batch-partitioned table: the row schema plus the batch column."""
    return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])


def ensure_table_dir(spark: SparkSession, path: str) -> None:
    """Create an empty table folder, so a stream can start before the table's first write."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def read_batch_stream(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A batch-partitioned table read as a stream of its newly written files."""
    ensure_table_dir(spark, table)
    return spark.readStream.option("maxFileAge", "36500d").schema(with_batch_col(schema)).parquet(table).drop(BATCH_COL)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams that run inside look up the files of a micro-batch in a few tasks per core, not in one per file."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; with `available_now` it drains pending input and stops."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
