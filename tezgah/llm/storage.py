"""Intermediate tables of a run, in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from tezgah.plans.storage import new_location

# Folders that this process has written.
_written: list[str] = []
# Lets Spark remove the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_shared_folder(spark) -> None:
    """Name a shared folder only where the session has none, as in a local trial run."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and return it as read back.

    Later steps then restart from the written files, so losing an executor
    costs no recomputation and row numbers given before the write stay fixed.
    The shuffle files behind them are of no more use and go at once.
    """
    spark = df.sparkSession
    ensure_shared_folder(spark)
    path = new_location(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
        _written.append(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Remove the folder of a table that `stored` returned in this process, once nothing reads it any more."""
    spark = table.sparkSession
    for path in {p for f in table.inputFiles()[:1] for p in _written if p.rsplit("/", 1)[1] in f}:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _written.remove(path)
