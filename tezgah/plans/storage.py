"""Where jobs write: tables under the cluster's shared checkpoint folder.

The shared folder is read from the session (`spark.checkpoint.dir`), never
assumed; every job run writes to a fresh location below it and removes
nothing it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh location for one run's copy of table `name`."""
    return f"{shared_root(spark)}/tezgah/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists", dynamic: bool = False) -> None:
    """Write a DataFrame as a Parquet table; `dynamic` replaces only the partitions it writes."""
    w = df.write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
