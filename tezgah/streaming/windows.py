"""Windowed streaming aggregates over silver tables.

Windows are 15 minutes, aligned to the hour. There is no watermark: late
rows update their old window and nothing is dropped, so state holds one
entry per (key, window); that grows with keys and time span, not with rows.
Each trigger emits only the windows it changed (update mode) into its own
batch partition; the current value of a window is its latest emitted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tezgah import schemas
from tezgah.functions.text import store_key
from tezgah.streaming.common import BATCH_COL, read_batch_stream, table_exists, write_batch

WINDOW = "15 minutes"


def window_stream(stream: DataFrame, ts: str, keys: Sequence[Column], aggs: Sequence[Column],
                  out_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Aggregate a stream per key and 15-minute window, emitting changed windows per trigger."""
    w = F.window(F.col(ts), WINDOW).alias("__w")
    agg = stream.groupBy(*keys, w).agg(*aggs)
    out = (agg.withColumn("window_start", F.col("__w.start"))
           .withColumn("window_end", F.col("__w.end")).drop("__w"))
    q = (out.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: write_batch(df, out_table, batch_id))
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def latest_windows(spark: SparkSession, out_table: str, keys: Sequence[str],
                   values: Sequence[str], with_end: bool = True) -> DataFrame:
    """Current value of every window: its row from the latest batch that emitted it.

    Each window's emitted rows are reduced map-side to the latest one, so
    the read costs one shuffle of at most one row per window and task.
    """
    if not table_exists(spark, out_table):
        raise FileNotFoundError(out_table)
    rows = spark.read.parquet(out_table)
    best = rows.groupBy(*keys, "window_start").agg(
        F.max(F.struct(BATCH_COL, "window_end", *values)).alias("__b"))
    end = [F.col("__b.window_end").alias("window_end")] if with_end else []
    return best.select(*keys, "window_start", *end,
                       *[F.col(f"__b.{v}").alias(v) for v in values])


def sensor_window_stream(spark: SparkSession, silver_table: str, out_table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """15-minute reading count and mean per store and sensor, from the silver sensor table."""
    s = read_batch_stream(spark, silver_table, schemas.silver_schema(spark, "sensor"))
    s = s.where(F.col("event_ts").isNotNull() & F.col("sensor_name").isNotNull()
                & F.col("sensor_value").isNotNull())
    return window_stream(s, "event_ts", [F.col("store_id"), F.col("sensor_name")],
                         [F.count(F.lit(1)).alias("readings"), F.avg("sensor_value").alias("mean_value")],
                         out_table, checkpoint, available_now)


def pos_revenue_window_stream(spark: SparkSession, silver_table: str, out_table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """15-minute line count and revenue per store key, from the silver POS table."""
    s = read_batch_stream(spark, silver_table, schemas.silver_schema(spark, "pos"))
    s = s.withColumn("store_key", store_key(F.col("store_id"))).where(
        F.col("transaction_ts").isNotNull() & F.col("store_key").isNotNull())
    return window_stream(s, "transaction_ts", [F.col("store_key")],
                         [F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue")],
                         out_table, checkpoint, available_now)
