"""Publishing alerts from bronze sensor events as they arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tezgah import schemas
from tezgah.functions.events import repeated_keys
from tezgah.operators import silver
from tezgah.streaming.common import read_batch_stream


def alerts_stream(spark: SparkSession, bronze_table: str, alerts_table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append one row per alert of each newly loaded event to the alerts table.

    The Parquet file sink commits each micro-batch with the checkpoint, so
    a restarted query neither loses nor repeats alerts.
    """
    events = read_batch_stream(spark, bronze_table, schemas.bronze_iot_schema(spark))
    w = (silver.flatten_alerts(events).writeStream.format("parquet")
         .option("path", alerts_table).option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    # A started stream keeps the session's settings of this moment.
    with repeated_keys(spark):
        return w.start()
