"""Bronze and silver views of one folder of landed feed tables.

Every property is a lazily built DataFrame plan; nothing is computed until a
job acts on it, so Catalyst prunes the columns and pushes the filters of each
job down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tezgah.operators import bronze, marts, silver
from tezgah.schemas import POS_LINES_SCHEMA
from tezgah.sources import tables


class Feeds:
    """The layers of the pipeline over the landed tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, clock: Column | None = None):
        self.spark = spark
        self.folder = folder
        self.clock = clock

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @cached_property
    def pos_lines(self) -> DataFrame:
        return tables.read_table(self.spark, self.folder, tables.POS_LINES, POS_LINES_SCHEMA)

    @cached_property
    def erp_orders(self) -> DataFrame:
        return self.table(tables.ERP_ORDERS)

    @cached_property
    def iot_events(self) -> DataFrame:
        return self.table(tables.IOT_EVENTS)

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table(tables.LANDED_FILES)

    @cached_property
    def bronze_pos(self) -> DataFrame:
        return bronze.load_pos_bronze(self.pos_lines, self.clock)

    @cached_property
    def bronze_erp(self) -> DataFrame:
        return bronze.load_erp_bronze(self.erp_orders, self.clock)

    @cached_property
    def bronze_iot(self) -> DataFrame:
        return bronze.load_iot_bronze(self.iot_events, self.clock)

    @cached_property
    def bronze_iot_parsed(self) -> DataFrame:
        """Bronze IoT carrying each event's parsed value, for steps that flatten events in the same plan."""
        return bronze.load_iot_bronze(self.iot_events, self.clock, keep_payload=True)

    @cached_property
    def silver_pos(self) -> DataFrame:
        return silver.merge_pos(self.bronze_pos, self.clock)

    @cached_property
    def silver_erp(self) -> DataFrame:
        return silver.merge_erp(self.bronze_erp, self.clock)

    @cached_property
    def silver_sensor(self) -> DataFrame:
        return silver.merge_sensor(self.bronze_iot_parsed, self.clock)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return marts.daily_sales_fact(self.silver_pos)

    @cached_property
    def sensor_daily(self) -> DataFrame:
        return marts.sensor_pivot(self.silver_sensor)
