"""What writing leaves alone: replayed batches, dates that a refresh does not touch, and the order of sorted marts."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_dir
from tezgah.operators import marts
from tezgah.operators.supply import inventory_position
from tezgah.plans import jobs
from tezgah.streaming.common import read_batches, write_batch


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    rows = lambda *n: spark.createDataFrame([(i,) for i in n], "n int")
    table = str(tmp_path / "table")
    write_batch(rows(1, 2), table, 0)
    files = sorted(p.name for p in Path(table).rglob("*.parquet"))
    write_batch(rows(1, 2), table, 0)
    assert sorted(p.name for p in Path(table).rglob("*.parquet")) == files
    # An attempt that stopped half-way is replaced.
    write_batch(rows(7), table, 1)
    (Path(table) / "batch_id=1" / "_SUCCESS").unlink()
    write_batch(rows(8), table, 1)
    assert sorted(r.n for r in read_batches(spark, table, rows().schema).collect()) == [1, 2, 8]


def test_daily_sales_are_written_by_date(spark):
    dates = [r.report_date for r in jobs.daily_sales_fact(spark, data_dir("sf0.001")).collect()]
    known = [d for d in dates if d is not None]
    assert len(set(known)) > 1 and dates == [*sorted(known), *[None] * (len(dates) - len(known))]


def test_inventory_is_received_minus_sold(spark):
    # Made-up orders and sales: other spellings of a store, an order on its way, and products with only one side.
    orders = spark.createDataFrame([("s1 ", "tea", 10, "Delivered"), ("S1", "tea", 5, "DELIVERED"), ("S1", "tea", 0, "Shipped"), ("S1", "oil", 3, "Delivered")],
                                   "store_id string, product_sku string, quantity_received long, order_status string")
    orders = orders.withColumn("actual_delivery", F.lit(date(2024, 1, 1)))
    sold = spark.createDataFrame([("S1", "tea", 4), ("s1", "tea", 1), ("S1", "nut", 2), (None, "tea", 9)], "store_id string, product_sku string, quantity long")
    assert {tuple(r) for r in inventory_position(orders, sold).collect()} == {("S1", "tea", 15, 5, 10), ("S1", "oil", 3, 0, 3), ("S1", "nut", 0, 2, -2)}
