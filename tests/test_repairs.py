"""Repairs of the point-of-sale tables, the store dimension and late extracts, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from tezgah.operators.bronze import load_pos_bronze, pos_rejected_lines, rows_as_of
from tezgah.operators.maintenance import erp_change_set
from tezgah.operators.silver import merge_pos
from tezgah.operators.stores import store_dimension
from tezgah.operators.supply import erp_late_extract_report, inventory_position
from tezgah.settings import ERP_FIELDS, POS_FIELDS

DAY = [dt.datetime(2024, 5, d) for d in range(1, 10)]
LINE = dict.fromkeys(POS_FIELDS, "x") | {"transaction_date": "2024-01-02", "transaction_time": "10:00:00", "quantity": "1",
                                         "unit_price": "2.5", "discount_pct": "0", "total_amount": "2.5", "loyalty_points": "0"}


def pos_lines(spark, *lines):
    rows = [tuple((LINE | line)[f] for f in POS_FIELDS) for line in lines]
    return (spark.createDataFrame(rows, ", ".join(f"{f} string" for f in POS_FIELDS))
            .withColumn("file_name", F.lit("pos/pos_1.csv")).withColumn("landed_at", F.lit(DAY[0])))


def test_store_dimension_takes_the_majority(spark):
    pos = spark.createDataFrame([("S1", " A ", "Izmir", "W"), ("s1 ", "B", "İzmir", None), ("S1", "B", "", "W"), (None, "Z", "Z", "Z"), (" ", "Z", "Z", "Z")],
                                "store_id string, store_name string, store_city string, store_region string")
    erp = spark.createDataFrame([("S1", "İzmir"), ("S2", None)], "store_id string, store_city string")
    iot = spark.createDataFrame([("S1", "A"), ("S3", "C")], "store_id string, store_name string")
    assert {tuple(r) for r in store_dimension(pos, erp, iot).collect()} == {
        ("S1", "A", "İzmir", "W", 3, 1, 1), ("S2", None, None, None, 0, 1, 0), ("S3", "C", None, None, 0, 0, 1)}


def orders(spark, *rows, columns="order_id, order_status, source_file, landed_at"):
    return spark.createDataFrame(list(rows), [c.strip() for c in columns.split(",")])


def test_late_versions_are_behind_a_newer_one(spark):
    rows = orders(spark, ("1", "Shipped", "b", DAY[1]), ("1", "pending", "c", DAY[2]), ("1", "PENDING", "c", DAY[2]), ("1", "shipped", "c", DAY[2]),
                  ("2", "Delivered", "c", DAY[2]), ("2", "Pending", "c", DAY[2]), (None, "Delivered", "a", DAY[0]), (None, "Pending", "c", DAY[2]), ("3", None, "a", DAY[0]))
    assert {tuple(r) for r in erp_late_extract_report(rows).collect()} == {("a", DAY[0], 2, 0, 0), ("b", DAY[1], 1, 0, 0), ("c", DAY[2], 6, 2, 1)}


def test_change_set_names_inserts_updates_and_deletes(spark):
    def state(*rows):
        full = [(*[i if f == "order_id" else s if f == "order_status" else None for f in ERP_FIELDS], at) for i, s, at in rows]
        return spark.createDataFrame(full, ", ".join(f"{f} string" for f in ERP_FIELDS) + ", landed_at timestamp_ntz")

    old = state(("same", None, DAY[0]), ("moved", "Pending", DAY[0]), ("gone", "Pending", DAY[0]))
    new = state(("same", None, DAY[1]), ("moved", "Shipped", DAY[1]), ("new", "Pending", DAY[1]))
    assert {tuple(r) for r in erp_change_set(old, new).collect()} == {
        ("moved", "update", "Pending", "Shipped", DAY[0], DAY[1]), ("gone", "delete", "Pending", None, DAY[0], None), ("new", "insert", None, "Pending", None, DAY[1])}


def test_rows_as_of_include_the_moment_itself(spark):
    rows = spark.createDataFrame([(i, d, d) for i, d in enumerate(DAY)], "n int, landed_at timestamp_ntz, load_timestamp timestamp_ntz")
    got = rows_as_of(rows, "2024-05-03 00:00:00")
    assert got.columns == ["n", "landed_at"] and sorted(r.n for r in got.collect()) == [0, 1, 2]
