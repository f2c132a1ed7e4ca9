"""Catalog publishing: positional inserts, reloads, views and the layered tables."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same, data_dir, duck
from tezgah.operators import marts
from tezgah.plans import jobs


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_publish_layers_counts_match_the_jobs_and_marts_match_sql(spark):
    d = data_dir("sf0.001")
    root = _root()
    counts = {r.table_name: r.rows for r in jobs.publish_layers(spark, d, root=root, prefix="t3_").collect()}
    assert counts["t3_raw.pos_raw"] == jobs.load_pos_bronze(spark, d).count()
    assert counts["t3_staging.stg_csv_transaction"] == jobs.merge_pos_silver(spark, d).count()
    assert counts["t3_staging.stg_json_sensor"] == jobs.merge_sensor_silver(spark, d).count()
    assert counts["sensor_iot"] == jobs.sensor_readings_view(spark, d).count()
    assert os.path.isdir(os.path.join(root, "t3_marts.db"))
    assert_same(spark.table("t3_marts.daily_sales_fact"), duck(d), marts.DAILY_SALES_FACT_SQL, drop=("date_update",))
    assert_same(spark.table("t3_marts.gross_margin_fact"), duck(d), marts.GROSS_MARGIN_FACT_SQL)
