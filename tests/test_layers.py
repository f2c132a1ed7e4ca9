"""Bronze, silver and gold jobs against their DuckDB restatements."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from tezgah.operators import layer_sql, marts
from tezgah.plans import jobs

CLOCKS = ("load_timestamp", "processed_time", "load_time", "loaded_at", "processed_ts", "date_update")

CASES = [
    (jobs.load_pos_bronze, layer_sql.BRONZE_POS_SQL),
    (jobs.pos_rejected_lines, layer_sql.POS_REJECTED_SQL),
    (jobs.load_erp_bronze, layer_sql.BRONZE_ERP_SQL),
    (jobs.load_iot_bronze, layer_sql.BRONZE_IOT_SQL),
    (jobs.iot_rejected_events, layer_sql.IOT_REJECTED_SQL),
    (jobs.landing_manifest, layer_sql.LANDING_MANIFEST_SQL),
    (jobs.merge_pos_silver, layer_sql.SILVER_POS_SQL),
    (jobs.merge_erp_silver, layer_sql.SILVER_ERP_SQL),
    (jobs.merge_sensor_silver, layer_sql.SILVER_SENSOR_SQL),
    (jobs.sensor_readings_view, layer_sql.SENSOR_READINGS_SQL),
    (jobs.iot_alerts, layer_sql.IOT_ALERTS_SQL),
    (jobs.daily_sales_fact, marts.DAILY_SALES_FACT_SQL),
    (jobs.gross_margin_fact, marts.GROSS_MARGIN_FACT_SQL),
    (jobs.sensor_pivot, marts.SENSOR_PIVOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, drop=CLOCKS)
