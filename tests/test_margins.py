"""Margins: costs by delivery day, and the mart that grows from partial sums."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, data_dir, duck
from tezgah.operators import costing, marts
from tezgah.plans import jobs

DAY = [dt.date(2024, 3, d) for d in range(1, 10)]
SALES = "product_sku string, transaction_date date, store_id string, category string, quantity long, line_total double"
ORDERS = "product_sku string, actual_delivery date, total_cost double, quantity_received long"


def test_each_sale_takes_the_latest_delivery(spark):
    # Made-up sales: before any delivery, on a day with two, after a later one, of unknown products, and one without a total.
    sales = [("a", DAY[0], "s1", "Tea", 1, 10.0), ("a", DAY[3], " S1", "tea ", 2, 20.0), ("a", DAY[8], "S1", "tea", 3, 30.0),
             ("b", DAY[8], "S1", "tea", 1, 7.0), (None, DAY[8], "S1", "tea", 1, 7.0), ("a", DAY[8], None, None, 0, 0.0), ("a", DAY[8], "S1", "tea", 1, None)]
    orders = [("a", DAY[3], 4.0, 2), ("a", DAY[3], 4.0, 1), ("a", DAY[5], 5.0, 1), ("a", DAY[7], 9.0, 0), ("a", None, 9.0, 1), ("A", DAY[0], 9.0, 1)]
    got = costing.margin_at_delivery_cost(spark.createDataFrame(sales, SALES), spark.createDataFrame(orders, ORDERS)).collect()
    cost = 2 * 3.0 + 3 * 5.0
    assert {tuple(r) for r in got} == {(DAY[0], "S1", "tea", 2, 3, 50.0, cost, 50 - cost, (50 - cost) / 50 * 100), (DAY[0], None, None, 1, 0, 0.0, 0.0, 0.0, None)}


def test_margin_at_delivery_cost_types_sales_lines_once(spark):
    files = jobs.margin_at_delivery_cost(spark, data_dir("sf0.001")).inputFiles()
    assert any("bronze_pos" in f for f in files) and not any("pos_records" in f for f in files)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_margin_at_delivery_cost_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same(jobs.margin_at_delivery_cost(spark, d), duck(d), costing.MARGIN_AT_DELIVERY_COST_SQL, rel_tol=1e-6)


@pytest.mark.parametrize("cut", ["2023-01-01 00:00:00", "2024-03-05 12:00:00", "2030-01-01 00:00:00"])
def test_refreshed_margin_equals_the_full_mart(spark, cut):
    d = data_dir("odd")
    assert_same(jobs.refresh_gross_margin(spark, d, cut), duck(d), marts.GROSS_MARGIN_FACT_SQL, rel_tol=1e-6)


SOLD = "store_id string, store_name string, category string, customer_id string, quantity long, line_total double"
BOUGHT = "store_id string, category string, total_cost double, quantity_received long"
