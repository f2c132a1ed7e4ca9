"""Models and forecasts: held-out accuracy, brute-force recomputation and output completeness."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from tezgah.operators import models, supply
from tezgah.plans import jobs


def _auc(labels, scores):
    """Area under the ROC curve by the rank-sum formula (ties get mean ranks)."""
    s = pd.Series(scores).rank(method="average")
    y = pd.Series(labels).astype(bool)
    pos, neg = int(y.sum()), int((~y).sum())
    return (s[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_late_delivery_scores_every_held_out_order_once(spark, folder):
    d = data_dir(folder)
    want = {r[0]: r[1] for r in duck(d).sql(f"""
        SELECT order_id, is_late FROM ({supply.CURRENT_ORDERS_SQL})
        WHERE lower(trim(order_status)) = 'delivered' AND is_late IS NOT NULL
          AND NOT (order_date < TIMESTAMP '2024-06-01 00:00:00')""").fetchall()}
    rows = jobs.late_delivery_model(spark, d).collect()
    assert len(rows) == len(want) == len({r.order_id for r in rows})
    assert {r.order_id: r.is_late for r in rows} == want
    assert all(0.0 <= r.p_late <= 1.0 for r in rows)
    assert _auc([r.is_late for r in rows], [r.p_late for r in rows]) >= 0.60


def test_late_delivery_handles_null_inputs_and_unseen_values(spark):
    # Made-up orders for this test: odd status spellings, NULL inputs, and a supplier,
    # category and warehouse seen only in the held-out month.
    rows = [
        ("PO1", dt.datetime(2024, 1, 5), "Delivered", True, "SUP-1", "Dairy", "WH-1", 3, 10),
        ("PO2", dt.datetime(2024, 1, 6), "delivered ", False, "SUP-2", "dairy", "WH-1", None, 12),
        ("PO3", dt.datetime(2024, 2, 6), "DELIVERED", True, "SUP-1", None, None, 9, None),
        ("PO4", dt.datetime(2024, 2, 7), "Delivered", False, "SUP-2", "Bakery", "WH-2", 2, 5),
        ("PO5", dt.datetime(2024, 6, 2), "Delivered", True, "SUP-9", "Frozen", "WH-7", None, None),
        ("PO6", dt.datetime(2024, 6, 3), "Pending", None, "SUP-1", "Dairy", "WH-1", 3, 10),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_date timestamp_ntz, order_status string, "
                                     "is_late boolean, supplier_id string, category string, warehouse_id string, "
                                     "lead_time_days bigint, quantity_ordered bigint")
    out = models.late_delivery_scores(df).collect()
    assert [r.order_id for r in out] == ["PO5"]
    assert 0.0 <= out[0].p_late <= 1.0


def test_customer_segments_cover_every_customer_ordered_by_spend(spark):
    d = data_dir("sf0.01")
    rfm = jobs.customer_rfm(spark, d)
    seg = jobs.customer_segments_kmeans(spark, d).toPandas()
    assert len(seg) == rfm.count() == seg.customer_id.nunique()
    assert set(seg.segment) <= set(range(4))
    spend = seg.assign(m=seg.monetary.clip(lower=0).map(math.log1p)).groupby("segment").m.mean()
    assert list(spend.index) == sorted(spend.index)
    assert spend.is_monotonic_increasing
    again = jobs.customer_segments_kmeans(spark, d).toPandas()
    assert seg.sort_values("customer_id").segment.tolist() == again.sort_values("customer_id").segment.tolist()


def _daily_frame(spark, d):
    return models.daily_units(jobs.merge_pos_silver(spark, d)).toPandas()


def _brute_force_forecast(daily: pd.DataFrame, end: dt.date, horizon: int, level_days: int):
    """The demand forecast recomputed series by series over a full calendar."""
    daily = daily[daily.transaction_date <= end]
    first = daily.transaction_date.min()
    calendar = pd.date_range(first, end, freq="D").date
    out = {}
    for (s, c), g in daily.groupby(["store_key", "category_key"]):
        units = pd.Series(0.0, index=calendar)
        units.loc[list(g.transaction_date)] = g.units.astype(float).values
        recent = units.iloc[-min(level_days, len(units)):]
        level = recent.sum() / len(recent)
        wd = pd.Series([x.weekday() for x in calendar], index=calendar)
        for i in range(1, horizon + 1):
            f = end + dt.timedelta(days=i)
            same = units[wd == f.weekday()]
            if units.sum() > 0 and len(same) > 0:
                factor = same.mean() / units.mean()
            else:
                factor = 1.0
            out[(s, c, f)] = level * factor
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_demand_forecast_matches_brute_force(spark, folder):
    d = data_dir(folder)
    daily = _daily_frame(spark, d)
    end = daily.transaction_date.max()
    want = _brute_force_forecast(daily, end, 14, 28)
    got = {(r.store_key, r.category_key, r.forecast_date): r.units_forecast
           for r in jobs.demand_forecast_store_category(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], v)


def test_demand_forecast_holds_up_on_held_out_days(spark):
    d = data_dir("sf0.01")
    daily = _daily_frame(spark, d)
    last = daily.transaction_date.max()
    end = last - dt.timedelta(days=14)
    fc = models.demand_forecast(jobs.merge_pos_silver(spark, d), 14, history_end=end.isoformat()).toPandas()
    actual = daily[(daily.transaction_date > end)].set_index(["store_key", "category_key", "transaction_date"]).units
    fc["actual"] = [float(actual.get((s, c, f), 0.0)) for s, c, f in
                    zip(fc.store_key, fc.category_key, fc.forecast_date)]
    hist = daily[daily.transaction_date <= end]
    days = (end - hist.transaction_date.min()).days + 1
    mean = (hist.groupby(["store_key", "category_key"]).units.sum() / days)
    fc["flat"] = [mean.get((s, c), 0.0) for s, c in zip(fc.store_key, fc.category_key)]
    # The forecast estimates a mean, so it is scored by squared error.
    def rmse(pred):
        return math.sqrt(((pred - fc.actual) ** 2).mean())
    assert rmse(fc.units_forecast) < rmse(0.0 * fc.actual)
    assert rmse(fc.units_forecast) <= 1.1 * rmse(fc.flat)


def test_footfall_forecast_covers_every_store_hour_and_beats_zero(spark):
    d = data_dir("sf0.01")
    sensor = jobs.merge_sensor_silver(spark, d)
    hourly = models.hourly_footfall(sensor).toPandas()
    last = hourly.hour_ts.max().date()
    end = last - dt.timedelta(days=7)
    fc = models.footfall_forecast(sensor, 7, history_end=end.isoformat()).toPandas()
    stores = set(hourly[hourly.hour_ts.dt.date <= end].store_key)
    assert len(fc) == 7 * 24 * len(stores)
    assert set(fc.store_key) == stores
    assert (fc.footfall_forecast >= 0).all()
    held = hourly[hourly.hour_ts.dt.date > end].merge(
        fc, left_on=["store_key", "hour_ts"], right_on=["store_key", "forecast_hour"])
    assert len(held) > 0
    mae = (held.footfall_forecast - held.footfall).abs().mean()
    assert mae < 0.5 * held.footfall.abs().mean()


def test_footfall_forecast_of_registered_query_starts_after_last_reading(spark):
    d = data_dir("sf0.001")
    fc = jobs.footfall_forecast(spark, d)
    last = models.hourly_footfall(jobs.merge_sensor_silver(spark, d)).agg(F.max("hour_ts")).first()[0]
    first = fc.agg(F.min("forecast_hour")).first()[0]
    assert first == dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())


def test_hourly_footfall_adds_up_all_readings_of_a_store(spark):
    # Made-up readings for this test: two doors of one store, spelled in two ways, and a reading without a value.
    rows = [("S1", "footfall", 5.0, dt.datetime(2024, 1, 1, 9, 5)), ("s1 ", "footfall", 7.0, dt.datetime(2024, 1, 1, 9, 50)),
            ("S1", "footfall", None, dt.datetime(2024, 1, 1, 9, 55)), ("S1", "humidity", 40.0, dt.datetime(2024, 1, 1, 9, 0)),
            ("S1", "footfall", 2.0, dt.datetime(2024, 1, 1, 10, 0))]
    df = spark.createDataFrame(rows, "store_id string, sensor_name string, sensor_value double, event_ts timestamp_ntz")
    assert sorted((r.hour_ts.hour, r.footfall) for r in models.hourly_footfall(df).collect()) == [(9, 12.0), (10, 2.0)]


@pytest.mark.parametrize("job, table", [("demand_forecast_store_category", "daily_units"), ("footfall_forecast", "hourly_footfall")])
def test_forecasts_read_their_summed_history(spark, job, table):
    """A forecast reads its input several times; the feeds behind it are read only once, to write that input."""
    files = getattr(jobs, job)(spark, data_dir("sf0.001")).inputFiles()
    assert files and all(f"/{table}/" in f for f in files)
