"""One job per published result: `job(spark, tables_dir) -> DataFrame`.

`tables_dir` is a folder holding the landed feed tables (pos_records,
erp_orders, iot_events, landed_files) as Parquet. A job only plans; the
caller decides whether to collect, write or stream the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tezgah.operators import approx, bronze, costing, maintenance, models, marts, quality, reports, sales, sensors, silver, stores, supply
from tezgah.plans import margin, publish, releases, repair
from tezgah.plans.storage import new_location, write_table
from tezgah.plans.feeds import Feeds
from tezgah.functions.text import null_tokens_to_null
from tezgah.settings import POS_NULL_TOKENS
from tezgah.sources.landing import landing_manifest as _manifest


def _published(df: DataFrame, name: str) -> DataFrame:
    """Write the table in full to a new location and return it as written."""
    path = new_location(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bronze loads and quarantines -------------------------------------------------

def load_pos_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return typed bronze POS lines with file lineage; malformed lines go to a quarantine table."""
    f = Feeds(spark, tables_dir)
    _published(bronze.pos_rejected_lines(f.pos_lines), "bronze_pos_quarantine")
    return _published(f.bronze_pos, "bronze_pos")


def pos_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS lines the bronze load rejects, with the first failing reason."""
    return bronze.pos_rejected_lines(Feeds(spark, tables_dir).pos_lines)


def load_erp_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return bronze supplier orders by field name, with extract lineage."""
    return _published(Feeds(spark, tables_dir).bronze_erp, "bronze_erp")


def load_iot_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return bronze sensor events with key fields; texts that are no object go to a quarantine table."""
    f = Feeds(spark, tables_dir)
    _published(bronze.iot_rejected_events(f.iot_events), "bronze_iot_quarantine")
    return _published(f.bronze_iot, "bronze_iot")


def iot_rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor events that are not JSON objects."""
    return bronze.iot_rejected_events(Feeds(spark, tables_dir).iot_events)


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files of the landing listing, strays left out."""
    return _manifest(Feeds(spark, tables_dir).landed_files)


def pos_rows_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Bronze POS as it stood at `as_of`, by landing time."""
    return bronze.rows_as_of(Feeds(spark, tables_dir).bronze_pos, as_of)


# Silver ----------------------------------------------------------------------

def merge_pos_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver POS: cleaned lines, insert-only by transaction_id in landing order."""
    return _published(Feeds(spark, tables_dir).silver_pos, "silver_pos")


def merge_erp_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ERP: first extract version of each order_id."""
    return _published(Feeds(spark, tables_dir).silver_erp, "silver_erp")


def merge_sensor_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sensor readings: insert-only by (event_id, sensor_name)."""
    return _published(Feeds(spark, tables_dir).silver_sensor, "silver_sensor")


def sensor_readings_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every bronze event, no de-duplication."""
    return silver.flatten_readings(Feeds(spark, tables_dir).bronze_iot_parsed)


def iot_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert raised in bronze sensor events."""
    return silver.flatten_alerts(Feeds(spark, tables_dir).bronze_iot_parsed)


# Gold ------------------------------------------------------------------------

def daily_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return gold daily sales per day, store and category, sorted by report date."""
    return _published(Feeds(spark, tables_dir).daily_sales.orderBy(F.col("report_date").asc_nulls_last()), "daily_sales_fact")


def gross_margin_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold all-history margin per store and category."""
    f = Feeds(spark, tables_dir)
    return _published(marts.order_gross_margin(marts.gross_margin_fact(f.silver_pos, f.silver_erp)), "gross_margin_fact")


def sensor_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily sensor means per store."""
    return _published(Feeds(spark, tables_dir).sensor_daily, "sensor_pivot")


# Reports ---------------------------------------------------------------------

def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company headline figures from silver POS."""
    return reports.executive_kpis(Feeds(spark, tables_dir).silver_pos)


def regional_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region and share of company revenue."""
    return reports.regional_share(Feeds(spark, tables_dir).daily_sales)


def revenue_vs_footfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store revenue beside mean daily footfall."""
    f = Feeds(spark, tables_dir)
    return reports.revenue_vs_footfall(f.daily_sales, f.sensor_daily)


def store_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store mean daily footfall, power and humidity."""
    return reports.store_operations(Feeds(spark, tables_dir).sensor_daily)


def uniqueness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated transaction ids in silver and repeated revenue figures in gold."""
    f = Feeds(spark, tables_dir)
    return reports.uniqueness_audit(f.silver_pos, f.daily_sales)


def temperature_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store correlation of daily revenue and mean temperature."""
    f = Feeds(spark, tables_dir)
    return reports.temperature_sales_correlation(f.daily_sales, f.silver_sensor)


def revenue_per_visitor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per counted visitor per store."""
    f = Feeds(spark, tables_dir)
    return reports.revenue_per_visitor_daily(f.daily_sales, f.silver_sensor)


# Sales analytics -------------------------------------------------------------

def store_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by store and hour of day."""
    return sales.store_hourly_sales(Feeds(spark, tables_dir).silver_pos)


def top_products_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products of each store."""
    return sales.top_products_by_store(Feeds(spark, tables_dir).silver_pos)


def category_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly category revenue and change from the previous month."""
    return sales.category_monthly_trend(Feeds(spark, tables_dir).silver_pos)


def store_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store revenue with its running total."""
    return sales.store_running_revenue(Feeds(spark, tables_dir).silver_pos)


def rolling_7day_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling store revenue."""
    return sales.rolling_7day_store_sales(Feeds(spark, tables_dir).silver_pos)


def payment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods per store."""
    return sales.payment_mix_by_store(Feeds(spark, tables_dir).silver_pos)


def discount_impact_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue given away by discounts per category."""
    return sales.discount_impact_by_category(Feeds(spark, tables_dir).silver_pos)


def cashier_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cashier and day activity."""
    return sales.cashier_daily_activity(Feeds(spark, tables_dir).silver_pos)


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return sales.customer_rfm(Feeds(spark, tables_dir).silver_pos, as_of)


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return sales.customer_monthly_cohorts(Feeds(spark, tables_dir).silver_pos)


def price_changes_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling prices charged per product."""
    return sales.price_changes_by_sku(Feeds(spark, tables_dir).silver_pos)


def pos_total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines whose printed total disagrees with the line total."""
    return sales.pos_total_amount_mismatch(Feeds(spark, tables_dir).silver_pos)


# Sensor analytics ------------------------------------------------------------

def sensor_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of each sensor per store."""
    return sensors.sensor_hourly_stats(Feeds(spark, tables_dir).silver_sensor)


def sensor_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the plausible range of their sensor."""
    return sensors.sensor_out_of_range(Feeds(spark, tables_dir).silver_sensor)


def device_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last report and silence of each device."""
    return sensors.device_last_seen(Feeds(spark, tables_dir).bronze_iot)


def device_battery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest and lowest battery of each device."""
    return sensors.device_battery_status(Feeds(spark, tables_dir).bronze_iot_parsed)


def firmware_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per store and current firmware."""
    return sensors.firmware_inventory(Feeds(spark, tables_dir).bronze_iot_parsed)


def alert_counts_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct alerts per store, type and severity."""
    return sensors.alert_counts_by_store_day(
        silver.flatten_alerts(Feeds(spark, tables_dir).bronze_iot_parsed))


def sensor_zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their daily mean."""
    return sensors.sensor_zscore_anomalies(Feeds(spark, tables_dir).silver_sensor)


# Supplier analytics ----------------------------------------------------------

def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current supplier orders as a plan: newest extract version per order."""
    return maintenance.upsert_erp_status(Feeds(spark, tables_dir).bronze_erp)


def upsert_erp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current supplier orders, written as one run's table at a new location and read back.

    Updates and inserts land together: readers switch from the previous
    run's location to this one, so they never see half of a run.
    """
    path = new_location(spark, "current_orders")
    write_table(current_orders(spark, tables_dir), path)
    return spark.read.parquet(path)


def erp_change_set(spark: SparkSession, tables_dir: str, cut: str = "2024-04-01 00:00:00") -> DataFrame:
    """Orders inserted, updated or deleted between the state at `cut` and now."""
    b = Feeds(spark, tables_dir).bronze_erp
    old = maintenance.upsert_erp_status(b.where(F.col("landed_at") <= F.lit(cut).cast("timestamp_ntz")))
    return maintenance.erp_change_set(old, maintenance.upsert_erp_status(b))


def erp_order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status history of each supplier order."""
    return supply.erp_order_status_history(Feeds(spark, tables_dir).bronze_erp)


def supplier_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time delivery per supplier."""
    return supply.supplier_delivery_performance(current_orders(spark, tables_dir))


def supplier_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received share of ordered units per supplier and category."""
    return supply.supplier_fill_rate(current_orders(spark, tables_dir))


def open_orders_backlog(spark: SparkSession, tables_dir: str, today: str = "2024-06-30") -> DataFrame:
    """Open supplier orders per warehouse and store."""
    return supply.open_orders_backlog(current_orders(spark, tables_dir), today)


def supplier_cost_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit cost movement per supplier and product."""
    return supply.supplier_cost_drift(current_orders(spark, tables_dir))


def erp_data_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze supplier-order rows failing each rule."""
    return supply.erp_data_quality_checks(Feeds(spark, tables_dir).bronze_erp)


def erp_late_extract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order versions per extract file that landed after a newer one."""
    return supply.erp_late_extract_report(Feeds(spark, tables_dir).bronze_erp)


def inventory_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units received minus units sold per store and product."""
    f = Feeds(spark, tables_dir)
    return supply.inventory_position(maintenance.upsert_erp_status(f.bronze_erp),
                                     maintenance.dedupe_pos_by_key(f.bronze_pos))


# Data quality ----------------------------------------------------------------

def dedupe_pos_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned line per transaction id, the first landed."""
    return maintenance.dedupe_pos_by_key(Feeds(spark, tables_dir).bronze_pos)


def pos_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per POS file: received, rejected, loaded and inserted lines."""
    f = Feeds(spark, tables_dir)
    return quality.pos_file_reconciliation(f.pos_lines, f.silver_pos)


def pos_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids on more than one bronze line."""
    return quality.pos_duplicate_report(Feeds(spark, tables_dir).bronze_pos)


def late_arriving_pos_files(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """POS files that landed well after their sales."""
    return quality.late_arriving_pos_files(Feeds(spark, tables_dir).bronze_pos, max_lag_days)


def store_attribute_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store id spellings across feeds with canonical keys."""
    f = Feeds(spark, tables_dir)
    return quality.store_attribute_conformance(f.bronze_pos, f.bronze_erp, f.bronze_iot)


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed name, city and region per store."""
    f = Feeds(spark, tables_dir)
    return stores.store_dimension(f.bronze_pos, f.bronze_erp, f.bronze_iot)


def category_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings per case-insensitive key."""
    f = Feeds(spark, tables_dir)
    return quality.category_conformance(f.bronze_pos, f.bronze_erp)


def iot_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor events delivered more than once."""
    return quality.iot_duplicate_events(Feeds(spark, tables_dir).bronze_iot)


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing statistics per feed."""
    return quality.feed_freshness(landing_manifest(spark, tables_dir))


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS files landed again under another name."""
    return quality.resent_file_detection(Feeds(spark, tables_dir).pos_lines)


# Repairs -----------------------------------------------------------------------

def repair_rejected_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge rejected lines whose numbers or dates only use another notation; one row per rejected line."""
    f = Feeds(spark, tables_dir)
    place = new_location(spark, "pos")
    releases.publish(spark, place, {"silver_pos": [f.silver_pos], "pos_rejected": [bronze.pos_rejected_lines(f.pos_lines)]})
    typed = ("transaction_date", "quantity", "unit_price", "discount_pct", "total_amount", "loyalty_points")
    id_ = null_tokens_to_null(F.col("rejected.transaction_id"), POS_NULL_TOKENS)
    return repair.repair_rejected_lines(spark, place).select(
        id_.alias("transaction_id"), "rejected.file_name", "rejected.landed_at", "rejected.reason", "outcome", *[f"line.{c}" for c in typed])


def anonymise_inactive_customers(spark: SparkSession, tables_dir: str, inactive_since: str = "2024-04-01") -> DataFrame:
    """Silver POS after the ids of customers who stopped buying were removed from bronze and silver."""
    # Typing the lines costs most, and the merge reads them twice, so they are typed and written once.
    typed = _published(Feeds(spark, tables_dir).bronze_pos, "bronze_pos")
    place = new_location(spark, "pos")
    releases.publish(spark, place, {"bronze_pos": [typed], "silver_pos": [silver.merge_pos(typed)]})
    return repair.anonymise_inactive(spark, place, inactive_since).read(spark, "silver_pos")


# Incremental mart maintenance ------------------------------------------------

def refresh_daily_sales(spark: SparkSession, tables_dir: str, cut: str = "2024-04-01 00:00:00") -> DataFrame:
    """Refresh the daily sales mart for lines landed after `cut`, rewriting only touched dates.

    The mart as it stood at `cut` is published first (from the lines landed
    by then); the refresh then recomputes, from all of silver, only the
    report dates that newly merged lines touch and replaces just those
    date partitions. The refreshed table is returned.
    """
    f = Feeds(spark, tables_dir)
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    # The mart, its touched dates and their lines each read silver, so that is merged and written once.
    silver_all = _published(silver.merge_pos(f.bronze_pos, keep=("landed_at",)), "silver_pos")
    before = silver_all.where(F.col("landed_at") <= cut_ts)
    new_rows = silver_all.where(F.col("landed_at") > cut_ts)
    path = new_location(spark, "daily_sales_fact")
    publish.write_daily_sales(marts.daily_sales_fact(before), path)
    publish.write_daily_sales(maintenance.touched_daily_sales(silver_all, new_rows), path, refresh=True)
    return publish.read_daily_sales(spark, path)


def sensor_daily_rollup_incremental(spark: SparkSession, tables_dir: str, cut: str = "2024-05-01 00:00:00") -> DataFrame:
    """Refresh the sensor mart for events landed after `cut`, rewriting only the event dates that new readings touch."""
    silver_all = _published(silver.merge_sensor(Feeds(spark, tables_dir).bronze_iot_parsed, keep=("landed_at",)), "silver_sensor")
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    path = new_location(spark, "sensor_pivot")
    publish.write_sensor_days(marts.sensor_pivot(silver_all.where(F.col("landed_at") <= cut_ts)), path)
    new_rows = silver_all.where(F.col("landed_at") > cut_ts)
    publish.write_sensor_days(maintenance.touched_sensor_days(silver_all, new_rows), path)
    return publish.read_sensor_days(spark, path)


def refresh_gross_margin(spark: SparkSession, tables_dir: str, cut: str = "2024-05-01 00:00:00") -> DataFrame:
    """Publish the margin mart as of `cut`, refresh it with all that landed later, and read it from the same place."""
    f = Feeds(spark, tables_dir)
    place = new_location(spark, "gross_margin_fact")
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    # Each refresh reads its new rows several times, so silver is merged and written once.
    sales = _published(silver.merge_pos(f.bronze_pos, keep=("landed_at",)), "silver_pos")
    orders = _published(silver.merge_erp(f.bronze_erp, keep=("landed_at",)), "silver_erp")
    for arrived in (F.col("landed_at") <= cut_ts, F.col("landed_at") > cut_ts):
        margin.refresh(spark, place, sales.where(arrived), orders.where(arrived))
    return margin.read(spark, place)


def margin_at_delivery_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly margin per store and category at the cost of each product's latest delivery."""
    f = Feeds(spark, tables_dir)
    # Typing the lines costs most, and the merge reads them twice, so they are typed and written once.
    sales = silver.merge_pos(_published(f.bronze_pos, "bronze_pos"))
    return costing.margin_at_delivery_cost(sales, maintenance.upsert_erp_status(f.bronze_erp))


# Approximate aggregates and samples -------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per store key and day, from mergeable sketches."""
    return approx.approx_distinct_customers_daily(Feeds(spark, tables_dir).silver_pos)


def approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per store key."""
    return approx.approx_basket_quantiles(Feeds(spark, tables_dir).silver_pos)


def approx_sensor_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each sensor per store."""
    return approx.approx_sensor_percentiles(Feeds(spark, tables_dir).silver_sensor)


def heavy_hitter_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of all lines."""
    return approx.heavy_hitter_skus(Feeds(spark, tables_dir).silver_pos)


def sampled_pos_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                      seed: int = 20240101) -> DataFrame:
    """Reproducible one-percent sample of silver POS lines."""
    return approx.sampled_pos_audit(Feeds(spark, tables_dir).silver_pos, fraction, seed)


# Models and forecasts -----------------------------------------------------------

def late_delivery_model(spark: SparkSession, tables_dir: str, test_from: str = "2024-06-01") -> DataFrame:
    """Late-arrival chance of delivered orders placed from `test_from`, learned from earlier orders."""
    # Fitting reads its input many times, so that is written once.
    orders = _published(models.delivered_orders(current_orders(spark, tables_dir)), "delivered_orders")
    return models.score_delivered_orders(orders, test_from)


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Behavioural segment of each loyalty customer."""
    return models.customer_segments(_published(customer_rfm(spark, tables_dir), "customer_rfm"), k)


def demand_forecast_store_category(spark: SparkSession, tables_dir: str, horizon_days: int = 14) -> DataFrame:
    """Daily units forecast per store and category for the next `horizon_days` days."""
    daily = _published(models.daily_units(Feeds(spark, tables_dir).silver_pos), "daily_units")
    return models.forecast_units(daily, horizon_days)


def footfall_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Hourly footfall forecast per store for the next `horizon_days` days."""
    hourly = _published(models.hourly_footfall(Feeds(spark, tables_dir).silver_sensor), "hourly_footfall")
    return models.forecast_visitors(hourly, horizon_days)


# Catalog publishing --------------------------------------------------------------

def publish_layers(spark: SparkSession, tables_dir: str, root: str | None = None,
                   prefix: str | None = None) -> DataFrame:
    """Publish bronze, silver and gold as catalog tables, one database per layer; return their row counts.

    Bronze and silver tables are replaced in full; the daily sales mart is
    created empty with its declared schema and filled by a positional
    insert sorted by report date; the other marts are created from their
    queries; the flattened readings are published as the session view
    `sensor_iot`. `root` is the folder holding the databases (by default a
    new location under the session's shared folder). `prefix` starts the
    databases' names; unless it is given, existing databases stay as they
    are and new ones are made beside them.
    """
    from tezgah.plans import catalog

    root = root or new_location(spark, "warehouse")
    db = catalog.ensure_databases(spark, root, catalog.unused_prefix(spark) if prefix is None else prefix)
    f = Feeds(spark, tables_dir)
    names = {
        ("bronze", "pos_raw"): f.bronze_pos,
        ("bronze", "erp_order_raw"): f.bronze_erp,
        ("bronze", "iot_events_raw"): f.bronze_iot,
        ("silver", "stg_csv_transaction"): f.silver_pos,
        ("silver", "stg_erp_parquet"): f.silver_erp,
        ("silver", "stg_json_sensor"): f.silver_sensor,
    }
    for (layer, table), df in names.items():
        catalog.replace_table(df, f"{db[layer]}.{table}")
    catalog.publish_view(silver.flatten_readings(spark.table(f"{db['bronze']}.iot_events_raw")), "sensor_iot")
    staged_pos = spark.table(f"{db['silver']}.stg_csv_transaction")
    staged_erp = spark.table(f"{db['silver']}.stg_erp_parquet")
    staged_sensor = spark.table(f"{db['silver']}.stg_json_sensor")
    daily = marts.daily_sales_fact(staged_pos)
    daily_name = f"{db['gold']}.daily_sales_fact"
    catalog.create_empty(spark, daily_name, daily.schema)
    catalog.insert_select(spark, daily.orderBy(F.col("report_date").asc_nulls_last()), daily_name)
    catalog.replace_table(marts.order_gross_margin(marts.gross_margin_fact(staged_pos, staged_erp)),
                          f"{db['gold']}.gross_margin_fact")
    catalog.replace_table(marts.sensor_pivot(staged_sensor), f"{db['gold']}.sensor_pivot")
    published = [*names, ("gold", "daily_sales_fact"), ("gold", "gross_margin_fact"), ("gold", "sensor_pivot")]
    counts = [spark.table(f"{db[layer]}.{table}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(f"{db[layer]}.{table}").alias("table_name"), "rows")
        for layer, table in published]
    counts.append(spark.table("sensor_iot").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("bronze").alias("layer"), F.lit("sensor_iot").alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
