"""Learned and statistical models over silver: late-delivery risk, customer
segments and demand and footfall forecasts.

Training runs as Spark ML jobs (each iteration is a distributed aggregate;
only model coefficients reach the driver). The forecasts are seasonal
profiles built from grouped aggregates: one row per series and season slot,
never a gather of a series' history into one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import category_key, store_key

# Categorical and numeric inputs of the late-delivery model.
LATE_CATEGORICAL: tuple[str, ...] = ("supplier_id", "category_key", "warehouse_id")
LATE_NUMERIC: tuple[str, ...] = ("lead_time_days", "quantity_ordered", "order_month")


def delivered_orders(current_orders: DataFrame) -> DataFrame:
    """Delivered orders with a known lateness, and the model's inputs (NULLs kept)."""
    delivered = F.lower(F.trim(F.col("order_status"))) == F.lit("delivered")
    return current_orders.where(delivered & F.col("is_late").isNotNull()).select(
        "order_id", "order_date", "is_late",
        "supplier_id", category_key(F.col("category")).alias("category_key"), "warehouse_id",
        F.col("lead_time_days").cast("double").alias("lead_time_days"),
        F.col("quantity_ordered").cast("double").alias("quantity_ordered"),
        F.month("order_date").cast("double").alias("order_month"),
        F.col("is_late").cast("double").alias("label"),
    )


def late_delivery_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot the categorical inputs (unseen values get their own slot), impute the
    numeric ones with training means plus a missing flag, then fit a regularised logistic regression."""
    stages = []
    encoded = []
    for c in LATE_CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in LATE_CATEGORICAL], outputCols=encoded,
                                handleInvalid="keep"))
    stages.append(Imputer(inputCols=list(LATE_NUMERIC), outputCols=[f"{c}__imp" for c in LATE_NUMERIC]))
    stages.append(VectorAssembler(
        inputCols=encoded + [f"{c}__imp" for c in LATE_NUMERIC] + [f"{c}__missing" for c in LATE_NUMERIC],
        outputCol="features"))
    stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=False))
    stages.append(LogisticRegression(featuresCol="scaled", labelCol="label", regParam=reg_param,
                                     elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def _with_missing_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).isNull().cast("double").alias(f"{c}__missing") for c in LATE_NUMERIC])


def late_delivery_scores(current_orders: DataFrame, test_from: str = "2024-06-01") -> DataFrame:
    """Chance of late arrival for delivered orders placed on or after `test_from`, learned from earlier ones.

    Returns one row per held-out order: order_id, is_late (the label) and p_late.
    """
    return score_delivered_orders(delivered_orders(current_orders), test_from)


def score_delivered_orders(delivered: DataFrame, test_from: str = "2024-06-01") -> DataFrame:
    """`late_delivery_scores` of prepared orders. Fitting reads them many times, so pass a written table."""
    cut = F.lit(test_from).cast("timestamp_ntz")
    orders = _with_missing_flags(delivered)
    train = orders.where(F.col("order_date") < cut)
    test = orders.where(~(F.col("order_date") < cut) | F.col("order_date").isNull())
    model = late_delivery_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("order_id", "is_late", vector_to_array("probability")[1].alias("p_late"))


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behavioural segment of each loyalty customer from recency, frequency and spend.

    Frequency and spend are log-scaled (a few heavy customers, such as a
    shared house card, would otherwise decide every centre) and all three
    are standardised before k-means. Segment ids are ordered by centre
    spend, 0 the lowest.
    """
    feats = rfm.select(
        "customer_id", "recency_days", "frequency", "lines", "monetary",
        F.col("recency_days").cast("double").alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("__m"))
    assembled = VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw").transform(feats)
    scaler = StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(featuresCol="__x", predictionCol="__cluster", k=k, seed=seed, maxIter=50).fit(scaled)
    # Rank clusters by the spend coordinate of their centres (k numbers on the driver).
    spend_rank = sorted(range(k), key=lambda i: float(model.clusterCenters()[i][2]))
    to_segment = F.create_map(*[x for new, old in enumerate(spend_rank) for x in (F.lit(old), F.lit(new))])
    out = model.transform(scaled)
    return out.select("customer_id", "recency_days", "frequency", "lines", "monetary",
                      to_segment[F.col("__cluster")].alias("segment"))


def _weekday(d: Column) -> Column:
    """Day of week, Monday 0 .. Sunday 6."""
    return F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7))


def daily_units(silver_pos: DataFrame) -> DataFrame:
    """Units sold per store key, category key and day (lines with all three known)."""
    rows = silver_pos.select(store_key(F.col("store_id")).alias("store_key"),
                             category_key(F.col("category")).alias("category_key"),
                             "transaction_date", "quantity")
    rows = rows.where(F.col("store_key").isNotNull() & F.col("category_key").isNotNull()
                      & F.col("transaction_date").isNotNull())
    return rows.groupBy("store_key", "category_key", "transaction_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def demand_forecast(silver_pos: DataFrame, horizon_days: int = 14, level_days: int = 28,
                    history_end: str | None = None) -> DataFrame:
    """`forecast_units` of silver point-of-sale lines."""
    return forecast_units(daily_units(silver_pos), horizon_days, level_days, history_end)


def forecast_units(daily: DataFrame, horizon_days: int = 14, level_days: int = 28,
                   history_end: str | None = None) -> DataFrame:
    """Daily units forecast per store and category for the `horizon_days` after the history ends.

    forecast = recent level x weekday factor. The level is the mean daily
    units over the last `level_days` days (days without sales count as 0).
    The weekday factor is the series' mean units on that weekday over the
    whole history divided by its mean over all days, with every calendar
    day of the history counted. History ends at `history_end` (a date) or
    at the last sale day; later lines are ignored. `daily`, from `daily_units`,
    is read several times, so pass a written table.
    """
    if history_end is not None:
        daily = daily.where(F.col("transaction_date") <= F.lit(history_end).cast("date"))
    span = daily.select(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    first = span.select("first").scalar()
    last = span.select("last").scalar() if history_end is None else F.lit(history_end).cast("date")
    dow = _weekday(F.col("transaction_date"))
    recent = F.col("transaction_date") > F.date_sub(last, level_days)
    per_series = daily.groupBy("store_key", "category_key").agg(
        F.sum(F.when(recent, F.col("units")).otherwise(0)).alias("__recent"),
        F.sum("units").alias("__total"),
        *[F.sum(F.when(dow == w, F.col("units")).otherwise(0)).alias(f"__w{w}") for w in range(7)])
    days = F.datediff(last, first) + F.lit(1)
    horizon = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date")
    out = per_series.select("*", horizon, days.alias("__days"), first.alias("__first"))
    fd = F.col("forecast_date")
    w = _weekday(fd)
    # Calendar days of the history falling on the forecast day's weekday.
    offset = F.pmod(w - _weekday(F.col("__first")), F.lit(7))
    n_w = F.greatest(F.floor((F.col("__days") - F.lit(1) - offset) / F.lit(7)) + F.lit(1), F.lit(0))
    w_units = F.array(*[F.col(f"__w{i}") for i in range(7)])[w]
    factor = F.when((F.col("__total") > 0) & (n_w > 0),
                    (w_units / n_w) / (F.col("__total") / F.col("__days"))).otherwise(F.lit(1.0))
    level = F.col("__recent") / F.least(F.col("__days"), F.lit(level_days))
    return out.select("store_key", "category_key", "forecast_date",
                      (level * factor).cast("double").alias("units_forecast"))


def hourly_footfall(silver_sensor: DataFrame) -> DataFrame:
    """Visitors counted per store key and hour, over all sensors (hours with readings only)."""
    rows = silver_sensor.where((F.col("sensor_name") == F.lit("footfall")) & F.col("sensor_value").isNotNull()
                               & F.col("event_ts").isNotNull())
    rows = rows.select(store_key(F.col("store_id")).alias("store_key"),
                       F.date_trunc("hour", F.col("event_ts")).alias("hour_ts"), "sensor_value")
    rows = rows.where(F.col("store_key").isNotNull())
    return rows.groupBy("store_key", "hour_ts").agg(F.sum("sensor_value").alias("footfall"))


def footfall_forecast(silver_sensor: DataFrame, horizon_days: int = 7, shrink: float = 3.0,
                      history_end: str | None = None) -> DataFrame:
    """`forecast_visitors` of silver sensor readings."""
    return forecast_visitors(hourly_footfall(silver_sensor), horizon_days, shrink, history_end)


def forecast_visitors(hourly: DataFrame, horizon_days: int = 7, shrink: float = 3.0,
                      history_end: str | None = None) -> DataFrame:
    """Hourly footfall forecast per store for the `horizon_days` days after the history ends.

    Each forecast hour takes the store's mean hourly footfall for that
    weekday and hour, shrunk toward the store's mean for that hour of any
    day by `shrink` pseudo-observations, so rarely observed slots borrow
    from the daily pattern. Hours the store has never reported forecast 0.
    History ends at the end of day `history_end` or of the last reading's day.
    `hourly`, from `hourly_footfall`, is read several times, so pass a written table.
    """
    if history_end is not None:
        hourly = hourly.where(F.col("hour_ts") < F.date_add(F.lit(history_end).cast("date"), 1).cast("timestamp_ntz"))
    last_day = (F.lit(history_end).cast("date") if history_end is not None
                else hourly.select(F.max(F.to_date("hour_ts"))).scalar())
    h = hourly.select("store_key", "footfall", F.hour("hour_ts").alias("hour"),
                      _weekday(F.col("hour_ts")).alias("weekday"))
    slots = h.groupBy("store_key", "weekday", "hour").agg(
        F.sum("footfall").alias("__slot_sum"), F.count(F.lit(1)).alias("__slot_n"))
    hours = h.groupBy("store_key", "hour").agg(F.avg("footfall").alias("__hour_mean"))
    start = F.date_add(last_day, 1).cast("timestamp_ntz")
    grid = hourly.select("store_key").distinct().select(
        "store_key",
        F.explode(F.sequence(start, start + F.make_dt_interval(F.lit(0), F.lit(horizon_days * 24 - 1), F.lit(0)),
                             F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0)))).alias("forecast_hour"))
    grid = grid.select("*", F.hour("forecast_hour").alias("hour"), _weekday(F.col("forecast_hour")).alias("weekday"))
    j = grid.join(slots, ["store_key", "weekday", "hour"], "left").join(hours, ["store_key", "hour"], "left")
    n = F.coalesce(F.col("__slot_n"), F.lit(0))
    s = F.coalesce(F.col("__slot_sum"), F.lit(0.0))
    prior = F.col("__hour_mean")
    estimate = F.when(prior.isNull() & (n == 0), F.lit(0.0)).otherwise(
        (s + F.lit(shrink) * F.coalesce(prior, F.lit(0.0))) / (n + F.lit(shrink)))
    return j.select("store_key", "forecast_hour", "weekday", "hour",
                    estimate.alias("footfall_forecast"), n.alias("slot_hours"))
