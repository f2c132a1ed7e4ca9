"""Data-quality and lineage reports: reconciliation, duplicates, late and resent
files, conformed keys and feed freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.clock import micros
from tezgah.functions.text import category_key, store_key
from tezgah.operators.bronze import classify_pos
from tezgah.settings import POS_FIELDS, POS_NULL_TOKENS


def pos_file_reconciliation(pos_lines: DataFrame, silver_pos: DataFrame) -> DataFrame:
    """Per landed POS file: lines received, rejected, loaded to bronze, inserted into silver."""
    classified = classify_pos(pos_lines, POS_NULL_TOKENS)
    per_file = classified.groupBy("file_name").agg(
        F.max("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("__reason").alias("rejected"))
    inserted = silver_pos.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
    j = per_file.join(inserted, "file_name", "left")
    loaded = F.col("lines") - F.col("rejected")
    ins = F.coalesce(F.col("inserted"), F.lit(0))
    return j.select("file_name", "landed_at", "lines", "rejected", loaded.alias("loaded"),
                    ins.alias("inserted"), (loaded - ins).alias("skipped"))


def pos_duplicate_report(bronze_pos: DataFrame) -> DataFrame:
    """Transaction ids on two or more bronze lines: copies, distinct versions, files, landing span."""
    rows = bronze_pos.where(F.col("transaction_id").isNotNull())
    agg = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*POS_FIELDS)).alias("versions"),
        F.count_distinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    kind = F.when(F.col("versions") == 1, F.lit("exact")).otherwise(F.lit("conflicting"))
    return agg.where(F.col("copies") >= 2).select(
        "transaction_id", "copies", "versions", "files", kind.alias("kind"),
        "first_landed_at", "last_landed_at")


def late_arriving_pos_files(bronze_pos: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """POS files that landed more than `max_lag_days` after their latest sale date."""
    agg = bronze_pos.where(F.col("transaction_date").isNotNull()).groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.min("transaction_date").alias("first_sales_date"),
        F.max("transaction_date").alias("last_sales_date"),
        F.count(F.lit(1)).alias("lines"))
    lag = F.datediff(F.to_date("landed_at"), F.col("last_sales_date"))
    return agg.select("file_name", "landed_at", "first_sales_date", "last_sales_date", "lines",
                      lag.alias("lag_days")).where(F.col("lag_days") > F.lit(max_lag_days))


def store_attribute_conformance(bronze_pos: DataFrame, bronze_erp: DataFrame,
                                bronze_iot: DataFrame) -> DataFrame:
    """Every store-id spelling per feed with its canonical key, rows and distinct names."""
    spellings = (
        bronze_pos.select(F.lit("pos").alias("feed"), "store_id", F.col("store_name").alias("name"))
        .unionByName(bronze_erp.select(F.lit("erp").alias("feed"), "store_id", F.col("store_city").alias("name")))
        .unionByName(bronze_iot.select(F.lit("iot").alias("feed"), "store_id", F.col("store_name").alias("name"))))
    agg = spellings.groupBy("feed", F.col("store_id").alias("raw_store_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names"))
    key = store_key(F.col("raw_store_id"))
    return agg.select("feed", "raw_store_id", key.alias("store_key"),
                      (F.col("raw_store_id") == key).alias("canonical"), "rows", "names")


def category_conformance(bronze_pos: DataFrame, bronze_erp: DataFrame) -> DataFrame:
    """Category spellings of sales and supplier orders under one case-insensitive key."""
    spell = (bronze_pos.select(F.lit("pos").alias("feed"), "category")
             .unionByName(bronze_erp.select(F.lit("erp").alias("feed"), "category"))
             .where(F.col("category").isNotNull())
             .groupBy("feed", "category").agg(F.count(F.lit(1)).alias("__n")))
    is_pos, is_erp = F.col("feed") == "pos", F.col("feed") == "erp"
    agg = spell.groupBy(category_key(F.col("category")).alias("category_key")).agg(
        F.array_sort(F.collect_list(F.when(is_pos, F.col("category")))).alias("pos_spellings"),
        F.array_sort(F.collect_list(F.when(is_erp, F.col("category")))).alias("erp_spellings"),
        F.coalesce(F.sum(F.when(is_pos, F.col("__n"))), F.lit(0)).alias("pos_rows"),
        F.coalesce(F.sum(F.when(is_erp, F.col("__n"))), F.lit(0)).alias("erp_rows"))
    return agg


def iot_duplicate_events(bronze_iot: DataFrame) -> DataFrame:
    """Sensor events delivered more than once: copies, distinct payloads, files, landing span.

    Payloads are compared by SHA-256 digest, so only 32 bytes per copy cross
    the shuffle however long the event text is.
    """
    rows = bronze_iot.where(F.col("event_id").isNotNull())
    agg = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2("raw_payload", 256)).alias("payloads"),
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    return agg.where(F.col("copies") >= 2)


def feed_freshness(manifest: DataFrame) -> DataFrame:
    """Per feed: files, bytes, first and last landing and the longest gap between landings.

    Gaps are found per landing day and then between consecutive days, so no
    task ever sorts more than one day of a feed's files.
    """
    ts = F.col("modified_at")
    day_w = Window.partitionBy("feed", "__day").orderBy(ts)
    at = micros(ts)
    within = manifest.withColumn("__day", F.to_date(ts)).withColumn(
        "__gap", at - F.lag(at).over(day_w))
    days = within.groupBy("feed", "__day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.min(ts).alias("first"), F.max(ts).alias("last"), F.max("__gap").alias("gap_in_day"))
    feed_w = Window.partitionBy("feed").orderBy("__day")
    days = days.withColumn(
        "gap_before_day",
        micros(F.col("first")) - micros(F.lag("last").over(feed_w)))
    agg = days.groupBy("feed").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("total_bytes"),
        F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at"),
        F.greatest(F.coalesce(F.max("gap_in_day"), F.lit(0)),
                   F.coalesce(F.max("gap_before_day"), F.lit(0))).alias("__gap"))
    return agg.select("feed", "files", "total_bytes", "first_landed_at", "last_landed_at",
                      (F.col("__gap") / F.lit(3.6e9)).alias("max_gap_hours"))


def _fold(h):
    """A 64-bit hash folded to 31 bits, so sums over a file cannot overflow a long."""
    return F.pmod(h, F.lit(2147483647))


def resent_file_detection(pos_lines: DataFrame) -> DataFrame:
    """POS files landed again with the same content (multiset of lines) under another name.

    A file's content is fingerprinted by its line count and two sums of
    independent 64-bit line hashes (NULL fields hashed with NULL flags), so
    equal multisets give equal fingerprints in any line order. Files are
    grouped by fingerprint; the original of a group is the earliest landed,
    then smallest name.
    """
    lines = pos_lines.where(F.col("file_name").startswith("pos/pos"))
    flags = [F.col(f).isNull() for f in POS_FIELDS]
    vals = [F.coalesce(F.col(f), F.lit("")) for f in POS_FIELDS]
    h1 = F.xxhash64(*vals, *flags)
    h2 = F.xxhash64(F.lit("second-seed"), *vals, *flags)
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_fold(h1)).alias("__h1"), F.sum(_fold(h2)).alias("__h2"),
        F.max("landed_at").cast("timestamp_ntz").alias("landed_at"))
    fp = ["lines", "__h1", "__h2"]
    originals = files.groupBy(*fp).agg(
        F.min(F.struct("landed_at", "file_name")).alias("__orig"), F.count(F.lit(1)).alias("__files"))
    j = files.join(originals.where(F.col("__files") > 1), fp, "inner")
    return j.where(F.col("file_name") != F.col("__orig.file_name")).select(
        "file_name", F.col("__orig.file_name").alias("original_file"), "landed_at",
        F.col("__orig.landed_at").alias("original_landed_at"), "lines")


def _sql():
    from tezgah.operators.layer_sql import (
        BRONZE_ERP_SQL, BRONZE_IOT_SQL, BRONZE_POS_SQL, LANDING_MANIFEST_SQL, POS_CLASSIFIED_SQL, SILVER_POS_SQL)
    recon = f"""
WITH f AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines, count(reason) AS rejected
           FROM ({POS_CLASSIFIED_SQL}) GROUP BY ALL),
     s AS (SELECT file_name, count(*) AS inserted FROM ({SILVER_POS_SQL}) GROUP BY ALL)
SELECT file_name, landed_at, lines, rejected, lines - rejected AS loaded, coalesce(inserted, 0) AS inserted,
  lines - rejected - coalesce(inserted, 0) AS skipped
FROM f LEFT JOIN s USING (file_name)"""
    fields = ", ".join(POS_FIELDS)
    dups = f"""
WITH b AS (SELECT * FROM ({BRONZE_POS_SQL}) WHERE transaction_id IS NOT NULL),
     v AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT {fields} FROM b) GROUP BY ALL)
SELECT transaction_id, count(*) AS copies, any_value(v.versions) AS versions, count(DISTINCT file_name) AS files,
  CASE WHEN any_value(v.versions) = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM b JOIN v USING (transaction_id) GROUP BY ALL HAVING count(*) >= 2"""
    late = f"""
SELECT * FROM (SELECT file_name, max(landed_at) AS landed_at, min(transaction_date) AS first_sales_date,
  max(transaction_date) AS last_sales_date, count(*) AS lines,
  CAST(CAST(max(landed_at) AS DATE) - max(transaction_date) AS INTEGER) AS lag_days
  FROM ({BRONZE_POS_SQL}) WHERE transaction_date IS NOT NULL GROUP BY ALL) WHERE lag_days > 1"""
    stores = f"""
SELECT feed, raw_store_id, upper(trim(raw_store_id)) AS store_key, raw_store_id = upper(trim(raw_store_id)) AS canonical,
  count(*) AS rows, count(DISTINCT name) AS names
FROM (SELECT 'pos' AS feed, store_id AS raw_store_id, store_name AS name FROM ({BRONZE_POS_SQL})
      UNION ALL SELECT 'erp', store_id, store_city FROM ({BRONZE_ERP_SQL})
      UNION ALL SELECT 'iot', store_id, store_name FROM ({BRONZE_IOT_SQL})) GROUP BY ALL"""
    cats = f"""
SELECT lower(trim(category)) AS category_key,
  list_sort(coalesce(list(DISTINCT category) FILTER (WHERE feed = 'pos'), [])) AS pos_spellings,
  list_sort(coalesce(list(DISTINCT category) FILTER (WHERE feed = 'erp'), [])) AS erp_spellings,
  count(*) FILTER (WHERE feed = 'pos') AS pos_rows, count(*) FILTER (WHERE feed = 'erp') AS erp_rows
FROM (SELECT 'pos' AS feed, category FROM ({BRONZE_POS_SQL}) UNION ALL SELECT 'erp', category FROM ({BRONZE_ERP_SQL}))
WHERE category IS NOT NULL GROUP BY ALL"""
    iot = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT raw_payload) AS payloads, count(DISTINCT source_file) AS files,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({BRONZE_IOT_SQL}) WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""
    fresh = f"""
SELECT feed, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(modified_at) AS first_landed_at,
  max(modified_at) AS last_landed_at, coalesce(max(gap), 0) / 3.6e9 AS max_gap_hours
FROM (SELECT *, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (PARTITION BY feed ORDER BY modified_at)) AS gap
      FROM ({LANDING_MANIFEST_SQL})) GROUP BY ALL"""
    resent = f"""
WITH l AS (SELECT file_name, landed_at, {fields} FROM pos_records WHERE starts_with(file_name, 'pos/pos')),
     c AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
             list(concat_ws(chr(31), {", ".join(f"coalesce({f}, chr(30))" for f in POS_FIELDS)}) ORDER BY
               concat_ws(chr(31), {", ".join(f"coalesce({f}, chr(30))" for f in POS_FIELDS)})) AS content
           FROM l GROUP BY file_name),
     o AS (SELECT *, first_value(file_name) OVER w AS original_file, first_value(landed_at) OVER w AS original_landed_at
           FROM c WINDOW w AS (PARTITION BY content ORDER BY landed_at, file_name))
SELECT file_name, original_file, landed_at, original_landed_at, lines FROM o WHERE file_name <> original_file"""
    return recon, dups, late, stores, cats, iot, fresh, resent


# Reference SQL (DuckDB) of the data-quality reports over the landed tables.
(POS_FILE_RECONCILIATION_SQL, POS_DUPLICATE_REPORT_SQL, LATE_ARRIVING_POS_FILES_SQL,
 STORE_ATTRIBUTE_CONFORMANCE_SQL, CATEGORY_CONFORMANCE_SQL, IOT_DUPLICATE_EVENTS_SQL,
 FEED_FRESHNESS_SQL, RESENT_FILE_DETECTION_SQL) = _sql()
