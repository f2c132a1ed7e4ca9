"""The conformed store dimension, agreed on by all three feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import store_key
from tezgah.operators.layer_sql import BRONZE_ERP_SQL, BRONZE_IOT_SQL, BRONZE_POS_SQL

ATTRIBUTES = ("store_name", "store_city", "store_region")
_FEEDS = ("pos", "erp", "iot")


def store_dimension(bronze_pos: DataFrame, bronze_erp: DataFrame, bronze_iot: DataFrame) -> DataFrame:
    """One row per store key with the name, city and region that most of its rows carry.

    Spellings count over all feeds that have the attribute, after trimming;
    of equally frequent ones the smallest text wins. Rows are first counted
    per spelling inside each task, so a busy store is as cheap as a small one.
    """
    rows = None
    for feed, df in zip(_FEEDS, (bronze_pos, bronze_erp, bronze_iot), strict=True):
        columns = [F.trim(F.col(a)).alias(a) if a in df.columns else F.lit(None).cast("string").alias(a) for a in ATTRIBUTES]
        part = df.select(F.lit(feed).alias("feed"), store_key(F.col("store_id")).alias("store_key"), *columns)
        rows = part if rows is None else rows.unionByName(part)
    spellings = rows.where(F.col("store_key") != "").groupBy("feed", "store_key", *ATTRIBUTES).agg(F.count("*").alias("n"))

    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("a")
    votes = (spellings.select("store_key", "n", each).where(F.col("a.value") != "")
             .groupBy("store_key", "a.attribute", "a.value").agg(F.sum("n").alias("n")))
    winners = votes.groupBy("store_key").agg(*[
        F.min(F.when(F.col("attribute") == a, F.struct(-F.col("n"), "value"))).getField("value").alias(a) for a in ATTRIBUTES])
    sizes = spellings.groupBy("store_key").agg(*[
        F.coalesce(F.sum(F.when(F.col("feed") == f, F.col("n"))), F.lit(0)).alias(f"{f}_rows") for f in _FEEDS])
    return sizes.join(winners, "store_key", "left").select("store_key", *ATTRIBUTES, *[f"{f}_rows" for f in _FEEDS])


def _winner(attribute: str) -> str:
    return (f"(SELECT trim({attribute}) FROM r WHERE r.store_key = k.store_key AND trim({attribute}) <> '' "
            f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {attribute}")


# Reference SQL (DuckDB) of the store dimension.
STORE_DIMENSION_SQL = f"""
WITH r AS (SELECT *, upper(trim(store_id)) AS store_key FROM (
  SELECT 'pos' AS feed, store_id, store_name, store_city, store_region FROM ({BRONZE_POS_SQL})
  UNION ALL SELECT 'erp', store_id, NULL, store_city, NULL FROM ({BRONZE_ERP_SQL})
  UNION ALL SELECT 'iot', store_id, store_name, NULL, NULL FROM ({BRONZE_IOT_SQL})) WHERE trim(store_id) <> ''),
k AS (SELECT store_key, count(*) FILTER (feed = 'pos') AS pos_rows, count(*) FILTER (feed = 'erp') AS erp_rows,
        count(*) FILTER (feed = 'iot') AS iot_rows FROM r GROUP BY ALL)
SELECT store_key, {", ".join(map(_winner, ATTRIBUTES))}, pos_rows, erp_rows, iot_rows FROM k
"""
