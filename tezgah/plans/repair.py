"""Repairs of stored tables that leave nothing half-written.

A damaged table is restored into a new location, which readers switch to.
Repairs that touch several tables write them as one release (`plans.releases`),
so readers see all of a repair or none of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators.maintenance import restore_column, without_customers
from tezgah.operators.notation import repair_lines
from tezgah.operators.silver import clean_pos
from tezgah.plans import releases
from tezgah.plans.storage import new_location, write_table


def restore_discounts(spark: SparkSession, damaged_path: str, good: DataFrame,
                      key: str = "transaction_id") -> str:
    """Write the damaged table at `damaged_path` with discounts restored from `good`; return the new location.

    `good` must hold at most one row per key (such as the one-line-per-
    transaction table), so the repair keeps exactly one row per damaged
    row. The key join is a sort-merge join on both sides' key shuffle.
    """
    damaged = spark.read.parquet(damaged_path)
    out = new_location(spark, "repaired_discounts")
    write_table(restore_column(damaged, good, key, "discount_pct"), out)
    return out


def repair_rejected_lines(spark: SparkSession, place: str, clock: Column | None = None) -> DataFrame:
    """Merge rejected lines that are only written in another notation; return what became of each.

    `place` holds releases of `silver_pos` and `pos_rejected`. Repaired lines
    form one batch after all others: they enter silver unless their id is
    there, and leave the quarantine either way. The result has the rejected
    line (`rejected`), its typed row (`line`) and an `outcome`: 'inserted',
    'skipped' or 'unrepaired'.
    """
    before = releases.current(spark, place)
    lines = repair_lines(before.read(spark, "pos_rejected"), clock)
    ids = lines.select("line.transaction_id").where(F.col("transaction_id").isNotNull())
    # Of silver only the ids are read, and only those that repaired lines have go on.
    known = before.read(spark, "silver_pos").select("transaction_id").join(ids, "transaction_id", "left_semi").distinct()
    known = known.withColumnRenamed("transaction_id", "known_id")
    outcome = (F.when(F.col("line").isNull(), F.lit("unrepaired")).when(F.col("known_id").isNotNull(), F.lit("skipped"))
               .otherwise(F.lit("inserted")))
    path = new_location(spark, "repaired_lines")
    write_table(lines.join(known, F.col("line.transaction_id") == F.col("known_id"), "left")
                .select("rejected", "line", outcome.alias("outcome")), path)
    report = spark.read.parquet(path)
    if not report.where("outcome != 'unrepaired'").isEmpty():
        inserted = clean_pos(report.where("outcome = 'inserted'").select("line.*"), clock)
        left = report.where("outcome = 'unrepaired'").select("rejected.*")
        releases.publish(spark, place, {**before.tables, "silver_pos": [*before.tables["silver_pos"], inserted], "pos_rejected": [left]}, before.notes)
    return report


def anonymise_inactive(spark: SparkSession, place: str, inactive_since: str) -> releases.Release:
    """Remove the ids of customers whose last purchase lies before `inactive_since` from bronze and silver POS.

    `place` holds releases of `bronze_pos` and `silver_pos`. Both are written
    anew and change over together. Files of earlier releases still hold the
    ids; delete them once no reader uses them.
    """
    before = releases.current(spark, place)
    bronze, silver = before.read(spark, "bronze_pos"), before.read(spark, "silver_pos")
    inactive = (bronze.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("transaction_date").alias("last"))
                .where(F.col("last") < F.lit(inactive_since).cast("date")).select("customer_id"))
    path = new_location(spark, "inactive_customers")
    write_table(inactive, path)
    inactive = spark.read.schema(inactive.schema).parquet(path)
    if inactive.isEmpty():
        return before
    tables = {"bronze_pos": [without_customers(bronze, inactive)], "silver_pos": [without_customers(silver, inactive)]}
    return releases.publish(spark, place, {**before.tables, **tables}, before.notes)
