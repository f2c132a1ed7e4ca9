"""Landing files as streams: each file once, and merges by landing time."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tezgah.operators.bronze import load_iot_bronze, load_pos_bronze
from tezgah.operators.marts import daily_sales_fact
from tezgah.operators.silver import merge_pos
from tezgah.settings import POS_FIELDS
from tezgah.sources.files import read_iot_json
from tezgah.streaming.common import few_listing_tasks
from tezgah.streaming.common import run as run_stream


def pos_line(**fields: str) -> dict[str, str]:
    """A made-up till line; fields not given hold a plain value."""
    line = dict.fromkeys(POS_FIELDS, "x") | {
        "transaction_id": "TX1", "transaction_date": "2024-01-02", "transaction_time": "10:00:00", "quantity": "1",
        "unit_price": "2.5", "discount_pct": "0", "total_amount": "2.5", "loyalty_points": "0"}
    return line | fields


def land(root: Path, name: str, landed: datetime, *lines: dict[str, str]) -> None:
    path = root / "pos" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(POS_FIELDS), *(",".join(x[f] for f in POS_FIELDS) for x in lines)]) + "\n")
    os.utime(path, (landed.timestamp(),) * 2)


@pytest.mark.parametrize(("text", "ids"), [
    ('[{"event_id":"a"},{"event_id":"b"}]', ["a", "b"]),
    ('[\n  {"event_id": "a"},\n  {"event_id": "b"}\n]\n', ["a", "b"]),
    ('{"event_id":"a"}', ["a"]),
    ("[]", []),
])
def test_array_files(spark, tmp_path, text, ids):
    (tmp_path / "Iot").mkdir()
    (tmp_path / "Iot" / "iot_1.json").write_text(text)
    events = read_iot_json(spark, str(tmp_path), layout="array")
    assert sorted(r.event_id for r in load_iot_bronze(events).collect()) == ids


def test_typed_forms_and_huge_amounts(spark):
    # Made-up lines: one with a line break after its quantity, one with an amount that no decimal holds.
    lines = [pos_line(quantity="5\n"), pos_line(category="huge", total_amount="1e30"), pos_line(category="plain")]
    raw = spark.createDataFrame(lines).withColumn("file_name", F.lit("pos/pos_1.csv")).withColumn("landed_at", F.lit(datetime(2024, 1, 3)))
    bronze = load_pos_bronze(raw)
    assert bronze.count() == 2
    mart = {r.category: r.total_revenue_generated for r in daily_sales_fact(merge_pos(bronze)).collect()}
    assert mart == {"huge": None, "plain": 3}


def test_text_after_an_event_is_rejected(spark):
    # Made-up broken event.
    events = spark.createDataFrame([('{"event_id":"a"} trailing',), ('{"event_id":"b"}\n',)], "event_json string")
    events = events.withColumn("source_file", F.lit("Iot/iot_1.json")).withColumn("landed_at", F.lit(datetime(2024, 1, 3)))
    assert [r.event_id for r in load_iot_bronze(events).collect()] == ["b"]


def test_new_files_are_looked_up_in_few_tasks(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    spark.range(100).repartition(100).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("id long").parquet(f"{folder}/in")

    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with few_listing_tasks(spark):
        query = run_stream(stream, lambda batch, batch_id: batch.count(), f"{folder}/checkpoint")
        query.awaitTermination()
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 2 * spark.sparkContext.defaultParallelism
