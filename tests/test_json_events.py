"""Which sensor texts count as events, and how their fields are read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tezgah.operators.bronze import iot_rejected_events, load_iot_bronze
from tezgah.operators.silver import flatten_alerts, flatten_readings, merge_sensor


def landed(spark, *texts):
    rows = spark.createDataFrame([(t,) for t in texts], "event_json string")
    return rows.withColumn("source_file", F.lit("Iot/iot_1.json")).withColumn("landed_at", F.lit(datetime(2024, 1, 3)))


def test_only_whole_objects_are_events(spark):
    # Made-up broken events: text after the object, two objects, and closings that end an enclosing array early.
    bad = ['{"event_id":"a"} {"x":1}', '{"event_id":"b"} junk }', '{"event_id":"c"}] }', '{"event_id":"d"},0] {}', "{", ""]
    other = ["[1]", "3", "null"]
    good = [' {"event_id":"e"}\n', '{"event_id":"f","event_id":"g"}']
    events = landed(spark, *bad, *other, *good)
    assert sorted(r.event_id for r in load_iot_bronze(events).collect()) == ["e", "g"]
    reasons = {r.event_json: r.reason for r in iot_rejected_events(events).collect()}
    assert reasons == dict.fromkeys(bad, "not_json") | dict.fromkeys(other, "not_object")


def test_numbers_keep_their_digits(spark):
    # Made-up events whose ids are no strings.
    events = landed(spark, '{"inner":{"event_id":7},"event_id": 1.50,"store_id":true,"device_id":"2.0","store_name":1e2}', '{"event_id":null}')
    rows = {(r.event_id, r.store_id, r.device_id, r.store_name) for r in load_iot_bronze(events).collect()}
    assert rows == {("1.50", "true", "2.0", "1e2"), (None, None, None, None)}


def test_repeated_keys_are_flattened_from_text_too(spark):
    text = '{"event_id":"a","event_id":"b","readings":[{"sensor":"temp_c","value":"3"}]}'
    bronze = load_iot_bronze(landed(spark, text))
    assert [(r.event_id, r.sensor_value) for r in flatten_readings(bronze).collect()] == [("b", 3.0)]


def test_readings_and_metadata_of_other_forms(spark):
    # Made-up events: readings that are no objects, metadata that is none, numbers in quotes, nested values.
    texts = ['{"event_id":"a","metadata":5,"readings":[3,null,{"sensor":"s","value":"1e1","unit":{"x":1}}],"alerts":[{"type":7}]}',
             '{"event_id":"b","metadata":{"firmware":2.5,"battery_pct":"70.5","store_floor":[1]},"readings":[{"value":"x"}]}',
             '{"event_id":"c","readings":{"sensor":"s"},"alerts":null}', '{"event_id":"d","readings":[]}']
    for keep_payload in (False, True):
        bronze = load_iot_bronze(landed(spark, *texts), keep_payload=keep_payload)
        rows = [(r.event_id, r.firmware, r.battery_pct, r.store_floor, r.sensor_name, r.sensor_value, r.sensor_unit)
                for r in flatten_readings(bronze).collect()]
        assert sorted(rows, key=str) == sorted([("a", None, None, None, None, None, None)] * 2 + [
            ("a", None, None, None, "s", 10.0, '{"x":1}'), ("b", "2.5", 71, None, None, None, None)], key=str)
        assert [(r.event_id, r.alert_id, r.alert_type) for r in flatten_alerts(bronze).collect()] == [("a", None, "7")]


def test_merge_encodes_no_reading_anew_and_broadcasts_no_keys(spark):
    events = load_iot_bronze(landed(spark, '{"event_id":"a","readings":[{"sensor":"s","value":1}]}'), keep_payload=True)
    plan = merge_sensor(events)._jdf.queryExecution().executedPlan().toString()
    assert "VariantType" not in plan and "BroadcastHashJoin" not in plan
