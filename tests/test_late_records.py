"""Records that arrive too late are left out, however the input is cut."""

from datetime import datetime, timedelta

from fleetscope.operators.late_records import on_time_records
from fleetscope.streaming import jobs as streams

SCHEMA = "record_offset long, topic_partition int, record_time timestamp, record_key string, payload string"
START = datetime(2024, 3, 1)
HOURS = [0, 30, 2, 6, 5, 40, 15, None, 14, 70, 44, 45, 46, 0]
ROWS = [(i % 7, i // 7, None if h is None else START + timedelta(hours=h, minutes=30), None,
         '{"f0": "v", "f1": {"provider": "p%d", "parkingDurationMillis": %d}}' % (i % 2, 1000 + i))
        for i, h in enumerate(HOURS)]


def kept_by_a_plain_loop() -> list[int]:
    latest, kept = None, []
    for i, (_, _, time, _, _) in enumerate(ROWS):
        if time is None:
            continue
        hour_end = time.replace(minute=0) + timedelta(hours=1)
        if latest is None or latest - hour_end <= timedelta(hours=24):
            kept.append(i)
        latest = max(latest or time, time)
    return kept


def test_lateness_follows_arrival_order_across_ranges(spark):
    records = spark.createDataFrame(ROWS, SCHEMA)
    kept = kept_by_a_plain_loop()
    assert 0 < len(kept) < len(ROWS) - 1
    for size in (1, 3, 1000):
        found = on_time_records(records, range_offsets=size).collect()
        assert sorted(r["topic_partition"] * 7 + r["record_offset"] for r in found) == kept
    assert on_time_records(records.limit(0)).count() == 0


def test_maintained_table_does_not_depend_on_batches(spark, tmp_path):
    for i in range(0, len(ROWS), 5):
        spark.createDataFrame(ROWS[i:i + 5], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    expected = {}
    for i in kept_by_a_plain_loop():
        key = f"p{i % 2}", ROWS[i][2].replace(minute=0)
        expected[key] = expected.get(key, 0) + 1000 + i
    messages = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    streams.sql_hourly_availability(spark, messages, "hours_in_batches", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert {(r["provider"], r["window_start"]): r["parked_ms"] for r in spark.table("hours_in_batches").collect()} == expected
