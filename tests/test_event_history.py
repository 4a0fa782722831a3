"""The event history does not depend on how its records are handed in."""

import random

from pyspark.sql import functions as F

from fleetscope import expected_sql, jobs
from fleetscope.plans import event_history
from fleetscope.sources.tables import event_messages
from tests.compare import assert_same, spark_rows

# Records of one event are equal in all decoded columns; the first names the event.
HISTORY = f"""
WITH r AS (SELECT a.*, m.record_time FROM ({expected_sql.read("sources", "accepted_event_records")}) a
           JOIN event_messages m USING (topic_partition, record_offset)),
     n AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY vehicle_id, event_time, provider, location,
                  event_type, new_state) - 1 AS copies FROM r
           WINDOW w AS (PARTITION BY vehicle_id, event_time, provider, location, event_type, new_state
                        ORDER BY record_time, topic_partition, record_offset))
SELECT topic_partition, record_offset, vehicle_id, event_time, provider, location, event_type, new_state,
       record_time AS first_received, copies FROM n WHERE place = 1
"""


def test_history_equals_the_statement(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same(jobs.event_history_job(spark, data_dir), data_dir, HISTORY)


def test_portions_in_any_order_give_the_same_history(spark, odd_dir, tmp_path):
    messages = event_messages(spark, odd_dir)
    whole = spark_rows(event_history.update_history(spark, messages, str(tmp_path / "whole")))
    part = F.pmod(F.hash("topic_partition", "record_offset"), F.lit(4))
    # Portions overlap, and the first is handed in again.
    portions = [messages.filter(part.isin(i, (i + 1) % 4)) for i in range(4)]
    random.Random(1).shuffle(portions)
    for portion in [*portions, portions[0], messages.filter("false")]:
        history = event_history.update_history(spark, portion, str(tmp_path / "parts"))
    assert spark_rows(history) == whole


def test_only_touched_days_are_written_again(spark, small_dir, tmp_path):
    messages = event_messages(spark, small_dir)
    event_history.update_history(spark, messages, str(tmp_path))
    one = messages.join(event_history.update_history(spark, messages.filter("false"), str(tmp_path))
                        .filter(F.to_date("event_time") == "2026-03-03").limit(1)
                        .select("topic_partition", "record_offset"), ["topic_partition", "record_offset"])
    event_history.update_history(spark, one, str(tmp_path))
    assert [p.name for p in (tmp_path / "events" / "v=2").glob("day=*")] == ["day=2026-03-03"]


def test_a_second_run_updates_the_same_table(spark, small_dir, odd_dir, tmp_path):
    first = jobs.current_vehicle_states(spark, small_dir, str(tmp_path))
    vehicles = {r["vehicle_id"] for r in first.select("vehicle_id").collect()}
    second = jobs.current_vehicle_states(spark, odd_dir, str(tmp_path))
    changed = jobs.current_vehicle_states(spark, odd_dir)
    assert {r["vehicle_id"] for r in second.select("vehicle_id").collect()} == vehicles | {
        r["vehicle_id"] for r in changed.select("vehicle_id").collect()}
    assert changed.subtract(second).count() == 0
