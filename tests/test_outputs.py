"""Jobs that feed several outputs from one reading of their input."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from fleetscope import expected_sql, schemas
from fleetscope.operators import counts, parking
from fleetscope.plans import processing_job, topic_job
from fleetscope.sinks.outputs import DiscardSink, TableSink
from fleetscope.sources.tables import event_messages, vehicle_events
from tests.compare import spark_rows

STATEMENTS = {
    "rentals": "running_rentals_per_provider", "returns": "running_returns_per_provider", "trips": "trip_changelog",
    "errors": "trip_sequence_errors", "parkings": "parking_changelog", "availability": "parked_time_per_hour"}


def counted(spark, rows):
    """``rows`` with a count of how many of them have been read."""
    read = spark.sparkContext.accumulator(0)

    def note(_):
        read.add(1)
        return True

    return rows.filter(F.udf(note, "boolean").asNondeterministic()(F.lit(0))), read


def records_per_day(data_dir: str) -> Counter:
    """What the topic job should return, from the statements for single outputs."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW event_messages AS SELECT * FROM '{data_dir}/event_messages.parquet'")
    con.execute(f"""CREATE TABLE vehicle_events AS SELECT topic_partition::BIGINT * (1::BIGINT << {topic_job.OFFSET_BITS})
                    + record_offset AS seq, * FROM ({expected_sql.read("sources", "accepted_event_records")})""")
    found = Counter()
    for label, name in STATEMENTS.items():
        for day, n in con.execute(f"""SELECT {topic_job.DAY_OF[label]}::DATE, count(*)
                                      FROM ({expected_sql.read("operators", name)}) GROUP BY 1""").fetchall():
            found[label, day] = n
    for day, n in con.execute(f"""SELECT m.record_time::DATE, count(*) FROM event_messages m SEMI JOIN
                                  ({expected_sql.read("sources", "rejected_event_records")}) r
                                  USING (topic_partition, record_offset) GROUP BY 1""").fetchall():
        found["quarantine", day] = n
    return found


def test_events_are_read_once_and_unset_outputs_compute_nothing(spark, small_dir, tmp_path):
    events, read = counted(spark, vehicle_events(spark, small_dir))
    work = str(tmp_path / "work")
    landed = processing_job.land_once(spark, events, f"{work}/events")
    sinks = processing_job.file_outputs(str(tmp_path / "out"), ("rentals", "errors")) | {"trips": DiscardSink()}
    processing_job.deliver_outputs(spark, landed, sinks, work)
    assert read.value == vehicle_events(spark, small_dir).count()
    assert sorted(os.listdir(work)) == ["events", "sequenced_events"]
    assert sorted(os.listdir(tmp_path / "out" / "topics")) == ["rentals"]
    assert landed.schema == schemas.VEHICLE_EVENT


def test_waypoints_are_read_only_by_outputs_that_need_them(spark, odd_dir, tmp_path):
    plain = vehicle_events(spark, odd_dir)
    events, read = counted(spark, plain)
    sinks = {label: TableSink(f"{tmp_path}/{label}") for label in ("dead_letter", "rentals", "returns", "availability")}
    processing_job.deliver_outputs(spark, events, sinks, str(tmp_path / "work"))
    # Once to set them apart, and once for the latest event time, up to which vehicles are parked.
    assert read.value == 2 * plain.count()
    expected = {"dead_letter": plain.filter("event_time is null or event_type is null"),
                "rentals": counts.running_counts(plain, schemas.TRIP_START),
                "returns": counts.running_counts(plain, schemas.TRIP_END),
                "availability": parking.hourly_availability(plain)}
    for label, rows in expected.items():
        assert spark_rows(spark.read.parquet(sinks[label].path)) == spark_rows(rows), label


def test_resumed_job_leaves_complete_outputs_alone(spark, small_dir, tmp_path):
    events = vehicle_events(spark, small_dir).filter("seq % 10 = 0")

    def written_files():
        processing_job.run_processing_job(
            spark, events, processing_job.file_outputs(f"{tmp_path}/out"), work_dir=f"{tmp_path}/work")
        return {f: f.stat().st_mtime_ns for f in tmp_path.rglob("part-*")}

    assert written_files() == written_files()
