"""What jobs keep on disk stays small beside the rows that they publish."""

import pytest

from fleetscope import jobs, schemas
from tests.builders import A, at, events


@pytest.fixture
def long_parkings(spark, tmp_path, monkeypatch):
    """The folder of an event table in which a vehicle stands still for four weeks, and the job's own folder."""
    leaves = (2, "van-1", "north", at(8, 5, day=29), "TRIP_START", A)
    events(spark, [(1, "van-1", "north", at(8, 0), "TRIP_END", A), leaves, leaves]).write.parquet(str(tmp_path / "vehicle_events.parquet"))
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, name: str(tmp_path / "job"))
    return str(tmp_path), tmp_path / "job"


def stored_bytes(folder) -> int:
    return sum(f.stat().st_size for f in folder.rglob("part-*"))


def test_published_parking_changelog_is_stored_small(spark, long_parkings):
    data_dir, job = long_parkings
    updates = jobs.parking_updates(spark, data_dir)
    published = spark.read.text(str(job / "topics" / "parkings"))
    assert updates.count() == published.count() == 2 * (28 * 144 + 1)
    assert stored_bytes(job) < 20 * updates.count()


def test_exported_parking_lines_are_stored_small(spark, long_parkings):
    data_dir, job = long_parkings
    lines = jobs.parking_text_lines(spark, data_dir)
    written = spark.read.text(str(job / "text"))
    assert written.exceptAll(lines.select("line")).count() == 0
    assert written.count() == lines.count() == 2 * (28 * 144 + 1)
    assert stored_bytes(job) < 20 * lines.count()


def test_processing_job_stores_parkings_small(spark, long_parkings):
    data_dir, job = long_parkings
    hours = jobs.vehicle_processing_job(spark, data_dir)
    assert hours.agg({"parked_ms": "sum"}).first()[0] == (28 * 24 * 60 + 5) * 60_000
    changes = spark.read.text(str(job / "out" / "topics" / "parkings")).count()
    assert changes == 2 * (28 * 144 + 1)
    assert stored_bytes(job) < 20 * changes


def test_processing_streams_store_parkings_small(spark, long_parkings):
    data_dir, job = long_parkings
    hours = jobs.stream_processing_job(spark, data_dir)
    assert hours.count() == 28 * 24
    changes = spark.read.text(str(job / "out" / "topics" / "parkings")).count()
    assert changes > 2 * 28 * 144 - 2
    assert stored_bytes(job) < 20 * changes


@pytest.fixture
def long_trip(spark, tmp_path, monkeypatch):
    """The folder of an event table with a trip of 300 waypoints, and the job's own folder."""
    trip = [(n, "van-1", "north", at(8 + n // 60, n % 60), "LOCATED", A) for n in range(1, 301)]
    events(spark, [(0, "van-1", "north", at(8, 0), "TRIP_START", A), *trip]).write.parquet(
        str(tmp_path / "vehicle_events.parquet"))
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, name: str(tmp_path / "job"))
    return str(tmp_path), tmp_path / "job"


def published_bytes(spark, folder) -> int:
    return spark.read.text(str(folder)).selectExpr("sum(length(value))").first()[0]


def test_several_outputs_are_stored_small(spark, long_trip):
    data_dir, job = long_trip
    assert {r["output"]: r["records"] for r in jobs.multi_output_job(spark, data_dir).collect()} == {
        "events": 301, "rentals": 1, "trips": 301, "errors": 0}
    assert stored_bytes(job) < published_bytes(spark, job / "out" / "topics" / "trips") / 10


def test_published_trip_changelog_is_stored_small(spark, long_trip):
    data_dir, job = long_trip
    assert jobs.trip_updates(spark, data_dir).count() == 301
    assert stored_bytes(job) < published_bytes(spark, job / "topics" / "trips") / 10


def test_events_are_published_from_the_rows_landed_for_trips(spark, long_trip):
    data_dir, job = long_trip
    jobs.multi_output_job(spark, data_dir)
    landed = spark.read.parquet(str(job / "work" / "sequenced_events"))
    # Times and states that follow from other columns would only make the table larger.
    assert landed.columns == [*schemas.EVENT_COLUMNS, "trip_no", "accepted", "error_code"]
    assert spark.read.text(str(job / "out" / "topics" / "events")).count() == landed.count() == 301
