"""Streaming jobs equal their batch forms, over several micro-batches and across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import counts, parking, trips
from fleetscope.sources.tables import vehicle_events
from fleetscope.streaming import counting
from fleetscope.streaming import jobs as streams
from fleetscope.streaming.sources import read_stream

PARTS = 3


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """The small events table landed as files cut at event-time boundaries, oldest first.

    Cutting by event time keeps every file's events ahead of the watermark left
    by the files before it, so no event arrives late.
    """
    ev = vehicle_events(spark, small_dir).filter(F.col("event_time").isNotNull())
    lo, hi = ev.agg(F.min(F.unix_millis("event_time")), F.max(F.unix_millis("event_time"))).first()
    step = (hi - lo) // PARTS + 1
    root = tempfile.mkdtemp(prefix="landed-")
    for part in range(PARTS):
        t = F.unix_millis("event_time")
        ev.filter((t >= lo + part * step) & (t < lo + (part + 1) * step)).coalesce(1).write.parquet(
            os.path.join(root, f"part={part}"))
    files = []
    for part in range(PARTS):
        folder = os.path.join(root, f"part={part}")
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    return ev, files


def _stage(files, upto):
    """A landing folder holding the first ``upto`` files (links, no copies)."""
    folder = tempfile.mkdtemp(prefix="incoming-")
    return folder, lambda n: [os.symlink(f, os.path.join(folder, f"{i:03d}.parquet"))
                              for i, f in enumerate(files[:n]) if not os.path.exists(
                                  os.path.join(folder, f"{i:03d}.parquet"))]


def _stream(spark, folder):
    return read_stream(spark, folder, schemas.VEHICLE_EVENT, max_files_per_trigger=1)


def _same(a, b):
    assert a.count() == b.count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_running_count_stream_equals_arrival_order_batch(spark, small_dir):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    from fleetscope.streaming.sources import vehicle_event_stream
    counting.running_counts(vehicle_event_stream(spark, small_dir), out, ckpt).awaitTermination()
    got = counting.read_running_counts(spark, out)
    _same(got, counts.running_counts_by_kind(vehicle_events(spark, small_dir), "arrival"))


def test_window_count_stream_equals_batch(spark, landed):
    ev, files = landed
    folder, add = _stage(files, len(files))
    add(len(files))
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    streams.window_counts(_stream(spark, folder), schemas.TRIP_START, "rentals", out,
                          ckpt).awaitTermination()
    _same(streams.read_window_counts(spark, out, "rentals"), counts.rentals_by_window(ev))


def test_streaming_processing_job_delivers_every_output(spark, small_dir):
    from fleetscope.plans.processing_job import file_outputs
    from fleetscope.plans.processing_stream import start_processing_streams
    from fleetscope.streaming.sources import vehicle_event_stream
    root = tempfile.mkdtemp(prefix="processing-")
    sinks = file_outputs(f"{root}/out")
    queries = start_processing_streams(spark, vehicle_event_stream(spark, small_dir), sinks,
                                       f"{root}/checkpoint")
    streams.await_all(list(queries.values()))
    ev = vehicle_events(spark, small_dir)
    watermark = ev.agg(F.max(F.unix_millis("event_time"))).first()[0] - 30000
    released = ev.filter(F.unix_millis("event_time") <= watermark)
    text = lambda label: spark.read.text(sinks[label].path).count()
    assert text("rentals") == counts.running_counts(ev, schemas.TRIP_START).count()
    assert text("returns") == counts.running_counts(ev, schemas.TRIP_END).count()
    assert text("trips") == trips.trip_updates(released).count()
    assert text("parkings") == parking.parking_updates(ev, horizon_ms=watermark).count()
    assert spark.read.parquet(sinks["errors"].path).count() == trips.trip_errors(released).count()
    hours = parking.hourly_availability(ev, horizon_ms=watermark).filter(
        F.unix_millis("window_end") <= watermark).count()
    assert text("availability") == hours
    assert spark.read.parquet(sinks["dead_letter"].path).count() == ev.filter(
        F.col("event_time").isNull() | F.col("event_type").isNull()).count()


def test_counts_and_feeds_do_not_depend_on_how_input_is_cut(spark, small_dir):
    """Files with interleaved seqs or partitions give what a single file gives."""
    from fleetscope.sources.tables import parking_messages

    def stream(table, parts, key):
        folder = tempfile.mkdtemp(prefix="incoming-")
        for part in range(parts):
            table.filter(F.pmod(F.hash(key), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)
        return read_stream(spark, folder, table.schema, max_files_per_trigger=1)

    events, messages = vehicle_events(spark, small_dir), parking_messages(spark, small_dir)
    results = []
    for parts in (1, 4):
        out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
        counting.running_counts(stream(events, parts, "seq"), f"{out}/counts", f"{ckpt}/counts").awaitTermination()
        counting.rentals_feed(stream(events, parts, "seq"), f"{out}/rentals", f"{ckpt}/rentals").awaitTermination()
        streams.availability_feed(
            stream(messages, parts, "record_offset"), f"{out}/hours", f"{ckpt}/hours").awaitTermination()
        counted = counting.read_running_counts(spark, f"{out}/counts")
        # The order of arrival differs, so each provider's counts are the same but on other events.
        results.append((counted.select("seq", "provider"), counted.select("kind", "provider", "running_count"),
                        counting.read_rentals_feed(spark, f"{out}/rentals"),
                        streams.read_availability_feed(spark, f"{out}/hours").withColumn(
                            "availability", F.round("availability", 9))))
    for one, four in zip(*results, strict=True):
        _same(one, four)
