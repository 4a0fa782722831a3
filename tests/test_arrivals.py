"""Streams in arrival order equal plain loops, wherever their input is cut into batches."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators.quality import with_prior_max_time
from fleetscope.streaming import arrivals, batches, fleet_status, open_trips
from fleetscope.streaming import jobs as streams
from fleetscope.streaming.sources import read_stream
from tests.builders import at, events
from tests.compare import spark_rows

GRACE = dt.timedelta(hours=24)
HOUR = dt.timedelta(hours=1)


def made_up_rows(seed: int, n: int = 160) -> list[tuple]:
    """Events of a few vehicles, up to two days out of order, with replays and gaps; one vehicle has most rows."""
    pick = random.Random(seed)
    rows = []
    for seq in range(10, 10 + 2 * n, 2):
        time = at(0, 0) + dt.timedelta(minutes=25 * (seq // 2) - pick.choice([0, 0, 0, 1, 200, 1700, 2900]))
        rows.append((seq, pick.choice(["a", "a", "a", "a", "b", "c"]), pick.choice(["x", "x", "y", None]),
                     pick.choice([time] * 15 + [None]),
                     pick.choice([schemas.TRIP_START, schemas.TRIP_END, schemas.LOCATED, schemas.LOCATED] * 5 + [None]),
                     (float(seq), 1.0)))
        if pick.random() < 0.1:
            rows.append(pick.choice(rows[-20:]))
    return rows


def stream_of(spark, folder, rows, cuts):
    """``rows`` as a stream that delivers them in batches ending at ``cuts``."""
    os.makedirs(folder, exist_ok=True)
    for i, (start, stop) in enumerate(itertools.pairwise([0, *cuts, len(rows)])):
        path = f"{folder}-parts/{i}"
        events(spark, rows[start:stop]).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(f"{path}/{part}", f"{folder}/{i:03d}.parquet")
        os.utime(f"{folder}/{i:03d}.parquet", (1_700_000_000 + i,) * 2)
    return read_stream(spark, folder, schemas.VEHICLE_EVENT, max_files_per_trigger=1)


def valid(rows):
    return [r for r in dict.fromkeys(rows) if r[3] and r[4]]


CUTS = [[], [50], [3, 4, 90, 140]]


@pytest.mark.parametrize("cuts", CUTS)
def test_late_events_equal_a_plain_loop(spark, tmp_path, cuts, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    rows = made_up_rows(1)
    late, hours, latest = {}, {}, None
    for seq, vehicle, provider, time, kind, place in valid(rows):
        behind = max(0, int((latest - dt.timedelta(seconds=30) - time).total_seconds() * 1000)) if latest else 0
        latest = max(latest or time, time)
        if behind:
            late[seq] = behind
        if provider:
            hour = time.replace(minute=0)
            on_time, n_late, most = hours.get((provider, hour), (0, 0, 0))
            hours[provider, hour] = on_time + (not behind), n_late + bool(behind), max(most, behind)
    out = str(tmp_path / "out")
    arrivals.split_late_events(stream_of(spark, str(tmp_path / "in"), rows, cuts), out, str(tmp_path / "c")).awaitTermination()
    assert {r["seq"]: r["lateness_ms"] for r in arrivals.read_late_events(spark, out).collect()} == late
    found = arrivals.lateness_table(spark, out).read().collect()
    assert {(r["provider"], r["window_start"]): (r["on_time"], r["late"], r["max_lateness_ms"]) for r in found} == hours


@pytest.mark.parametrize("cuts", CUTS)
def test_trips_in_arrival_order_equal_a_plain_loop(spark, tmp_path, cuts):
    rows = made_up_rows(2)
    expected, errors, trips, opened = {}, {}, {}, {}
    for seq, vehicle, _, time, kind, place in valid(rows):
        trip = trips.get(vehicle)
        if kind == schemas.TRIP_START and trip or kind == schemas.TRIP_END and not trip:
            errors[seq] = schemas.DUPLICATE_START if trip else schemas.ORPHAN_END
        elif kind == schemas.TRIP_START or trip:
            if not trip:
                opened[vehicle] = opened.get(vehicle, 0) + 1
                trip = trips[vehicle] = [time]
            elif kind == schemas.LOCATED:
                trip.append(time)
            ended = kind == schemas.TRIP_END
            expected[seq] = (vehicle, opened[vehicle], trip[0], time if ended else None, not ended, trip[1:])
            if ended:
                trips[vehicle] = None
    out = str(tmp_path / "out")
    spark.conf.set("fleetscope.chunk.targetRows", "7")
    try:
        arrivals.trips_as_they_arrive(stream_of(spark, str(tmp_path / "in"), rows, cuts), out, str(tmp_path / "c")).awaitTermination()
    finally:
        spark.conf.unset("fleetscope.chunk.targetRows")
    found = open_trips.read_trip_updates(spark, out).collect()
    assert len(found) == len(expected)
    assert {r["seq"]: (r["vehicle_id"], r["trip_no"], r["start_point"]["time"], r["end_point"] and r["end_point"]["time"],
                       r["ongoing"], [w["time"] for w in r["waypoints"]]) for r in found} == expected
    assert {r["seq"]: r["error_code"] for r in open_trips.read_trip_errors(spark, out).collect()} == errors
    assert spark.read.parquet(f"{out}/dead_letter").count() == sum(not (r[3] and r[4]) for r in rows)


@pytest.mark.parametrize("cuts", CUTS)
@pytest.mark.parametrize("due", ["window_end", "event_time"])
def test_rows_later_than_a_day_are_not_counted(spark, tmp_path, cuts, due):
    rows = made_up_rows(3)
    expected, latest = {}, None
    for _, _, provider, time, kind, _ in valid(rows):
        window = time - dt.timedelta(minutes=time.minute % 5)
        end = window + dt.timedelta(minutes=5) if due == "window_end" else time
        if provider and kind == schemas.TRIP_START and not (latest and latest - end > GRACE):
            expected[provider, window] = expected.get((provider, window), 0) + 1
        latest = max(latest or time, time)
    out = str(tmp_path / "out")
    streams.window_counts(stream_of(spark, str(tmp_path / "in"), rows, cuts), schemas.TRIP_START, "rentals", out,
                          str(tmp_path / "c"), due=due).awaitTermination()
    found = streams.read_window_counts(spark, out, "rentals").collect()
    assert {(r["provider"], r["window_start"]): r["rentals"] for r in found} == expected


@pytest.mark.parametrize("cuts", [[], [20, 60, 110]])
def test_fleet_status_does_not_depend_on_order_or_batches(spark, tmp_path, cuts):
    rows = made_up_rows(4)
    vehicles = {}
    for _, vehicle, provider, time, kind, _ in sorted(valid(rows), key=lambda r: (r[3], r[0])):
        last = vehicles.setdefault(vehicle, [None, None, None])
        vehicles[vehicle] = [provider or last[0], last[1] if kind == schemas.LOCATED else kind, time]
    expected = {}
    for provider, kind, time in vehicles.values():
        counts = expected.setdefault(provider, [0, 0, 0, time])
        counts[[schemas.TRIP_START, schemas.TRIP_END, None].index(kind)] += 1
        counts[3] = max(counts[3], time)
    random.Random(5).shuffle(rows)
    arguments = "fleet_status_test", str(tmp_path / "out"), str(tmp_path / "c")
    fleet_status.maintain_fleet_status(spark, stream_of(spark, str(tmp_path / "in"), rows, cuts), *arguments)
    expected = {(p, *counts) for p, counts in expected.items()}
    assert {tuple(r) for r in spark.table("fleet_status_test").collect()} == expected
    # A query that resumes with nothing new shows the same table.
    spark.catalog.dropTempView("fleet_status_test")
    fleet_status.maintain_fleet_status(
        spark, read_stream(spark, str(tmp_path / "in"), schemas.VEHICLE_EVENT), *arguments)
    assert {tuple(r) for r in spark.table("fleet_status_test").collect()} == expected


def test_keyed_tables_keep_their_rows_when_they_are_written_whole(spark, tmp_path):
    table = batches.KeyedTable(spark, str(tmp_path), "k string, n long", ["k"], compact_every=3)
    for batch_id in range(8):
        added = spark.createDataFrame([(None, 1), (f"k{batch_id % 2}", 1)], "k string, n long")
        for _ in range(1 + batch_id % 2):
            # A retried batch replaces itself.
            table.merge(added, batch_id, lambda rows: rows.groupBy("k").sum("n").toDF("k", "n"))
    assert {tuple(r) for r in table.read().collect()} == {(None, 8), ("k0", 4), ("k1", 4)}
    assert {tuple(r) for r in table.read(before=2).collect()} == {(None, 2), ("k0", 1), ("k1", 1)}
    assert len(batches.finished_batches(spark, table.whole)) == 2


def test_scan_in_arrival_order_gives_each_task_one_range(spark):
    rows = [(seq, "a", "x", at(0, 0) + dt.timedelta(minutes=seq * 7 % 31), schemas.LOCATED, None) for seq in range(1000)]
    rows += rows[:20]
    scanned = with_prior_max_time(events(spark, rows), target_rows=100)
    sizes = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 150
    assert spark_rows(scanned) == spark_rows(with_prior_max_time(events(spark, rows)))
