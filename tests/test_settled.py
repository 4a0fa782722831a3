"""Streams behind a watermark and counts without one give the same results wherever their input is cut."""

import datetime as dt

import pytest

from fleetscope import schemas
from fleetscope.operators import counts, trips
from fleetscope.streaming import counting, open_trips
from tests.builders import A, at, events
from tests.compare import spark_rows
from tests.test_arrivals import made_up_rows, stream_of

START, END, LOCATED = schemas.TRIP_START, schemas.TRIP_END, schemas.LOCATED
DELAY_MS = 3_600_000


def punctual(rows):
    """Those rows that no batch border can make late, as they are at most an hour behind."""
    kept, latest = [], at(0, 0)
    for row in rows:
        if row[3] is None or row[3] > latest - dt.timedelta(milliseconds=DELAY_MS):
            latest = max(latest, row[3] or latest)
            kept.append(row)
    return kept


def test_a_large_vehicle_costs_the_others_no_shuffle_by_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetscope.operators.sequence.VEHICLE_ROWS", 100)
    rows = [(n, "van-1", "north", at(8 + n // 60, n % 60), (START, LOCATED, END)[n % 3], A) for n in range(299)]
    rows += [(1000 + n, f"bike-{n // 3}", "north", at(9, n % 3), (START, LOCATED, END)[n % 3], A) for n in range(29)]
    vehicles = open_trips.OpenTrips(spark, str(tmp_path))
    parts = vehicles.continued(events(spark, rows), "time", 0)
    others, large = parts
    assert {r["vehicle_id"] for r in large.select("vehicle_id").distinct().collect()} == {"van-1"}
    updates = trips.trip_updates_from(others)
    assert len(updates.collect()) == 29  # The plan is final once it has run.
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("InMemoryTableScan")[0]
    vehicles.write(parts, 0)
    kept = {r["vehicle_id"]: (r["trips"], sorted(e["seq"] for e in r["open_events"])) for r in vehicles.vehicles.read().collect()}
    assert kept == {"van-1": (100, [297, 298]), "bike-9": (1, [1027, 1028])} | {f"bike-{n}": (1, []) for n in range(9)}


@pytest.mark.parametrize("cuts", [[], [3, 90]])
def test_running_counts_equal_the_batch_counts(spark, tmp_path, cuts):
    rows = made_up_rows(4)
    rows = rows + rows[5:40]  # replays of early events at the end
    out = str(tmp_path / "out")
    counting.running_counts(stream_of(spark, str(tmp_path / "in"), rows, cuts), out, str(tmp_path / "c")).awaitTermination()
    got = counting.read_running_counts(spark, out)
    assert spark_rows(got) == spark_rows(counts.running_counts_by_kind(events(spark, rows), "arrival").select(got.columns))


def test_every_seen_seq_is_known_again(spark, tmp_path):
    seqs = [-40_000, -1, 0, 1, 7, 8, 32_768, 32_769, 1 << 40]
    table = lambda values: spark.createDataFrame([(v,) for v in values], "seq long")
    seen = counting.SeenSeqs(spark, str(tmp_path))
    seen.write(table(seqs[::2]), 0)
    seen.write(table(seqs[1:3]), 1)
    left = {r.seq for r in seen.unseen(table(seqs + seqs), 2).collect()}
    assert left == set(seqs) - set(seqs[::2]) - set(seqs[1:3])
