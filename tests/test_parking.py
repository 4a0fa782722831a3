"""Parking slices on the 10-minute grid, the changelog and hourly availability."""

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import next_grid_boundary
from fleetscope.operators import parking
from tests.builders import A, at, events, ms_of

MIN = 60 * 1000
HORIZON = ms_of(at(11, 20))


@pytest.mark.parametrize("minutes, resolution, expected", [
    (20, 20, 40), (41, 6, 42), (7, 10, 10), (299, 180, 360), (-1, 10, 0)])
def test_next_grid_boundary(spark, minutes, resolution, expected):
    got = spark.range(1).select(next_grid_boundary(F.lit(minutes * MIN), resolution * MIN)).first()[0]
    assert got == expected * MIN


def test_resolution_of_a_day_or_more_fails():
    with pytest.raises(ValueError):
        next_grid_boundary(None, 25 * 60 * MIN)


def _slices(spark, rows):
    df = events(spark, [(i + 1, "v", "p", t, k, A) for i, (t, k) in enumerate(rows)])
    return parking.parking_slices(df, horizon_ms=HORIZON), df


def _bounds(slices):
    return [((r.start_time.hour, r.start_time.minute),
             None if r.end_time is None else (r.end_time.hour, r.end_time.minute), r.status)
            for r in slices.orderBy("opened_by_seq", "slice_no").collect()]


def _hours(df):
    got = parking.hourly_availability(df, horizon_ms=HORIZON).collect()
    return {r.window_start.hour: r.parked_ms for r in got}


def test_p1_parking_crosses_an_hour(spark):
    slices, df = _slices(spark, [(at(10, 43), schemas.TRIP_END), (at(11, 7), schemas.TRIP_START)])
    assert _bounds(slices) == [((10, 43), (10, 50), "closed"), ((10, 50), (11, 0), "closed"),
                               ((11, 0), (11, 7), "closed")]
    assert _hours(df) == {10: 420000, 11: 1020000}


def test_p2_leaving_on_a_boundary_makes_no_empty_slice(spark):
    slices, df = _slices(spark, [(at(10, 3), schemas.TRIP_END), (at(10, 10), schemas.TRIP_START)])
    assert _bounds(slices) == [((10, 3), (10, 10), "closed")]
    assert _hours(df) == {10: 420000}


def test_p3_second_end_supersedes(spark):
    slices, df = _slices(spark, [(at(10, 3), schemas.TRIP_END), (at(10, 15), schemas.TRIP_END),
                                 (at(10, 18), schemas.TRIP_START)])
    assert _bounds(slices) == [((10, 3), (10, 10), "closed"), ((10, 10), None, "superseded"),
                               ((10, 15), (10, 18), "closed")]
    assert _hours(df) == {10: 600000}


def test_p4_still_parked_at_the_horizon(spark):
    slices, df = _slices(spark, [(at(10, 55), schemas.TRIP_END)])
    assert _bounds(slices) == [((10, 55), (11, 0), "closed"), ((11, 0), (11, 10), "closed"),
                               ((11, 10), (11, 20), "closed"), ((11, 20), None, "open")]
    assert _hours(df) == {10: 0, 11: 1500000}


def test_p5_parking_on_a_boundary(spark):
    slices, df = _slices(spark, [(at(10, 10), schemas.TRIP_END), (at(10, 11), schemas.LOCATED),
                                 (at(10, 12), schemas.TRIP_START)])
    rows = slices.collect()
    assert _bounds(slices) == [((10, 10), (10, 12), "closed")]
    assert rows[0].scheduled_end.minute == 20
    assert _hours(df) == {10: 120000}


def test_p6_never_parked(spark):
    slices, df = _slices(spark, [(at(10, 0), schemas.TRIP_START)])
    assert slices.count() == 0 and parking.hourly_availability(df, horizon_ms=HORIZON).count() == 0


def test_changelog_has_an_open_and_a_closed_row(spark):
    _, df = _slices(spark, [(at(10, 43), schemas.TRIP_END), (at(11, 7), schemas.TRIP_START)])
    rows = parking.parking_updates(df, horizon_ms=HORIZON).collect()
    kinds = sorted((r.slice_no, r.row_kind, r.duration_ms) for r in rows)
    assert kinds == [(0, "closed", 420000), (0, "open", 0), (1, "closed", 600000), (1, "open", 0),
                     (2, "closed", 420000), (2, "open", 0)]


def test_end_to_end_parking(spark):
    from tests.builders import shared_afternoon
    df = shared_afternoon(spark)
    horizon = ms_of(at(14, 20))
    slices = parking.parking_slices(df, horizon_ms=horizon)
    assert slices.filter(F.col("status") == "closed").count() == 2
    assert parking.parking_updates(df, horizon_ms=horizon).count() == 4
    hourly = parking.hourly_availability(df, horizon_ms=horizon).collect()
    assert [(r.parked_ms, r.availability) for r in hourly] == [(540000, 0.15)]


def test_closed_slices_stay_inside_one_cell(spark, odd_dir):
    from fleetscope.sources.tables import vehicle_events
    slices = parking.parking_slices(vehicle_events(spark, odd_dir))
    closed = slices.filter(F.col("status") == "closed")
    bad = closed.filter((F.col("duration_ms") < 0) | (F.col("duration_ms") > 600000)
                        | (F.col("end_time") > F.col("scheduled_end")))
    assert bad.count() == 0


def test_hourly_sums_add_up_to_slice_sums(spark, odd_dir):
    from fleetscope.sources.tables import vehicle_events
    ev = vehicle_events(spark, odd_dir)
    slices = parking.parking_slices(ev)
    total_slices = slices.filter(F.col("provider").isNotNull()).agg(F.sum("duration_ms")).first()[0]
    total_hours = parking.hourly_availability_from_slices(slices).agg(F.sum("parked_ms")).first()[0]
    by_start = parking.hourly_availability_by_slice_start_from_slices(slices).agg(
        F.sum("parked_ms")).first()[0]
    assert total_slices == total_hours == by_start


def test_chunked_parking_equals_plain(spark, odd_dir):
    from fleetscope.sources.tables import vehicle_events
    ev = vehicle_events(spark, odd_dir)
    plain = parking.parking_slices(ev)
    split = parking.parking_slices(ev, target_rows=41)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
