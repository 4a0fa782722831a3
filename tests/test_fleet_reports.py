"""Stays, utilization, delays and distances: hand-made cases, and the same results however the work is split."""

import datetime as dt

import pytest

from fleetscope import schemas
from fleetscope.operators import delays, distances, flows, stays, utilization
from fleetscope.operators.sequence import sequenced_events
from fleetscope.sources.decode import decode_parkings
from fleetscope.sources.tables import event_messages, parking_messages, vehicle_events
from tests.builders import A, B, at, events
from tests.compare import spark_rows

START, END, LOCATED = schemas.TRIP_START, schemas.TRIP_END, schemas.LOCATED
SLICE = "vehicle_id string, start_time timestamp, end_time timestamp, provider string"


def slices(spark, *rows):
    return spark.createDataFrame([("van", *row) for row in rows], SLICE)


def test_slices_join_into_a_stay_over_midnight_whatever_their_order(spark):
    records = slices(spark, (at(0, 0, day=2), at(0, 4, day=2), None), (at(23, 50), at(0, 0, day=2), "north"),
                     (at(23, 43), None, None), (at(23, 43), at(23, 50), None), (at(23, 50), None, None))
    [stay] = stays.parking_stays(records).collect()
    assert tuple(stay) == ("van", at(23, 43), at(0, 4, day=2), "north", 3, 21 * 60_000)


def test_a_slice_that_ended_early_or_a_gap_ends_the_stay(spark):
    records = slices(spark, (at(9, 3), at(9, 7), "north"), (at(9, 10), None, "north"), (at(9, 30), None, "north"))
    got = stays.parking_stays(records).orderBy("start_time").collect()
    assert [(r.start_time, r.end_time, r.slices, r.parked_ms) for r in got] == [
        (at(9, 3), at(9, 7), 1, 4 * 60_000), (at(9, 10), None, 1, None), (at(9, 30), None, 1, None)]


@pytest.mark.parametrize("day_ms", [1, 600_000, 7_200_000])
def test_stays_do_not_depend_on_where_days_are_cut(spark, odd_dir, day_ms):
    parkings = decode_parkings(parking_messages(spark, odd_dir))
    assert spark_rows(stays.parking_stays(parkings, day_ms=day_ms)) == spark_rows(stays.parking_stays(parkings))


def test_time_is_divided_among_the_hours_it_overlaps(spark):
    rows = [(1, "van", "north", at(8, 30), START, A), (2, "van", "north", at(8, 45), END, B),
            (3, "van", None, at(11, 15), START, B), (4, "bike", "south", at(12, 0), LOCATED, A)]
    got = utilization.fleet_utilization(events(spark, rows)).orderBy("window_start").collect()
    minute = 60_000
    assert [(r.window_start, r.on_trip_ms, r.parked_ms) for r in got] == [
        (at(8, 0), 15 * minute, 15 * minute), (at(9, 0), 0, 60 * minute), (at(10, 0), 0, 60 * minute),
        (at(11, 0), 0, 15 * minute)]
    assert got[0].utilization == 0.5


def test_percentiles_are_delays_that_occur(spark):
    counts = spark.createDataFrame(
        [(None, 0, -5, 1), (None, 0, 10, 1), ("north", 0, 1, 18), ("north", 0, 40_000, 1), ("north", 0, 90_000, 1),
         ("north", 1, None, 2)], "provider string, hour long, delay_ms long, records long")
    got = {(r.provider, r.window_start): tuple(r)[2:] for r in delays.delays_per_hour(counts).collect()}
    first, second = dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 1)
    assert got == {(None, first): (2, 0, -5, 10, 10), ("north", first): (20, 2, 1, 40_000, 90_000),
                   ("north", second): (2, 0, None, None, None)}


def test_delays_do_not_depend_on_the_width_of_ranges(spark, odd_dir):
    counts = delays.delay_counts(event_messages(spark, odd_dir)).cache()
    assert spark_rows(delays.delays_per_hour(counts, range_ms=3)) == spark_rows(delays.delays_per_hour(counts))


def test_jumps_add_no_distance(spark):
    degree = 111.1949266  # km on the equator
    rows = [(1, "van", "north", at(8, 0), START, (0.0, 0.0)), (2, "van", "north", at(9, 0), LOCATED, (0.0, 1.0)),
            (3, "van", "north", at(9, 30), LOCATED, None), (4, "van", "north", at(10, 0), LOCATED, (0.0, 3.0)),
            (5, "van", "north", at(10, 0), LOCATED, (0.0, 3.1)), (6, "van", "north", at(11, 0), END, (0.0, 3.1)),
            (7, "van", "north", at(12, 0), START, None), (8, "van", "north", at(12, 1), END, A),
            (9, "van", "north", at(13, 0), START, A)]
    got = distances.trip_distances(events(spark, rows)).orderBy("trip_no").collect()
    assert [(r.trip_no, r.duration_ms, r.jumps) for r in got] == [(1, 3 * schemas.HOUR_MS, 2), (2, 60_000, 0)]
    assert got[0].distance_km == pytest.approx(degree) and got[1].distance_km == 0


def test_distances_are_the_same_in_small_chunks(spark, odd_dir):
    seq = sequenced_events(vehicle_events(spark, odd_dir)).cache()
    whole, cut = (spark_rows(distances.trip_distances_from(seq, target_rows=n)) for n in (None, 2))
    assert cut == whole


def test_utilization_is_the_same_in_small_chunks(spark, odd_dir):
    rows = vehicle_events(spark, odd_dir)
    assert spark_rows(utilization.fleet_utilization(rows, target_rows=7)) == spark_rows(utilization.fleet_utilization(rows))


def test_parked_vehicles_are_counted_over_quiet_days_and_changes_at_one_moment(spark):
    rows = [(1, "van", "x", at(8, 0), END, A), (2, "bike", "x", at(9, 0), END, A), (3, "van", "x", at(9, 0), START, A),
            (4, "car", "x", at(10, 0, day=4), END, A), (5, "car", None, at(12, 0, day=4), LOCATED, A)]
    got = flows.peak_parked_vehicles(events(spark, rows)).orderBy("day").collect()
    assert [(r.day.day, r.peak, r.peak_from) for r in got] == [
        (1, 1, at(8, 0)), (2, 1, at(0, 0, day=2)), (3, 1, at(0, 0, day=3)), (4, 2, at(10, 0, day=4))]
