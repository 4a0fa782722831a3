"""Running and windowed counts of rentals and returns."""

from fleetscope import schemas
from fleetscope.operators import counts
from tests.builders import A, B, C, D, at, events


def test_first_rental_counts_one(spark):
    df = events(spark, [(1, "van-1", "north", at(10, 0), schemas.TRIP_START, A)])
    rows = counts.running_counts(df, schemas.TRIP_START).collect()
    assert [(r.provider, r.running_count) for r in rows] == [("north", 1)]


def test_arrival_order_counts_providers_apart(spark):
    # The last record to arrive is the oldest one.
    df = events(spark, [
        (4, "van-1", "north", at(9, 30), schemas.TRIP_START, C),
        (5, "van-2", "north", at(9, 40), schemas.TRIP_START, A),
        (6, "bike-7", "south", at(9, 35), schemas.TRIP_START, B),
        (9, "van-3", "north", at(9, 10), schemas.TRIP_START, A),
    ])
    got = {r.seq: r.running_count for r in counts.running_counts(df, schemas.TRIP_START, "arrival").collect()}
    assert got == {4: 1, 5: 2, 6: 1, 9: 3}
    by_time = {r.seq: r.running_count for r in counts.running_counts(df, schemas.TRIP_START).collect()}
    assert by_time == {9: 1, 4: 2, 5: 3, 6: 1}


def test_replays_counted_once_and_redeliveries_again(spark):
    df = events(spark, [
        (1, "1", "p", at(10, 0), schemas.TRIP_START, A),
        (1, "1", "p", at(10, 0), schemas.TRIP_START, A),
        (2, "1", "p", at(10, 0), schemas.TRIP_START, A),
        (3, "1", None, at(10, 1), schemas.TRIP_START, A),
        (4, "1", "p", None, schemas.TRIP_START, A),
        (5, "1", "p", at(10, 2), "trip_start", A),
    ])
    got = sorted((r.seq, r.running_count) for r in counts.running_counts(df, schemas.TRIP_START).collect())
    assert got == [(1, 1), (2, 2)]
    windows = counts.rentals_by_window(df).collect()
    assert [(w.provider, w.rentals) for w in windows] == [("p", 2)]


def test_positions_on_the_way_are_not_counted(spark):
    day = [("bike-7", schemas.TRIP_START, 7), ("bike-7", schemas.LOCATED, 12), ("bike-7", schemas.TRIP_END, 20),
           ("van-1", schemas.TRIP_START, 21), ("bike-7", schemas.LOCATED, 30), ("van-1", schemas.LOCATED, 33)]
    df = events(spark, [(i, vehicle, "south", at(14, minute), kind, D) for i, (vehicle, kind, minute) in enumerate(day)])
    assert {r.seq: r.running_count for r in counts.running_counts(df, schemas.TRIP_START).collect()} == {0: 1, 3: 2}
    assert {r.seq: r.running_count for r in counts.running_counts(df, schemas.TRIP_END).collect()} == {2: 1}


def test_windows_are_epoch_aligned_and_half_open(spark):
    df = events(spark, [
        (1, "1", "p", at(10, 4, 59, 999), schemas.TRIP_START, A),
        (2, "2", "p", at(10, 5), schemas.TRIP_START, A),
    ])
    got = sorted((r.window_start.minute, r.window_end.minute, r.rentals)
                 for r in counts.rentals_by_window(df).collect())
    assert got == [(0, 5, 1), (5, 10, 1)]


def test_chunked_counts_equal_plain_counts(spark, small_dir):
    from fleetscope.sources.tables import vehicle_events
    ev = vehicle_events(spark, small_dir)
    plain = counts.running_counts(ev, schemas.TRIP_START)
    split = counts.running_counts(ev, schemas.TRIP_START, target_rows=37)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
