"""The trip state machine: trips, waypoints, changelog, errors and states."""

from fleetscope import schemas
from fleetscope.operators import trips
from fleetscope.operators.sequence import sequenced_events, sequenced_parts
from tests.builders import A, B, C, D, at, events, shared_afternoon


def _trips(df):
    return {(r.vehicle_id, r.trip_no): r for r in trips.trips(df).collect()}


def test_start_opens_an_ongoing_trip(spark):
    got = _trips(events(spark, [(1, "1", "provider_1", at(10, 0), schemas.TRIP_START, A)]))
    trip = got[("1", 1)]
    assert trip.ongoing and trip.end_point is None
    assert (trip.start_point.location.latitude, trip.start_point.location.longitude) == A


def test_end_closes_the_trip(spark):
    got = _trips(events(spark, [(1, "1", "provider_1", at(10, 0), schemas.TRIP_START, A),
                                (2, "1", "provider_1", at(10, 5), schemas.TRIP_END, B)]))
    trip = got[("1", 1)]
    assert not trip.ongoing and trip.end_point.location.latitude == B[0]


def test_orphan_end_is_an_error(spark):
    df = events(spark, [(1, "1", "provider_1", at(10, 0), schemas.TRIP_END, B)])
    errors = trips.trip_errors(df).collect()
    assert [(e.error_code, e.message) for e in errors] == [
        (schemas.ORPHAN_END, schemas.ORPHAN_END_MESSAGE)]
    assert trips.trips(df).count() == 0


def test_duplicate_start_keeps_the_first(spark):
    df = events(spark, [(1, "1", "p", at(10, 0), schemas.TRIP_START, A),
                        (2, "1", "p", at(10, 1), schemas.TRIP_START, B),
                        (3, "1", "p", at(10, 2), schemas.TRIP_END, C)])
    got = _trips(df)
    assert len(got) == 1 and got[("1", 1)].start_point.location.latitude == A[0]
    assert trips.trip_updates(df).count() == 2
    assert [e.error_code for e in trips.trip_errors(df).collect()] == [schemas.DUPLICATE_START]


def test_waypoints_grow_in_the_changelog(spark):
    df = events(spark, [(1, "1", "p", at(10, 0), schemas.TRIP_START, A),
                        (2, "1", "p", at(10, 1), schemas.LOCATED, B),
                        (3, "1", "p", at(10, 2), schemas.LOCATED, C),
                        (4, "1", "p", at(10, 3), schemas.TRIP_END, D),
                        (5, "1", "p", at(10, 4), schemas.LOCATED, A)])
    sizes = [len(r.waypoints) for r in trips.trip_updates(df).orderBy("seq").collect()]
    assert sizes == [0, 1, 2, 2]
    numbered = [(w.waypoint_no, w.seq) for w in trips.trip_waypoints(df).orderBy("waypoint_no").collect()]
    assert numbered == [(1, 2), (2, 3)]


def test_located_while_idle_is_unknown(spark):
    df = events(spark, [(1, "1", "p", at(10, 0), schemas.LOCATED, A)])
    assert [s.state for s in trips.vehicle_states(df).collect()] == [schemas.UNKNOWN]
    assert trips.trips(df).count() == 0 and trips.trip_errors(df).count() == 0


def test_end_to_end_trips(spark):
    df = shared_afternoon(spark)
    assert trips.trip_updates(df).count() == 7
    assert trips.trip_errors(df).count() == 0
    got = trips.trips(df).collect()
    assert sum(1 for t in got if not t.ongoing) == 2 and sum(1 for t in got if t.ongoing) == 2


def test_arrival_order_follows_seq(spark):
    # The end is older than the start but arrives after it.
    df = events(spark, [(1, "1", "p", at(10, 5), schemas.TRIP_START, A),
                        (2, "1", "p", at(10, 0), schemas.TRIP_END, B)])
    assert trips.trips(df, order="arrival").filter("not ongoing").count() == 1
    assert trips.trips(df).filter("ongoing").count() == 1


def test_control_totals_hold(spark, odd_dir):
    """starts = opened trips + duplicate starts; ends = finished trips + orphan ends."""
    from pyspark.sql import functions as F
    from fleetscope.sources.tables import vehicle_events
    seq = sequenced_events(vehicle_events(spark, odd_dir))
    t = seq.agg(
        F.sum((F.col("event_type") == schemas.TRIP_START).cast("int")).alias("starts"),
        F.sum((F.col("event_type") == schemas.TRIP_END).cast("int")).alias("ends"),
        F.sum((F.col("error_code") == schemas.DUPLICATE_START).cast("int")).alias("dup"),
        F.sum((F.col("error_code") == schemas.ORPHAN_END).cast("int")).alias("orphan")).first()
    built = trips.trips_from(seq).agg(F.count("*").alias("n"),
                                      F.sum((~F.col("ongoing")).cast("int")).alias("done")).first()
    assert t.starts == built.n + t.dup
    assert t.ends == built.done + t.orphan


def test_chunked_state_machine_equals_plain(spark, odd_dir):
    from fleetscope.sources.tables import vehicle_events
    ev = vehicle_events(spark, odd_dir)
    cols = ["seq", "in_trip", "trip_no", "error_code", "accepted", "state"]
    for order in ("time", "arrival"):
        plain = sequenced_events(ev, order).select(*cols)
        split = sequenced_events(ev, order, target_rows=53).select(*cols)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_a_large_vehicle_costs_the_others_no_further_shuffle(spark):
    rows = [(n, "van-1", "north", at(8 + n // 60, n % 60), ("TRIP_START", "LOCATED", "TRIP_END")[n % 3], A) for n in range(300)]
    rows += [(1000 + n, f"bike-{n // 3}", "north", at(9, n % 3), ("TRIP_START", "LOCATED", "TRIP_END")[n % 3], A) for n in range(30)]
    others, large = sequenced_parts(events(spark, rows), target_rows=100)
    assert [r["vehicle_id"] for r in large.select("vehicle_id").distinct().collect()] == ["van-1"]
    updates = trips.trip_updates_from(others)
    assert updates.count() == 30
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert trips.trip_updates_from(large).filter("not ongoing").count() == 100
