"""A single event replayed many times must not change results nor land in one task."""

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import counts, parking, quality
from fleetscope.operators.chunks import plan_chunks, plan_global_chunks
from fleetscope.operators.sequence import sequenced_events
from tests.builders import A, B, at, events

BASE = [(1, "v", "p", at(10, 0), schemas.TRIP_END, A),
        (2, "v", "p", at(10, 30), schemas.TRIP_START, B),
        (3, "w", "p", at(10, 5), schemas.TRIP_START, A),
        (4, "w", "p", at(10, 7), schemas.LOCATED, B)]


def _flooded(spark, copies=500):
    # Seq 2 arrives 500 more times, as if one landing batch were replayed over and over.
    return events(spark, BASE + [BASE[1]] * copies)


def test_a_replay_flood_is_removed_before_chunking(spark):
    flooded = _flooded(spark).select("seq", "vehicle_id", "event_time")
    keyed = plan_chunks(flooded, ["vehicle_id"], "seq", target_rows=50)
    assert keyed.df.count() == len(BASE)
    whole = plan_global_chunks(flooded, "seq", target_rows=50)
    assert whole.df.count() == len(BASE)


def test_results_do_not_change_with_a_replay_flood(spark):
    clean, flooded = events(spark, BASE), _flooded(spark)
    for fn in (lambda d: sequenced_events(d, target_rows=50).select("seq", "trip_no", "state"),
               lambda d: parking.parking_slices(d, target_rows=50),
               lambda d: counts.running_counts(d, schemas.TRIP_START, target_rows=50),
               lambda d: quality.late_events(d, target_rows=50)):
        a, b = fn(clean), fn(flooded)
        assert a.count() == b.count()
        assert a.subtract(b).count() == 0


def test_small_keys_need_no_estimate_of_their_replays(spark, monkeypatch):
    def estimate(*_):
        raise AssertionError("an estimate takes kilobytes for each of the keys")

    monkeypatch.setattr(F, "approx_count_distinct", estimate)
    rows = spark.range(100).selectExpr("id AS seq", "id % 50 AS trip_no")
    assert not plan_chunks(rows, ["trip_no"], "seq", target_rows=10).split
