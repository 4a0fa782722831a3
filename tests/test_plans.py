"""Shape of the physical plans: JVM-only batch jobs, pushed-down scans, few shuffles."""

import re

import pytest

from fleetscope import jobs

BATCH_JOBS = [
    "running_rentals", "running_counts_arrival_order", "rentals_by_window", "decode_events",
    "decode_parkings", "duplicate_deliveries", "event_quality_summary", "late_events",
    "new_state_mismatches", "trip_waypoints", "trip_updates", "trip_errors", "vehicle_states",
    "parking_updates", "hourly_availability", "hourly_availability_by_slice_start",
    "provider_daily_summary", "vehicle_activity_summary", "trip_statistics", "vehicle_silences",
    "parking_hotspots", "active_vehicles_per_hour",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_windows_are_partitioned(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # Every window names a partition; the only keyed-by-constant window is the
    # arrival-order scan, whose key is a seq-range chunk.
    for match in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert match.group(1).strip() != ""


def test_hourly_availability_reads_only_what_it_needs(spark, small_dir):
    df = jobs.hourly_availability(spark, small_dir)
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(event_type), In(event_type, [TRIP_END,TRIP_START])]" in formatted
    assert "new_state" not in formatted.split("ReadSchema:")[1].split("\n")[0]


def test_parking_needs_one_big_shuffle(spark, small_dir):
    plan = plan_of(jobs.hourly_availability(spark, small_dir))
    shuffles = re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)
    # One exchange by vehicle for the ordered scan, one small one for the
    # map-side-combined hourly sums.
    assert len(shuffles) == 2
    assert sorted(s.split("(")[1].split("#")[0] for s in shuffles) == ["provider", "vehicle_id"]
