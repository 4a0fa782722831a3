"""Trip statistics and vehicle silences against plain Python over the same rows."""

import pandas as pd

from fleetscope.operators import summaries
from fleetscope.sources.tables import vehicle_events


def _valid(spark, data_dir):
    pdf = vehicle_events(spark, data_dir).toPandas()
    pdf = pdf[pdf.event_time.notna() & pdf.event_type.notna()].drop_duplicates("seq").copy()
    pdf["t"] = (pdf.event_time.astype("int64") // 10**6).astype("int64")
    return pdf.sort_values(["vehicle_id", "t", "seq"])


def test_vehicle_silences_match_a_plain_loop(spark, odd_dir):
    pdf = _valid(spark, odd_dir)
    want = {}
    for vid, g in pdf.groupby("vehicle_id"):
        ts = g.t.tolist()
        best = (0, None, None)
        for a, b in zip(ts, ts[1:]):
            if b - a > best[0]:
                best = (b - a, a, b)
        want[vid] = (len(ts), best[0], best[1])
    for target in (None, 29):
        got = summaries.vehicle_silences(vehicle_events(spark, odd_dir), target_rows=target).collect()
        have = {r.vehicle_id: (r.events, r.longest_gap_ms,
                               None if r.gap_start is None else int(pd.Timestamp(r.gap_start).value // 10**6))
                for r in got}
        assert have == want


def test_trip_statistics_match_a_plain_loop(spark, small_dir):
    pdf = _valid(spark, small_dir)
    trips = []
    for vid, g in pdf.groupby("vehicle_id"):
        prev, start, wps = None, None, 0
        for r in g.itertuples():
            in_trip = prev == "TRIP_START"
            if r.event_type == "TRIP_START" and not in_trip:
                start, wps = (r.t, r.provider), 0
            elif r.event_type == "LOCATED" and in_trip:
                wps += 1
            elif r.event_type == "TRIP_END" and in_trip:
                trips.append((start[1], start[0], r.t - start[0], wps))
            if r.event_type in ("TRIP_START", "TRIP_END"):
                prev = r.event_type
    df = pd.DataFrame(trips, columns=["provider", "t", "d", "w"]).dropna(subset=["provider"])
    df["day"] = pd.to_datetime(df.t, unit="ms").dt.date
    want = {(p, day): (len(g), int(g.d.sum()), int(g.d.min()), int(g.d.max()), int(g.w.sum()))
            for (p, day), g in df.groupby(["provider", "day"])}
    got = summaries.trip_statistics(vehicle_events(spark, small_dir)).collect()
    have = {(r.provider, r.day): (r.finished_trips, r.total_duration_ms, r.min_duration_ms,
                                  r.max_duration_ms, r.waypoints) for r in got}
    assert have == want
