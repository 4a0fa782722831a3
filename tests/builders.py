"""Small event tables built in tests; vehicle ids and providers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetscope import schemas

# Five fixed test places (latitude, longitude).
A = (47.25, 11.40)
B = (47.27, 11.38)
C = (47.26, 11.43)
D = (47.24, 11.41)
E = (47.28, 11.36)


def at(hh: int, mm: int, ss: int = 0, ms: int = 0, day: int = 1) -> dt.datetime:
    """A UTC time on 2024-01-<day>."""
    return dt.datetime(2024, 1, day, hh, mm, ss, ms * 1000)


def ms_of(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def events(spark, rows):
    """rows: (seq, vehicle, provider, time, type, place[, new_state])."""
    data = []
    for row in rows:
        seq, vehicle, provider, time, etype, place = row[:6]
        state = row[6] if len(row) > 6 else None
        loc = None if place is None else {"latitude": place[0], "longitude": place[1]}
        data.append((seq, vehicle, time, provider, loc, etype, state))
    return spark.createDataFrame(data, schemas.VEHICLE_EVENT)


def shared_afternoon(spark):
    """A van and a bike, each rented twice; the second trips are still under way."""
    rows = [
        ("van-1", at(14, 0), schemas.TRIP_START, A), ("bike-7", at(14, 2), schemas.TRIP_START, C),
        ("van-1", at(14, 5), schemas.LOCATED, D), ("bike-7", at(14, 8), schemas.TRIP_END, E),
        ("bike-7", at(14, 9), schemas.TRIP_START, E), ("van-1", at(14, 12), schemas.TRIP_END, B),
        ("van-1", at(14, 20), schemas.TRIP_START, B)]
    return events(spark, [(seq, vehicle, "north", time, kind, place)
                          for seq, (vehicle, time, kind, place) in enumerate(rows, 1)])
