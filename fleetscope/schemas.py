"""Fixed schemas and vocabulary of the fleet data model.

Nothing is inferred from data: events, trips, parking slices and published
records all have the explicit types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types a vehicle sends, and the states it reports after an event.
TRIP_START = "TRIP_START"
TRIP_END = "TRIP_END"
LOCATED = "LOCATED"
EVENT_TYPES = (TRIP_START, TRIP_END, LOCATED)

ON_TRIP = "ON_TRIP"
AVAILABLE = "AVAILABLE"
UNKNOWN = "UNKNOWN"
VEHICLE_STATES = (ON_TRIP, AVAILABLE, UNKNOWN)

# Trip sequence errors and their fixed messages.
DUPLICATE_START = "DUPLICATE_START"
ORPHAN_END = "ORPHAN_END"
DUPLICATE_START_MESSAGE = "Trip start detected though a trip is still ongoing"
ORPHAN_END_MESSAGE = "Trip end detected though NO trip is ongoing"

# Parking slice status.
CLOSED = "closed"
SUPERSEDED = "superseded"
OPEN = "open"

# Output labels; each one is also the name of its topic, in lower case.
LABELS = ("Events", "Rentals", "Returns", "Trips", "Parkings", "Availability")

# Default grid resolution for parking slices and the watermark delay of the
# streaming jobs.
PARKING_RESOLUTION_MS = 10 * 60 * 1000
HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS
WATERMARK_DELAY_MS = 30 * 1000
WINDOW_GRACE_MS = DAY_MS

LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

POINT = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("location", LOCATION),
])

VEHICLE_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("provider", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("event_type", T.StringType()),
    T.StructField("new_state", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in VEHICLE_EVENT.fields]

TOPIC_MESSAGE = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# JSON payload of one vehicle event on the events topic. Every field is read
# as raw JSON text first so that the decoder can tell a missing field from a
# field of the wrong type.
EVENT_PAYLOAD_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("newState", T.StringType()),
])

# JSON payload of one published parking record: key f0, slice f1.
PARKING_PAYLOAD_RAW = T.StructType([
    T.StructField("f0", T.StringType()),
    T.StructField("f1", T.StringType()),
])

PARKING_SLICE_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("scheduledEnd", T.StringType()),
    T.StructField("parkingDurationMillis", T.StringType()),
    T.StructField("availability", T.StringType()),
])

LOCATION_RAW = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])
