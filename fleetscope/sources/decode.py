"""Decoding raw topic records into typed rows.

Payloads are parsed once into Spark's VARIANT type, which keeps JSON token
types: a truncated record, an array or a bare string is not an object, and an
event time sent as text is not a number. Field names match case-sensitively
and unknown fields (battery, firmware, diagnostics, ...) are ignored.

Event records that fail are kept with the first reason that applies, so the
same pass feeds both the landed event table and a dead-letter table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.columns import evaluate_once, spread
from fleetscope.functions.time import from_epoch_ms

# Rejection reasons for event records, in the order they are checked.
NULL_PAYLOAD = "null_payload"
NOT_JSON = "not_json"
MISSING_ID = "missing_id"
BAD_EVENT_TIME = "bad_event_time"
BAD_TYPE = "bad_type"
BAD_STATE = "bad_state"

# Timestamps count microseconds in 64 bits.
MAX_EPOCH_MS = (2 ** 63 - 1) // 1000

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_WHOLE_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _json_type(v: Column, path: str | None = None) -> Column:
    """JSON type name of the value at ``path`` (``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(v if path is None else _field(v, path))


def _is_object(v: Column, path: str | None = None) -> Column:
    return F.coalesce(_json_type(v, path).startswith("OBJECT"), F.lit(False))


def _is_number(type_col: str) -> Column:
    return F.coalesce(F.col(type_col).rlike(_NUMBER_TYPES), F.lit(False))


def _string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _parsed_payload() -> Column:
    """The payload as the first element of a JSON array that ends with ``true``.

    The parser stops after the first value of a text. Inside an array, anything
    that follows the payload breaks the array or adds elements to it.
    """
    return F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(",true]")))


def _object_payload() -> Column:
    """The payload text is exactly one JSON object."""
    alone = F.try_variant_get("_v", "$[1]", "boolean") & _field(F.col("_v"), "$[2]").isNull()
    return F.coalesce(_is_object(F.col("_v"), "$[0]") & alone, F.lit(False))


def _fits_timestamp(ms: Column) -> Column:
    return F.coalesce(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.lit(False))


def _timestamp(ms: Column) -> Column:
    """The time of epoch milliseconds; null if a timestamp cannot hold it."""
    return F.when(_fits_timestamp(ms), from_epoch_ms(ms))


def _typed_fields(parsed: DataFrame, prefix: str, fields: dict[str, str]) -> DataFrame:
    """Add the JSON type (``_t_<name>``) and value (``_x_<name>``) of each field, once each.

    Later projections read these columns instead of re-evaluating the variant
    lookups, which keeps the per-record cost to one lookup per field.
    """
    v = F.col("_v")
    cols = []
    for name, spark_type in fields.items():
        path = f"{prefix}.{name}"
        cols.append(_json_type(v, path).alias(f"_t_{name}"))
        cols.append(F.try_variant_get(v, path, spark_type).alias(f"_x_{name}"))
    return parsed.select("*", *cols)


def _location_from(prefix: str) -> Column:
    """struct<latitude, longitude> from typed columns; null unless the value was an object."""
    lat = F.when(_is_number(f"_t_{prefix}latitude"), F.col(f"_x_{prefix}latitude"))
    lon = F.when(_is_number(f"_t_{prefix}longitude"), F.col(f"_x_{prefix}longitude"))
    is_obj = F.coalesce(F.col(f"_t_{prefix}location").startswith("OBJECT"), F.lit(False))
    return F.when(is_obj, F.struct(lat.alias("latitude"), lon.alias("longitude")))


EVENT_FIELDS = {"id": "string", "eventTime": "bigint", "provider": "string", "type": "string",
                "newState": "string", "location": "variant"}


def event_records(messages: DataFrame) -> DataFrame:
    """Decode every event record and attach the first rejection reason, if any.

    Columns: topic_partition, record_offset, record_time, payload, reason, and
    the event columns vehicle_id, event_time, provider, location, event_type,
    new_state (meaningful when reason is null).
    """
    parsed = spread(messages).select("topic_partition", "record_offset", "record_time", "payload",
                                     _parsed_payload().alias("_v"))
    typed = _typed_fields(parsed, "$[0]", EVENT_FIELDS)
    typed = typed.select("*", *[
        c.alias(f"_{a}") for a, c in (
            ("t_latitude", _json_type(F.col("_v"), "$[0].location.latitude")),
            ("x_latitude", F.try_variant_get(F.col("_v"), "$[0].location.latitude", "double")),
            ("t_longitude", _json_type(F.col("_v"), "$[0].location.longitude")),
            ("x_longitude", F.try_variant_get(F.col("_v"), "$[0].location.longitude", "double")),
            ("is_obj", _object_payload()))])
    typed = evaluate_once(typed.drop("_v"))
    id_ok = (F.col("_t_id") == "STRING") & (F.col("_x_id") != "")
    time_ok = F.col("_t_eventTime").rlike(_WHOLE_NUMBER_TYPES) & _fits_timestamp(F.col("_x_eventTime"))
    type_ok = (F.col("_t_type") == "STRING") & F.col("_x_type").isin(*schemas.EVENT_TYPES)
    state_ok = (F.col("_t_newState").isNull() | (F.col("_t_newState") == "VOID")
                | ((F.col("_t_newState") == "STRING")
                   & F.col("_x_newState").isin(*schemas.VEHICLE_STATES)))
    reason = (F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
              .when(~F.col("_is_obj"), F.lit(NOT_JSON))
              .when(~F.coalesce(id_ok, F.lit(False)), F.lit(MISSING_ID))
              .when(~F.coalesce(time_ok, F.lit(False)), F.lit(BAD_EVENT_TIME))
              .when(~F.coalesce(type_ok, F.lit(False)), F.lit(BAD_TYPE))
              .when(~F.coalesce(state_ok, F.lit(False)), F.lit(BAD_STATE)))
    return typed.select(
        "topic_partition", "record_offset", "record_time", "payload",
        reason.alias("reason"),
        F.col("_x_id").alias("vehicle_id"),
        _timestamp(F.col("_x_eventTime")).alias("event_time"),
        F.col("_x_provider").alias("provider"),
        _location_from("").alias("location"),
        F.col("_x_type").alias("event_type"),
        F.col("_x_newState").alias("new_state"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Accepted event records as typed vehicle events, republished copies included.

    Columns: topic_partition, record_offset, vehicle_id, event_time, provider,
    location, event_type, new_state.
    """
    return event_records(messages).filter(F.col("reason").isNull()).select(
        "topic_partition", "record_offset", "vehicle_id", "event_time", "provider", "location",
        "event_type", "new_state")


def quarantine_events(messages: DataFrame) -> DataFrame:
    """Rejected event records with their first reason and the unchanged payload.

    Columns: topic_partition, record_offset, reason, payload.
    """
    return event_records(messages).filter(F.col("reason").isNotNull()).select(
        "topic_partition", "record_offset", "reason", "payload")


PARKING_FIELDS = {"provider": "string", "location": "variant", "start": "bigint",
                  "end": "bigint", "resolution": "decimal(20,9)", "scheduledEnd": "bigint",
                  "parkingDurationMillis": "bigint", "availability": "double"}


def decode_parkings(messages: DataFrame) -> DataFrame:
    """Published parking records as flat typed rows with their record time.

    Records whose payload is not a JSON object with an ``f1`` object are left
    out; republished copies stay separate rows. ``resolution`` is in decimal
    seconds on the wire and becomes whole milliseconds here.
    Columns: topic_partition, record_offset, record_time, vehicle_id, provider,
    location, start_time, end_time, resolution_ms, scheduled_end, duration_ms,
    availability.
    """
    parsed = evaluate_once(spread(messages).select(
        "topic_partition", "record_offset", "record_time", "payload",
        _parsed_payload().alias("_v")))
    records = parsed.filter(_object_payload() & _is_object(F.col("_v"), "$[0].f1"))
    typed = _typed_fields(records, "$[0].f1", PARKING_FIELDS)
    typed = typed.select("*", *[
        c.alias(f"_{a}") for a, c in (
            ("t_latitude", _json_type(F.col("_v"), "$[0].f1.location.latitude")),
            ("x_latitude", F.try_variant_get(F.col("_v"), "$[0].f1.location.latitude", "double")),
            ("t_longitude", _json_type(F.col("_v"), "$[0].f1.location.longitude")),
            ("x_longitude", F.try_variant_get(F.col("_v"), "$[0].f1.location.longitude", "double")))])

    def number(name: str) -> Column:
        return F.when(_is_number(f"_t_{name}"), F.col(f"_x_{name}"))

    return typed.select(
        "topic_partition", "record_offset", "record_time",
        _string(F.col("_v"), "$[0].f0").alias("vehicle_id"),
        F.col("_x_provider").alias("provider"),
        _location_from("").alias("location"),
        _timestamp(number("start")).alias("start_time"),
        _timestamp(number("end")).alias("end_time"),
        (number("resolution") * 1000).cast("long").alias("resolution_ms"),
        _timestamp(number("scheduledEnd")).alias("scheduled_end"),
        number("parkingDurationMillis").alias("duration_ms"),
        number("availability").alias("availability"),
    )
