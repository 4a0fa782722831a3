"""Labelled text lines, ``<Label> => <text>``, for places without a broker.

Times render in UTC the way a Java ``Date`` prints (``Mon Mar 02 10:01:00 UTC
2026``), window bounds as ISO-8601 instants, and numbers in their shortest
round-trip decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
NULL_TEXT = "null"

# Lines of a changelog repeat each other, so they are stored compressed. A compressed file
# is read by one task, hence the bound on its lines.
LINE_FILES = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": "2000000"}


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def date_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, DATE_PATTERN), F.lit(NULL_TEXT))


def instant_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, INSTANT_PATTERN)


def location_text(col: Column | str) -> Column:
    """``(latitude,longitude)``, or ``null`` for a missing location."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(NULL_TEXT)).otherwise(
        F.concat(F.lit("("), _text(c["latitude"]), F.lit(","), _text(c["longitude"]), F.lit(")")))


def labelled(label: str, text: Column) -> Column:
    return F.concat(F.lit(f"{label} => "), text)


def event_lines(events: DataFrame) -> DataFrame:
    """One line per event with a time, a type and a location. Columns: seq, line."""
    text = F.concat(
        F.lit("At "), date_text("event_time"), F.lit(", "), _text(F.col("vehicle_id")),
        F.lit(" of "), _text(F.col("provider")), F.lit(" emits "), _text(F.col("event_type")),
        F.lit(", is now "), _text(F.col("new_state")), F.lit(" at "), location_text("location"))
    usable = (F.col("event_time").isNotNull() & F.col("event_type").isNotNull()
              & F.col("location").isNotNull())
    return events.filter(usable).select("seq", labelled("Events", text).alias("line"))


def _point_text(col: str) -> Column:
    return F.concat(F.lit("at "), date_text(F.col(f"{col}.time")), F.lit(" "),
                    location_text(F.col(f"{col}.location")))


def trip_lines(updates: DataFrame) -> DataFrame:
    """One line per trip changelog row, in the key/trip envelope. Columns: seq, line."""
    trip = F.concat(
        F.lit("Trip of "), F.col("vehicle_id"), F.lit(" started "), _point_text("start_point"),
        F.when(F.col("ongoing"), F.lit(" ongoing")).otherwise(
            F.concat(F.lit(" --> "), _point_text("end_point"))))
    text = F.concat(F.lit("("), F.col("vehicle_id"), F.lit(","), trip, F.lit(")"))
    return updates.select("seq", labelled("Trips", text).alias("line"))


def parking_lines(updates: DataFrame) -> DataFrame:
    """One line per parking changelog row. Columns: opened_by_seq, slice_no, row_kind, line."""
    head = F.concat(_text(F.col("vehicle_id")), F.lit(" of "), _text(F.col("provider")))
    opened = F.concat(head, F.lit(" is parking since "), date_text("start_time"))
    closed = F.concat(head, F.lit(" was parked from "), date_text("start_time"), F.lit(" until "),
                      date_text("end_time"), F.lit(", availability = "),
                      _text(F.col("availability")))
    body = F.concat(F.when(F.col("end_time").isNull(), opened).otherwise(closed),
                    F.lit(" at "), location_text("location"))
    text = F.concat(F.lit("("), _text(F.col("vehicle_id")), F.lit(","), body, F.lit(")"))
    return updates.select("opened_by_seq", "slice_no", "row_kind",
                          labelled("Parkings", text).alias("line"))


def availability_lines(availability: DataFrame) -> DataFrame:
    """One line per provider and hour. Columns: provider, window_start, line."""
    text = F.concat(F.lit("During "), instant_text("window_start"), F.lit(" and "),
                    instant_text("window_end"), F.lit(" "), _text(F.col("provider")),
                    F.lit(" provided "), _text(F.col("availability")))
    return availability.select("provider", "window_start", labelled("Availability", text).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column as gzipped text files, one line per row, from the executors."""
    lines.select("line").write.mode(mode).options(**LINE_FILES).text(path)


def count_lines(counts: DataFrame, label: str) -> DataFrame:
    """One ``<Label> => (provider,count)`` line per running count. Columns: seq, line."""
    text = F.concat(F.lit("("), _text(F.col("provider")), F.lit(","),
                    F.col("running_count").cast("string"), F.lit(")"))
    return counts.select("seq", labelled(label, text).alias("line"))
