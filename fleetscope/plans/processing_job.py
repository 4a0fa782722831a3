"""The whole vehicle processing job over a table of events.

The input is read once and landed; every output the caller configures is then
computed from that copy. An output without a sink is never computed:

=============  ==================================================
events         the input events re-published (skipped when they came from the events topic)
rentals        running rental counts per provider
returns        running return counts per provider
trips          the trip changelog
errors         trip sequence errors
parkings       the parking changelog
availability   hourly fleet availability per provider
dead_letter    rows without an event time or type
=============  ==================================================

Each output is written by its own Spark job into its own folder, committed
atomically by Spark's file committer. A re-run with the same ``work_dir`` goes on
from the events landed there and skips outputs already complete, so a job stopped
half-way resumes without loss and ends with the same outputs as an uninterrupted
run. New input needs a new ``work_dir``.

The outputs form three independent chains (the event-level outputs, the trip
state machine, and parking with availability); their Spark jobs are submitted
from separate threads, so the cluster works on all of them at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.time import epoch_ms
from fleetscope.operators import counts, parking, trips
from fleetscope.operators.sequence import ORDER, sequenced_events
from fleetscope.operators.valid import distinct_seq, is_control, is_valid
from fleetscope.session import scratch_path, use_utc
from fleetscope.sinks import encode, text
from fleetscope.sinks.outputs import (DiscardSink, JsonLinesTopicSink, LabelledTextSink, Sink,
                                      TableSink)

OUTPUTS = ("events", "rentals", "returns", "trips", "errors", "parkings", "availability",
           "dead_letter")
AVAILABILITY_TABLE = "hourly_availability"


def file_outputs(root: str, labels=OUTPUTS, as_text: bool = False) -> dict[str, Sink]:
    """Outputs as folders under ``root``: topic outputs as JSON-lines records (or
    labelled text lines with ``as_text``), row outputs as Parquet tables."""
    sinks: dict[str, Sink] = {}
    for label in labels:
        if label in ("errors", "dead_letter"):
            sinks[label] = TableSink(f"{root}/{label}")
        elif as_text:
            sinks[label] = LabelledTextSink(f"{root}/text/{encode.topic_name(label)}")
        else:
            sinks[label] = JsonLinesTopicSink(f"{root}/topics/{encode.topic_name(label)}")
    return sinks


def render(label: str, rows: DataFrame, sink: Sink) -> DataFrame:
    """What ``sink`` takes for output ``label``: topic records, text lines or the rows."""
    if sink.renders == "rows":
        return rows
    name = label.capitalize()
    as_lines = sink.renders == "lines"
    if label == "events":
        return text.event_lines(rows) if as_lines else encode.event_records(rows)
    if label in ("rentals", "returns"):
        return text.count_lines(rows, name) if as_lines else encode.count_records(rows, name)
    if label == "trips":
        return text.trip_lines(rows) if as_lines else encode.trip_records(rows)
    if label == "parkings":
        return text.parking_lines(rows) if as_lines else encode.parking_records(rows)
    if label == "availability":
        return text.availability_lines(rows) if as_lines else encode.availability_records(rows)
    return rows


def _wanted(sinks: dict[str, Sink], label: str) -> bool:
    sink = sinks.get(label)
    return sink is not None and not isinstance(sink, DiscardSink) and not sink.done()


def land_once(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` unless an earlier run has done so, and read them from there."""
    if not TableSink(path).done():
        rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# What the outputs need of a sequenced event; its times and states follow from these.
SEQUENCED_COLUMNS = [*schemas.EVENT_COLUMNS, "trip_no", "accepted", "error_code"]


def run_processing_job(spark: SparkSession, events: DataFrame, sinks: dict[str, Sink],
                       work_dir: str | None = None, events_from_topic: bool = False,
                       resolution_ms: int = schemas.PARKING_RESOLUTION_MS,
                       horizon_ms: int | None = None) -> DataFrame:
    """Run every configured output and return hourly availability per provider.

    ``events`` has the fixed vehicle event schema. Availability is always kept
    as a table in ``work_dir`` (a new folder under the checkpoint root unless
    given), and the returned DataFrame reads it.
    Columns of the result: provider, window_start, window_end, parked_ms, availability.
    """
    use_utc(spark)
    work_dir = work_dir or scratch_path(spark, "processing-job")
    landed = land_once(spark, events.select(*schemas.EVENT_COLUMNS), f"{work_dir}/events")
    deliver_outputs(spark, landed, sinks, work_dir, events_from_topic, resolution_ms, horizon_ms,
                    keep_availability=True)
    return spark.read.parquet(f"{work_dir}/{AVAILABILITY_TABLE}").select(
        "provider", "window_start", "window_end", "parked_ms", F.col("availability").cast("double"))


def deliver_outputs(spark: SparkSession, events: DataFrame, sinks: dict[str, Sink], work_dir: str,
                    events_from_topic: bool = False, resolution_ms: int = schemas.PARKING_RESOLUTION_MS,
                    horizon_ms: int | None = None, keep_availability: bool = False) -> None:
    """Compute each output that has a sink, and nothing else.

    ``events`` is read by several outputs, so it should be a landed table.
    ``keep_availability`` makes the hourly table in ``work_dir`` even without a sink.
    """
    unknown = set(sinks) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")

    def land_sequenced() -> DataFrame:
        """The state machine's rows, landed once: trips, errors and the distinct events are read from them."""
        rows = land_once(spark, sequenced_events(events).select(SEQUENCED_COLUMNS), f"{work_dir}/sequenced_events")
        return rows.withColumn(ORDER, epoch_ms("event_time"))

    def land_without_waypoints() -> DataFrame:
        """Starts, ends and invalid rows: all that most outputs need of the events, of which most are waypoints.

        They are landed once if more than one output reads them.
        """
        readers = [label for label in OUTPUTS if label not in ("trips", "errors") and _wanted(sinks, label)]
        if len(readers) < 2:
            return events
        return land_once(spark, events.filter(is_control() | ~is_valid()), f"{work_dir}/without_waypoints")

    def distinct_events() -> DataFrame:
        if sequenced is None:
            return distinct_seq(events)
        # The state machine has dropped the replays of valid events already.
        return sequenced.result().select(schemas.EVENT_COLUMNS).unionByName(
            distinct_seq(without_waypoints.result().filter(~is_valid())))

    def event_outputs() -> None:
        if _wanted(sinks, "dead_letter"):
            sinks["dead_letter"].write(render("dead_letter", without_waypoints.result().filter(~is_valid()),
                                              sinks["dead_letter"]))
        for label, event_type in (("rentals", schemas.TRIP_START), ("returns", schemas.TRIP_END)):
            if _wanted(sinks, label):
                sinks[label].write(render(label, counts.running_counts(without_waypoints.result(), event_type),
                                          sinks[label]))
        if _wanted(sinks, "events") and not events_from_topic:
            sinks["events"].write(render("events", distinct_events(), sinks["events"]))

    def trip_outputs() -> None:
        if sequenced is None:
            return
        seq = sequenced.result()
        if _wanted(sinks, "trips"):
            sinks["trips"].write(render("trips", trips.trip_updates_from(seq), sinks["trips"]))
        if _wanted(sinks, "errors"):
            sinks["errors"].write(render("errors", trips.trip_errors_from(seq), sinks["errors"]))

    def parking_outputs() -> None:
        hourly = keep_availability or _wanted(sinks, "availability")
        if not (hourly or _wanted(sinks, "parkings")):
            return
        horizon = horizon_ms if horizon_ms is not None else parking.latest_event_ms(events)
        # Whole parkings are few; both outputs cut them into slices as they are written.
        parkings = land_once(spark, parking.parking_starts(without_waypoints.result(), horizon_ms),
                             f"{work_dir}/whole_parkings")
        slices = parking.slices_from_starts(parkings, horizon or 0, resolution_ms)
        if _wanted(sinks, "parkings"):
            sinks["parkings"].write(render("parkings", parking.updates_from_slices(slices),
                                           sinks["parkings"]))
        if hourly:
            table = land_once(spark, parking.hourly_availability_from_slices(slices), f"{work_dir}/{AVAILABILITY_TABLE}")
            if _wanted(sinks, "availability"):
                sinks["availability"].write(render("availability", table, sinks["availability"]))

    with ThreadPoolExecutor(max_workers=4) as pool:
        any_trips = _wanted(sinks, "trips") or _wanted(sinks, "errors")
        sequenced = pool.submit(land_sequenced) if any_trips else None
        without_waypoints = pool.submit(land_without_waypoints)
        for chain in [pool.submit(f) for f in (event_outputs, trip_outputs, parking_outputs)]:
            chain.result()
