"""Ready-to-run jobs over the landed fleet tables.

Every function takes a SparkSession and the folder holding the tables
(``vehicle_events``, ``event_messages``, ``parking_messages``) and returns its
result as a DataFrame. Jobs that maintain a table or export files do so under
a new folder in the checkpoint root (``spark.checkpoint.dir``) and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import counts, delays, distances, flows, parking, quality, stays, summaries, trips, utilization
from fleetscope.operators.sequence import ARRIVAL_ORDER, sequenced_events
from fleetscope.operators.valid import distinct_seq
from fleetscope.plans import event_history, processing_job, sql_jobs, tables, topic_job
from fleetscope.session import scratch_path
from fleetscope.sinks import encode, text
from fleetscope.sinks.outputs import JsonLinesTopicSink
from fleetscope.sources import decode
from fleetscope.sources.tables import event_messages, parking_messages, vehicle_events

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run of a streaming job."""
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


# ---------------------------------------------------------------- counts


def running_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of rentals per provider, in event-time order."""
    return counts.running_counts(vehicle_events(spark, data_dir), schemas.TRIP_START)


def running_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of returns per provider, in event-time order."""
    return counts.running_counts(vehicle_events(spark, data_dir), schemas.TRIP_END)


def running_counts_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rental and return counts per provider in arrival (seq) order."""
    return counts.running_counts_by_kind(vehicle_events(spark, data_dir), ARRIVAL_ORDER)


def rentals_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per provider per 5-minute tumbling window."""
    return counts.rentals_by_window(vehicle_events(spark, data_dir))


def returns_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per provider per 5-minute tumbling window."""
    return counts.returns_by_window(vehicle_events(spark, data_dir))


def rentals_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rentals table read as a feed with formatted window bounds, first 11 rows."""
    return sql_jobs.rentals_feed(spark, vehicle_events(spark, data_dir))


# ---------------------------------------------------------------- decoding and SQL


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vehicle events decoded from raw event records, valid records only."""
    return decode.decode_events(event_messages(spark, data_dir))


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event records that fail decoding, with the first reason."""
    return decode.quarantine_events(event_messages(spark, data_dir))


def sql_events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as the SQL relation ``events_stream``, queried through SQL."""
    sql_jobs.register_events(vehicle_events(spark, data_dir))
    return spark.sql(f"SELECT * FROM {sql_jobs.EVENTS_VIEW}")


def decode_parkings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published parking records as the SQL relation ``parking_stream``."""
    sql_jobs.register_parkings(parking_messages(spark, data_dir))
    return spark.sql(f"SELECT * FROM {sql_jobs.PARKING_VIEW}")


def rentals_returns_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rentals-and-returns SQL script: relation plus two maintained tables."""
    return sql_jobs.rentals_returns_job(spark, vehicle_events(spark, data_dir))


def parking_availability_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parking SQL script: hourly availability table over published parking records."""
    return sql_jobs.parking_availability_job(spark, parking_messages(spark, data_dir))


def availability_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability from published parking records, with formatted bounds (batch SQL)."""
    return sql_jobs.availability_feed(spark, parking_messages(spark, data_dir))


def availability_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability pushed as parking records stream in; the latest value per key."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import parking_message_stream
    out, ckpt = _stream_run(spark, "availability-feed")
    streams.availability_feed(parking_message_stream(spark, data_dir), out, ckpt).awaitTermination()
    return streams.read_availability_feed(spark, out)


def rentals_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals table changes pushed from the event stream until 11 rows were delivered."""
    from fleetscope.streaming import counting
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "rentals-feed")
    counting.rentals_feed(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return counting.read_rentals_feed(spark, out)


# ---------------------------------------------------------------- data quality


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once under different seq numbers."""
    return quality.duplicate_deliveries(vehicle_events(spark, data_dir))


def provider_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids used by more than one provider."""
    return quality.provider_id_conflicts(vehicle_events(spark, data_dir))


def event_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: received rows, replays, invalid rows and missing fields."""
    return quality.event_quality_summary(vehicle_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that arrive behind the 30-second event-time watermark."""
    return quality.late_events(vehicle_events(spark, data_dir))


def new_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose reported new state disagrees with the state their sequence implies."""
    return trips.new_state_mismatches(vehicle_events(spark, data_dir))


# ---------------------------------------------------------------- trips and states


def trips_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Trips per vehicle, upserted by (vehicle_id, trip_no) into a trips table."""
    return tables.upsert(spark, table_dir or scratch_path(spark, "trips"), trips.trips(vehicle_events(spark, data_dir)),
                         ["vehicle_id", "trip_no"])


def trip_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's waypoints as numbered rows."""
    return trips.trip_waypoints(vehicle_events(spark, data_dir))


def _land_and_publish(spark: SparkSession, rows: DataFrame, name: str, label: str,
                      encoder) -> DataFrame:
    """Write ``rows`` once, publish their records to the label's topic folder, return them."""
    root = scratch_path(spark, name)
    rows.write.parquet(f"{root}/rows")
    landed = spark.read.parquet(f"{root}/rows")
    JsonLinesTopicSink(f"{root}/topics/{encode.topic_name(label)}").write(encoder(landed))
    return landed


def trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip changelog: the whole trip after every accepted event, published to trips."""
    return _land_and_publish(spark, trips.trip_updates(vehicle_events(spark, data_dir)),
                             "trip-updates", "Trips", encode.trip_records)


def trip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter table of events rejected by the trip logic, written apart from the trips."""
    table_dir = scratch_path(spark, "trip-errors")
    trips.trip_errors(vehicle_events(spark, data_dir)).write.parquet(table_dir)
    return spark.read.parquet(table_dir)


def trips_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips reconstructed in arrival (seq) order."""
    return trips.trips(vehicle_events(spark, data_dir), order=ARRIVAL_ORDER)


def vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with the vehicle state it implies."""
    return trips.vehicle_states(vehicle_events(spark, data_dir))


def current_vehicle_states(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per vehicle with its latest event, state and position, upserted by vehicle."""
    return tables.upsert(spark, table_dir or scratch_path(spark, "vehicle-states"),
                         trips.current_vehicle_states(vehicle_events(spark, data_dir)),
                         ["vehicle_id"])


# ---------------------------------------------------------------- parking and availability


def parking_slices(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Parking time cut into 10-minute slices, upserted by slice into a parking table."""
    return tables.upsert(spark, table_dir or scratch_path(spark, "parking"), parking.parking_slices(vehicle_events(spark, data_dir)),
                         ["opened_by_seq", "slice_no"])


def _landed_parking_updates(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The parking changelog, cut from a table of whole parkings under ``root``.

    The changelog has a hundred times as many rows as there are parkings, and making it from
    them takes no shuffle. So only the parkings are kept.
    """
    events = vehicle_events(spark, data_dir)
    horizon = parking.latest_event_ms(events)
    parkings = processing_job.land_once(spark, parking.parking_starts(events), f"{root}/whole-parkings")
    return parking.updates_from_slices(parking.slices_from_starts(parkings, horizon or 0))


def parking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parking changelog: a row when a slice opens and when it closes, published to parkings."""
    root = scratch_path(spark, "parking-updates")
    updates = _landed_parking_updates(spark, data_dir, root)
    JsonLinesTopicSink(f"{root}/topics/parkings").write(encode.parking_records(updates))
    return updates


def hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parked milliseconds per provider and hour, as a ratio of the hour."""
    return parking.hourly_availability(vehicle_events(spark, data_dir))


def hourly_availability_by_slice_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability crediting each slice to the hour it starts in."""
    return parking.hourly_availability_by_slice_start(vehicle_events(spark, data_dir))


# ---------------------------------------------------------------- reports


def provider_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fleet report per provider."""
    return summaries.provider_daily_summary(vehicle_events(spark, data_dir))


def vehicle_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle totals over the whole period."""
    return summaries.vehicle_activity_summary(vehicle_events(spark, data_dir))


# ---------------------------------------------------------------- publishing


def event_publishing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events as unkeyed JSON records of the events topic (JSON-lines files here)."""
    records = encode.event_records(distinct_seq(vehicle_events(spark, data_dir)))
    out = scratch_path(spark, "events-topic")
    records.write.parquet(out)
    published = spark.read.parquet(out)
    text.write_lines(published.select(F.col("value").alias("line")), f"{out}-jsonl")
    return published


def encode_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rental and return counts as records of the rentals and returns topics."""
    events = vehicle_events(spark, data_dir)
    return (encode.count_records(counts.running_counts(events, schemas.TRIP_START), "Rentals")
            .unionByName(encode.count_records(counts.running_counts(events, schemas.TRIP_END),
                                              "Returns")))


def encode_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip changelog as records of the trips topic."""
    return encode.trip_records(trips.trip_updates(vehicle_events(spark, data_dir)))


def encode_parking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parking changelog as published parking records (unkeyed, so no key column)."""
    records = encode.parking_records(parking.parking_updates(vehicle_events(spark, data_dir)))
    return records.select("opened_by_seq", "slice_no", "row_kind", "topic", "value")


def encode_availability_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability as records of the availability topic."""
    return encode.availability_records(parking.hourly_availability(vehicle_events(spark, data_dir)))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result as unkeyed topic records: events, rentals, returns, trips, parkings, availability."""
    events = vehicle_events(spark, data_dir)
    seq = sequenced_events(events)
    slices = parking.parking_slices(events)
    parts = [
        encode.event_records(distinct_seq(events)),
        encode.count_records(counts.running_counts(events, schemas.TRIP_START), "Rentals"),
        encode.count_records(counts.running_counts(events, schemas.TRIP_END), "Returns"),
        encode.trip_records(trips.trip_updates_from(seq)),
        encode.parking_records(parking.updates_from_slices(slices)),
        encode.availability_records(parking.hourly_availability_from_slices(slices)),
    ]
    cols = ["topic", "record_key", "value"]
    result = parts[0].select(*cols)
    for part in parts[1:]:
        result = result.unionByName(part.select(*cols))
    return result


# ---------------------------------------------------------------- text export


def _export(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    lines.write.parquet(out)
    written = spark.read.parquet(out)
    text.write_lines(written, f"{out}-text")
    return written


def event_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text lines of events, written as text files."""
    lines = text.event_lines(distinct_seq(vehicle_events(spark, data_dir)))
    return _export(spark, lines, "event-lines")


def trip_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text lines of the trip changelog, written as text files."""
    lines = text.trip_lines(trips.trip_updates(vehicle_events(spark, data_dir)))
    return _export(spark, lines, "trip-lines")


def parking_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text lines of the parking changelog, written as text files."""
    root = scratch_path(spark, "parking-lines")
    lines = text.parking_lines(_landed_parking_updates(spark, data_dir, root))
    text.write_lines(lines, f"{root}/text")
    return lines


def availability_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text lines of hourly availability, written as text files."""
    lines = text.availability_lines(parking.hourly_availability(vehicle_events(spark, data_dir)))
    return _export(spark, lines, "availability-lines")


# ---------------------------------------------------------------- whole jobs


def vehicle_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole processing job with every output as files; returns hourly availability."""
    root = scratch_path(spark, "processing-job")
    return processing_job.run_processing_job(
        spark, vehicle_events(spark, data_dir), processing_job.file_outputs(f"{root}/out"),
        work_dir=f"{root}/work")


def multi_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing job with some outputs set and the rest discarded.

    Events, rentals, trips and errors go to files; returns, parkings, availability
    and the dead-letter output are left unset and never computed. Returns one row per
    written output with its folder and record count.
    """
    root = scratch_path(spark, "multi-output-job")
    sinks = processing_job.file_outputs(f"{root}/out", ("events", "rentals", "trips", "errors"))
    landed = processing_job.land_once(spark, vehicle_events(spark, data_dir), f"{root}/work/events")
    processing_job.deliver_outputs(spark, landed, sinks, f"{root}/work")
    counted = []
    for label in ("events", "rentals", "trips", "errors"):
        path = sinks[label].path
        reader = spark.read.parquet if label == "errors" else spark.read.text
        counted.append(reader(path).agg(F.count(F.lit(1)).alias("records"))
                       .select(F.lit(label).alias("output"), F.lit(path).alias("path"), "records"))
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result


def event_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing job fed from the raw event topic; returns what each output received per day."""
    return topic_job.run_topic_job(spark, event_messages(spark, data_dir), scratch_path(spark, "event-topic-job"))


def event_history_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The history of distinct events, stored by day and updated from the raw event topic."""
    return event_history.update_history(
        spark, event_messages(spark, data_dir), table_dir or scratch_path(spark, "event-history"))


# ---------------------------------------------------------------- streaming jobs
# Each runs its streaming queries over the landed tables read as streams until
# they have consumed what is there, then returns what they delivered.


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running rental and return counts per provider, one row per event."""
    from fleetscope.streaming import counting
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-running-counts")
    counting.running_counts(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return counting.read_running_counts(spark, out)


def stream_rentals_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per provider and 5-minute window, updated as the stream arrives."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-rentals")
    streams.window_counts(vehicle_event_stream(spark, data_dir), schemas.TRIP_START, "rentals",
                          out, ckpt).awaitTermination()
    return streams.read_window_counts(spark, out, "rentals")


def stream_returns_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per provider and 5-minute window, updated as the stream arrives."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-returns")
    streams.window_counts(vehicle_event_stream(spark, data_dir), schemas.TRIP_END, "returns",
                          out, ckpt).awaitTermination()
    return streams.read_window_counts(spark, out, "returns")


def stream_materialized_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named rentals table maintained from the event stream, latest row per key."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-materialized-rentals")
    streams.materialize_window_counts(spark, vehicle_event_stream(spark, data_dir),
                                      "rentals_by_provider", schemas.TRIP_START, "rentals", out, ckpt)
    return spark.table("rentals_by_provider")


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of vehicles on a trip, available and unknown per provider."""
    from fleetscope.streaming.fleet_status import maintain_fleet_status
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-fleet-status")
    maintain_fleet_status(spark, vehicle_event_stream(spark, data_dir), "fleet_status", out, ckpt)
    return spark.table("fleet_status")


def stream_trips_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming trip changelog in arrival order, in which late events count too."""
    from fleetscope.streaming import arrivals, open_trips
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-trips-arrival")
    arrivals.trips_as_they_arrive(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return open_trips.read_trip_updates(spark, out)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and punctual events per provider and hour, late ones also in an output of their own."""
    from fleetscope.streaming import arrivals
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-late-events")
    arrivals.split_late_events(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return arrivals.lateness_table(spark, out).read()


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed events decoded from the event topic stream; rejects go to quarantine."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import event_message_stream
    out, ckpt = _stream_run(spark, "stream-ingest-events")
    streams.ingest_events(event_message_stream(spark, data_dir), out, ckpt).awaitTermination()
    return streams.read_batches(spark, f"{out}/landed", streams.LANDED_SCHEMA).drop(
        streams.BATCH_COLUMN)


def stream_sql_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintained hourly availability table over parking records read as a stream."""
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import parking_message_stream
    out, ckpt = _stream_run(spark, "stream-sql-availability")
    streams.sql_hourly_availability(spark, parking_message_stream(spark, data_dir),
                                    "hourly_availability_current", out, ckpt)
    return spark.table("hourly_availability_current")


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming trip changelog behind a 30-second watermark."""
    from fleetscope.streaming import open_trips, settled
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-trips")
    settled.trips(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return open_trips.read_trip_updates(spark, out)


def stream_trip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error side output of the streaming trip job."""
    from fleetscope.streaming import open_trips, settled
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-trip-errors")
    settled.trips(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return open_trips.read_trip_errors(spark, out)


def stream_parking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming parking changelog with grid timers behind a 30-second watermark."""
    from fleetscope.streaming import settled
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-parking")
    settled.parking_updates(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return settled.read_parking_updates(spark, out).select(
        "opened_by_seq", "slice_no", "row_kind", "record_time", "vehicle_id", "provider",
        "start_time", "end_time", "duration_ms")


def stream_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly availability, each hour emitted once the watermark passes it."""
    from fleetscope.streaming import settled
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-availability")
    settled.hourly_availability(vehicle_event_stream(spark, data_dir), out, ckpt).awaitTermination()
    return settled.read_hourly_availability(spark, out)


def stream_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole processing job as streams, every output to JSON-lines topic folders.

    Returns the hourly availability records it published, decoded: provider,
    window_start, window_end, parked_ms, availability.
    """
    from fleetscope.plans.processing_stream import start_processing_streams
    from fleetscope.streaming import jobs as streams
    from fleetscope.streaming.sources import vehicle_event_stream
    out, ckpt = _stream_run(spark, "stream-processing-job")
    sinks = processing_job.file_outputs(out)
    queries = start_processing_streams(spark, vehicle_event_stream(spark, data_dir), sinks, ckpt)
    streams.await_all(list(queries.values()))
    published = spark.read.text(sinks["availability"].path)
    record = F.from_json("value", "provider string, totalAvailabilityMilliseconds long, "
                                  "totalAvailabilityRatio double, startOfWindow decimal(20,9), "
                                  "endOfWindow decimal(20,9)").alias("r")
    return published.select(record).select(
        F.col("r.provider").alias("provider"),
        F.timestamp_millis((F.col("r.startOfWindow") * 1000).cast("long")).alias("window_start"),
        F.timestamp_millis((F.col("r.endOfWindow") * 1000).cast("long")).alias("window_end"),
        F.col("r.totalAvailabilityMilliseconds").alias("parked_ms"),
        F.col("r.totalAvailabilityRatio").alias("availability"))


# ---------------------------------------------------------------- further reports


def trip_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished trips per provider and day with their durations."""
    return summaries.trip_statistics(vehicle_events(spark, data_dir))


def vehicle_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle the longest silence between two events."""
    return summaries.vehicle_silences(vehicle_events(spark, data_dir))


def parking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parked time and parkings per provider and location cell."""
    return summaries.parking_hotspots(vehicle_events(spark, data_dir))


def active_vehicles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with at least one event, and their events, per provider and hour."""
    return summaries.active_vehicles_per_hour(vehicle_events(spark, data_dir))


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole parking stays, joined from the published 10-minute slices."""
    return stays.parking_stays(decode.decode_parkings(parking_messages(spark, data_dir)))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicle time on trips rather than parked, per provider and hour."""
    return utilization.fleet_utilization(vehicle_events(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long events take to reach the topic, per provider and hour."""
    counted = scratch_path(spark, "delivery-delays")
    delays.delay_counts(event_messages(spark, data_dir)).write.parquet(counted)
    return delays.delays_per_hour(spark.read.parquet(counted))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance driven on each finished trip, with position jumps kept out."""
    return distances.trip_distances(vehicle_events(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished trips between areas of the city."""
    return flows.trip_flows(vehicle_events(spark, data_dir))


def peak_parked_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vehicles each provider had parked at the same moment of each day."""
    return flows.peak_parked_vehicles(vehicle_events(spark, data_dir))
