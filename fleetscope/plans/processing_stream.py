"""The whole vehicle processing job as streaming queries.

The same outputs as ``processing_job`` (events, rentals, returns, trips,
errors, parkings, availability, dead_letter), each delivered by a streaming
query with its own checkpoint folder under ``checkpoint``; trips come with their errors,
and parkings with the availability they add up to. Restarting with the
same sinks and checkpoint resumes every output where it stopped: counters,
open trips and parked vehicles come back from tables under ``checkpoint``, and each
micro-batch is written to its own folder, so a replayed batch replaces
itself instead of adding rows twice.

An output without a sink, or with a ``DiscardSink``, starts no query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.operators.valid import is_valid
from fleetscope.plans.processing_job import OUTPUTS, render
from fleetscope.sinks.outputs import DiscardSink, Sink
from fleetscope.session import use_utc
from fleetscope.streaming import settled
from fleetscope.streaming.counting import count_batches
from fleetscope.streaming.jobs import foreach_batch


def start_processing_streams(spark: SparkSession, events: DataFrame, sinks: dict[str, Sink],
                             checkpoint: str, events_from_topic: bool = False,
                             delay_ms: int = schemas.WATERMARK_DELAY_MS, trigger: dict | None = None
                             ) -> dict[str, StreamingQuery]:
    """Start one streaming query per configured output and return them by name.

    ``events`` is a stream with the fixed vehicle event schema.
    """
    use_utc(spark)
    unknown = set(sinks) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")
    events = events.select(*schemas.EVENT_COLUMNS)
    started: dict[str, StreamingQuery] = {}

    def active(label: str) -> bool:
        return not isinstance(sinks.get(label) or DiscardSink(), DiscardSink)

    def run(name: str, df: DataFrame, deliver) -> None:
        started[name] = foreach_batch(df, deliver, f"{checkpoint}/{name}", "append", trigger)

    def deliver_to(label: str):
        return lambda batch, batch_id: sinks[label].write_batch(
            render(label, batch, sinks[label]), batch_id)

    if active("dead_letter"):
        run("dead_letter", events.filter(~is_valid()), deliver_to("dead_letter"))

    if active("events") and not events_from_topic:
        run("events", events, deliver_to("events"))

    if active("rentals") or active("returns"):
        def deliver_counts(rows: DataFrame, batch_id: int) -> None:
            for label in filter(active, ("rentals", "returns")):
                deliver_to(label)(rows.filter(F.col("kind") == label), batch_id)

        run("counts", events, count_batches(spark, f"{checkpoint}/counts-state", deliver_counts))

    def run_settled(name: str, advance) -> None:
        started[name] = settled.release(events, f"{checkpoint}/{name}-state", f"{checkpoint}/{name}", advance, delay_ms, trigger)

    if active("trips") or active("errors"):
        def deliver_trips(updates: DataFrame, errors: DataFrame, batch_id: int) -> None:
            for label, rows in (("trips", updates), ("errors", errors)):
                if active(label):
                    deliver_to(label)(rows, batch_id)

        run_settled("trips", settled.advance_trips(spark, f"{checkpoint}/trips-state", deliver_trips))

    if active("parkings") or active("availability"):
        hours = settled.OpenHours(spark, f"{checkpoint}/parkings-state")

        def deliver_parkings(updates: DataFrame, until: int, batch_id: int) -> None:
            if active("parkings"):
                deliver_to("parkings")(updates, batch_id)
            if active("availability"):
                deliver_to("availability")(hours.finish(updates, until, batch_id), batch_id)

        run_settled("parkings", settled.advance_parking(spark, f"{checkpoint}/parkings-state", deliver_parkings))
    return started
