"""Decoding raw records, encoding results as JSON, and the text export."""

import json

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import parking, trips
from fleetscope.sinks import encode, text
from fleetscope.sources import decode
from tests.builders import A, B, at, events

GOOD = '{"id":"v1","eventTime":1704105780000,"provider":"züm","location":{"latitude":47.25,"longitude":11.4},"type":"TRIP_END","newState":"AVAILABLE"}'


def _messages(spark, payloads):
    rows = [(i, 0, at(10, 0), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)


def test_decoder_reasons_in_order(spark):
    # Payloads below are made up for the test, including the broken ones.
    payloads = [
        GOOD,
        None,
        "",
        '{"id":"v1","eventTime":17041',
        "[1, 2]",
        '{"eventTime":1704105780000,"type":"LOCATED"}',
        '{"id":"","eventTime":1704105780000,"type":"LOCATED"}',
        '{"id":"v1","eventTime":"2024-01-01T10:43:00Z","type":"LOCATED"}',
        '{"id":"v1","eventTime":1704105780000,"type":"located"}',
        '{"id":"v1","eventTime":1704105780000,"type":"MAINTENANCE"}',
        '{"id":"v1","eventTime":1704105780000,"type":"LOCATED","newState":"PARKED"}',
        '{"type": "LOCATED", "id": "v2", "eventTime": 1704105780000, "newState": null, "location": null, "battery": 0.5}',
    ]
    got = {r.record_offset: r.reason for r in decode.event_records(_messages(spark, payloads)).collect()}
    assert [got[i] for i in range(len(payloads))] == [
        None, "null_payload", "not_json", "not_json", "not_json", "missing_id", "missing_id",
        "bad_event_time", "bad_type", "bad_type", "bad_state", None]
    ok = {r.record_offset: r for r in decode.decode_events(_messages(spark, payloads)).collect()}
    assert ok[0].provider == "züm" and ok[0].location.latitude == 47.25
    assert ok[11].location is None and ok[11].new_state is None


def test_parking_record_decoding(spark):
    payloads = [
        '{"f0":"v","f1":{"id":"v","provider":"p","location":{"latitude":1.5,"longitude":2},"start":1704105780000,"end":null,"resolution":600.000000000,"scheduledEnd":1704106200000,"parkingDurationMillis":0,"availability":0.0}}',
        '{"f0":"v","f1":{"provider":null,"resolution":"PT10M","start":1704105780000}}',
        '{"f0":"v"}',
        '{"f0":"v","f1":{"provider":"p",',
    ]
    rows = {r.record_offset: r for r in decode.decode_parkings(_messages(spark, payloads)).collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0].resolution_ms == 600000 and rows[0].end_time is None
    assert rows[0].location.longitude == 2.0
    assert rows[1].resolution_ms is None and rows[1].duration_ms is None


def test_event_json_round_trip_is_lossless(spark, odd_dir):
    from fleetscope.operators.valid import distinct_seq
    from fleetscope.sources.tables import vehicle_events
    ev = distinct_seq(vehicle_events(spark, odd_dir))
    records = encode.event_records(ev)
    back = records.select("seq", F.from_json("value", "id string, eventTime long, provider string, "
                                             "location struct<latitude:double,longitude:double>, "
                                             "type string, newState string").alias("j"))
    restored = back.select("seq", F.col("j.id").alias("vehicle_id"),
                           F.timestamp_millis("j.eventTime").alias("event_time"),
                           F.col("j.provider").alias("provider"), F.col("j.location").alias("location"),
                           F.col("j.type").alias("event_type"), F.col("j.newState").alias("new_state"))
    # Rows are unique by seq here, so set difference and equal counts are enough.
    assert restored.count() == ev.count()
    assert restored.subtract(ev).count() == 0 and ev.subtract(restored).count() == 0
    sample = records.filter(F.col("value").contains("null")).first().value
    assert set(json.loads(sample)) == {"id", "eventTime", "provider", "location", "type", "newState"}


def test_parking_records_round_trip_through_the_decoder(spark):
    df = events(spark, [(1, "v", "p", at(10, 43), schemas.TRIP_END, A),
                        (2, "v", "p", at(11, 7), schemas.TRIP_START, B)])
    updates = parking.parking_updates(df)
    records = encode.parking_records(updates)
    messages = records.select(F.col("slice_no").alias("record_offset"),
                              F.lit(0).alias("topic_partition"), F.lit(None).cast("timestamp")
                              .alias("record_time"), "record_key", F.col("value").alias("payload"))
    decoded = decode.decode_parkings(messages).collect()
    assert len(decoded) == updates.count()
    assert {r.resolution_ms for r in decoded} == {600000}
    first = json.loads(records.filter("row_kind = 'closed' and slice_no = 0").first().value)
    assert first["f1"]["parkingDurationMillis"] == 420000 and first["f1"]["availability"] == 0.7
    assert '"resolution":600.000000000' in records.first().value


def test_text_lines(spark):
    df = events(spark, [(1, "v1", "züm", at(10, 1), schemas.TRIP_START, A, schemas.ON_TRIP),
                        (2, "v1", None, at(10, 2), schemas.TRIP_END, None, None)])
    lines = {r.seq: r.line for r in text.event_lines(df).collect()}
    assert lines == {1: "Events => At Mon Jan 01 10:01:00 UTC 2024, v1 of züm emits TRIP_START, "
                        "is now ON_TRIP at (47.25,11.4)"}
    trip_lines = [r.line for r in text.trip_lines(trips.trip_updates(df)).orderBy("seq").collect()]
    assert trip_lines == [
        "Trips => (v1,Trip of v1 started at Mon Jan 01 10:01:00 UTC 2024 (47.25,11.4) ongoing)",
        "Trips => (v1,Trip of v1 started at Mon Jan 01 10:01:00 UTC 2024 (47.25,11.4) "
        "--> at Mon Jan 01 10:02:00 UTC 2024 null)"]


def test_availability_and_parking_lines(spark):
    df = events(spark, [(1, "v", "p", at(10, 43), schemas.TRIP_END, A),
                        (2, "v", "p", at(10, 50), schemas.TRIP_START, B)])
    avail = text.availability_lines(parking.hourly_availability(df)).first().line
    assert avail == ("Availability => During 2024-01-01T10:00:00Z and 2024-01-01T11:00:00Z p provided "
                     "0.11666666666666667")
    lines = sorted(r.line for r in text.parking_lines(parking.parking_updates(df)).collect())
    assert lines == [
        "Parkings => (v,v of p is parking since Mon Jan 01 10:43:00 UTC 2024 at (47.25,11.4))",
        "Parkings => (v,v of p was parked from Mon Jan 01 10:43:00 UTC 2024 until Mon Jan 01 10:50:00 "
        "UTC 2024, availability = 0.7 at (47.25,11.4))"]


def test_topic_records_use_lower_case_labels(spark, small_dir):
    from fleetscope import jobs
    topics = {r.topic for r in jobs.topic_records(spark, small_dir).select("topic").distinct().collect()}
    assert topics == {"events", "rentals", "returns", "trips", "parkings", "availability"}
    assert jobs.topic_records(spark, small_dir).filter(F.col("record_key").isNotNull()).count() == 0


def test_text_export_writes_one_line_per_row(spark, tmp_path):
    df = events(spark, [(1, "v1", "p", at(10, 1), schemas.TRIP_START, A),
                        (2, "v1", "p", at(10, 2), schemas.TRIP_END, B)])
    lines = text.event_lines(df)
    text.write_lines(lines, str(tmp_path / "events"))
    written = sorted(r.value for r in spark.read.text(str(tmp_path / "events")).collect())
    assert written == sorted(r.line for r in lines.collect())


def test_processing_job_writes_labelled_text_without_a_broker(spark, tmp_path):
    from fleetscope.plans.processing_job import file_outputs, run_processing_job
    from tests.builders import shared_afternoon
    sinks = file_outputs(str(tmp_path / "out"), as_text=True)
    run_processing_job(spark, shared_afternoon(spark), sinks, work_dir=str(tmp_path / "work"))
    rentals = sorted(r.value for r in spark.read.text(sinks["rentals"].path).collect())
    assert rentals == [f"Rentals => (north,{n})" for n in range(1, 5)]
    trip_lines = spark.read.text(sinks["trips"].path).collect()
    assert len(trip_lines) == 7 and all(r.value.startswith("Trips => (") for r in trip_lines)
    avail = [r.value for r in spark.read.text(sinks["availability"].path).collect()]
    assert avail == ["Availability => During 2024-01-01T14:00:00Z and 2024-01-01T15:00:00Z "
                     "north provided 0.15"]


def test_payloads_must_be_one_object_with_a_possible_time(spark):
    from fleetscope.sources.decode import decode_parkings, event_records

    good = '{"id": "v", "eventTime": 1704105780000, "type": "LOCATED"}'
    payloads = [good, f" {good} ", f"{good} xyz", good * 2, f"{good},true", f"{good},{good}", "[1]",
                good.replace("1704105780000", "9000000000000000000")]
    schema = "topic_partition int, record_offset long, record_time timestamp, payload string"
    messages = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(payloads)], schema)
    reasons = {r.record_offset: r.reason for r in event_records(messages).select("record_offset", "reason").collect()}
    assert reasons == {0: None, 1: None, 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json",
                       7: "bad_event_time"}
    slices = ['{"f0": "v", "f1": {"start": 9000000000000000000}}', '{"f0": "v", "f1": {"start": 0}} x']
    parkings = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(slices)], schema)
    assert [(r.vehicle_id, r.start_time) for r in decode_parkings(parkings).collect()] == [("v", None)]


def test_a_missing_location_is_null_wherever_a_trip_has_one(spark):
    from fleetscope.operators import trips
    from fleetscope.sinks import encode

    df = events(spark, [(1, "v", "p", at(10, 0), schemas.TRIP_START, None), (2, "v", "p", at(10, 1), schemas.LOCATED, None)])
    last = encode.trip_records(trips.trip_updates(df)).orderBy("seq").collect()[-1].value
    assert last.count('"location":null') == last.count('"date"') and '"latitude"' not in last
