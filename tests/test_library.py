"""Keyed table upserts, the checkpoint root, and plan helpers."""


from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.columns import evaluate_once, spread
from fleetscope.plans import tables
from fleetscope.session import checkpoint_root, scratch_path
from fleetscope.sources import decode


def test_upsert_replaces_keys_and_keeps_the_rest(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert tables.read_latest(spark, folder) is None
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    tables.upsert(spark, folder, first, ["k"])
    second = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    current = tables.upsert(spark, folder, second, ["k"])
    assert sorted(tuple(r) for r in current.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in tables.read_latest(spark, folder).collect()) == [
        (1, "a"), (2, "B"), (3, "c")]


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first.startswith(root + "/job-") and first != second


def test_each_payload_is_parsed_once(spark):
    messages = spark.createDataFrame([(1, 0, None, None, '{"id":"v"}')], schemas.TOPIC_MESSAGE)
    for df in (decode.decode_events(messages), decode.quarantine_events(messages),
               decode.decode_parkings(messages)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(") == 1


def test_evaluate_once_keeps_rows_and_columns(spark):
    df = spark.range(5).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    once = evaluate_once(df)
    assert once.columns == ["id", "twice"]
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in df.collect())


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(10).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(10).repartition(cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2


def test_a_burst_inside_a_hot_key_is_spread_over_chunks(spark):
    from fleetscope.operators.chunks import CHUNK, plan_chunks
    # One vehicle sends a few events over a day and a burst of 2,000 in one minute.
    day = [(i, "hot", i * 3_600_000) for i in range(24)]
    burst = [(100 + i, "hot", 12 * 3_600_000 + i * 30) for i in range(2000)]
    others = [(10_000 + i, f"v{i}", i) for i in range(50)]
    df = spark.createDataFrame(day + burst + others, "seq long, vehicle_id string, t long")
    chunked = plan_chunks(df, ["vehicle_id"], "t", target_rows=200)
    assert chunked.split
    sizes = [r["count"] for r in chunked.df.filter("vehicle_id = 'hot'").groupBy(CHUNK).count().collect()]
    assert sum(sizes) == 2024 and max(sizes) <= 400
    # Chunks follow the order: the largest time of a chunk is below the smallest of the next.
    spans = sorted((r[CHUNK], r["lo"], r["hi"]) for r in chunked.df.filter("vehicle_id = 'hot'")
                   .groupBy(CHUNK).agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_kafka_sink_sends_unkeyed_records_to_their_topic(spark):
    from fleetscope.sinks.outputs import KafkaTopicSink
    records = spark.createDataFrame([("events", None, '{"id":"v"}')],
                                    "topic string, record_key string, value string")
    by_record = KafkaTopicSink("broker:9092")._records(records)
    assert by_record.columns == ["key", "value", "topic"]
    fixed = KafkaTopicSink("broker:9092", topic="rentals")._records(records)
    assert fixed.columns == ["key", "value"]
    assert fixed.first().key is None
