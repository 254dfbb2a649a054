"""Strict message decoding, and a scorer that loses no late message and writes none twice."""

import datetime as dt
import random
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from lodestar.streaming.records import (
    decode_records,
    position_runs,
    publish_records,
    read_messages,
    write_distinct_messages,
    write_messages,
)


@pytest.mark.parametrize(("text", "key"), [
    ('{"id":1,"a":1}', 1),
    (' \n{"a":"2.5","id":1.0}\n', 1),
    ('{"id":9007199254740993,"a":1}', 9007199254740993),
    ('{"id":1,"a":1} trailing', None),
    ('{"id":1,"a":1}{"id":2,"a":1}', None),
    ('{"id":1,"a":1},{"id":2,"a":1}', None),
    ("{'id':1,'a':1}", None),
    ('{"id":1.5,"a":1}', None),
    ('{"id":1,"a":1', None),
    ('[{"id":1,"a":1}]', None),
    ('{"id":1,"a":1},"x":2', None),
    ('{"id":1,"a":1},"value":{"id":2,"a":2}', None),
    ('{"id":1,"a":1},"c4ca4238a0b923820dcc509a6f75849b":1},{', None),
    (None, None),
])
def test_only_one_whole_object_is_valid(spark, text, key):
    row = decode_records(spark.createDataFrame([(text,)], "value string"), ["a"]).first()
    assert (row.is_valid, row.id) == (key is not None, key)


def test_late_and_redelivered_messages_are_written_once(spark, tmp_path):
    # Made-up messages: each file is one topic partition, months older or newer than the others.
    schema = "topic_partition int, msg_offset bigint, published_at timestamp, value string"
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")

    def deliver(partition, offsets, month):
        rows = [(partition, o, dt.datetime(2024, month, 1), f"{partition}-{o}") for o in offsets]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def consume():
        stream = read_messages(spark, source, schema=schema, max_files_per_trigger=1)
        query = write_distinct_messages(stream, sink, str(tmp_path / "checkpoint"), ["topic_partition", "msg_offset"], "msg_offset")
        assert query.awaitTermination(120) and query.exception() is None

    deliver(0, range(5), 12)
    deliver(1, [0, 1, 1, 2], 1)
    deliver(0, [3, 4, 5], 12)
    consume()
    deliver(1, [2, 3], 1)  # after a restart
    consume()
    written = sorted(r.value for r in spark.read.schema(schema).json(sink).select(F.col("value")).collect())
    assert written == sorted([f"0-{o}" for o in range(6)] + [f"1-{o}" for o in range(4)])


def test_written_messages_are_remembered_as_runs(spark, tmp_path):
    # Made-up messages in 25 batches, out of order and partly delivered again.
    schema = "topic_partition int, msg_offset bigint, value string"
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    rng, offsets = random.Random(1), [(p, o) for p in range(2) for o in range(600) if o != 77]
    rng.shuffle(offsets)
    batches = [offsets[i::24] + rng.sample(offsets, 20) for i in range(24)] + [rng.sample(offsets, 200)]
    for i, batch in enumerate(batches):
        spark.createDataFrame([(p, o, f"{p}-{o}") for p, o in batch], schema).coalesce(1).write.parquet(f"{source}/{i:02}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")
    query = write_distinct_messages(stream, sink, checkpoint, ["topic_partition", "msg_offset"], "msg_offset")
    assert query.awaitTermination(300) and query.exception() is None
    written = [r.value for r in spark.read.schema(schema).json(sink).select("value").collect()]
    assert sorted(written) == sorted(f"{p}-{o}" for p, o in offsets)
    last = spark.read.parquet(f"{checkpoint}/written-runs/batch=24").select("topic_partition", "first", "last")
    assert sorted(map(tuple, last.collect())) == [(0, 0, 76), (0, 78, 599), (1, 0, 76), (1, 78, 599)]


def test_runs_join_across_blocks(spark):
    df = spark.createDataFrame([(1, o) for o in [*range(25), 30, 31, 31, -1]] + [(2, 5)], "p int, o bigint")
    assert sorted(map(tuple, position_runs(df, ["p"], "o", block=10).select("p", "first", "last").collect())) == [(1, -1, 24), (1, 30, 31), (2, 5, 5)]


def test_one_file_can_be_a_source(spark, tmp_path):
    folder = str(tmp_path / "some folder")
    spark.range(5).selectExpr("string(id) AS value").coalesce(1).write.text(folder)
    file = next(str(p) for p in (tmp_path / "some folder").glob("*.txt"))
    for i, source in enumerate((file, f"file://{file}", folder)):
        query = write_messages(read_messages(spark, source, "text"), str(tmp_path / f"out{i}"), str(tmp_path / f"state{i}"), "text")
        assert query.awaitTermination(60) and query.exception() is None
        assert spark.read.text(str(tmp_path / f"out{i}")).count() == 5


def test_topics_are_named_to_the_source_and_sink(spark):
    # Stand-ins record the options, as no broker is needed to see them.
    session, made = MagicMock(), spark.createDataFrame(
        [(3, 7, dt.datetime(2024, 1, 1), bytearray(b"{}"))], "partition int, offset bigint, timestamp timestamp, value binary")
    reader = session.readStream.format.return_value
    reader.option.return_value = reader.options.return_value = reader
    reader.load.return_value = made
    row = read_messages(session, "broker:9092", "kafka", topic="records", starting_offsets="latest").first()
    assert (row.topic_partition, row.msg_offset, row.value) == (3, 7, "{}")
    assert {c.args for c in reader.option.call_args_list} == {
        ("kafka.bootstrap.servers", "broker:9092"), ("subscribe", "records"), ("startingOffsets", "latest")}

    messages = MagicMock()
    writer = messages.select.return_value.write.format.return_value
    writer.option.return_value = writer
    publish_records(messages, "broker:9092", "kafka", "scores")
    assert {c.args for c in writer.option.call_args_list} == {("kafka.bootstrap.servers", "broker:9092"), ("topic", "scores")}
    writer.save.assert_called_once_with()
