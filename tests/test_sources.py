import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestar.plans.survey import SURVEY_FEATURES
from lodestar.sources.csv import read_csv, write_csv
from lodestar.sources.text import ingest_lines
from lodestar.streaming.records import decode_records, encode_predictions, encode_records


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def test_rating_lines_valid_and_invalid(spark):
    # made-up lines, several deliberately malformed for the test
    lines = ["1\t10\t5\t900000001", "1\t11\t3\t900000002\textra", "2\t10", "2\t12\t3.5\t900000004",
             "﻿3\t1\t1\t1", "3\t1\t1\t1\r", " 3\t1\t1\t1", "3 1 1 1", "", "+4\t-5\t0\t7",
             "1\t2\t3\t99999999999999999999", "2147483648\t1\t1\t1", "5\t\t1\t1"]
    res = ingest_lines(_lines(spark, lines))
    rows = sorted(tuple(r) for r in res.rows.collect())
    assert rows == [(1, 1, 10, 5, 900000001), (2, 1, 11, 3, 900000002), (10, 4, -5, 0, 7)]
    assert sorted(r.line_no for r in res.invalid.collect()) == [3, 4, 5, 6, 7, 8, 9, 11, 12, 13]
    c = res.counts.collect()[0]
    assert (c.valid_lines, c.invalid_lines) == (3, 10)


def test_rating_lines_fail_mode(spark):
    with pytest.raises(ValueError):
        ingest_lines(_lines(spark, ["1\t2\t3\t4", "bad"]), on_error="fail")
    ok = ingest_lines(_lines(spark, ["1\t2\t3\t4"]), on_error="fail")
    assert ok.rows.count() == 1


def test_csv_round_trip_keeps_cells(spark):
    # made-up cells with blanks, quotes, commas and line breaks
    rows = [("1", " 1.0", "a,b"), ("2", "", None), ("3", 'say "hi"', "x\ny"), ("3", 'say "hi"', "x\ny")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="lodestar-test-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: tuple(str(x) for x in r))
    with pytest.raises(Exception):
        write_csv(df, path)


def test_decode_records_examples(spark):
    # made-up messages, several deliberately broken for the test
    msgs = ['{"id":1,"a":1.0,"b":2}', '{"b":"3","a":0,"id":2,"z":9}', '{"id":3,"a":1}',
            '{"id":4,"a":"x","b":1}', "not json", None, '  {"id":"5.0","a":" 1","b":1}\n',
            '{"id":6.5,"a":1,"b":1}', '{"id":7,"a":null,"b":1}', '{"id":8,"a":"NaN","b":1}',
            '{"id":9,"a":1e2,"b":"1e2"}', '{"id":10,"A":1,"b":1}', '{"id":11,"a":1,"b":2']
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "k long, value string")
    out = {r.k: r for r in decode_records(df, ["a", "b"]).collect()}
    valid = sorted(r.id for r in out.values() if r.is_valid)
    assert valid == [1, 2, 5]
    assert (out[0].a, out[0].b) == (1.0, 2.0)
    assert (out[1].a, out[1].b) == (0.0, 3.0)
    assert out[6].a == 1.0


def test_encode_records_and_predictions(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id long, a double, b double")
    assert encode_records(df, ["a", "b", "id"]).collect()[0].value == '{"a":null,"b":2.0,"id":1}'
    p = spark.createDataFrame([(7, 1.0), (8, None)], "id long, prediction double")
    got = sorted(r.value for r in encode_predictions(p).collect())
    assert got == ['{"id":7,"prediction":1.0}', '{"id":8}']


def test_survey_feature_order():
    assert len(SURVEY_FEATURES) == 21
    assert SURVEY_FEATURES[0] == "Diabetes_012" and SURVEY_FEATURES[-1] == "Income"
    assert "Smoker" not in SURVEY_FEATURES


def test_read_ratings_text_files(spark):
    from lodestar.sources.text import read_ratings
    folder = tempfile.mkdtemp(prefix="lodestar-lines-")
    with open(os.path.join(folder, "part-0.tsv"), "w") as f:
        f.write("1\t10\t5\t900000001\n1\t11\t3\t900000002\textra\n")
    got = sorted(tuple(r) for r in read_ratings(spark, folder).collect())
    assert got == [(1, 10, 5, 900000001), (1, 11, 3, 900000002)]
    with open(os.path.join(folder, "part-1.tsv"), "w") as f:
        f.write("2\t10\n")
    with pytest.raises(ValueError):
        read_ratings(spark, folder, on_error="fail")
    assert read_ratings(spark, folder, on_error="drop").count() == 2


def test_write_splits_round_trip(spark):
    from lodestar.sources.csv import read_tsv_sets, write_splits
    rows = [(2, 5, 3, 1, "test"), (1, 9, 4, 2, "base"), (1, 2, None, 3, "base"), (1, 2, None, 3, "base")]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, seq long, side string")
    path = os.path.join(tempfile.mkdtemp(prefix="lodestar-splits-"), "sets")
    write_splits(df, path, "side")
    back = read_tsv_sets(spark, path, "user_id long, movie_id long, rating int, seq long")
    assert sorted(tuple(r) for r in back.select("user_id", "movie_id", "rating", "seq", "side").collect()) == \
        sorted(rows, key=lambda r: tuple(str(x) for x in r))
    base_lines = []
    for name in sorted(os.listdir(os.path.join(path, "side=base"))):
        if name.endswith(".csv"):
            base_lines += open(os.path.join(path, "side=base", name)).read().splitlines()
    assert [tuple(map(int, line.split("\t")[:2])) for line in base_lines] == [(1, 2), (1, 2), (1, 9)]


def test_publish_then_stream_round_trip(spark):
    from lodestar.streaming.records import publish_records, read_messages, write_messages
    base = tempfile.mkdtemp(prefix="lodestar-topic-")
    rows = spark.createDataFrame([(i, float(i % 3)) for i in range(25)], "id long, a double")
    messages = encode_records(rows, ["a", "id"]).select("value")
    publish_records(messages, os.path.join(base, "topic"), fmt="text")
    stream = read_messages(spark, os.path.join(base, "topic"), fmt="text", schema="value string")
    query = write_messages(stream, os.path.join(base, "sink"), os.path.join(base, "checkpoint"), fmt="json")
    assert query.awaitTermination(120)
    back = spark.read.schema("value string").json(os.path.join(base, "sink"))
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in messages.collect())
