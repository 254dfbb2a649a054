from pyspark.sql import functions as F

from lodestar.functions.hashing import unit_hash, unit_hash_sql
from lodestar.functions.numeric import parse_integer, parse_number
from tests.conftest import duck


def test_parse_number_strict(spark):
    # made-up cells, most deliberately not numbers
    cells = ["1.0", " 1.0", "1", "+2.5", "-3", "NA", "nan", "?", "refused", "1,0", "", "  ", "1e5",
             "Infinity", "1.0\n", "1.", ".5", None]
    expected = [1.0, 1.0, 1.0, 2.5, -3.0, None, None, None, None, None, None, None, None,
                None, None, None, None, None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == expected


def test_parse_integer_untrimmed(spark):
    # made-up fields with stray blanks, byte-order mark and carriage return
    cells = ["12", "+7", "-1", " 12", "12\r", "﻿12", "3.5", "five", "", "2147483648", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_integer("c", "int")).collect()]
    assert got == [12, 7, -1, None, None, None, None, None, None, None, None]
    big = spark.createDataFrame([("2147483648",), ("99999999999999999999",)], "c string")
    assert [r[0] for r in big.select(parse_integer("c", "bigint")).collect()] == [2147483648, None]


def test_unit_hash_matches_duckdb_and_is_stable(spark):
    df = spark.range(0, 2000).withColumn("u", unit_hash(7, "id"))
    ours = {r.id: r.u for r in df.collect()}
    again = {r.id: r.u for r in df.repartition(5).collect()}
    assert ours == again
    con = duck(".")
    theirs = dict(con.execute(f"SELECT range, {unit_hash_sql(7, 'range')} FROM range(0, 2000)").fetchall())
    assert all(abs(ours[k] - theirs[k]) < 1e-12 for k in ours)
    assert all(0 <= v < 1 for v in ours.values())
    mean = sum(ours.values()) / len(ours)
    assert 0.45 < mean < 0.55


def test_unit_hash_depends_on_seed(spark):
    df = spark.range(0, 500).select(unit_hash(1, "id").alias("a"), unit_hash(2, "id").alias("b"))
    assert df.filter(F.col("a") != F.col("b")).count() > 490
