"""Delimited rating lines -> typed rows, with a quarantine for lines that do not parse.

A line is split on TAB only.  It is valid when it has at least four fields,
fields 1-3 are a sign and ASCII digits that fit a 32-bit int, and field 4 the
same fitting a 64-bit long.  Nothing is trimmed, so a blank, a byte-order mark
or a trailing carriage return makes a field invalid.  Fields after the fourth
are ignored.  Parsing is a single projection of built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.numeric import parse_integer

RATING_FIELDS = (("user_id", "int"), ("movie_id", "int"), ("rating", "int"), ("unix_ts", "bigint"))


def parse_rating_lines(lines: DataFrame, line: str = "line", sep: str = "\t") -> DataFrame:
    """Add the typed fields and an ``is_valid`` flag to each line."""
    parts = F.split(F.col(line), sep, -1)
    out = lines
    checks = F.coalesce(F.size(parts) >= 4, F.lit(False))
    for i, (name, type_name) in enumerate(RATING_FIELDS):
        out = out.withColumn(name, parse_integer(F.get(parts, i), type_name))
        checks = checks & F.col(name).isNotNull()
    return out.withColumn("is_valid", checks)


@dataclass
class IngestResult:
    rows: DataFrame
    invalid: DataFrame
    counts: DataFrame


def ingest_lines(lines: DataFrame, key: str = "line_no", line: str = "line", sep: str = "\t",
                 on_error: str = "drop") -> IngestResult:
    """Split lines into typed rows and quarantined lines.

    ``on_error="fail"`` raises on the first invalid line before anything is
    produced; ``"drop"`` keeps only valid lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = parse_rating_lines(lines, line, sep)
    invalid = parsed.filter(~F.col("is_valid")).select(key, line)
    if on_error == "fail":
        bad = invalid.limit(1).collect()
        if bad:
            raise ValueError(f"invalid rating line {bad[0][key]}: {bad[0][line]!r}")
    rows = parsed.filter(F.col("is_valid")).select(key, *[n for n, _ in RATING_FIELDS])
    counts = parsed.agg(F.sum(F.col("is_valid").cast("long")).alias("valid_lines"),
                        F.sum((~F.col("is_valid")).cast("long")).alias("invalid_lines"))
    return IngestResult(rows=rows, invalid=invalid, counts=counts)


def read_ratings(spark: SparkSession, path: str, sep: str = "\t", on_error: str = "fail") -> DataFrame:
    """Read headerless rating text files into (user_id, movie_id, rating, unix_ts)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line").withColumn(
        "line_no", F.monotonically_increasing_id())
    return ingest_lines(lines, sep=sep, on_error=on_error).rows.drop("line_no")
