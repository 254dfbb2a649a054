"""JSON record messages, as batch or Structured Streaming DataFrames.

Every transformation here is a per-row projection of built-in expressions, so
the same function serves a batch table and a stream.  Transport is kept apart:
messages are a DataFrame with a ``value`` column that came from Kafka, a
folder of files, or a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.numeric import parse_number


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decode_records(df: DataFrame, fields: Sequence[str], key: str = "id", value: str = "value") -> DataFrame:
    """Parse each JSON object into double fields and a long ``key``; add ``is_valid``.

    A field may be a JSON number or a string holding a strict decimal number.
    The message is valid when every field and the key are present and numeric
    and the key is a whole number.  Extra fields are ignored.
    """
    names = [*fields, key]
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    as_number = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    # The value goes into an outer object, before a member named by the value's own digest.  The
    # object has these two members only if the value is complete and nothing follows it: a text
    # can't hold its own digest, so it can't close the outer object itself.
    seal = F.md5(F.col(value))
    whole = F.concat(F.lit('{"value":'), F.col(value), F.lit(',"'), seal, F.lit('":1}'))
    complete = F.json_object_keys(whole) == F.array(F.lit("value"), seal)

    def parse(kind: T.StructType) -> Column:
        return F.from_json(whole, T.StructType([T.StructField("value", kind)]), {"allowSingleQuotes": "false"})

    x = df.withColumn("_lodestar_text", parse(as_text)).withColumn("_lodestar_num", parse(as_number)).withColumn("_lodestar_whole", complete)
    text, number = F.col("_lodestar_text.value"), F.col("_lodestar_num.value")
    complete = F.col("_lodestar_whole") & text.isNotNull()
    parsed = {n: F.when(complete, F.coalesce(parse_number(text[n]), _finite(number[n]))) for n in names}
    # Whole numbers beyond 2**53 don't survive a double.
    exact = F.when(parse_number(text[key]).isNotNull(), F.trim(text[key]).try_cast("decimal(38,9)"))
    key_number = F.when(exact.isNotNull(), F.when(exact == F.floor(exact), exact.try_cast("bigint"))).otherwise(
        F.when(parsed[key] == F.floor(parsed[key]), parsed[key].try_cast("bigint")))
    valid = complete & key_number.isNotNull()
    for n in fields:
        valid = valid & parsed[n].isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return x.select(*df.columns, *[parsed[n].alias(n) for n in fields], F.when(valid, key_number).alias(key), valid.alias("is_valid"))


def fail_on_invalid(df: DataFrame, flag: str = "is_valid", describe: Column | None = None) -> DataFrame:
    """Stop the query at the first row whose ``flag`` is false."""
    text = describe if describe is not None else F.lit("invalid message")
    return df.withColumn(flag, F.when(F.col(flag), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid message: "), F.coalesce(text.cast("string"), F.lit("NULL"))))))


def encode_predictions(df: DataFrame, cols: Sequence[str] = ("id", "prediction"), name: str = "value") -> DataFrame:
    """Add a JSON object of ``cols``; NULL fields are left out."""
    return df.withColumn(name, F.to_json(F.struct(*cols)))


def encode_records(df: DataFrame, cols: Sequence[str], name: str = "value") -> DataFrame:
    """Add a JSON object of ``cols`` with NULL cells written as JSON null."""
    return df.withColumn(name, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def distinct_messages(df: DataFrame, keys: Sequence[str] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One row per message key with its payload and the number of deliveries."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others],
                                 F.count(F.lit(1)).alias("copies"))


def score_stream(model, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score each record with a fitted pipeline, without state; works on a batch or a stream."""
    from lodestar.operators.classifiers import score

    return score(model, records).select(*keep, "prediction", "predicted_label", "probability_1")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file rather than a folder, as Spark's own file system sees it."""
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException:  # nothing there yet: a folder that is still to come
        return False
    return len(files) == 1 and unquote(urlparse(files[0]).path) == urlparse(path).path


def _file_source(spark: SparkSession, path: str, fmt: str, schema, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file source takes folders and patterns; this pattern matches the one file.
    return reader.load(f"{path[:-1]}[{path[-1]}]" if _is_file(spark, path) else path)


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", schema=None,
                  topic: str | None = None, starting_offsets: str = "earliest",
                  options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message source as a stream.

    ``fmt="kafka"`` reads ``topic`` from the brokers in ``source`` (the
    payload cast to string, with partition and offset); a file format reads a
    folder (or one file) of messages with the given schema.
    """
    if fmt == "kafka":
        stream = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets)
                  .options(**(options or {})).load())
        return stream.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                             F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value"))
    if schema is None:
        schema = spark.read.format(fmt).load(source).schema
    return _file_source(spark, source, fmt, schema, max_files_per_trigger)


def write_messages(df: DataFrame, sink: str, checkpoint: str, fmt: str = "json", topic: str | None = None,
                   available_now: bool = True, query_name: str | None = None, options: dict | None = None):
    """Start an append-mode stream into a folder (exactly once) or a Kafka topic (at least once)."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if fmt == "kafka":
        writer = writer.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic)
        return writer.options(**(options or {})).start()
    return writer.format(fmt).options(**(options or {})).start(sink)


def merge_runs(runs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Join runs ``first``..``last`` of whole numbers that touch or overlap within the same ``groups``."""
    order = Window.partitionBy(*groups).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("_lodestar_begins", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_lodestar_run", F.sum("_lodestar_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*groups, "_lodestar_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_lodestar_run")


def position_runs(df: DataFrame, groups: Sequence[str], position: str, block: int = 10_000) -> DataFrame:
    """Runs of consecutive ``position`` values by ``groups``, as (groups, first, last).

    Positions are joined to runs in blocks first, so that a busy group isn't sorted in one task.
    """
    own = F.col(position).cast("bigint")
    single = df.select(*groups, own.alias("first"), own.alias("last"), F.floor(own / F.lit(block)).alias("_lodestar_block"))
    return merge_runs(merge_runs(single, [*groups, "_lodestar_block"]).drop("_lodestar_block"), groups)


def write_distinct_messages(df: DataFrame, sink: str, checkpoint: str, keys: Sequence[str], position: str,
                            fmt: str = "json", available_now: bool = True, topic: str | None = None):
    """Start a stream into a folder or topic that takes every message once, however late or often it comes.

    ``keys`` identify a message; ``position``, one of them, counts up within the others.  What has
    been written is kept as runs of positions: one row for each stretch without a gap, however
    many messages or batches it spans.  Each micro-batch leaves out copies within itself and
    messages inside the runs that the batch before left behind.  A batch writes under its
    number, so a retry after a failure replaces what the failed attempt left.  With
    ``fmt="kafka"`` the ``value`` goes to ``topic`` at the brokers in ``sink``; there a retried
    batch may be published again.
    """
    seen, groups = f"{checkpoint}/written-runs", [k for k in keys if k != position]

    def write(batch: DataFrame, number: int) -> None:
        fresh = batch.dropDuplicates(list(keys)).persist()
        try:
            new, runs = fresh, position_runs(fresh, groups, position)
            if number > 0:
                before = batch.sparkSession.read.parquet(f"{seen}/batch={number - 1}")
                first, last = fresh.agg(F.min(position), F.max(position)).first()
                old = before.where((F.col("last") >= first) & (F.col("first") <= last)).select(*[F.col(g).alias(f"_lodestar_{g}") for g in groups], "first", "last")
                inside = F.col(position).between(F.col("first"), F.col("last"))
                for g in groups:
                    inside = inside & (F.col(g) == F.col(f"_lodestar_{g}"))
                new = fresh.join(old, inside, "left_anti")
                runs = merge_runs(before.unionByName(runs), groups)
            if fmt == "kafka":
                publish_records(new, sink, fmt, topic)
            else:
                new.select(df.columns).write.mode("overwrite").format(fmt).save(f"{sink}/batch={number}")
            runs.coalesce(1).write.mode("overwrite").parquet(f"{seen}/batch={number}")
        finally:
            fresh.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def publish_records(df: DataFrame, sink: str, fmt: str = "text", topic: str | None = None,
                    mode: str = "append") -> str:
    """Append each row's ``value`` message to a folder or a Kafka topic (batch)."""
    if fmt == "kafka":
        df.select("value").write.format("kafka").option("kafka.bootstrap.servers", sink).option(
            "topic", topic).save()
    else:
        df.select("value").write.mode(mode).format(fmt).save(sink)
    return sink
