"""Survey record topic: publish holdout rows, decode, de-duplicate, score as a stream.

The record topic is read as ``(topic_partition, msg_offset, published_at,
value)``.  Delivery is at least once, so a message may arrive more than once
with the same partition and offset; those copies collapse to one row.  The
streaming scorer keeps its progress in a checkpoint: a restart resumes where
it stopped and the folder sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.classifiers import load_model, score
from lodestar.operators.metrics import class_report
from lodestar.operators.ordering import prefix_max, prefix_sum
from lodestar.plans.classify import train_and_save_boosted
from lodestar.plans.survey import LABEL, SURVEY_FEATURES, parse_survey, survey_raw, write_survey_split
from lodestar.session import read_table, table_path, work_path
from lodestar.streaming.records import (
    decode_records,
    distinct_messages,
    encode_predictions,
    encode_records,
    fail_on_invalid,
    publish_records,
    read_messages,
    write_distinct_messages,
    write_messages,
)

MESSAGE_KEYS = ["topic_partition", "msg_offset"]
PREDICTION_SCHEMA = ("topic_partition int, msg_offset bigint, id bigint, prediction double, "
                     "predicted_label double, value string")

DISTINCT_TOPIC_MESSAGES_SQL = (
    "SELECT topic_partition, msg_offset, timezone('UTC', any_value(published_at)) AS published_at, "
    "any_value(value) AS value, "
    "count(*) AS copies FROM health_messages GROUP BY topic_partition, msg_offset")


def _field_sql(name: str) -> str:
    path = f"'$.{name}'"
    text = f"trim(json_extract_string(js, {path}))"
    return (f"CASE WHEN json_type(js, {path}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract(js, {path}) AS DOUBLE) "
            f"WHEN json_type(js, {path}) = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({text} AS DOUBLE) END")


_DECODED_SQL = (
    "WITH m AS (SELECT topic_partition, msg_offset, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v "
    "FROM health_messages), j AS (SELECT topic_partition, msg_offset, CASE WHEN v IS NOT NULL AND json_valid(v) "
    "AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS js FROM m), "
    f"f AS (SELECT topic_partition, msg_offset, {_field_sql('id')} AS id, "
    + ", ".join(f"{_field_sql(c)} AS {c}" for c in SURVEY_FEATURES)
    + " FROM j) SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, "
    f"CAST(id AS BIGINT) AS id, {', '.join(SURVEY_FEATURES)} FROM f WHERE id = floor(id) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_FEATURES))

DECODE_SURVEY_MESSAGES_SQL = _DECODED_SQL


def messages_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health_messages")


@dataclass
class DecodedMessages:
    valid: DataFrame
    invalid: DataFrame


def decode_messages(messages: DataFrame, on_error: str = "drop") -> DecodedMessages:
    """Split messages into typed valid rows and quarantined (partition, offset, text) rows."""
    decoded = decode_records(messages, SURVEY_FEATURES, key="id")
    if on_error == "fail":
        describe = F.concat_ws(":", F.col("topic_partition").cast("string"), F.col("msg_offset").cast("string"),
                               F.coalesce(F.col("value"), F.lit("NULL")))
        decoded = fail_on_invalid(decoded, "is_valid", describe)
    valid = decoded.filter(F.col("is_valid")).select(*MESSAGE_KEYS, "published_at", "id", *SURVEY_FEATURES)
    invalid = decoded.filter(~F.col("is_valid")).select(*MESSAGE_KEYS, "value")
    return DecodedMessages(valid=valid, invalid=invalid)


def decode_survey_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the valid survey messages, one per (partition, offset).

    The invalid ones are written as table ``quarantine`` under ``out_dir``.
    """
    decoded = decode_messages(messages_raw(spark, tables_dir))
    target = f"{out_dir or work_path(spark, 'decoded-messages')}/quarantine"
    decoded.invalid.dropDuplicates(MESSAGE_KEYS).write.mode("error").parquet(target)
    return decoded.valid.dropDuplicates(MESSAGE_KEYS).select(*MESSAGE_KEYS, "id", *SURVEY_FEATURES)


def distinct_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message with its payload, broker time and number of deliveries."""
    return distinct_messages(messages_raw(spark, tables_dir), MESSAGE_KEYS).select(
        *MESSAGE_KEYS, "published_at", "value", "copies")


@dataclass
class Published:
    messages: DataFrame
    path: str


def publish_holdout(spark: SparkSession, tables_dir: str, sink: str | None = None, fmt: str = "text",
                    topic: str | None = None) -> Published:
    """Encode each holdout row of the written survey split, label left out, and append it to a folder.

    With ``fmt="kafka"`` the messages go to ``topic`` at the brokers in ``sink``.
    """
    prepared = write_survey_split(spark, tables_dir)
    holdout = prepared.rows.filter(F.col("split") == "holdout")
    messages = encode_records(holdout, [*SURVEY_FEATURES, "id"]).select("id", "value")
    target = sink or work_path(spark, "record-topic")
    publish_records(messages, target, fmt=fmt, topic=topic)
    return Published(messages=messages, path=target)


def publish_holdout_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published messages: holdout id and its JSON record."""
    return publish_holdout(spark, tables_dir).messages


@dataclass
class StreamRun:
    predictions_path: str
    quarantine_path: str
    checkpoint_path: str

    def predictions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PREDICTION_SCHEMA).json(self.predictions_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("topic_partition int, msg_offset bigint, value string").json(self.quarantine_path)


def start_scorer(spark: SparkSession, source: str, model_path: str, out_dir: str, fmt: str = "parquet",
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 topic: str | None = None, starting_offsets: str = "earliest",
                 prediction_brokers: str | None = None, prediction_topic: str | None = None):
    """Start the scoring stream and its quarantine stream; return both queries.

    The model is loaded once, on the driver, when the query is built.  ``fmt="kafka"`` reads
    ``topic`` from the brokers in ``source``.  Predictions go to a folder under ``out_dir``, or
    to ``prediction_topic`` if it is given (by default at the brokers in ``source``).
    """
    model = load_model(model_path)
    messages = read_messages(spark, source, fmt=fmt, topic=topic, starting_offsets=starting_offsets,
                             max_files_per_trigger=max_files_per_trigger)
    decoded = decode_messages(messages)
    scored = score(model, decoded.valid).select(*MESSAGE_KEYS, "id", "prediction", "predicted_label")
    out = encode_predictions(scored, ("id", "prediction"))
    run = StreamRun(f"{out_dir}/predictions", f"{out_dir}/quarantine", f"{out_dir}/checkpoints")
    sink, sink_fmt = (prediction_brokers or source, "kafka") if prediction_topic else (run.predictions_path, "json")
    q1 = write_distinct_messages(out, sink, f"{run.checkpoint_path}/predictions", MESSAGE_KEYS, "msg_offset",
                                 fmt=sink_fmt, available_now=available_now, topic=prediction_topic)
    q2 = write_messages(decoded.invalid, run.quarantine_path, f"{run.checkpoint_path}/quarantine",
                        available_now=available_now)
    return run, [q1, q2]


def run_scorer(spark: SparkSession, source: str, model_path: str, out_dir: str, fmt: str = "parquet",
               timeout_seconds: int = 600, max_files_per_trigger: int | None = None, **topics: str) -> StreamRun:
    """Process everything available in the source, then stop; rerunning resumes from the checkpoint.

    ``topics`` are the topic options of :func:`start_scorer`.
    """
    run, queries = start_scorer(spark, source, model_path, out_dir, fmt=fmt, available_now=True,
                                max_files_per_trigger=max_files_per_trigger, **topics)
    for q in queries:
        if not q.awaitTermination(timeout_seconds):
            q.stop()
            raise TimeoutError(f"stream {q.id} did not finish within {timeout_seconds}s")
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return run


def score_message_stream(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Streamed predictions per distinct valid message, read back from the sink.

    Without the path of a saved model, one is trained and saved first.
    """
    path = model_path or train_and_save_boosted(spark, tables_dir).path
    run = run_scorer(spark, table_path(tables_dir, "health_messages"), path, work_path(spark, "stream-scorer"))
    return run.predictions(spark).select(*MESSAGE_KEYS, "id", "prediction", "predicted_label")


def survey_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoker label per survey row_no (exact repeats once)."""
    parsed = parse_survey(survey_raw(spark, tables_dir))
    return parsed.select("row_no", LABEL).dropDuplicates(["row_no"])


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions whose ``id`` is the ``row_no`` of a labelled survey row, with its label.

    Both sides are shuffled: the survey compresses so well that its file size passes for a small
    table, and a broadcast would bring the labels of all its rows to the driver.
    """
    truth = labels.where(F.col(LABEL).isNotNull()).withColumnRenamed("row_no", "id")
    return predictions.join(truth.hint("merge"), "id")


def stream_prediction_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per-class report of the streamed predictions against the survey's smoker labels."""
    predictions = score_message_stream(spark, tables_dir, model_path)
    return class_report(labelled_predictions(predictions, survey_labels(spark, tables_dir)), LABEL, "predicted_label")


MESSAGE_DELIVERY_REPORT_SQL = (
    f"WITH d AS (SELECT topic_partition, msg_offset, count(*) AS copies FROM health_messages "
    f"GROUP BY 1, 2), v AS (SELECT topic_partition, count(*) AS valid_messages FROM ({_DECODED_SQL}) GROUP BY 1) "
    f"SELECT d.topic_partition, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS messages, "
    f"count(*) FILTER (WHERE copies > 1) AS redelivered_messages, coalesce(any_value(v.valid_messages), 0) "
    f"AS valid_messages, count(*) - coalesce(any_value(v.valid_messages), 0) AS invalid_messages "
    f"FROM d LEFT JOIN v USING (topic_partition) GROUP BY d.topic_partition")


def message_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, redelivered ones, valid and invalid ones.

    Messages are first collapsed per (partition, offset) with a map-side
    combined count, so a partition's volume never meets in one task.
    """
    raw = messages_raw(spark, tables_dir)
    per_message = distinct_messages(raw, MESSAGE_KEYS)
    decoded = decode_records(per_message, SURVEY_FEATURES, key="id")
    return decoded.groupBy("topic_partition").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered_messages"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_messages"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_messages"))


LATE_TOPIC_MESSAGES_SQL = (
    "WITH d AS (SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, "
    "timezone('UTC', published_at) AS published_at FROM health_messages), "
    "p AS (SELECT *, max(published_at) OVER (PARTITION BY topic_partition ORDER BY msg_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM d) "
    "SELECT topic_partition, msg_offset, published_at, latest_before, "
    "CAST(epoch(latest_before) - epoch(published_at) AS BIGINT) AS lag_seconds FROM p "
    "WHERE published_at < latest_before")


def late_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published before a message at a lower offset of the same partition.

    Redelivered copies count once.  ``latest_before`` is the newest broker
    time at lower offsets of the partition (a distributed prefix maximum
    keyed by partition); ``lag_seconds`` is how much older the message is.
    """
    rows = messages_raw(spark, tables_dir).select(*MESSAGE_KEYS, "published_at").dropDuplicates(MESSAGE_KEYS)
    with_before = prefix_max(rows, ["msg_offset"], "published_at", "latest_before", partition_by=["topic_partition"])
    late = with_before.filter(F.col("published_at") < F.col("latest_before"))
    lag = (F.unix_timestamp("latest_before") - F.unix_timestamp("published_at")).cast("bigint")
    return late.select(*MESSAGE_KEYS, "published_at", "latest_before", lag.alias("lag_seconds"))


AUDIT_TOPIC_OFFSETS_SQL = (
    f"WITH d AS ({_DECODED_SQL}), o AS (SELECT topic_partition, msg_offset, count(*) AS n FROM health_messages GROUP BY 1, 2), "
    "s AS (SELECT o.*, CASE WHEN d.msg_offset IS NULL THEN 'invalid' ELSE 'valid' END AS status FROM o LEFT JOIN d USING (topic_partition, msg_offset)), "
    "r AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY topic_partition, status ORDER BY msg_offset) AS run, "
    "lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS before FROM s) "
    "SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, status, CAST(sum(n) AS BIGINT) AS deliveries "
    "FROM r GROUP BY topic_partition, status, run UNION ALL "
    "SELECT topic_partition, before + 1, msg_offset - 1, 'missing', 0 FROM r WHERE before < msg_offset - 1")


def offset_runs(deliveries: DataFrame) -> DataFrame:
    """Longest runs of offsets that are all 'valid', 'invalid' or 'missing', by partition.

    ``deliveries`` has a row for each received message: its keys and ``is_valid``.  The
    offset before each one is a distributed prefix maximum, so a busy partition isn't sorted
    in one task, and a gap costs one row however long it is.
    """
    offsets = deliveries.groupBy(*MESSAGE_KEYS).agg(F.bool_or("is_valid").alias("is_valid"), F.count("*").alias("deliveries"))
    # Offset and status in one number, so that the largest earlier one tells both.
    marked = offsets.withColumn("_at", F.col("msg_offset").cast("decimal(20,0)") * 2 + F.col("is_valid").cast("int"))
    known = prefix_max(marked, ["msg_offset"], "_at", "_before", partition_by=["topic_partition"])
    before = F.floor(F.col("_before") / 2).cast("bigint")
    same = (before == F.col("msg_offset") - 1) & (F.col("_before") % 2 == F.col("is_valid").cast("int"))
    begins = known.withColumn("_gap", before + 1).withColumn("_begin", F.when(~F.coalesce(same, F.lit(False)), F.col("msg_offset")))
    runs = prefix_max(begins, ["msg_offset"], "_begin", "_earlier", partition_by=["topic_partition"])
    received = (runs.groupBy("topic_partition", F.coalesce("_begin", "_earlier").alias("first_offset"))
                .agg(F.max("msg_offset").alias("last_offset"), F.when(F.bool_or("is_valid"), "valid").otherwise("invalid").alias("status"), F.sum("deliveries").alias("deliveries")))
    missing = runs.where(F.col("_gap") < F.col("msg_offset")).select(
        "topic_partition", F.col("_gap").alias("first_offset"), (F.col("msg_offset") - 1).alias("last_offset"), F.lit("missing").alias("status"), F.lit(0).cast("bigint").alias("deliveries"))
    return received.unionByName(missing)


def audit_messages(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None, **topics: str) -> DataFrame:
    """Take in what has newly arrived at ``source`` and account for all offsets received so far.

    Progress and the judged deliveries are kept under ``out_dir``.  Its folder sink commits
    each micro-batch once, so a run after a stop neither loses nor repeats a message.
    """
    messages = read_messages(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger, **topics)
    judged = decode_records(messages, SURVEY_FEATURES, key="id").select(*MESSAGE_KEYS, "is_valid")
    write_messages(judged, f"{out_dir}/deliveries", f"{out_dir}/checkpoint", fmt="parquet").awaitTermination()
    return offset_runs(spark.read.schema(judged.schema).parquet(f"{out_dir}/deliveries"))


def audit_topic_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which runs of the record topic's offsets can be scored, are rejected or never arrived, to decide what to replay."""
    return audit_messages(spark, table_path(tables_dir, "health_messages"), work_path(spark, "offset-audit"))


SURVEY_MESSAGE_DRIFT_SQL = (
    "WITH s AS (UNPIVOT (SELECT DISTINCT ON (row_no) " + ", ".join(f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
    f"THEN CAST(trim({c}) AS DOUBLE) END AS {c}" for c in SURVEY_FEATURES) + f" FROM health_survey) ON {', '.join(SURVEY_FEATURES)} INTO NAME feature VALUE v), "
    "t AS (SELECT DISTINCT topic_partition, msg_offset, strftime(timezone('UTC', published_at), '%Y-%m') AS month FROM health_messages), "
    f"m AS (UNPIVOT (SELECT month, d.* EXCLUDE (topic_partition, msg_offset, id) FROM ({_DECODED_SQL}) d JOIN t USING (topic_partition, msg_offset)) "
    f"ON {', '.join(SURVEY_FEATURES)} INTO NAME feature VALUE v), "
    "g AS (SELECT month, feature, count(*) AS messages, avg(v) AS message_mean FROM m GROUP BY 1, 2), "
    "p AS (SELECT feature, count(*) AS n, avg(v) AS survey_mean FROM s GROUP BY 1), "
    "sc AS (SELECT feature, v, count(*) AS n FROM s GROUP BY 1, 2), mc AS (SELECT month, feature, v, count(*) AS n FROM m GROUP BY 1, 2, 3), "
    "points AS (SELECT month, feature, v FROM mc UNION SELECT month, feature, v FROM g JOIN sc USING (feature)), "
    "f AS (SELECT points.month, points.feature, points.v, (SELECT coalesce(sum(n), 0) FROM sc WHERE sc.feature = points.feature AND sc.v <= points.v) AS below, "
    "(SELECT coalesce(sum(n), 0) FROM mc WHERE mc.month = points.month AND mc.feature = points.feature AND mc.v <= points.v) AS month_below FROM points) "
    "SELECT g.month, g.feature, g.messages, p.survey_mean, g.message_mean, "
    "(SELECT max(abs(f.below / p.n - f.month_below / g.messages)) FROM f WHERE f.month = g.month AND f.feature = g.feature) AS distance "
    "FROM g LEFT JOIN p USING (feature)")


def value_counts(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """(keys, feature, value, n): how often each value occurs in each feature; NULLs are left out."""
    long = df.unpivot(keys, features, "feature", "value").where("value IS NOT NULL")
    return long.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def distribution_distance(base: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """(key, feature, base_mean, mean, rows, distance) between a base's values and those of each group.

    Both tables hold value counts.  ``distance`` is the greatest difference between the shares of
    values up to any number.  Every count is weighed by the other side's total, so that a
    group's weights add up to 0 and one running sum over all groups in order serves each of them,
    in whole numbers and without a group ever meeting in one task.
    """
    exact = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(19,0)")
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    totals = base.groupBy("feature").agg(F.sum("n").alias("base_rows"), mean.alias("base_mean"))
    sizes = groups.groupBy(key, "feature").agg(F.sum("n").alias("rows"), mean.alias("mean")).join(totals, "feature", "left")
    spread = sizes.select(key, "feature").join(base, "feature").select(key, "feature", "value", F.lit(0).cast("bigint").alias("own"), F.col("n").alias("of_base"))
    own = groups.select(key, "feature", "value", F.col("n").alias("own"), F.lit(0).cast("bigint").alias("of_base"))
    counts = own.unionByName(spread).groupBy(key, "feature", "value").agg(F.sum("own").alias("own"), F.sum("of_base").alias("of_base"))
    apart = (exact(F.col("own")) * exact(F.col("base_rows")) - exact(F.col("of_base")) * exact(F.col("rows"))).cast("decimal(38,0)")
    steps = counts.join(sizes, [key, "feature"]).select(key, "feature", "value", apart.alias("apart"))
    running = prefix_sum(steps, [key, "feature", "value"], "apart", "before")
    widest = running.groupBy(key, "feature").agg(F.max(F.abs(F.col("before") + F.col("apart"))).cast("double").alias("widest"))
    both = F.col("rows").cast("double") * F.col("base_rows")
    return sizes.join(widest, [key, "feature"]).select(key, "feature", "base_mean", "mean", "rows", F.try_divide("widest", both).alias("distance"))


def survey_message_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and survey feature: how far the topic's valid answers have moved from the survey's."""
    survey = parse_survey(survey_raw(spark, tables_dir)).dropDuplicates(["row_no"])
    valid = decode_messages(messages_raw(spark, tables_dir)).valid.dropDuplicates(MESSAGE_KEYS)
    # Whole days since 1970 give the UTC month in any session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86400).cast("int"))
    months = value_counts(valid.withColumn("month", F.date_format(day, "yyyy-MM")), SURVEY_FEATURES, ["month"])
    found = distribution_distance(value_counts(survey, SURVEY_FEATURES, []), months, "month")
    return found.select("month", "feature", F.col("rows").alias("messages"), F.col("base_mean").alias("survey_mean"), F.col("mean").alias("message_mean"), "distance")
