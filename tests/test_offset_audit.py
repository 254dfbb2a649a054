"""Accounting for topic offsets. The messages are made up for the test."""

import json

from lodestar.plans.messages import audit_messages
from lodestar.plans.survey import SURVEY_FEATURES

GOOD = json.dumps({"id": 1, **dict.fromkeys(SURVEY_FEATURES, 1)})


def test_a_restart_counts_every_delivery_once(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "audit")

    def deliver(*messages):
        rows = spark.createDataFrame(messages, "topic_partition int, msg_offset bigint, value string")
        rows.selectExpr("topic_partition", "msg_offset", "current_timestamp() AS published_at", "value").repartition(2).write.mode("append").parquet(source)

    def audit():
        return sorted(tuple(r) for r in audit_messages(spark, source, out, max_files_per_trigger=1).select("topic_partition", "first_offset", "last_offset", "status", "deliveries").collect())

    deliver((0, 5, GOOD), (0, 6, GOOD), (0, 6, GOOD), (0, 9, "no json"), (1, 0, None))
    first = [(0, 5, 6, "valid", 3), (0, 7, 8, "missing", 0), (0, 9, 9, "invalid", 1), (1, 0, 0, "invalid", 1)]
    assert audit() == first and audit() == first
    deliver((0, 8, GOOD), (0, 7, GOOD), (0, 9, "no json"), (1, 5_000_000_000, GOOD))
    assert audit() == [(0, 5, 8, "valid", 5), (0, 9, 9, "invalid", 2), (1, 0, 0, "invalid", 1), (1, 1, 4_999_999_999, "missing", 0), (1, 5_000_000_000, 5_000_000_000, "valid", 1)]
