"""Small tables that jobs write beside their result."""

import pytest

from lodestar.plans import classify, messages, ratings, survey


@pytest.mark.parametrize(("job", "name", "columns"), [
    (ratings.ingest_rating_lines, "line_counts", ["valid_lines", "invalid_lines"]),
    (survey.assemble_survey_features, "row_counts", ["kept_rows", "excluded_rows"]),
    (classify.classifier_data, "row_counts", ["kept_rows", "excluded_rows"]),
])
def test_job_reports_beside_its_result(spark, small, tmp_path, job, name, columns):
    job(spark, small, out_dir=str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out" / name)).collect()
    assert len(rows) == 1 and rows[0].__fields__ == columns and all(v is not None for v in rows[0])


def test_every_message_is_decoded_or_quarantined(spark, small, tmp_path):
    valid = messages.decode_survey_messages(spark, small, out_dir=str(tmp_path / "out")).count()
    invalid = spark.read.parquet(str(tmp_path / "out" / "quarantine")).count()
    assert valid + invalid == messages.distinct_topic_messages(spark, small).count() and invalid > 0


def test_changed_table_changes_the_result_within_a_session(spark, small, tmp_path):
    source = survey.survey_raw(spark, small)
    counts = []
    for part in (source, source.limit(300)):
        part.write.parquet(str(tmp_path / "tables" / "health_survey.parquet"), mode="overwrite")
        data = classify.classifier_data(spark, str(tmp_path / "tables"))
        counts.append(data.fit.count() + data.test.count())
    assert counts[0] > counts[1] > 0
