"""Health-survey preparation: numeric cells, row ids, stratified split, checks.

The raw survey holds every cell as text.  Cells are parsed under the strict
number rule, rows are numbered 0..n-1 in file order (``row_no``, exact
repeats adjacent), and an 80/20 split within each smoker class is drawn from
a hash of the row id.  The split is written as two CSV folders for the
classifier jobs, and the two sides are checked to be disjoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import unit_hash_sql
from lodestar.operators.columns import bad_cell_counts, cast_numeric
from lodestar.operators.features import index_label
from lodestar.operators.joins import complement, split_overlap
from lodestar.operators.ordering import add_row_id
from lodestar.operators.sampling import stratified_split
from lodestar.session import read_table, work_path
from lodestar.sources.csv import read_csv, write_csv

# The 21 survey answers, in feature-vector order.
SURVEY_FEATURES = [
    "Diabetes_012", "HighBP", "HighChol", "CholCheck", "BMI", "Stroke", "HeartDiseaseorAttack",
    "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost",
    "GenHlth", "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
]
LABEL = "Smoker"
# The 22 survey cells in table order (the label sits after BMI).
SURVEY_COLUMNS = SURVEY_FEATURES[:5] + [LABEL] + SURVEY_FEATURES[5:]
SPLIT_SEED = 0
SPLIT_FRACTIONS = {0.0: 0.8, 1.0: 0.8}


def _num_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END")


def _is_num_sql(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?'), false)"


_PARSED_SQL = f"SELECT row_no, {', '.join(f'{_num_sql(c)} AS {c}' for c in SURVEY_COLUMNS)} FROM health_survey"
_IDS_SQL = f"SELECT row_number() OVER (ORDER BY row_no) - 1 AS id, * FROM ({_PARSED_SQL})"
_SPLIT_SQL = (f"SELECT *, CASE WHEN {LABEL} IN (0.0, 1.0) AND {unit_hash_sql(SPLIT_SEED, 'id')} < 0.8 "
              f"THEN 'train' ELSE 'holdout' END AS split FROM ({_IDS_SQL})")

CAST_SURVEY_NUMERIC_SQL = _PARSED_SQL

SURVEY_BAD_CELLS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_cells, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_is_num_sql(c)}) AS bad_cells, "
    f"(SELECT count(*) FROM health_survey WHERE {' AND '.join(_is_num_sql(x) for x in SURVEY_COLUMNS)}) "
    f"AS usable_rows FROM health_survey"
    for c in SURVEY_COLUMNS)

SURVEY_ROW_IDS_SQL = "SELECT row_number() OVER (ORDER BY row_no) - 1 AS id, row_no FROM health_survey"

STRATIFIED_SURVEY_SPLIT_SQL = f"SELECT id, {LABEL}, split FROM ({_SPLIT_SQL})"

SPLIT_OVERLAP_CHECK_SQL = (
    f"WITH s AS ({_SPLIT_SQL}), t AS (SELECT id FROM s WHERE split = 'train'), "
    f"h AS (SELECT id FROM s WHERE id NOT IN (SELECT id FROM t)) "
    f"SELECT DISTINCT id FROM t WHERE id IN (SELECT id FROM h)")

SURVEY_CSV_ROUNDTRIP_SQL = (f"SELECT CAST(row_no AS VARCHAR) AS row_no, {', '.join(SURVEY_COLUMNS)} "
                            f"FROM health_survey")

LABEL_INDEX_MAPPING_SQL = (
    f"WITH c AS (SELECT {_num_sql(LABEL)} AS label, count(*) AS row_count FROM health_survey "
    f"WHERE {_num_sql(LABEL)} IS NOT NULL GROUP BY 1) "
    f"SELECT label, CAST(label AS VARCHAR) AS label_text, row_count, "
    f"CAST(row_number() OVER (ORDER BY row_count DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS class_index FROM c")

ASSEMBLE_SURVEY_FEATURES_SQL = (
    f"SELECT row_no, [{', '.join(SURVEY_FEATURES)}] AS features, {LABEL} FROM ({_PARSED_SQL}) "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in SURVEY_FEATURES)}")

SURVEY_SPLIT_BALANCE_SQL = (
    f"WITH s AS ({_SPLIT_SQL}) SELECT split, {LABEL}, count(*) AS row_count, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY split) AS share FROM s GROUP BY split, {LABEL}")

PREPARE_SURVEY_SPLIT_SQL = f"SELECT id, row_no, split, {', '.join(SURVEY_COLUMNS)} FROM ({_SPLIT_SQL})"


def survey_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health_survey")


def parse_survey(raw: DataFrame) -> DataFrame:
    """row_no and the 22 cells as doubles (NULL where a cell is not a number)."""
    return cast_numeric(raw.select("row_no", *SURVEY_COLUMNS), SURVEY_COLUMNS)


def cast_survey_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw survey cell as a number, or NULL where the cell is not a number."""
    return parse_survey(survey_raw(spark, tables_dir))


def survey_bad_cells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey column: missing cells, present-but-not-number cells, and usable rows."""
    return bad_cell_counts(survey_raw(spark, tables_dir), SURVEY_COLUMNS)


def survey_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free ids 0..n-1 in file order (row_no); exact repeats get consecutive ids."""
    # Only row_no is reported, so only row_no travels through the numbering shuffle.
    return add_row_id(survey_raw(spark, tables_dir).select("row_no"), ["row_no"], "id")


def survey_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed survey rows with their file-order id.

    Cells are parsed before numbering: the copy collapse and the ordering
    then work on doubles rather than text, and rows that parse alike are
    interchangeable in the output anyway.
    """
    return add_row_id(parse_survey(survey_raw(spark, tables_dir)), ["row_no"], "id")


def split_survey(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Parsed survey rows with id and an 80/20 'train'/'holdout' split within each smoker class."""
    rows = survey_with_ids(spark, tables_dir)
    split = stratified_split(rows, LABEL, SPLIT_FRACTIONS, "id", seed=seed, name="split")
    return split.select("id", "row_no", "split", *SURVEY_COLUMNS)


def stratified_survey_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: the smoker label and its side of the stratified 80/20 split."""
    return split_survey(spark, tables_dir).select("id", LABEL, "split")


def split_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found on both sides of the survey split (holdout = every id not on the train side)."""
    rows = split_survey(spark, tables_dir)
    train = rows.filter(F.col("split") == "train").select("id")
    holdout = complement(rows.select("id"), train, "id")
    return split_overlap(train, holdout, "id")


def survey_csv_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw survey as a CSV folder with a header and read it back as text."""
    target = path or work_path(spark, "survey-csv")
    raw = survey_raw(spark, tables_dir).select("row_no", *SURVEY_COLUMNS)
    write_csv(raw, target, mode="error")
    # Raw cells may hold line breaks.
    return read_csv(spark, target, multi_line=True)


def label_index_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoker label values mapped to class indexes by falling frequency."""
    return index_label(cast_survey_numeric(spark, tables_dir), LABEL)


def feature_rows_filter() -> Column:
    cond = F.lit(True)
    for c in SURVEY_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass
class AssembledSurvey:
    rows: DataFrame
    counts: DataFrame


def assemble_survey(spark: SparkSession, tables_dir: str) -> AssembledSurvey:
    """Rows whose 21 answers are all numbers, packed into a feature array, with kept/excluded counts."""
    parsed = cast_survey_numeric(spark, tables_dir)
    complete = feature_rows_filter()
    rows = parsed.filter(complete).select("row_no", F.array(*SURVEY_FEATURES).alias("features"), LABEL)
    counts = parsed.agg(F.sum(complete.cast("long")).alias("kept_rows"),
                        F.sum((~complete).cast("long")).alias("excluded_rows"))
    return AssembledSurvey(rows=rows, counts=counts)


def assemble_survey_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 21 answers of each complete survey row as one feature array, Smoker copied.

    How many rows were kept and excluded is written as table ``row_counts`` under ``out_dir``.
    """
    assembled = assemble_survey(spark, tables_dir)
    assembled.counts.write.mode("error").parquet(f"{out_dir or work_path(spark, 'survey-features')}/row_counts")
    return assembled.rows


@dataclass
class PreparedSplit:
    rows: DataFrame
    overlap: DataFrame
    train_path: str
    holdout_path: str


PREPARED_SCHEMA = "id bigint, row_no bigint, " + ", ".join(f"{c} double" for c in SURVEY_COLUMNS)


def write_survey_split(spark: SparkSession, tables_dir: str, path: str | None = None,
                       seed: int = SPLIT_SEED) -> PreparedSplit:
    """Parse, number and split the survey; write both sides as CSV folders; check disjointness.

    One job writes both sides (``split=train`` and ``split=holdout`` folders),
    so the numbering and split run once.  The rows returned are read back from
    the written folders, so later steps use exactly what was handed over and
    the plan's lineage ends there.
    """
    base = path or work_path(spark, "survey-split")
    rows = split_survey(spark, tables_dir, seed)
    cols = ["id", "row_no", *SURVEY_COLUMNS]
    (rows.select(*cols, "split").write.mode("error").partitionBy("split")
     .option("header", "true").csv(base))
    train_path, holdout_path = f"{base}/split=train", f"{base}/split=holdout"
    train = read_csv(spark, train_path, schema=PREPARED_SCHEMA, multi_line=False)
    holdout = read_csv(spark, holdout_path, schema=PREPARED_SCHEMA, multi_line=False)
    overlap = split_overlap(train, holdout, "id")
    out = (train.withColumn("split", F.lit("train")).unionByName(holdout.withColumn("split", F.lit("holdout")))
           .select("id", "row_no", "split", *SURVEY_COLUMNS))
    return PreparedSplit(rows=out, overlap=overlap, train_path=train_path, holdout_path=holdout_path)


def prepare_survey_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared survey: id, row_no, split side and the 22 parsed cells, as written."""
    prepared = write_survey_split(spark, tables_dir)
    if prepared.overlap.limit(1).count():
        raise ValueError("the two sides of the survey split share an id")
    return prepared.rows


def survey_split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and class share of each smoker value (NULL included) on each side of the split.

    A check that the stratified split kept the class mix: the train and
    holdout shares of 0 and 1 should agree, and NULL labels sit in holdout.
    """
    split = split_survey(spark, tables_dir)
    counts = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("row_count"))
    side = Window.partitionBy("split")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(side))
