"""Prepare a document table for training: filter, de-duplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with
the columns of ``documents``; the last returns their token ids.  Every stage is written as
a table and read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import split_by_ids
from lodestar.llm.byte_bpe import RANKS, encode_texts
from lodestar.llm.decontamination import remove_contaminated
from lodestar.llm.near_duplicates import group_near_duplicates
from lodestar.llm.passages import remove_repeated_passages
from lodestar.llm.toxicity import fit_toxicity, held_out, score_toxicity
from lodestar.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the toxicity classifier does not reject."""
    model = fit_toxicity(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; repeated rows go too."""
    dropped = materialize(spark, group_near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-copies")
    suspects, others = split_by_ids(docs, "doc_id", dropped)
    left = suspects.join(dropped, "doc_id", "left_anti").select(docs.columns).unionByName(others)
    # Only ids that occur more than once need their rows compared.
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    suspects, others = split_by_ids(left, "doc_id", repeated)
    again = suspects.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return others.unionByName(suspects.join(repeated, "doc_id", "left_anti").select(docs.columns)).unionByName(again)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one also holds."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
