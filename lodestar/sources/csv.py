"""CSV folders with a header row, written and read back without loss.

Leading and trailing blanks are kept on both sides, quotes are escaped by
doubling, and cells may contain commas or line breaks.  ``mode="error"``
refuses to write into an existing folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "error", header: bool = True) -> str:
    """Write a folder of CSV parts (one per partition)."""
    (df.write.mode(mode).option("header", str(header).lower()).option("sep", sep)
     .options(**_TEXT_OPTIONS).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header; every column is a string unless a schema is given.

    Large files are read in parts.  ``multi_line`` allows line breaks inside cells, for which each
    file must be read by one task.
    """
    reader = (spark.read.option("header", "true").option("sep", sep).option("multiLine", str(multi_line).lower())
              .options(**_TEXT_OPTIONS)
              # The writer quotes an empty string ("") and leaves a NULL cell bare; reading
              # with a NUL-character null marker keeps the two apart.
              .option("nullValue", "\u0000").option("emptyValue", ""))
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_tsv_sets(df: DataFrame, path: str, set_cols: Sequence[str], sort_cols: Sequence[str],
                   value_cols: Sequence[str], mode: str = "error",
                  place: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write one headerless TAB-separated folder per value of ``set_cols``.

    Each set is written sorted by ``sort_cols``: rows are range-partitioned by them
    and sorted in each partition, so part files are sorted and in order, and no set is
    funneled into a single task.  ``place`` adds ``set_cols`` to the partitioned rows; where a
    row belongs to several sets, it is repeated there, after the shuffle.
    """
    ranges = df.repartitionByRange(*sort_cols)
    placed = place(ranges) if place else ranges
    ordered = placed.select(*set_cols, *value_cols).sortWithinPartitions(*set_cols, *sort_cols)
    (ordered.write.mode(mode).partitionBy(*set_cols).option("sep", "\t").option("header", "false")
     .csv(path))
    return path


def read_tsv_sets(spark: SparkSession, path: str, value_schema: str) -> DataFrame:
    """Read back folders written by ``write_tsv_sets``; set columns come from the folder names."""
    return spark.read.schema(value_schema).option("sep", "\t").option("header", "false").csv(path)


def write_splits(df: DataFrame, path: str, split_col: str, user: str = "user_id", item: str = "movie_id",
                 mode: str = "error") -> str:
    """Write each side of a ratings split as a headerless TSV folder, sorted by user then item."""
    values = [c for c in df.columns if c != split_col]
    return write_tsv_sets(df, path, [split_col], [user, item], values, mode=mode)
