"""Reading the raw tables and the clean book-line view every text job starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_lines(raw: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """Book lines with text, one row per ``line_id``.

    Redelivered copies share their ``line_id`` and are identical, so any copy
    may stand for the line. Only ``line_id``, ``text`` and the requested
    columns travel through the de-duplicating shuffle. ``where`` (a condition
    on line columns, such as a book id) is applied before the de-duplication,
    so it reaches the scan instead of filtering after a full shuffle.
    """
    keep = ["line_id", *[c for c in columns if c not in ("line_id", "text")], "text"]
    rows = raw.where(F.col("text").isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.select(*keep).dropDuplicates(["line_id"])


def book_lines(spark: SparkSession, root: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Clean book lines of the ``book_lines`` table (see :func:`clean_lines`)."""
    return clean_lines(read_table(spark, root, "book_lines"), *columns, where=where)


def read_lines(spark: SparkSession, paths: str | list[str], *folders: str) -> DataFrame:
    """Plain text files as ``(doc_id, text)``: one row per line, ``doc_id`` the file path.

    Lines end at a line feed only. ``folders`` are further columns, told by
    the names of folders such as ``book_id=7``.
    """
    rows = spark.read.text(paths, lineSep="\n")
    return rows.select(F.col("_metadata.file_path").alias("doc_id"), *folders, F.col("value").alias("text"))
