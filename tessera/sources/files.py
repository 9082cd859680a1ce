"""File sources and sinks, small local inputs, and SQL over named tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """A CSV file or folder with a declared schema (no schema inference pass)."""
    return spark.read.schema(schema).option("header", header).csv(path)


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small local list as a DataFrame (parameters and hand-made inputs, not data)."""
    return spark.createDataFrame(list(rows), schema)


def text_lines(df: DataFrame, style: str = "plain") -> DataFrame:
    """One ``value`` string per row: ``plain`` joins columns with nothing between,
    ``tab`` with tabs, ``pair`` writes ``(a,b,...)``."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    if style == "plain":
        value = F.concat(*cols) if len(cols) > 1 else cols[0]
    elif style == "tab":
        value = F.concat_ws("\t", *cols)
    elif style == "pair":
        value = F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))
    else:
        raise ValueError("style must be plain, tab or pair")
    return df.select(value.alias("value"))


def write_text(df: DataFrame, path: str, style: str = "tab") -> None:
    """Write rows as text lines (see :func:`text_lines`)."""
    text_lines(df, style).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV keeping leading and trailing spaces in values."""
    df.write.mode("overwrite").option("header", header).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)


# A backslash never stands alone in an escaped text, so this can't be one.
NULL_TEXT = "\\N"
EXACT_CSV = {
    "header": True, "quoteAll": True, "quote": '"', "escape": '"', "nullValue": NULL_TEXT, "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header that :func:`read_exact_csv` reads back without any change.

    Null is ``\\N``. Backslashes and line breaks in texts are escaped with a
    backslash, so that each row is one line and large files can be split.
    """
    escaped = [
        F.replace(F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")).alias(c)
        if kind == "string" else F.col(c)
        for c, kind in df.dtypes
    ]
    df.select(*escaped).write.options(**EXACT_CSV).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files of :func:`write_exact_csv` with the declared column types."""
    def restored(text: Column) -> Column:
        breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
        return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")

    rows = spark.read.schema(schema).options(**EXACT_CSV).csv(path)
    return rows.select(*[restored(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in rows.dtypes])


def parquet_snapshot(spark: SparkSession, df: DataFrame, path: str, where: Column | str | None = None,
                     partition_by: Sequence[str] = (), view: str | None = None) -> DataFrame:
    """Write the rows meeting ``where`` as Parquet (optionally partitioned), read them back and
    register them as ``view`` when given."""
    chosen = df.where(where) if where is not None else df
    writer = chosen.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.parquet(path)
    if view:
        back.createOrReplaceTempView(view)
    return back


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword name and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in whichever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, in whichever store it lies; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the calling job has made itself."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
