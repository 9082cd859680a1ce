"""Primary-key tables on Parquet: create, upsert (latest write wins) and scan.

The rows of a keyed table are spread over hash buckets of the key, and each
bucket is a partition of a catalog table with a folder of its own. An upsert
reads and rewrites only the buckets that its changes fall into, in new
folders, and then points these partitions to them; so a query never
overwrites the files it reads. Every version has a manifest, written last,
that names the folder of each bucket. The merge keeps the maximum of
``(order...)`` per key, so applying the same writes again, in another order
or in other batches, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.files import remove_folder
from .versions import Version, newest_version, publish_version

# Buckets of a new table. Choose so many that each holds some hundred megabytes once the table has grown.
BUCKETS = 16
BUCKET = "key_bucket"


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` values for each key (whole rows, nulls included).

    One hash aggregation with partial aggregation before the shuffle, so a key
    written very often is reduced on each executor first.
    """
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _point_to(spark: SparkSession, table: str, version: int, folders: dict[int, str]) -> None:
    """Let the catalog's table read these buckets from these folders."""
    for bucket, folder in folders.items():
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BUCKET} = {bucket}) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET} = {bucket}) SET LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('version' = '{version}')")
    spark.catalog.refreshTable(table)


def create_keyed_table(spark: SparkSession, table: str, schema: str, key: str, root: str, buckets: int = BUCKETS) -> None:
    """Create the namespace and the keyed table if they do not exist (storage under ``root``).

    A table that exists is used as it is, wherever its files are. When the
    catalog has lost the table, or hasn't heard of the newest version, it
    learns from the manifests under ``root``. The number of ``buckets`` is
    fixed by the first version, whose manifest keeps it.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    known = _properties(spark, table) if spark.catalog.tableExists(table) else None
    if known is not None and "buckets" not in known:
        return
    current = newest_version(spark, root)
    if not current.number:
        current = publish_version(spark, root, Version(1, {}, buckets))
    if known is None:
        spark.sql(
            f"CREATE TABLE {table} ({schema}, {BUCKET} int) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{root}/data' "
            f"TBLPROPERTIES ('primary_key' = '{key}', 'buckets' = '{current.mark}')"
        )
    if known is None or known.get("version") != str(current.number):
        _point_to(spark, table, current.number, current.folders)


def upsert(spark: SparkSession, table: str, changes: DataFrame, key: str, order: Sequence[str], root: str,
           made: list[str] | None = None) -> DataFrame:
    """Apply ``changes`` to the keyed table: per key, the row with the largest ``order`` wins. Returns the new rows.

    ``changes`` is reduced to one row a key and written once, which also tells
    the buckets to rewrite. A table made elsewhere has no buckets and is
    rewritten as a whole. With a list ``made``, which the caller keeps from one
    upsert to the next, folders that this run has made are deleted once the
    newest version and the one before it no longer use them.
    """
    buckets = int(_properties(spark, table).get("buckets", 0))
    columns = [c for c in spark.table(table).columns if c != BUCKET or not buckets]
    latest = latest_per_key(changes.select(*columns), key, order)
    folder = f"{root}/data/{uuid.uuid4().hex}"
    if not buckets:
        latest_per_key(spark.table(table).unionByName(latest), key, order).write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    number = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    latest = stored(latest.withColumn(BUCKET, number), "changes")
    touched = [row[0] for row in latest.select(BUCKET).distinct().collect()]
    before = newest_version(spark, root)
    if touched:
        old = [before.folders[bucket] for bucket in touched if bucket in before.folders]
        rows = latest.drop(BUCKET)
        if old:
            rows = latest_per_key(spark.read.schema(rows.schema).parquet(*old).unionByName(rows), key, order)
        rows.withColumn(BUCKET, number).repartition(len(touched), BUCKET).write.partitionBy(BUCKET).parquet(folder)
        now = {bucket: f"{folder}/{BUCKET}={bucket}" for bucket in touched}
        publish_version(spark, root, Version(before.number + 1, before.folders | now, buckets))
        _point_to(spark, table, before.number + 1, now)
        if made is not None:
            used = {*before.folders.values(), *now.values()}
            for unused in [place for place in made if place not in used]:
                remove_folder(spark, unused)
                made.remove(unused)
            made += now.values()
    return scan_keyed_table(spark, table)


def scan_keyed_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All current rows of the keyed table."""
    rows = spark.table(table)
    return rows.select(*columns) if columns else rows.drop(BUCKET)


def keyed_rows(spark: SparkSession, table: str, key: str, *values: object) -> DataFrame:
    """The rows of some keys; of a table with buckets, only theirs are read."""
    buckets = int(_properties(spark, table).get("buckets", 0))
    rows = spark.table(table).where(F.col(key).isin(*values))
    if buckets:
        kind = rows.schema[key].dataType
        numbers = spark.createDataFrame([(value,) for value in values], f"v {kind.simpleString()}").select(F.pmod(F.xxhash64("v"), F.lit(buckets)))
        rows = rows.where(F.col(BUCKET).isin([row[0] for row in numbers.collect()]))
    return rows.drop(BUCKET) if buckets else rows
