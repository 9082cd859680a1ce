"""Tables whose parts are replaced one by one: each version is a manifest that names the folder of every part."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from ..sources.files import folder_names, is_folder


class Version(NamedTuple):
    """Number of a version (0 before the first), the folder of each part, and a number that its writer left with it."""

    number: int
    folders: dict[int, str]
    mark: int


def newest_version(spark: SparkSession, root: str) -> Version:
    """The newest whole version under ``root``.

    A manifest counts once its write has come to its end, so a stop at any
    moment leaves the version before it valid.
    """
    names = folder_names(spark, f"{root}/manifests")
    if not names and is_folder(spark, root):
        raise RuntimeError(f"{root} exists, but nothing there says which version of the table is current")
    for number in sorted(map(int, names), reverse=True):
        if "_SUCCESS" in folder_names(spark, f"{root}/manifests/{number}"):
            rows = spark.read.parquet(f"{root}/manifests/{number}").collect()
            return Version(number, {row["part"]: row["folder"] for row in rows if row["folder"]}, rows[0]["mark"])
    return Version(0, {}, -1)


def publish_version(spark: SparkSession, root: str, version: Version) -> Version:
    """Write the manifest of a version. Its files must be there already."""
    rows = [(part, folder, version.mark) for part, folder in sorted(version.folders.items())] or [(0, None, version.mark)]
    manifest = spark.createDataFrame(rows, "part long, folder string, mark long")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifests/{version.number}")
    return version
