"""A versioned Parquet table store for job outputs.

Parquet has no MERGE and a path cannot be overwritten while it is being read,
so every write goes to a new version folder `<root>/<table>/v=<n>` and a reader
takes the highest complete version. A version is complete once Spark's
`_SUCCESS` marker is present, so readers never see half-written data.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _versions(spark: SparkSession, table_root: str) -> list[int]:
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, table: str) -> int | None:
    versions = _versions(spark, os.path.join(root, table))
    return versions[-1] if versions else None


def write_version(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
    version: int | None = None,
) -> str:
    """Write `df` as the next version of `table` and return its path.

    Passing `version` makes a rerun of the same job overwrite the same version
    instead of adding one, which keeps replays idempotent.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, root, table)
        version = 0 if current is None else current + 1
    path = os.path.join(root, table, f"v={version}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The newest complete version of `table`, or None if it was never written."""
    version = latest_version(spark, root, table)
    if version is None:
        return None
    return spark.read.parquet(os.path.join(root, table, f"v={version}"))


def _digest(df: DataFrame) -> tuple[int, int]:
    """(rows, a sum over them) that tells tables with the same columns apart, whatever the order of rows."""
    row = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first())


def write_part(df: DataFrame, root: str, table: str, part: str) -> int:
    """Write one part of `table`, leaving the files of all others alone, and return the number of its rows.

    A part is a table of its own, complete once its newest version is; readers keep
    the version before until then. The same rows as stored are not written again.
    """
    name = os.path.join(table, f"part={part}")
    stored = read_latest(df.sparkSession, root, name)
    if stored is not None and sorted(stored.columns) == sorted(df.columns):
        known = _digest(stored)
        if known == _digest(df):
            return known[0]
    written = Observation()
    write_version(df.observe(written, F.count(F.lit(1)).alias("rows")), root, name)
    return written.get["rows"]


def read_parts(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of all complete parts of `table`, or None if there are none."""
    fs, folder = _fs(spark, os.path.join(root, table))
    found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    names = [os.path.join(table, n) for n in sorted(found) if n.startswith("part=")]
    paths = [os.path.join(root, n, f"v={v}") for n in names if (v := latest_version(spark, root, n)) is not None]
    return spark.read.parquet(*paths) if paths else None


def append_rows(df: DataFrame, root: str, table: str) -> str:
    """Append to an append-only table (decision log, run log)."""
    path = os.path.join(root, table)
    df.write.mode("append").parquet(path)
    return path


def append_new_rows(df: DataFrame, root: str, table: str, key: str) -> str:
    """Append the rows whose key isn't stored yet, so a rerun adds nothing."""
    path = os.path.join(root, table)
    if exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.parquet(path).select(key), key, "left_anti").select(*df.columns)
    return append_rows(df, root, table)


def read_all(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of every complete version of `table`, for tables whose versions add to each other."""
    versions = _versions(spark, os.path.join(root, table))
    if not versions:
        return None
    return spark.read.parquet(*[os.path.join(root, table, f"v={v}") for v in versions])


def write_report(parts: dict[str, DataFrame], path: str) -> str:
    """Write a JSON report: a folder per part, with one object per row of that part."""
    for name, df in parts.items():
        df.write.mode("overwrite").json(os.path.join(path, name))
    return path
