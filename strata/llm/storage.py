"""Stored intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from strata.session import run_root


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later reads survive lost executors, values such as partition numbers or
    generated row numbers stay fixed, and the lineage ends here.
    """
    path = run_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.made_at = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete a table that ``materialise`` has written in this run and nothing will read again."""
    spark, path = stored.sparkSession, stored.made_at
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path on it, usable in any task."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def dealt_by_size(rows: DataFrame, size: str, order: list[str], most: int = 64 << 20) -> DataFrame:
    """Deal rows to partitions by ranges of ``order`` so that each stands for about ``most`` bytes of ``size``.

    For small rows that name large pieces of files, whose own size says nothing about the work.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    return rows.repartitionByRange(int(total // most) + 1, *order).sortWithinPartitions(*order)
