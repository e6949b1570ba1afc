"""Reading bronze tables, and versioned table storage with atomic switching.

A stored table lives in ``<root>/<layer>/<table>/`` as numbered version
folders ``v000001``, ``v000002``, ...  A version becomes visible only once
Spark's job commit has written its ``_SUCCESS`` marker, so readers always see
either the complete previous contents or the complete new contents: a load
that stops midway leaves an uncommitted folder that nobody reads and the next
run simply writes a newer version.  This is the Spark-side equivalent of the
truncate-and-insert full refresh, without its empty-table window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.schemas import BRONZE

_VERSION_PREFIX = "v"
_COMMIT_MARKER = "_SUCCESS"
_RUN_MARKER = "_RUN"


def read_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one bronze table (``<folder>/<table>.parquet``) with its declared schema.

    The schema is given to the reader, never inferred from file footers, so
    planning touches no data file and every column arrives typed as declared.
    """
    return spark.read.schema(BRONZE[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_all_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, folder, t) for t in BRONZE}


# Delivered extract lines, as the landing zone stores them.
EXTRACT_LINES_SCHEMA = ("file_name string, line_no bigint, line string, "
                        "received_at timestamp_ntz")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a parquet table stored as ``<folder>/<table>.parquet`` (declared schema when known)."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if table in BRONZE:
        return spark.read.schema(BRONZE[table]).parquet(path)
    if table == "extract_lines":
        return spark.read.schema(EXTRACT_LINES_SCHEMA).parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; used for ledgers of applied deliveries."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The first line of a small marker file."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


class TableStore:
    """Versioned Parquet tables below one root folder, one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _versions(self, layer: str, table: str) -> list[str]:
        names = list_children(self.spark, self.table_path(layer, table))
        return [n for n in names if n.startswith(_VERSION_PREFIX) and n[1:].isdigit()]

    def committed_versions(self, layer: str, table: str) -> list[str]:
        base = self.table_path(layer, table)
        return [v for v in self._versions(layer, table)
                if path_exists(self.spark, f"{base}/{v}/{_COMMIT_MARKER}")]

    def current_path(self, layer: str, table: str) -> str | None:
        committed = self.committed_versions(layer, table)
        return f"{self.table_path(layer, table)}/{committed[-1]}" if committed else None

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table.

        A table laid out in folders needs its ``schema`` named if it may be
        empty, since it has no file to take it from then.
        """
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def read_all_versions(self, layer: str, table: str) -> DataFrame:
        """The rows of all committed versions together, for tables that grow by one version per change."""
        base = self.table_path(layer, table)
        return self.spark.read.parquet(*[f"{base}/{v}" for v in self.committed_versions(layer, table)])

    def full_refresh(self, df: DataFrame, layer: str, table: str,
                     run_id: str | None = None, partition_by: list[str] | None = None) -> str:
        """Replace a table's contents: write a new version, visible only once committed.

        Reruns never accumulate rows, and a failed write leaves the previous
        version as the readable one.  With ``run_id`` the version records which
        run wrote it, so a restarted run can skip tables it already switched.
        ``partition_by`` lays the version out in folders by those columns, so
        readers filtering on them prune whole folders.
        """
        existing = self._versions(layer, table)
        number = max([int(v[1:]) for v in existing], default=0) + 1
        path = f"{self.table_path(layer, table)}/{_VERSION_PREFIX}{number:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if run_id:
            write_marker(self.spark, f"{path}/{_RUN_MARKER}", run_id)
        return path

    def written_by(self, run_id: str, layer: str, table: str) -> bool:
        """Whether the current version of a table was written by run ``run_id``."""
        path = self.current_path(layer, table)
        marker = f"{path}/{_RUN_MARKER}" if path else None
        return bool(marker and path_exists(self.spark, marker)
                    and read_marker(self.spark, marker) == run_id)

    def publish_view(self, layer: str, table: str, view_name: str | None = None) -> DataFrame:
        """Register the current version of a stored table as a named view for SQL users."""
        df = self.read(layer, table)
        df.createOrReplaceTempView(view_name or table)
        return df
