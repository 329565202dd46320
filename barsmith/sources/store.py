"""Writing and re-reading the service's partitioned Parquet tables.

Tables are partitioned by ``date`` only and sorted by ``(symbol, open_time)``
inside each file, so date filters prune directories and symbol filters skip
row groups. Files are zstd-compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.session import delete_own_folder, folder_names, path_exists


def write_partitioned(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    dynamic: bool = False,
    sort_by: tuple[str, ...] = ("symbol",),
    partition_by: str = "date",
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    ``dynamic=True`` replaces only the partitions present in ``df`` (an upsert
    of whole days); otherwise ``overwrite`` replaces the table. Rows are brought
    together by the partition key; adaptive execution splits large days and joins
    small ones, which bounds the size and the number of files.
    """
    out = df.hint("rebalance", F.col(partition_by)).sortWithinPartitions(partition_by, *sort_by)
    writer = (
        out.write.mode(mode)
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(partition_by)
    )
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table read with its schema, or an empty frame if never written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def newest_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> int | None:
    """The greatest N whose folder ``version=N`` holds the marker of a finished write."""
    found = [int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith("version=")]
    return next((n for n in sorted(found, reverse=True) if path_exists(spark, f"{path}/version={n}/{marker}")), None)


class VersionedTable:
    """A small table that is replaced as a whole.

    Each write is a new version and reads take the newest finished one, so a job
    that dies while writing loses nothing. Versions that this object wrote are
    deleted once two newer ones exist.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def read(self) -> DataFrame:
        version = newest_complete(self.spark, self.path)
        return read_or_empty(self.spark, f"{self.path}/version={version}", self.schema)

    def write(self, rows: DataFrame) -> None:
        newest = newest_complete(self.spark, self.path)
        version = 0 if newest is None else newest + 1
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self._written.append(version)
        for old in self._written[:-2]:
            delete_own_folder(self.spark, f"{self.path}/version={old}")
        self._written = self._written[-2:]
