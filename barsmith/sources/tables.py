"""Reading the service's tables from a folder of Parquet datasets.

A table is ``<folder>/<name>.parquet``: a single file or a partitioned
directory. History and the daily table are partitioned by ``date`` in
production, so filters on ``date`` prune whole directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.session import prepare

BARS = "bars_1m"
LIVE_BARS = "live_bars"
CURRENT_BARS = "current_bars"
DAILY = "daily_store"
INSTRUMENTS = "instruments"
ARCHIVES = "archives"
TICKS = "ticks"
REST_PAGES = "rest_pages"
COIN_LISTS = "coin_lists"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute history with the stored column order."""
    return read_table(spark, tables_dir, BARS).select(*schemas.HISTORY_COLUMNS)


def read_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DAILY)
