"""Daily and N-minute bar tables: full builds, upserts and provisional closes."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.clock import SNAPSHOT_CLOCK, Clock, as_date
from barsmith.functions.bars import utc_date
from barsmith.operators import rollups, upsert
from barsmith.operators.live import live_view
from barsmith.session import path_exists, run_folder, stage, temporary_tables
from barsmith.sources import tables
from barsmith.sources.store import read_or_empty, write_partitioned

log = logging.getLogger(__name__)


def build_daily_table(history: DataFrame, out_path: str) -> bool:
    """Full build: replace the daily table at ``out_path`` (provisional rows
    included) with the rollup of all valid history. Writes nothing and returns
    False when history has no valid bar."""
    if rollups.valid_bars(history).isEmpty():
        return False
    write_partitioned(rollups.daily_bars(history), out_path, mode="overwrite")
    return True


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the daily OHLCV table from all one-minute history."""
    out = run_folder(spark, "daily_bars")
    build_daily_table(tables.read_history(spark, tables_dir), out)
    return read_or_empty(spark, out, schemas.DAILY)


def resample_bars(spark: SparkSession, tables_dir: str, width_minutes: int = 30) -> DataFrame:
    """Build the N-minute bar table from history, replacing any previous one."""
    out = run_folder(spark, f"bars_{int(width_minutes)}m")
    bars = rollups.resample_bars(tables.read_history(spark, tables_dir), width_minutes)
    write_partitioned(
        bars.withColumn("date", utc_date("open_time")), out, mode="overwrite", sort_by=("symbol", "open_time")
    )
    schema = T.StructType([*schemas.RESAMPLED.fields, T.StructField("date", T.DateType())])
    return read_or_empty(spark, out, schema).select(*schemas.RESAMPLED.fieldNames())


def upsert_daily_table(
    history: DataFrame, daily_path: str, yesterday: dt.date, backfill_days: int = 14
) -> None:
    """Re-aggregate the window ending ``yesterday`` and replace those
    (date, symbol) rows; only the dates with fresh rows are rewritten, by
    dynamic partition overwrite, so a rerun gives the same table. Without a
    table at ``daily_path`` this is a full build."""
    spark = history.sparkSession
    if not path_exists(spark, daily_path):
        # No table yet: the first run is a full build.
        build_daily_table(history, daily_path)
        return
    first, last = upsert.window_dates(yesterday, backfill_days)
    window = history.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    fresh = rollups.daily_bars(window).where(F.col("date").between(F.lit(first), F.lit(last)))
    stored = read_or_empty(spark, daily_path, schemas.DAILY)
    touched = fresh.select("date").distinct()
    stored_touched = stored.join(touched, "date", "left_semi")
    merged = upsert.merge_daily(stored_touched, fresh)
    # Cut the lineage to the files about to be replaced before overwriting them.
    with temporary_tables(spark):
        write_partitioned(stage(merged), daily_path, mode="overwrite", dynamic=True)


def seed_daily_table(
    spark: SparkSession, tables_dir: str, name: str, first: dt.date | None = None, last: dt.date | None = None
) -> str:
    """Copy the days of the stored daily table that a job may replace (all without
    bounds) into a new run folder and return its path; the stored table stays as it is."""
    path = run_folder(spark, name)
    stored = tables.read_daily(spark, tables_dir)
    if first is not None and last is not None:
        stored = stored.where(F.col("date").between(F.lit(first), F.lit(last)))
    write_partitioned(upsert.conform_daily(stored), path)
    return path


def daily_bars_upsert(
    spark: SparkSession, tables_dir: str, yesterday: dt.date | str = SNAPSHOT_CLOCK.yesterday, backfill_days: int = 14
) -> DataFrame:
    """The daily table with its trailing window refreshed from history; only the
    days of the window are written."""
    first, last = upsert.window_dates(as_date(yesterday), backfill_days)
    path = seed_daily_table(spark, tables_dir, "daily_upsert", first, last)
    upsert_daily_table(tables.read_history(spark, tables_dir), path, as_date(yesterday), backfill_days)
    untouched = tables.read_daily(spark, tables_dir).where(~F.col("date").between(F.lit(first), F.lit(last)))
    return upsert.conform_daily(untouched).unionByName(read_or_empty(spark, path, schemas.DAILY))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily rows in the current daily schema."""
    return upsert.conform_daily(tables.read_daily(spark, tables_dir))


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_view(
        tables.read_table(spark, tables_dir, tables.LIVE_BARS),
        tables.read_table(spark, tables_dir, tables.CURRENT_BARS),
    )


def live_daily_bars(spark: SparkSession, tables_dir: str, day: dt.date | str = SNAPSHOT_CLOCK.today) -> DataFrame:
    """Daily rollup of one day's live bars (completed plus current)."""
    return rollups.live_day_rollup(live_rows(spark, tables_dir), as_date(day))


def publish_provisional(
    live: DataFrame,
    daily_path: str,
    day: dt.date,
    now: dt.datetime,
    max_staleness_minutes: float = 10.0,
) -> DataFrame:
    """Replace ``day`` in the daily table with provisional rows from live bars.

    Skips when the day has no live bar, the newest is older than the limit, or
    the table holds an official row for the day. Returns the written rows with
    ``written = true``, or one row with ``written = false``.
    """
    spark = live.sparkSession
    day_rows = live.where(utc_date("open_time") == F.lit(day))
    if not path_exists(spark, daily_path):
        return spark.createDataFrame([(False,) + (None,) * 12], upsert.PROVISIONAL_COLUMNS)
    stored = read_or_empty(spark, daily_path, schemas.DAILY)
    now_us = F.unix_micros(F.lit(now))
    on_day = utc_date("open_time") == F.lit(day)
    day_stats = live.agg(
        (now_us - F.unix_micros(F.max(F.when(on_day, F.col("open_time"))))).alias("age_us"),
        F.count_distinct(F.when(on_day, F.col("symbol"))).alias("symbols_today"),
        F.count_distinct("symbol").alias("live_symbols"),
    ).first()
    official = (
        stored.where(F.col("date") == F.lit(day))
        .agg(F.count_if(~F.coalesce(F.col("provisional"), F.lit(False))))
        .first()[0]
    )
    guard = {**day_stats.asDict(), "official": official}
    age_us = guard["age_us"]
    stale = age_us is None or age_us > max_staleness_minutes * 60 * 1_000_000
    if guard["live_symbols"] and guard["symbols_today"] * 2 < guard["live_symbols"]:
        log.warning(
            "provisional close for %s covers %s of %s live symbols", day, guard["symbols_today"], guard["live_symbols"]
        )
    if stale or guard["official"] > 0:
        return spark.createDataFrame([(False,) + (None,) * 12], upsert.PROVISIONAL_COLUMNS)
    rows = rollups.live_day_rollup(day_rows, day).withColumn("provisional", F.lit(True))
    rows = stage(rows)
    write_partitioned(upsert.conform_daily(rows), daily_path, mode="overwrite", dynamic=True)
    return rows.select(
        F.lit(True).alias("written"), *[c for c in upsert.PROVISIONAL_COLUMNS.fieldNames() if c != "written"]
    )


def provisional_close(
    spark: SparkSession,
    tables_dir: str,
    clock: Clock = SNAPSHOT_CLOCK,
    max_staleness_minutes: float = 10.0,
) -> DataFrame:
    """Publish today's provisional daily bars unless the feed is stale or the
    day already has official rows."""
    path = seed_daily_table(spark, tables_dir, "daily_provisional", clock.today, clock.today)
    return publish_provisional(live_rows(spark, tables_dir), path, clock.today, clock.now, max_staleness_minutes)
