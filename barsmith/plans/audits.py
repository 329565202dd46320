"""Checks of the stored tables and the live feed against official bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.bars import ohlcv_aggregates, utc_date, valid_time, vwap
from barsmith.operators import rollups
from barsmith.session import stage
from barsmith.sources import archives as arch
from barsmith.sources import listings, tables
from barsmith.streaming import feed

DAILY_VALUES = ["open", "high", "low", "close", "volume", "quote_volume", "num_trades"]


def differs(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """Whether two numbers differ by more than a relative tolerance, or only one is null."""
    apart = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * tolerance
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(apart)


def any_differs(a: str, b: str, columns: list[str]) -> Column:
    return F.array_contains(F.array(*[differs(F.col(f"{a}.{c}"), F.col(f"{b}.{c}")) for c in columns]), True)


def daily_from_resampled(spark: SparkSession, tables_dir: str, width_minutes: int = 30) -> DataFrame:
    """Days rolled up from N-minute bars, each checked against the day built from one-minute bars."""
    history = tables.read_history(spark, tables_dir)
    days = (
        rollups.resample_bars(history, width_minutes)
        .groupBy(utc_date("open_time").alias("date"), "symbol")
        .agg(*ohlcv_aggregates(), F.count(F.lit(1)).alias("buckets"))
        .withColumn("vwap", vwap())
    )
    values = [*DAILY_VALUES, "vwap"]
    both = days.alias("a").join(rollups.daily_bars(history).alias("b"), ["date", "symbol"], "left")
    same = F.col("b.provisional").isNotNull() & ~any_differs("a", "b", values)
    return both.select("date", "symbol", *[F.col(f"a.{c}") for c in values], "a.buckets", same.alias("matches"))


def official_bars(history: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored history plus the landed archives of symbol-days that it lacks.

    Each such day takes the newest of its archives that verifies and unzips. The
    choice is made on narrow columns; every archive is unzipped once.
    """
    held = history.select("symbol", F.col("date").alias("trade_date")).distinct()
    landed = arch.verify_archives(archives).where(F.col("status") == "ok")
    texts = stage(arch.unzipped(landed.join(held, ["symbol", "trade_date"], "left_anti")), "archive_texts")
    newest = F.row_number().over(
        Window.partitionBy("symbol", "trade_date").orderBy(F.col("landed_at").desc(), F.col("archive_id").desc())
    )
    readable = texts.where(F.col("member_text").isNotNull()).select("archive_id", "symbol", "trade_date", "landed_at")
    chosen = readable.withColumn("_newest", newest).where("_newest = 1").select("archive_id")
    bars = arch.parse_lines(texts.join(chosen, "archive_id", "left_semi")).withColumn("date", F.col("trade_date"))
    return history.select(*schemas.HISTORY_COLUMNS).unionByName(bars.select(*schemas.HISTORY_COLUMNS))


def audit_daily(official: DataFrame, stored: DataFrame) -> DataFrame:
    """The state of every (date, symbol) of the official days or the stored daily table.

    missing: not stored; waiting: provisional without official data yet; unbacked:
    final without official data; provisional: not yet replaced by official data;
    stale: values differ; current: all well.
    """
    rows = stored.dropDuplicates(["date", "symbol"]).withColumn("provisional", F.coalesce("provisional", F.lit(False)))
    both = rows.withColumn("_here", F.lit(True)).alias("s").join(
        official.withColumn("_here", F.lit(True)).alias("o"), ["date", "symbol"], "full"
    )
    status = (
        F.when(F.col("s._here").isNull(), "missing")
        .when(F.col("o._here").isNull() & F.col("s.provisional"), "waiting")
        .when(F.col("o._here").isNull(), "unbacked")
        .when(F.col("s.provisional"), "provisional")
        .when(any_differs("s", "o", DAILY_VALUES), "stale")
        .otherwise("current")
    )
    return both.select(
        "date", "symbol", status.alias("status"),
        F.col("s.close").alias("stored_close"), F.col("o.close").alias("official_close"),
        F.col("s.num_trades").alias("stored_trades"), F.col("o.num_trades").alias("official_trades"),
    )


def daily_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table against all official data, stored or just landed."""
    bars = official_bars(tables.read_history(spark, tables_dir), tables.read_table(spark, tables_dir, tables.ARCHIVES))
    return audit_daily(rollups.daily_bars(bars), tables.read_daily(spark, tables_dir))


def reconcile(live: DataFrame, official: DataFrame) -> DataFrame:
    """Per symbol and UTC day with an official bar: how many of them the feed has, and with another close."""
    ours = live.select("symbol", "open_time", F.struct(F.col("close")).alias("live"))
    theirs = official.groupBy("symbol", "open_time").agg(F.struct(F.max("close").alias("close")).alias("official"))
    both = theirs.join(ours, ["symbol", "open_time"], "full")
    matched = F.col("live").isNotNull() & F.col("official").isNotNull()
    return (
        both.groupBy("symbol", utc_date("open_time").alias("date"))
        .agg(
            F.count("official").alias("official_bars"),
            F.count("live").alias("live_bars"),
            F.count_if(matched).alias("matched"),
            F.count_if(matched & differs(F.col("live.close"), F.col("official.close"))).alias("differing"),
        )
        .where("official_bars > 0")
        .withColumn("coverage", F.col("matched") / F.col("official_bars"))
    )


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live feed against the official bars of the minutes from its first to its last bar."""
    subscribed = listings.eligible_symbols(tables.read_table(spark, tables_dir, tables.INSTRUMENTS)).select("symbol")
    messages = tables.read_table(spark, tables_dir, tables.TICKS)
    live = stage(feed.closed_bars(feed.subscribed_snapshots(messages, subscribed)), "feed_bars")
    first, last = live.agg(F.min("open_time"), F.max("open_time")).first()
    day = dt.timedelta(days=1)

    def near(c: str) -> Column:
        # A day to spare on both sides, for bars filed under a neighbouring day.
        if first is None:
            return F.lit(False)
        return F.col(c).between(F.lit(first.date() - day), F.lit(last.date() + day))

    history = tables.read_history(spark, tables_dir).where(near("date"))
    archives = tables.read_table(spark, tables_dir, tables.ARCHIVES).where(near("trade_date"))
    official = official_bars(history, archives).where(valid_time("open_time")).join(subscribed, "symbol", "left_semi")
    span = live.agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_last"))
    inside = official.join(F.broadcast(span), F.col("open_time").between(F.col("_first"), F.col("_last")), "left_semi")
    return reconcile(live, inside)
