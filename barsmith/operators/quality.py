"""Coverage and data-quality reports over history, daily and live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import utc_date, valid_time


def list_symbols(history: DataFrame) -> DataFrame:
    return history.select("symbol").distinct()


def symbol_ranges(history: DataFrame) -> DataFrame:
    """First and last stored day, stored days and span per symbol (the filed date)."""
    days = history.select("symbol", "date").distinct()
    return days.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("stored_days"),
    ).withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))


def store_status(history: DataFrame, yesterday: dt.date) -> DataFrame:
    """One row: symbols, days spanned and stored, and the symbols whose
    history ends before yesterday (sorted)."""
    ranges = symbol_ranges(history)
    stale = F.col("last_date") < F.lit(yesterday)
    return ranges.agg(
        F.count(F.lit(1)).alias("symbols"),
        F.coalesce(F.sum("span_days"), F.lit(0)).cast("bigint").alias("span_days"),
        F.coalesce(F.sum("stored_days"), F.lit(0)).cast("bigint").alias("stored_days"),
        F.count_if(stale).alias("stale_symbols"),
        F.array_sort(F.coalesce(F.collect_list(F.when(stale, F.col("symbol"))), F.array().cast("array<string>"))).alias(
            "stale_list"
        ),
    )


def table_profile(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.coalesce(F.col("provisional"), F.lit(False))).alias("provisional_rows"),
    )


def finalization_report(daily: DataFrame, recent_days: int = 6) -> DataFrame:
    """Rows and provisional rows of the latest dates, plus the number of dates
    still provisional anywhere and the newest of them.

    Works on the per-date table (one row per date), so the whole-table
    summaries are windows over a few thousand rows.
    """
    prov = F.coalesce(F.col("provisional"), F.lit(False))
    per_day = daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(prov).alias("provisional_rows")
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    has_prov = F.col("provisional_rows") > 0
    return (
        per_day.select(
            "date",
            "rows",
            "provisional_rows",
            F.count_if(has_prov).over(everything).alias("days_provisional"),
            F.max(F.when(has_prov, F.col("date"))).over(everything).alias("newest_provisional"),
            F.row_number().over(Window.orderBy(F.col("date").desc())).alias("_age"),
        )
        .where(F.col("_age") <= recent_days)
        .drop("_age")
    )


def feed_health(live: DataFrame, now: dt.datetime, day: dt.date, max_age_seconds: int = 600) -> DataFrame:
    """One row: newest live bar, its age in whole seconds, staleness, and the
    share of live symbols that have a bar on ``day``."""
    age = F.floor((F.unix_micros(F.lit(now)) - F.unix_micros(F.col("newest_bar"))) / 1_000_000).cast("bigint")
    return (
        live.agg(
            F.max("open_time").alias("newest_bar"),
            F.count_distinct("symbol").alias("live_symbols"),
            F.count_distinct(F.when(utc_date("open_time") == F.lit(day), F.col("symbol"))).alias("symbols_today"),
        )
        .withColumn("age_seconds", age)
        .withColumn("stale", F.col("age_seconds") > max_age_seconds)
        .withColumn("degraded", F.col("symbols_today") * 2 < F.col("live_symbols"))
        .select("newest_bar", "age_seconds", "stale", "live_symbols", "symbols_today", "degraded")
    )


def timestamp_audit(history: DataFrame) -> DataFrame:
    """Symbol-days holding bars whose year is outside 1900..9999, with raw
    epoch bounds of those bars in milliseconds."""
    bad = ~valid_time("open_time")
    ms = F.unix_millis("open_time")
    per_day = history.groupBy("symbol", "date").agg(
        F.count_if(bad).alias("bad_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(bad, ms)).alias("min_epoch_ms"),
        F.max(F.when(bad, ms)).alias("max_epoch_ms"),
    )
    return per_day.where(F.col("bad_rows") > 0)


def missing_dates(history: DataFrame, start: dt.date, end: dt.date, symbols: DataFrame | None = None) -> DataFrame:
    """Per symbol, the days in ``[start, end)`` without stored data.

    The calendar is generated by Spark; it is crossed with the symbol list by
    an equi-join on a constant day grid per symbol (one row per symbol-day of
    the range), then anti-joined with the stored symbol-days, to which minute bars are
    reduced before the join.
    """
    if end <= start:
        return history.sparkSession.createDataFrame([], "symbol string, date date")
    if symbols is None:
        symbols = history.select("symbol").distinct()
    last = end - dt.timedelta(days=1)
    grid = symbols.select(
        "symbol", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date")
    )
    stored = history.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).groupBy("symbol", "date").agg(
        F.lit(True).alias("stored")
    )
    return grid.join(stored, ["symbol", "date"], "left_anti")


def bar_metrics(history: DataFrame) -> DataFrame:
    from barsmith.functions.bars import ratio

    return history.select(
        "symbol",
        "open_time",
        ratio("quote_volume", "volume").alias("vwap"),
        F.col("quote_volume").alias("dollar_volume"),
        ratio("taker_buy_quote_volume", "quote_volume").alias("taker_buy_ratio"),
    )


def symbol_summary(history: DataFrame) -> DataFrame:
    """Per symbol over valid bars: count, time range, last close, mean daily
    dollar volume, mean per-bar taker ratio and the latest bar's VWAP."""
    from barsmith.functions.bars import last_value, ratio

    valid = history.where(valid_time("open_time"))
    per_bar = valid.select(
        "symbol",
        "open_time",
        "close",
        utc_date("open_time").alias("_day"),
        F.col("quote_volume"),
        ratio("taker_buy_quote_volume", "quote_volume").alias("_taker"),
        ratio("quote_volume", "volume").alias("_vwap"),
    )
    per_day = per_bar.groupBy("symbol", "_day").agg(
        F.count(F.lit(1)).alias("_bars"),
        F.min("open_time").alias("_first"),
        F.max("open_time").alias("_last"),
        last_value("close").alias("_close"),
        F.max("open_time").alias("_t"),
        F.max_by("_vwap", "open_time").alias("_last_vwap"),
        F.coalesce(F.sum("quote_volume"), F.lit(0.0)).alias("_dv"),
        F.sum("_taker").alias("_taker_sum"),
        F.count("_taker").alias("_taker_n"),
        F.max(F.when(F.col("close").isNotNull(), F.col("open_time"))).alias("_close_t"),
    )
    return per_day.groupBy("symbol").agg(
        F.sum("_bars").alias("bars"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.max_by("_close", "_close_t").alias("last_close"),
        F.avg("_dv").alias("avg_daily_dv"),
        F.try_divide(F.sum("_taker_sum"), F.sum("_taker_n")).alias("avg_taker_ratio"),
        F.max_by("_last_vwap", "_t").alias("last_vwap"),
    )
