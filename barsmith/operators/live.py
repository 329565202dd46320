"""Live bars: the live view and the stitching of history with live data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.bars import utc_date, valid_time

STITCHED_COLUMNS = schemas.LIVE_BAR_COLUMNS + ["source"]


def live_view(completed: DataFrame, current: DataFrame) -> DataFrame:
    """Completed live bars plus the current bar, one row per (symbol, open_time).

    A completed row beats the current one; among repeated completed rows the
    latest ``appended_at`` wins, then the greatest ``num_trades``. Groups are
    keyed by symbol and minute, so they stay a handful of rows at any scale.
    """
    done = completed.select(
        *schemas.LIVE_BAR_COLUMNS,
        F.lit(True).alias("is_closed"),
        F.lit(0).alias("_rank_source"),
        F.col("appended_at").alias("_written"),
    )
    cur = current.select(
        *schemas.LIVE_BAR_COLUMNS,
        F.col("is_closed").cast("boolean").alias("is_closed"),
        F.lit(1).alias("_rank_source"),
        F.col("updated_at").alias("_written"),
    )
    w = Window.partitionBy("symbol", "open_time").orderBy(
        F.col("_rank_source").asc(),
        F.col("_written").desc_nulls_last(),
        F.col("num_trades").desc_nulls_last(),
        F.col("quote_volume").desc_nulls_last(),
    )
    both = done.unionByName(cur)
    return (
        both.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(*schemas.LIVE_BAR_COLUMNS, "is_closed", F.col("_rank_source").alias("_live_rank"))
    )


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def stitch(
    history: DataFrame,
    completed: DataFrame,
    current: DataFrame,
    today: dt.date,
    lookback_days: int | None = None,
    symbols: list[str] | None = None,
) -> DataFrame:
    """History plus live bars of the last ``lookback_days`` (all when None), as ``stitch_between``.

    With a lookback of 0 there are only live bars, from ``today`` on.
    """
    start = None if lookback_days is None else today - dt.timedelta(days=int(lookback_days))
    return stitch_between(history, completed, current, today, start, None, symbols)


def stitch_between(
    history: DataFrame,
    completed: DataFrame,
    current: DataFrame,
    today: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    symbols: list[str] | None = None,
) -> DataFrame:
    """History plus live bars of the days in ``[start, end)``, one row per (symbol, open_time).

    Absent bounds are open; history also ends before ``today``. History beats a
    completed live bar, which beats the current bar. Only live rows are checked
    against history: the colliding history keys are found by a semi join
    restricted to the symbol-days that the (small) live store holds, so history
    is never shuffled for deduplication.
    """
    hist = history.where(valid_time("open_time")).where(F.col("date") < F.lit(today))
    live = live_view(completed, current)
    if start is not None:
        hist = hist.where(F.col("date") >= F.lit(start))
        live = live.where(F.col("open_time") >= F.lit(_midnight(start)))
    if end is not None:
        hist = hist.where(F.col("date") < F.lit(end))
        live = live.where(F.col("open_time") < F.lit(_midnight(end)))
    if symbols is not None:
        hist = hist.where(F.col("symbol").isin(list(symbols)))
        live = live.where(F.col("symbol").isin(list(symbols)))

    live_days = live.select("symbol", utc_date("open_time").alias("date")).distinct()
    hist_on_live_days = hist.join(live_days, ["symbol", "date"], "left_semi").select("symbol", "open_time")
    live_only = live.join(hist_on_live_days, ["symbol", "open_time"], "left_anti")

    hist_rows = hist.select(*schemas.LIVE_BAR_COLUMNS, F.lit("history").alias("source"))
    live_rows = live_only.select(
        *schemas.LIVE_BAR_COLUMNS,
        F.when(F.col("_live_rank") == 0, "completed").otherwise("current").alias("source"),
    )
    return hist_rows.unionByName(live_rows)
