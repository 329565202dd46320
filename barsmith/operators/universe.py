"""Liquid universes as of any set of dates, computed in one job.

Every per-date quantity is keyed by ``as_of``: each requested date is expanded to
the days of its window, and daily liquidity rows join those that hold them. Many
universes so come from the same shuffles instead of a loop of jobs.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.liquidity import daily_volume_rank


def as_of_frame(spark, dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "as_of date")


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def fan_out(liquidity: DataFrame, as_of: DataFrame, span_days: int) -> DataFrame:
    """The daily rows of ``[as_of - span, as_of]`` for every as-of date.

    The broadcast side has ``span_days + 1`` rows for each date that was asked for.
    """
    windows = as_of.select("as_of", F.explode(F.sequence(F.date_sub("as_of", span_days), F.col("as_of"))).alias("date"))
    return liquidity.join(F.broadcast(windows), "date")


def _log_calendar_vol(window: DataFrame, periods_per_year: int) -> DataFrame:
    """Per (as_of, symbol): non-null log-return count and annualised deviation
    on each as-of date's shared calendar."""
    dates = window.select("as_of", "date").distinct()
    cal = dates.select(
        "as_of", "date", F.lag("date").over(Window.partitionBy("as_of").orderBy("date")).alias("prev_date")
    )
    rows = window.select("as_of", "symbol", "date", "close")
    on_d = rows.join(cal, ["as_of", "date"]).select("as_of", "symbol", "date", "prev_date")
    cur = rows.select("as_of", "symbol", "date", F.col("close").alias("c_now"))
    prv = rows.select("as_of", "symbol", F.col("date").alias("prev_date"), F.col("close").alias("c_prev"))
    joined = on_d.join(prv, ["as_of", "symbol", "prev_date"], "inner").join(cur, ["as_of", "symbol", "date"])
    r = F.try_divide(F.col("c_now"), F.col("c_prev"))
    ret = F.when((F.col("c_prev") != 0) & (r > 0), F.ln(r))
    scale = math.sqrt(periods_per_year)
    return joined.groupBy("as_of", "symbol").agg(
        F.count(ret).alias("returns"),
        F.when(F.count(ret) >= 2, F.stddev_samp(ret) * scale).alias("ann_vol"),
    )


def build_universes(
    liquidity: DataFrame,
    as_of: DataFrame,
    lookback_days: int = 20,
    size: int = 50,
    min_consecutive_days: int = 5,
    min_vol: float = 0.20,
    entry_buffer: bool = True,
) -> DataFrame:
    """Universe members for every date in ``as_of``: (as_of, symbol, total_dv, rank).

    Per as-of date: the window is ``[as_of - lookback_days, as_of]``; symbols
    must pass the volatility filter; the top ``pool = floor(size * 1.5)`` by
    window dollar volume are candidates. With the entry buffer, a candidate
    must also rank within ``pool`` by daily dollar volume (among all symbols)
    on each of the last ``min_consecutive_days`` dates present in the daily
    data of ``[as_of - (lookback + min_consecutive_days + 5), as_of]``; a
    missing day fails. The top ``size`` survivors are returned, ties by symbol.
    """
    pool = int(math.floor(size * 1.5))
    span = lookback_days + min_consecutive_days + 5
    data = fan_out(liquidity.select("symbol", "date", "dollar_volume", "close"), as_of, span)
    window = data.where(F.col("date") >= F.date_sub(F.col("as_of"), lookback_days))

    totals = window.groupBy("as_of", "symbol").agg(F.sum("dollar_volume").alias("total_dv"))
    if min_vol > 0:
        vol = _log_calendar_vol(window, 365)
        passing = vol.where(F.col("ann_vol") >= F.lit(min_vol)).select("as_of", "symbol")
        totals = totals.join(passing, ["as_of", "symbol"], "left_semi")
    by_total = Window.partitionBy("as_of").orderBy(F.col("total_dv").desc(), F.col("symbol").asc())
    candidates = totals.withColumn("_pos", F.row_number().over(by_total)).where(F.col("_pos") <= pool)

    if entry_buffer and min_consecutive_days > 1:
        recent = (
            data.select("as_of", "date")
            .distinct()
            .withColumn("_age", F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("date").desc())))
            .where(F.col("_age") <= min_consecutive_days)
        )
        # The number of recent days travels with each (as_of, date) row, so
        # candidates are read once and survivors keep their totals.
        recent = recent.select(
            "as_of", "date", F.count(F.lit(1)).over(Window.partitionBy("as_of")).alias("_needed")
        )
        ranks = daily_volume_rank(liquidity).select("date", "symbol", "rank")
        candidates = (
            candidates.select("as_of", "symbol", "total_dv")
            .join(recent, "as_of")
            .join(ranks, ["date", "symbol"], "left")
            .groupBy("as_of", "symbol", "total_dv")
            .agg(
                F.count_if(F.coalesce(F.col("rank") <= pool, F.lit(False))).alias("_ok"),
                F.max("_needed").alias("_needed"),
            )
            .where(F.col("_ok") == F.col("_needed"))
            .select("as_of", "symbol", "total_dv")
        )

    ranked = candidates.withColumn("rank", F.row_number().over(by_total))
    return ranked.where(F.col("rank") <= size).select("as_of", "symbol", "total_dv", "rank")
