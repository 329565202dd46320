"""Returns and volatility of bars and daily closes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.bars import MINUTES_PER_YEAR, ratio, valid_time
from barsmith.operators import sequence


def bar_returns(bars: DataFrame) -> DataFrame:
    """Simple return of each valid bar's close over the previous valid bar's
    close, per symbol and across gaps; null for a symbol's first bar."""
    valid = bars.where(valid_time("open_time")).select("symbol", "date", "open_time", "close")
    prev = sequence.previous_values(valid, ["close"])
    return prev.select(
        "symbol", "open_time", "close", (ratio("close", "prev_close") - 1).alias("ret")
    )


def log_return(close: str = "close", prev: str = "prev_close"):
    r = ratio(close, prev)
    return F.when(r > 0, F.ln(r))


def log_returns(bars: DataFrame) -> DataFrame:
    """ln(close / previous close) per symbol over the given (already filtered)
    bars: the first row of each symbol has no return."""
    prev = sequence.previous_values(bars.select("symbol", "date", "open_time", "close"), ["close"])
    return prev.select("symbol", "date", "open_time", "close", log_return().alias("log_ret"))


def rolling_volatility(
    log_rets: DataFrame, frame_rows: int = 20, periods_per_year: int = MINUTES_PER_YEAR, chunk_rows: int = sequence.CHUNK_ROWS
) -> DataFrame:
    """Sample deviation of the last ``frame_rows`` log returns times
    sqrt(periods_per_year); null with fewer than two returns in the frame."""
    scale = math.sqrt(periods_per_year)

    def aggs(w):
        return [
            F.when(F.count("log_ret").over(w) >= 2, F.stddev_samp("log_ret").over(w) * scale).alias("vol")
        ]

    return sequence.rolling(log_rets, frame_rows, aggs, chunk_rows=chunk_rows)


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Per symbol: bar count and the largest step between consecutive bars in
    whole seconds (null for a single bar)."""
    prev = sequence.previous_values(bars.select("symbol", "date", "open_time"), [])
    step = F.unix_seconds("open_time") - F.unix_seconds("prev_open_time")
    return prev.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.max(step).cast("bigint").alias("max_gap_seconds")
    )


def calendar(daily: DataFrame) -> DataFrame:
    """The shared calendar: every date any symbol has, with its predecessor.

    The calendar has one row per date, so ordering it in one partition is cheap.
    """
    dates = daily.select("date").distinct()
    return dates.select("date", F.lag("date").over(Window.orderBy("date")).alias("prev_date"))


def calendar_returns(daily: DataFrame, kind: str = "simple") -> DataFrame:
    """Returns on the panel's shared calendar, without filling holes.

    ``daily`` has (symbol, date, close). For each calendar date d with
    predecessor p, a symbol's return compares its close on d with its close on
    p; it is null when either is absent. Rows: every (date, symbol) where the
    symbol has a row on d or on p. Columns: date, symbol, ret.
    """
    cal = calendar(daily)
    rows = daily.select("symbol", "date", "close")
    on_d = rows.join(cal, "date").select("symbol", "date", "prev_date")
    on_p = (
        rows.select("symbol", F.col("date").alias("prev_date"))
        .join(cal.where(F.col("prev_date").isNotNull()), "prev_date")
        .select("symbol", "date", "prev_date")
    )
    keys = on_d.unionByName(on_p).distinct()
    cur = rows.select("symbol", "date", F.col("close").alias("c_now"))
    prv = rows.select("symbol", F.col("date").alias("prev_date"), F.col("close").alias("c_prev"))
    joined = keys.join(cur, ["symbol", "date"], "left").join(prv, ["symbol", "prev_date"], "left")
    if kind == "simple":
        ret = ratio("c_now", "c_prev") - 1
    else:
        ret = log_return("c_now", "c_prev")
    return joined.select("date", "symbol", ret.alias("ret"))


def daily_returns(daily: DataFrame) -> DataFrame:
    """Simple daily returns on the shared calendar; calendar dates on which
    every symbol's return is null are dropped."""
    rets = calendar_returns(daily, "simple")
    live_dates = rets.groupBy("date").agg(F.count("ret").alias("_n")).where("_n > 0").select("date")
    return rets.join(live_dates, "date", "left_semi")


def annualized_volatility(rets: DataFrame, periods_per_year: int = 252) -> DataFrame:
    """Sample deviation of each symbol's non-null returns times sqrt(periods)."""
    scale = math.sqrt(periods_per_year)
    return rets.groupBy("symbol").agg(
        F.when(F.count("ret") >= 2, F.stddev_samp("ret") * scale).alias("ann_vol")
    )


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("sa", T.DoubleType()),
        T.StructField("sb", T.DoubleType()),
        T.StructField("saa", T.DoubleType()),
        T.StructField("sbb", T.DoubleType()),
        T.StructField("sab", T.DoubleType()),
    ]
)


def _pair_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise-complete sums over one block of dates, for the pairs of a symbol of
    group ``i`` with one of group ``j``.

    With M the presence matrix (dates x symbols) and X the returns with zeros
    where absent, the sums over the dates both symbols have are products of the
    two groups' columns: n = M'M, sa = X'M, saa = (X*X)'M and sab = X'X.
    """
    i, j = pdf["i"].iloc[0], pdf["j"].iloc[0]
    wide = pdf.pivot_table(index="date", columns="symbol", values="ret", aggfunc="first")
    names = wide.columns.to_numpy()
    own = pdf.drop_duplicates("symbol").set_index("symbol")["own"][names].to_numpy()
    present = wide.notna().to_numpy(dtype=np.float64)
    value = wide.fillna(0.0).to_numpy(dtype=np.float64)
    (ma, xa, left), (mb, xb, right) = [(present[:, own == g], value[:, own == g], names[own == g]) for g in (i, j)]
    n = ma.T @ mb
    ordered = left[:, None] < right[None, :]
    at = np.nonzero((n > 0) & (ordered | (i != j)))
    ordered = ordered[at]
    sums = {"sa": xa.T @ mb, "sb": ma.T @ xb, "saa": (xa * xa).T @ mb, "sbb": ma.T @ (xb * xb)}
    a, b = left[at[0]], right[at[1]]
    out = {"symbol_a": np.where(ordered, a, b), "symbol_b": np.where(ordered, b, a), "n": n[at].astype(np.int64)}
    for first, second in (("sa", "sb"), ("saa", "sbb")):
        out[first] = np.where(ordered, sums[first][at], sums[second][at])
        out[second] = np.where(ordered, sums[second][at], sums[first][at])
    return pd.DataFrame(out | {"sab": (xa.T @ xb)[at]})[_PAIR_SCHEMA.fieldNames()]


def return_correlation(rets: DataFrame, dates_per_block: int = 64, symbol_groups: int = 8) -> DataFrame:
    """Pearson correlation of every symbol pair over the dates both have a
    return, rounded half-even to 2 places; null under 2 dates or when either
    series is constant there.

    Dates are cut into blocks and symbols into groups. Each block and pair of
    groups is a task, whose pairwise sums come from a few small matrix products
    (Arrow-batched pandas); the sums of the blocks are added by a partial
    aggregation. No per-date self-join is made.
    """
    own = F.pmod(F.xxhash64("symbol"), F.lit(symbol_groups)).cast("int")
    placed = rets.where(F.col("ret").isNotNull() & ~F.isnan("ret")).select(
        "date", "symbol", "ret", F.floor(F.unix_date("date") / dates_per_block).alias("block"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(symbol_groups - 1))).alias("other"),
    )
    tasks = placed.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    partial = tasks.groupBy("block", "i", "j").applyInPandas(lambda pdf: _pair_moments(pdf), _PAIR_SCHEMA)
    sums = partial.groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    eps = 1e-12
    corr = F.when(
        (F.col("n") >= 2) & (va > eps * F.greatest(F.col("saa"), F.lit(eps))) & (vb > eps * F.greatest(F.col("sbb"), F.lit(eps))),
        F.bround(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))), 2),
    )
    return sums.select("symbol_a", "symbol_b", F.col("n").cast("bigint").alias("n"), corr.alias("corr"))
