"""Bar, return, liquidity, universe and momentum analytics over stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.clock import SNAPSHOT_CLOCK, as_date, as_utc
from barsmith.functions.bars import last_value, positive_ratio, utc_date, valid_time
from barsmith.operators import liquidity as liq
from barsmith.operators import momentum as mom
from barsmith.operators import quality, ranking, returns, stats
from barsmith.operators import universe as uni
from barsmith.session import stage
from barsmith.sources import tables

AS_OF = SNAPSHOT_CLOCK.yesterday
DEFAULT_SYMBOL = "VEXAUSDT"
#: Days before a formation date that the universe (30) and the momentum panel (25) look at.
SIGNAL_SPAN = dt.timedelta(days=30)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_history(spark, tables_dir)


def _since(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Valid bars at or after ``moment``; the filed date prunes partitions first."""
    day = moment.date() - dt.timedelta(days=1)
    return history.where(F.col("date") >= F.lit(day)).where(valid_time("open_time")).where(
        F.col("open_time") >= F.lit(moment)
    )


def _liquidity(
    spark: SparkSession,
    tables_dir: str,
    materialize: bool = False,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Per symbol-day liquidity. Jobs that read it many times (universes,
    signals, calendar returns) materialise this small ``symbols x days`` table
    once in the shared folder instead of re-aggregating minute bars per use.
    ``first`` and ``last`` bound the days; they prune the date partitions, with a
    day to spare for bars filed under a neighbouring day."""
    history = _history(spark, tables_dir)
    if first:
        history = history.where(F.col("date") >= F.lit(first - dt.timedelta(days=1)))
    if last:
        history = history.where(F.col("date") <= F.lit(last + dt.timedelta(days=1)))
    table = liq.daily_liquidity(history)
    table = table.where(F.col("date") >= F.lit(first)) if first else table
    table = table.where(F.col("date") <= F.lit(last)) if last else table
    return stage(table, "daily_liquidity") if materialize else table


# ---------------------------------------------------------------- bar level


def bar_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar VWAP, dollar volume and taker-buy ratio."""
    return quality.bar_metrics(_history(spark, tables_dir))


def bar_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple bar-to-bar close returns per symbol, across gaps."""
    return returns.bar_returns(_history(spark, tables_dir))


def log_returns(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, since: dt.datetime | str = "2025-05-23T00:00:00Z"
) -> DataFrame:
    """One symbol's log returns from ``since`` on (filtered before differencing)."""
    bars = _since(_history(spark, tables_dir).where(F.col("symbol") == symbol), as_utc(since))
    return returns.log_returns(bars).drop("date")


def rolling_volatility(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, since: dt.datetime | str = "2025-05-23T00:00:00Z"
) -> DataFrame:
    """Rolling 20-bar volatility of one symbol's one-minute log returns."""
    bars = _since(_history(spark, tables_dir).where(F.col("symbol") == symbol), as_utc(since))
    vol = returns.rolling_volatility(returns.log_returns(bars))
    return vol.select("symbol", "open_time", "log_ret", "vol")


def hourly_vwap(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, since: dt.datetime | str = "2025-05-23T00:00:00Z"
) -> DataFrame:
    """Hourly VWAP, dollar volume, volume and trades of one symbol."""
    bars = _since(_history(spark, tables_dir).where(F.col("symbol") == symbol), as_utc(since))
    return (
        bars.groupBy(F.date_trunc("hour", "open_time").alias("hour"))
        .agg(
            F.sum("quote_volume").alias("dollar_volume"),
            F.sum("volume").alias("volume"),
            F.sum("num_trades").cast("bigint").alias("trades"),
        )
        .select("hour", positive_ratio("dollar_volume", "volume").alias("vwap"), "dollar_volume", "volume", "trades")
    )


def max_bar_gap(spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today, lookback_days: int = 5) -> DataFrame:
    """Largest step between consecutive stitched bars per symbol."""
    from barsmith.plans.history import stitched_all

    bars = stitched_all(spark, tables_dir, today, lookback_days).withColumn("date", utc_date("open_time"))
    return returns.bar_gaps(bars)


def describe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of the OHLCV columns over all history."""
    return stats.describe(_history(spark, tables_dir))


def approx_describe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with sketch quartiles, for full-history scans."""
    return stats.approx_describe(_history(spark, tables_dir))


def approx_bar_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and tail quantiles of per-bar dollar volume per symbol."""
    bars = _history(spark, tables_dir).where(valid_time("open_time"))
    return stats.approx_quantiles(bars, "symbol", "quote_volume")


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol overview of valid history."""
    return quality.symbol_summary(_history(spark, tables_dir))


# ---------------------------------------------------------------- daily level


def daily_dollar_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar volume and last close per symbol and UTC day."""
    return liq.daily_dollar_volume(_liquidity(spark, tables_dir))


def top_dollar_volume(spark: SparkSession, tables_dir: str, day=AS_OF, k: int = 10) -> DataFrame:
    """The day's ``k`` most traded symbols by dollar volume."""
    day = as_date(day)
    bars = (
        _history(spark, tables_dir)
        .where(F.col("date").between(F.lit(day - dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=1))))
        .where(valid_time("open_time"))
        .where(utc_date("open_time") == F.lit(day))
    )
    per_symbol = bars.groupBy("symbol").agg(
        F.coalesce(F.sum("quote_volume"), F.lit(0.0)).alias("dollar_volume"),
        F.sum("num_trades").cast("bigint").alias("trades"),
        last_value("close").alias("last_close"),
    )
    top = ranking.top_k(per_symbol, k, [F.col("dollar_volume").desc(), F.col("symbol").asc()])
    return top.select("rank", "symbol", "dollar_volume", "trades", "last_close")


def top_taker_ratio(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime | str = "2025-05-29T00:00:00Z",
    min_dollar_volume: float = 1e4,
    k: int = 10,
) -> DataFrame:
    """Highest taker-buy share of dollar volume since a moment, among liquid symbols."""
    bars = _since(_history(spark, tables_dir), as_utc(since))
    per_symbol = (
        bars.groupBy("symbol")
        .agg(F.sum("quote_volume").alias("dollar_volume"), F.sum("taker_buy_quote_volume").alias("_taker"))
        .where(F.col("dollar_volume") > min_dollar_volume)
        .withColumn("taker_ratio", F.try_divide(F.col("_taker"), F.col("dollar_volume")))
    )
    top = ranking.top_k(per_symbol, k, [F.col("taker_ratio").desc_nulls_last(), F.col("symbol").asc()])
    return top.select("rank", "symbol", "dollar_volume", "taker_ratio")


def top_latest_volatility(
    spark: SparkSession, tables_dir: str, since: dt.datetime | str = "2025-05-28T00:00:00Z", k: int = 15
) -> DataFrame:
    """Symbols with the highest latest 20-bar volatility, as a percentage."""
    bars = _since(_history(spark, tables_dir), as_utc(since))
    vol = returns.rolling_volatility(returns.log_returns(bars))
    latest = vol.groupBy("symbol").agg(
        F.max("open_time").alias("last_time"), F.max_by("vol", "open_time").alias("vol")
    )
    scored = latest.where(F.col("vol").isNotNull()).withColumn("vol_pct", F.round(F.col("vol") * 100, 2))
    top = ranking.top_k(scored, k, [F.col("vol_pct").desc(), F.col("symbol").asc()])
    return top.select("rank", "symbol", "last_time", "vol_pct")


def wide_matrix(
    spark: SparkSession, tables_dir: str, column: str = "close", start="2025-05-01", end="2025-05-28"
) -> DataFrame:
    """Date by symbol matrix of a daily column, one map per date, both bounds inclusive."""
    daily = tables.read_daily(spark, tables_dir).where(
        F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    cells = daily.select("date", "symbol", F.col(column).cast("double").alias("value")).distinct()
    return cells.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "value"))).alias("values")
    )


def _window_liquidity(spark, tables_dir, as_of, days):
    as_of = as_date(as_of)
    return _liquidity(spark, tables_dir, True, as_of - dt.timedelta(days=days - 1), as_of)


def daily_returns(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Simple daily returns on the shared calendar over ``days`` dates ending as_of."""
    return returns.daily_returns(_window_liquidity(spark, tables_dir, as_of, days))


def annualized_volatility(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Annualised deviation of daily simple returns (252 trading days)."""
    return returns.annualized_volatility(daily_returns(spark, tables_dir, as_of, days))


def return_correlation(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Pearson correlation of daily returns for every pair of symbols."""
    return returns.return_correlation(daily_returns(spark, tables_dir, as_of, days))


def avg_daily_dollar_volume(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Mean daily dollar volume over the days each symbol has data."""
    return liq.average_daily_dollar_volume(_window_liquidity(spark, tables_dir, as_of, days))


def daily_volume_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's position by dollar volume within each day."""
    return liq.daily_volume_rank(_liquidity(spark, tables_dir))


def volatility_filter(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days: int = 20, min_vol: float = 0.20
) -> DataFrame:
    """Annualised daily log-return volatility and whether it reaches the minimum."""
    day = as_date(as_of)
    liquidity = _liquidity(spark, tables_dir, True, day - dt.timedelta(days=lookback_days), day)
    return liq.volatility_filter(liquidity, day, lookback_days, min_vol)


def liquidity_stats(spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days: int = 20) -> DataFrame:
    """Dollar volume, VWAP and average daily dollar volume over the lookback."""
    day = as_date(as_of)
    liquidity = _liquidity(spark, tables_dir, False, day - dt.timedelta(days=lookback_days), day)
    return liq.liquidity_stats(liquidity, day, lookback_days)


# ---------------------------------------------------------------- universes


def universes(
    spark: SparkSession,
    tables_dir: str,
    as_of_dates: list[dt.date],
    lookback_days: int = 20,
    size: int = 10,
    min_consecutive_days: int = 5,
    min_vol: float = 0.20,
    entry_buffer: bool = True,
) -> DataFrame:
    """Universe members for each as-of date, computed in one job."""
    days = [as_date(d) for d in as_of_dates]
    span = dt.timedelta(days=lookback_days + min_consecutive_days + 5)
    return uni.build_universes(
        _liquidity(spark, tables_dir, True, min(days) - span, max(days)),
        uni.as_of_frame(spark, days),
        lookback_days,
        size,
        min_consecutive_days,
        min_vol,
        entry_buffer,
    )


def universe_top_n(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, lookback_days: int = 20, size: int = 10, min_vol: float = 0.20
) -> DataFrame:
    """Top symbols by dollar volume after the volatility filter, no entry buffer."""
    out = universes(spark, tables_dir, [as_of], lookback_days, size, 1, min_vol, entry_buffer=False)
    return out.select(F.col("rank").cast("int").alias("rank"), "symbol", "total_dv")


def build_universe(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    lookback_days: int = 20,
    size: int = 10,
    min_consecutive_days: int = 5,
    min_vol: float = 0.20,
) -> DataFrame:
    """The liquid universe as of a day, with the entry buffer."""
    out = universes(spark, tables_dir, [as_of], lookback_days, size, min_consecutive_days, min_vol)
    return out.select("as_of", "symbol", "total_dv")


def universe_history(
    spark: SparkSession, tables_dir: str, first="2025-05-01", last=AS_OF, size: int = 10
) -> DataFrame:
    """The universe for every day of a range, in one job."""
    dates = uni.date_range(as_date(first), as_date(last))
    out = universes(spark, tables_dir, dates, size=size)
    return out.select("as_of", "symbol", "total_dv", F.col("rank").cast("int").alias("rank"))


def universe_turnover(spark: SparkSession, tables_dir: str, old_as_of="2025-05-15", new_as_of=AS_OF) -> DataFrame:
    """Symbols added to and removed from the universe between two dates."""
    old, new = as_date(old_as_of), as_date(new_as_of)
    both = universes(spark, tables_dir, [old, new])
    olds = both.where(F.col("as_of") == F.lit(old)).select("symbol")
    news = both.where(F.col("as_of") == F.lit(new)).select("symbol")
    added = news.subtract(olds).withColumn("change", F.lit("added"))
    removed = olds.subtract(news).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def universe_coverage(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each universe member with its first and last stored history day."""
    members = build_universe(spark, tables_dir, as_of).select("symbol")
    ranges = quality.symbol_ranges(_history(spark, tables_dir).join(members, "symbol", "left_semi"))
    return members.join(ranges, "symbol", "left").select("symbol", "first_date", "last_date", "stored_days")


def signals(
    spark: SparkSession, tables_dir: str, formation_dates: list[dt.date], size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Momentum weights of each formation date, with the liquidity table and the dates they come from."""
    liquidity = _liquidity(spark, tables_dir, True, min(formation_dates) - SIGNAL_SPAN)
    as_of = uni.as_of_frame(spark, formation_dates)
    members = stage(uni.build_universes(liquidity, as_of, size=size), "universe_members")
    scores = mom.momentum(liquidity, members)
    stats_by_date = (
        uni.fan_out(liquidity.select("symbol", "date", "dollar_volume", "volume"), as_of, 20)
        .groupBy("as_of", "symbol")
        .agg((F.sum("dollar_volume") / 20.0).alias("avg_daily_dv"))
    )
    joined = scores.join(stats_by_date, ["as_of", "symbol"], "inner").where(
        F.col("momentum_20d").isNotNull() & F.col("avg_daily_dv").isNotNull()
    )
    return mom.long_short(joined), liquidity, as_of


def momentum_signal(spark: SparkSession, tables_dir: str, as_of=AS_OF, size: int = 20) -> DataFrame:
    """20-day momentum on the liquid universe with long/short weights."""
    weights, _, _ = signals(spark, tables_dir, [as_date(as_of)], size)
    return weights.select("symbol", "momentum_20d", "avg_daily_dv", "rank", "z_score", "position", "weight")


def portfolio_exposure(spark: SparkSession, tables_dir: str, as_of=AS_OF, size: int = 20) -> DataFrame:
    """Gross and net exposure and counts of the momentum weights."""
    return mom.exposure(momentum_signal(spark, tables_dir, as_of, size))


def momentum_backtest(
    spark: SparkSession, tables_dir: str, first="2025-05-05", last="2025-05-28", size: int = 20
) -> DataFrame:
    """Next-day profit of the momentum weights for each formation date."""
    dates = uni.date_range(as_date(first), as_date(last))
    weights, liquidity, as_of = signals(spark, tables_dir, dates, size)
    return mom.next_day_pnl(weights, liquidity, as_of)


def momentum(spark: SparkSession, tables_dir: str, as_of=AS_OF, size: int = 20) -> DataFrame:
    """Raw 20-day momentum of each universe member, nulls included."""
    liquidity = _liquidity(spark, tables_dir, True, as_date(as_of) - SIGNAL_SPAN, as_date(as_of))
    members = stage(uni.build_universes(liquidity, uni.as_of_frame(spark, [as_date(as_of)]), size=size), "members")
    return mom.momentum(liquidity, members)
