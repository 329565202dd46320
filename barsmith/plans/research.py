"""Research jobs on stored history: trend rules, portfolio risk, volatility forecasts and tests of signals."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.clock import SNAPSHOT_CLOCK, as_date
from barsmith.functions.bars import utc_date
from barsmith.operators import liquidity as liq
from barsmith.operators import returns, rollups
from barsmith.operators import universe as uni
from barsmith.plans import analytics, signals
from barsmith.session import run_folder, stage
from barsmith.sources import tables

TRADING_DAYS = 252


def trend_rule(bars: DataFrame, lookbacks: tuple[int, ...]) -> DataFrame:
    """Outcome of holding each symbol only while it stands above its close ``lookback`` rows before.

    ``bars`` has (symbol, open_time, close) of N-minute bars; a symbol has few
    enough of them (17,520 half-hours a year) for windows over all its rows.
    Rows without a row that far before or without a next one don't count.
    """
    in_order = Window.partitionBy("symbol").orderBy("open_time")
    past = [F.struct(F.lit(n).alias("lookback"), F.lag("close", n).over(in_order).alias("past")) for n in lookbacks]
    rows = bars.where("close > 0").select(
        "symbol", "open_time", "close", F.lead("close").over(in_order).alias("next"), F.array(*past).alias("pasts")
    )
    rows = rows.select("symbol", "open_time", "close", "next", F.inline("pasts")).where("past IS NOT NULL AND next IS NOT NULL")
    by_rule = Window.partitionBy("symbol", "lookback").orderBy("open_time")
    so_far = by_rule.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.log(F.col("next") / F.col("close"))
    held = rows.select("symbol", "lookback", "open_time", gain.alias("gain"), (F.col("close") > F.col("past")).alias("held"))
    summed = held.select(
        "*", F.sum(F.when(F.col("held"), F.col("gain")).otherwise(0.0)).over(so_far).alias("total"),
        (F.col("held") & ~F.coalesce(F.lag("held").over(by_rule), F.lit(False))).alias("bought"),
    )
    fallen = summed.withColumn("fall", F.greatest(F.lit(0.0), F.max("total").over(so_far)) - F.col("total"))
    return fallen.groupBy("symbol", "lookback").agg(
        F.count("*").alias("buckets"), F.count_if("held").alias("held"), F.count_if("bought").alias("trades"),
        F.coalesce(F.sum(F.when(F.col("held"), F.col("gain"))), F.lit(0.0)).alias("rule_return"),
        F.sum("gain").alias("hold_return"), F.max("fall").alias("drawdown"),
    )


def trend_sweep_30m(spark: SparkSession, tables_dir: str, lookbacks: tuple[int, ...] = (16, 48, 96, 336)) -> DataFrame:
    """The trend rule on half-hour bars for every symbol and lookback, against holding throughout."""
    return trend_rule(rollups.resample_bars(tables.read_history(spark, tables_dir), 30), lookbacks)


def risk_shares(weights: DataFrame, rets: DataFrame, formation: DataFrame, days: int = 20) -> DataFrame:
    """Volatility of each formation date's portfolio and the share of each position in its variance.

    ``weights`` has (as_of, symbol, weight), ``rets`` (date, symbol, ret) and
    ``formation`` the as-of dates. A portfolio is judged by the ``days`` latest
    dates with any return up to its own; a symbol without a return counts as 0.
    """
    live = rets.where("ret IS NOT NULL").select("date").distinct()
    marked = live.select("date", F.lit(1).alias("live")).unionByName(formation.select(F.col("as_of").alias("date"), F.lit(0).alias("live")))
    # One row per date: equal dates are peers, so an as-of date counts its own returns.
    marked = marked.withColumn("nth", F.sum("live").over(Window.orderBy("date")))
    latest = marked.where("live = 0").select(F.col("date").alias("as_of"), F.explode(F.sequence(F.col("nth") - (days - 1), F.col("nth"))).alias("nth"))
    spans = latest.join(marked.where("live = 1").select("nth", "date"), "nth").select("as_of", "date")
    held = weights.where("weight <> 0").select("as_of", "symbol", "weight").join(spans, "as_of").join(rets, ["date", "symbol"], "left")
    part = F.col("weight") * F.col("ret")
    held = held.fillna(0.0, ["ret"]).withColumn("p", F.sum(part).over(Window.partitionBy("as_of", "date")))
    scale = math.sqrt(TRADING_DAYS)
    return held.groupBy(F.col("as_of").alias("formation_date"), "symbol").agg(
        F.first("weight").alias("weight"), (F.stddev_samp("ret") * scale).alias("vol"), (F.stddev_samp("p") * scale).alias("portfolio_vol"),
        F.when(F.max("p") > F.min("p"), F.try_divide(F.covar_samp(part, F.col("p")), F.var_samp("p"))).alias("risk_share"),
    )


def portfolio_risk(
    spark: SparkSession, tables_dir: str, first="2025-05-05", last=SNAPSHOT_CLOCK.yesterday, size: int = 20
) -> DataFrame:
    """Daily risk report of the momentum portfolio."""
    weights, _, formation = analytics.signals(spark, tables_dir, uni.date_range(as_date(first), as_date(last)), size)
    closes = stage(liq.daily_liquidity(tables.read_history(spark, tables_dir)), "daily_closes")
    return risk_shares(weights, stage(returns.calendar_returns(closes), "daily_returns"), formation)


def realised_volatility(bars: DataFrame) -> DataFrame:
    """Root of the summed squared log returns between the bars of each symbol and UTC date."""
    in_day = Window.partitionBy("symbol", "date").orderBy("open_time")
    rows = rollups.valid_bars(bars).where("close > 0").select("symbol", utc_date("open_time").alias("date"), "open_time", "close")
    step = F.log(F.col("close") / F.lag("close").over(in_day))
    days = rows.select("symbol", "date", step.alias("step")).groupBy("symbol", "date")
    return days.agg(F.sqrt(F.sum(F.col("step") * F.col("step"))).alias("rv")).where("rv IS NOT NULL")


TERMS = ["day", "week", "month"]


def volatility_terms(rv: DataFrame) -> DataFrame:
    """Volatility of each symbol's last day, 5 and 22 calendar dates, and of the next date, where known."""
    dates = rv.select("date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("date")))
    by_date = Window.partitionBy("symbol").orderBy("nth")
    return rv.join(dates, "date").select(
        "symbol", "date", "nth", F.col("rv").alias("day"),
        F.avg("rv").over(by_date.rangeBetween(-4, 0)).alias("week"), F.avg("rv").over(by_date.rangeBetween(-21, 0)).alias("month"),
        F.max("rv").over(by_date.rangeBetween(1, 1)).alias("next"),
    ).where("nth >= 22")


def fit_volatility(terms: DataFrame) -> dict[str, float] | None:
    """Least-squares coefficients of the next date's volatility, or None if they aren't unique.

    Spark sums up the covariances; only these leave the cluster.
    """
    names = [*TERMS, "next"]
    known = terms.where("next IS NOT NULL")
    row = known.agg(*[F.avg(a) for a in names], *[F.covar_pop(a, b) for a in names for b in names]).first()
    if row[0] is None:
        return None
    means, cov = np.array(row[:4]), np.array(row[4:]).reshape(4, 4)
    spread = np.sqrt(np.diag(cov)[:3])
    if not spread.all() or np.linalg.matrix_rank(cov[:3, :3] / np.outer(spread, spread), tol=1e-10) < 3:
        return None
    slopes = np.linalg.solve(cov[:3, :3], cov[:3, 3])
    return {"intercept": float(means[3] - slopes @ means[:3]), **dict(zip(TERMS, slopes.tolist()))}


def volatility_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each symbol's forecast for the date after its latest one.

    The coefficients are saved at ``model_path`` (a new folder by default), one row
    with a column for each term. Without a unique model there are no forecasts.
    """
    terms = stage(volatility_terms(realised_volatility(tables.read_history(spark, tables_dir))), "volatility_terms")
    model = fit_volatility(terms)
    latest = terms.groupBy("symbol").agg(F.max_by(F.struct("date", *TERMS), "date").alias("last")).select("symbol", "last.*")
    if model:
        saved = spark.createDataFrame([tuple(model.values())], ", ".join(f"{name} double" for name in model))
        saved.write.mode("overwrite").parquet(model_path or run_folder(spark, "volatility_model"))
    else:
        latest, model = latest.limit(0), dict.fromkeys(["intercept", *TERMS], 0.0)
    forecast = sum((F.col(t) * model[t] for t in TERMS), F.lit(model["intercept"]))
    return latest.select("symbol", F.col("date").alias("as_of"), *TERMS, forecast.alias("forecast"))


def rank_correlations(values: DataFrame) -> DataFrame:
    """How well each signal ordered the symbols of each date by their next return.

    ``values`` has (signal, date, symbol, value, next_ret). ``ic`` is the Pearson
    correlation of both ranks, ties averaged, over symbols with both; dates with
    under three of them, or where either side is all ties, give no row.
    """
    known = values.where("value IS NOT NULL AND next_ret IS NOT NULL")

    def rank(column: str):
        ties = F.count("*").over(Window.partitionBy("signal", "date", column))
        return F.rank().over(Window.partitionBy("signal", "date").orderBy(column)) + (ties - 1) / 2

    ranked = known.select("signal", "date", rank("value").alias("a"), rank("next_ret").alias("b")).groupBy("signal", "date")
    varied = (F.count("*") >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return ranked.agg(F.when(varied, F.round(F.corr("a", "b"), 6)).alias("ic")).where("ic IS NOT NULL")


def signal_evaluation(spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today) -> DataFrame:
    """Which daily signals foretold the next day's returns, over all dates."""
    days = stage(signals.signal_days(spark, tables_dir, today), "signal_days")
    taker = rollups.valid_bars(tables.read_history(spark, tables_dir)).groupBy(utc_date("open_time").alias("date"), "symbol").agg(
        F.sum("taker_buy_quote_volume").alias("taker"), F.sum("quote_volume").alias("quote")
    )
    calendar = days.select("date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("date")))
    by_date = Window.partitionBy("symbol").orderBy("nth")
    close = lambda n: F.max("close").over(by_date.rangeBetween(n, n))
    change = lambda now, before: F.when(before != 0, F.try_divide(now, before) - 1)
    moves = days.join(calendar, "date").select(
        "date", "symbol", change(F.col("close"), close(-20)).alias("momentum_20d"), change(close(1), F.col("close")).alias("next_ret")
    )
    ratio = F.when(F.col("quote") != 0, F.try_divide("taker", "quote")).alias("taker_ratio")
    wide = moves.join(signals.open_volume_link(days), ["date", "symbol"]).join(taker.select("date", "symbol", ratio), ["date", "symbol"], "left")
    names = ["a006", "a014", "momentum_20d", "taker_ratio"]
    long = wide.select("date", "symbol", "next_ret", F.inline(F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).alias("value")) for n in names])))
    return rank_correlations(long).groupBy("signal").agg(
        F.count("*").alias("dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"),
        (F.count_if(F.col("ic") > 0) / F.count("*")).alias("positive"),
    )
