"""Cross-sectional momentum: scores, long/short weights, exposure and backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.universe import fan_out


def momentum(liquidity: DataFrame, members: DataFrame, panel_days: int = 25, lag_dates: int = 20) -> DataFrame:
    """Per (as_of, member): close on the last panel date over the close
    ``lag_dates`` panel dates earlier, minus 1.

    The panel of an as-of date f is its members' daily closes on
    ``[f - (panel_days - 1), f]``; panel dates are the dates any member has.
    Null when fewer than ``lag_dates + 1`` panel dates exist or either close
    is absent.
    """
    rows = fan_out(liquidity.select("symbol", "date", "close"), members.select("as_of").distinct(), panel_days - 1)
    panel = rows.join(members.select("as_of", "symbol"), ["as_of", "symbol"], "left_semi")
    dates = panel.select("as_of", "date").distinct().withColumn(
        "_age", F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("date").desc()))
    )
    last = dates.where("_age = 1").select("as_of", F.col("date").alias("_last"))
    base = dates.where(F.col("_age") == lag_dates + 1).select("as_of", F.col("date").alias("_base"))
    ends = last.join(base, "as_of", "left")
    c_last = panel.select("as_of", "symbol", F.col("date").alias("_last"), F.col("close").alias("c_last"))
    c_base = panel.select("as_of", "symbol", F.col("date").alias("_base"), F.col("close").alias("c_base"))
    scored = (
        members.select("as_of", "symbol")
        .join(ends, "as_of", "left")
        .join(c_last, ["as_of", "symbol", "_last"], "left")
        .join(c_base, ["as_of", "symbol", "_base"], "left")
    )
    m = F.when(F.col("c_base") != 0, F.try_divide(F.col("c_last"), F.col("c_base")) - 1)
    return scored.select("as_of", "symbol", m.alias("momentum_20d"))


def long_short(scores: DataFrame, long_short_share: float = 0.3) -> DataFrame:
    """Ranks, z-scores and dollar-volume-weighted long/short weights per as_of.

    ``scores`` has (as_of, symbol, momentum_20d, avg_daily_dv) without nulls.
    rank is ascending with ties averaged; ``cut = floor(share * n)``; the top
    ``cut`` ranks go long and the bottom ``cut`` short, each side weighted by
    ``avg_daily_dv`` and summing to +1 / -1; everything else weighs 0.
    """
    by_date = Window.partitionBy("as_of")
    ordered = by_date.orderBy("momentum_20d")
    ties = Window.partitionBy("as_of", "momentum_20d")
    n = F.count(F.lit(1)).over(by_date)
    mean = F.avg("momentum_20d").over(by_date)
    std = F.stddev_samp("momentum_20d").over(by_date)
    ranked = scores.select(
        "*",
        (F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double").alias("rank"),
        F.when(std > 0, (F.col("momentum_20d") - mean) / std).alias("z_score"),
        n.alias("_n"),
    )
    cut = F.floor(F.col("_n") * long_short_share)
    position = (
        F.when(F.col("rank") > F.col("_n") - cut, 1.0).when(F.col("rank") <= cut, -1.0).otherwise(0.0)
    )
    sided = ranked.withColumn("position", position)
    side_total = F.sum("avg_daily_dv").over(Window.partitionBy("as_of", "position"))
    weight = F.when(F.col("position") == 0, 0.0).otherwise(
        F.col("position") * F.try_divide(F.col("avg_daily_dv"), side_total)
    )
    return sided.withColumn("weight", weight).drop("_n")


def exposure(weights: DataFrame) -> DataFrame:
    """Gross, net, symbol count and the two sides of a weight set (0 when empty)."""
    return weights.agg(
        F.coalesce(F.sum(F.abs("weight")), F.lit(0.0)).alias("gross"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("net"),
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("position") == 1).alias("longs"),
        F.count_if(F.col("position") == -1).alias("shorts"),
    )


def next_day_pnl(weights: DataFrame, liquidity: DataFrame, formation: DataFrame) -> DataFrame:
    """Per formation date f: profit of holding the weights from f's close to
    f + 1's close, gross exposure, and how many symbols had a return."""
    closes = liquidity.select("symbol", "date", "close")
    c0 = closes.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("c0"))
    c1 = closes.select("symbol", F.date_sub("date", 1).alias("as_of"), F.col("close").alias("c1"))
    held = weights.join(c0, ["as_of", "symbol"], "left").join(c1, ["as_of", "symbol"], "left")
    ret = F.when(F.col("c0") != 0, F.try_divide(F.col("c1"), F.col("c0")) - 1)
    per_day = held.withColumn("_ret", ret).groupBy("as_of").agg(
        F.sum(F.when(F.col("_ret").isNotNull(), F.col("weight") * F.col("_ret"))).alias("pnl"),
        F.sum(F.abs("weight")).alias("gross"),
        F.count("_ret").alias("symbols"),
    )
    return formation.join(per_day, "as_of", "left").select(
        F.col("as_of").alias("formation_date"),
        F.coalesce("pnl", F.lit(0.0)).alias("pnl"),
        F.coalesce("gross", F.lit(0.0)).alias("gross"),
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
    )
