"""Jobs on top of universes and momentum weights: spells, trades and daily signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.clock import SNAPSHOT_CLOCK, as_date
from barsmith.operators import rollups
from barsmith.operators import universe as uni
from barsmith.plans import analytics, daily, ingest
from barsmith.sources import tables


def membership_spells(members: DataFrame) -> DataFrame:
    """First and last as-of date of each run of consecutive days on which a symbol is a member."""
    position = F.row_number().over(Window.partitionBy("symbol").orderBy("as_of"))
    runs = members.select("symbol", "as_of", F.date_sub("as_of", position).alias("_run"))
    return runs.groupBy("symbol", "_run").agg(
        F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"), F.count(F.lit(1)).alias("days")
    ).drop("_run")


def universe_membership_spells(
    spark: SparkSession, tables_dir: str, first="2025-03-03", last=SNAPSHOT_CLOCK.yesterday, size: int = 10
) -> DataFrame:
    """Unbroken spells of each symbol in the liquid universe, cut at both ends of the range."""
    dates = uni.date_range(as_date(first), as_date(last))
    return membership_spells(analytics.universes(spark, tables_dir, dates, size=size))


def trades(weights: DataFrame, closes: DataFrame, last, capital: float) -> DataFrame:
    """What each formation date buys and sells to move from the weights of the day before to its own.

    ``weights`` has (as_of, symbol, weight) for consecutive days up to ``last``; a
    symbol without a row weighs 0. Quantities are null without a price.
    """
    held = weights.where("weight <> 0")
    new = held.select("as_of", "symbol", F.lit(0.0).alias("old_weight"), F.col("weight").alias("new_weight"))
    old = held.where(F.col("as_of") < F.lit(last)).select(
        F.date_add("as_of", 1).alias("as_of"), "symbol", F.col("weight").alias("old_weight"), F.lit(0.0).alias("new_weight")
    )
    moves = new.unionByName(old).groupBy("as_of", "symbol").agg(
        F.sum("old_weight").alias("old_weight"), F.sum("new_weight").alias("new_weight")
    )
    price = closes.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("price"))
    change = F.col("new_weight") - F.col("old_weight")
    return moves.join(price, ["as_of", "symbol"], "left").select(
        F.col("as_of").alias("formation_date"), "symbol", "old_weight", "new_weight", change.alias("change"), "price",
        F.when(F.col("price") != 0, F.try_divide(change * capital, F.col("price"))).alias("quantity"),
    )


def rebalance_trades(
    spark: SparkSession,
    tables_dir: str,
    first="2025-05-05",
    last=SNAPSHOT_CLOCK.yesterday,
    size: int = 20,
    capital: float = 1_000_000.0,
) -> DataFrame:
    """Daily trades of the momentum portfolio, with the other venue's coin names."""
    last = as_date(last)
    weights, liquidity, _ = analytics.signals(spark, tables_dir, uni.date_range(as_date(first), last), size)
    mapped = ingest.symbol_map_frame(spark, tables_dir).where("matched")
    coins = mapped.select("symbol", F.col("reverse_coin").alias("coin")).distinct()
    return trades(weights, liquidity, last, capital).join(coins, "symbol", "left").select(
        "formation_date", "symbol", "coin", "old_weight", "new_weight", "change", "price", "quantity"
    )


def open_volume_link(days: DataFrame, span: int = 10) -> DataFrame:
    """Two daily signals from the correlation of opening price and volume.

    ``days`` has one row per (date, symbol). The panel's dates are those on which
    any symbol has a row; holes are not filled. ``a006`` is minus the correlation
    over the last ``span`` panel dates, null unless all are there and both series
    vary. ``a014`` is minus that correlation times the day's rank (0 to 1, ties
    averaged) of the change of the daily return over three panel dates.
    """
    calendar = days.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    panel = days.join(calendar, "date")
    by_day = Window.partitionBy("symbol").orderBy("_day")
    recent = by_day.rangeBetween(1 - span, 0)
    both = F.col("open").isNotNull() & F.col("volume").isNotNull()

    def varies(c: str):
        return F.max(c).over(recent) - F.min(c).over(recent) > F.max(c).over(recent) * 1e-9

    def close_before(n: int):
        return F.max("close").over(by_day.rangeBetween(-n, -n))

    def change(now, before):
        return F.when(before != 0, F.try_divide(now, before) - 1)

    # Sums of deviations from the window's mean, so that nothing divides by zero.
    pairs = F.collect_list(F.when(both, F.struct("open", "volume"))).over(recent)
    linked = panel.select(
        "date", "symbol",
        F.when((F.count_if(both).over(recent) == span) & varies("open") & varies("volume"), pairs).alias("_pairs"),
        F.avg("open").over(recent).alias("_x"),
        F.avg("volume").over(recent).alias("_y"),
        (change(F.col("close"), close_before(1)) - change(close_before(3), close_before(4))).alias("delta"),
    )

    def total(term):
        return F.aggregate("_pairs", F.lit(0.0), lambda acc, p: acc + term(p["open"] - F.col("_x"), p["volume"] - F.col("_y")))

    spread = F.sqrt(total(lambda x, y: x * x)) * F.sqrt(total(lambda x, y: y * y))
    scored = linked.select("date", "symbol", "delta", F.try_divide(total(lambda x, y: x * y), spread).alias("_corr"))
    known = Window.partitionBy("date", F.col("delta").isNull())
    ties = F.count(F.lit(1)).over(Window.partitionBy("date", "delta"))
    rank = (F.rank().over(known.orderBy("delta")) + (ties - 1) / 2) / F.count(F.lit(1)).over(known)
    return scored.select(
        "date", "symbol", (-F.col("_corr")).alias("a006"),
        F.when(F.col("delta").isNotNull(), -rank * F.col("_corr")).alias("a014"),
    )


def signal_days(spark: SparkSession, tables_dir: str, today) -> DataFrame:
    """One row per symbol and day of history, and per symbol of today's live bars."""
    columns = ["date", "symbol", "open", "close", "volume"]
    official = rollups.daily_bars(tables.read_history(spark, tables_dir)).select(*columns)
    live = daily.live_daily_bars(spark, tables_dir, today).select(*columns)
    stored_today = official.where(F.col("date") == F.lit(as_date(today))).select("date", "symbol")
    return official.unionByName(live.join(stored_today, ["date", "symbol"], "left_anti"))


def open_volume_signals(spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today) -> DataFrame:
    """The signals for every symbol and day of history and for today's live bars."""
    return open_volume_link(signal_days(spark, tables_dir, today))
