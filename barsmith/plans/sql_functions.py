"""SQL table functions over the stored bars, for users who write SQL.

``stitched_bars(first, past)`` gives the bars of all symbols for the days in
``[first, past)`` from history and the live store; a null leaves a side open.
``universe(as_of)`` gives the liquid universe of a day. Their dates are plain arguments,
so each call reads only the days that it asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.clock import SNAPSHOT_CLOCK, as_date
from barsmith.functions.bars import valid_time
from barsmith.operators import live as live_ops
from barsmith.plans.history import register_views
from barsmith.schemas import LIVE_BAR_COLUMNS
from barsmith.sources import tables

_BAR = ", ".join(LIVE_BAR_COLUMNS)

# A live bar gives way to a stored one of its minute. History is filed under the UTC day of its
# bars, so joining on the day as well lets the bounds of the call reach both scans.
STITCHED_BARS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION stitched_bars(first DATE, past DATE)
RETURNS TABLE (symbol STRING, open_time TIMESTAMP, close_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
  volume DOUBLE, quote_volume DOUBLE, num_trades BIGINT, taker_buy_base_volume DOUBLE, taker_buy_quote_volume DOUBLE, source STRING)
RETURN
  SELECT {_BAR}, source FROM (
    SELECT date, {_BAR}, 'history' AS source FROM finished_bars
    UNION ALL
    SELECT date, {_BAR}, IF(live_rank = 0, 'completed', 'current') FROM newest_bars LEFT ANTI JOIN finished_bars USING (symbol, date, open_time))
  WHERE (stitched_bars.first IS NULL OR date >= stitched_bars.first) AND (stitched_bars.past IS NULL OR date < stitched_bars.past)
"""

UNIVERSE = """
CREATE OR REPLACE TEMPORARY FUNCTION universe(
  as_of DATE, lookback INT DEFAULT 20, size INT DEFAULT 10, buffer_days INT DEFAULT 5, min_vol DOUBLE DEFAULT 0.2)
RETURNS TABLE (as_of DATE, symbol STRING, total_dv DOUBLE)
RETURN
  WITH daily AS (
    SELECT symbol, date, coalesce(sum(quote_volume), 0) AS dollar_volume, max_by(close, open_time) FILTER (WHERE close IS NOT NULL) AS close
    FROM valid_bars
    WHERE date BETWEEN date_sub(universe.as_of, universe.lookback + universe.buffer_days + 5) AND universe.as_of
    GROUP BY symbol, date),
  days AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS age, count(*) OVER () AS n_days FROM (SELECT DISTINCT date FROM daily)),
  ranked AS (
    SELECT daily.*, age, n_days, row_number() OVER (PARTITION BY daily.date ORDER BY dollar_volume DESC, symbol) AS place
    FROM daily JOIN days ON daily.date = days.date),
  flagged AS (
    SELECT *, date >= date_sub(universe.as_of, universe.lookback) AS in_window,
           age <= universe.buffer_days AND place <= floor(universe.size * 1.5) AS well_placed
    FROM ranked),
  priced AS (
    SELECT *, lag(age) OVER before AS age_before, lag(close) OVER before AS close_before, lag(in_window) OVER before AS window_before
    FROM flagged WINDOW before AS (PARTITION BY symbol ORDER BY date)),
  members AS (
    SELECT symbol, max(n_days) AS n_days, sum(dollar_volume) FILTER (WHERE in_window) AS total_dv, count_if(well_placed) AS well_placed,
           stddev_samp(CASE WHEN age_before = age + 1 AND window_before AND close_before <> 0 AND close / close_before > 0
                            THEN ln(close / close_before) END) * sqrt(365) AS vol
    FROM priced GROUP BY symbol),
  pool AS (
    SELECT *, row_number() OVER (ORDER BY total_dv DESC, symbol) AS pool_place FROM members WHERE vol >= universe.min_vol AND total_dv IS NOT NULL),
  entered AS (
    SELECT *, row_number() OVER (ORDER BY total_dv DESC, symbol) AS entry_place FROM pool
    WHERE pool_place <= floor(universe.size * 1.5)
      AND (universe.buffer_days <= 1 OR well_placed = least(n_days, universe.buffer_days)))
  SELECT universe.as_of, symbol, total_dv FROM entered WHERE entry_place <= universe.size
"""

#: A sample of what users ask: how the members of a day's universe traded hour by hour since.
UNIVERSE_HOURS = """
SELECT b.symbol, date_trunc('HOUR', b.open_time) AS hour,
       CASE WHEN sum(b.volume) > 0 THEN sum(b.quote_volume) / sum(b.volume) END AS vwap,
       sum(b.quote_volume) AS dollar_volume, sum(b.num_trades) AS num_trades
FROM universe(DATE'2025-05-29') u JOIN stitched_bars(DATE'2025-05-29', DATE'2025-05-31') b ON b.symbol = u.symbol
GROUP BY b.symbol, date_trunc('HOUR', b.open_time)
"""


def register_functions(spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today) -> None:
    """Make the stored tables, ``stitched_bars`` and ``universe`` known to SQL text of this session."""
    register_views(spark, tables_dir)
    bars = tables.read_history(spark, tables_dir).where(valid_time("open_time"))
    bars.createOrReplaceTempView("valid_bars")
    bars.where(F.col("date") < F.lit(as_date(today))).createOrReplaceTempView("finished_bars")
    completed, current = (tables.read_table(spark, tables_dir, name) for name in (tables.LIVE_BARS, tables.CURRENT_BARS))
    newest = live_ops.live_view(completed, current).withColumnRenamed("_live_rank", "live_rank")
    newest.withColumn("date", F.to_date("open_time")).createOrReplaceTempView("newest_bars")
    spark.sql(STITCHED_BARS)
    spark.sql(UNIVERSE)


def sql_universe_bars(spark: SparkSession, tables_dir: str, text: str = UNIVERSE_HOURS) -> DataFrame:
    """Run user SQL that may call ``stitched_bars`` and ``universe``."""
    register_functions(spark, tables_dir)
    return spark.sql(text)
