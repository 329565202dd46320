"""Independent SQL statements of what several jobs return.

Each constant states one job's result over the stored tables registered as
views under their names (DuckDB dialect); the test suite runs them beside the
Spark jobs and compares the rows. Times are taken in UTC explicitly.
"""

UTC_DAY = "CAST(open_time AT TIME ZONE 'UTC' AS DATE)"
VALID = "year(open_time AT TIME ZONE 'UTC') BETWEEN 1900 AND 9999"

RESAMPLED_BARS_SQL = f"""
SELECT to_timestamp(floor(epoch_us(open_time) / 1800000000) * 1800) AS open_time,
       symbol,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       CAST(sum(num_trades) AS BIGINT) AS num_trades,
       sum(taker_buy_base_volume) AS taker_buy_base_volume,
       sum(taker_buy_quote_volume) AS taker_buy_quote_volume,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap
FROM bars_1m WHERE {VALID}
GROUP BY 1, 2
"""

DAILY_DOLLAR_VOLUME_SQL = f"""
SELECT symbol, {UTC_DAY} AS date,
       coalesce(sum(quote_volume), 0) AS dollar_volume,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close
FROM bars_1m WHERE {VALID}
GROUP BY 1, 2
"""

BAR_METRICS_SQL = """
SELECT symbol, open_time,
       CASE WHEN volume <> 0 THEN quote_volume / volume END AS vwap,
       quote_volume AS dollar_volume,
       CASE WHEN quote_volume <> 0 THEN taker_buy_quote_volume / quote_volume END AS taker_buy_ratio
FROM bars_1m
"""

LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM bars_1m"

SYMBOL_RANGES_SQL = """
SELECT symbol, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS stored_days,
       CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS span_days
FROM bars_1m GROUP BY symbol
"""

TABLE_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE coalesce(provisional, false)) AS provisional_rows
FROM daily_store
"""

TIMESTAMP_AUDIT_SQL = f"""
SELECT symbol, date,
       count(*) FILTER (WHERE NOT ({VALID})) AS bad_rows,
       count(*) AS rows,
       min(epoch_ms(open_time)) FILTER (WHERE NOT ({VALID})) AS min_epoch_ms,
       max(epoch_ms(open_time)) FILTER (WHERE NOT ({VALID})) AS max_epoch_ms
FROM bars_1m GROUP BY symbol, date
HAVING count(*) FILTER (WHERE NOT ({VALID})) > 0
"""

MISSING_DATES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-03-03', DATE '2025-05-30', INTERVAL 1 DAY) t(d)),
     syms AS (SELECT DISTINCT symbol FROM bars_1m)
SELECT s.symbol, d.date FROM syms s, days d
WHERE NOT EXISTS (SELECT 1 FROM bars_1m b WHERE b.symbol = s.symbol AND b.date = d.date)
"""

SCAN_SYMBOL_SQL = """
SELECT * FROM bars_1m
WHERE symbol = 'VEXAUSDT' AND date >= DATE '2025-04-01' AND date < DATE '2025-05-01'
"""

TOP_DOLLAR_VOLUME_SQL = f"""
WITH s AS (
  SELECT symbol, coalesce(sum(quote_volume), 0) AS dollar_volume,
         CAST(sum(num_trades) AS BIGINT) AS trades,
         arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS last_close
  FROM bars_1m WHERE {VALID} AND {UTC_DAY} = DATE '2025-05-29'
  GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY dollar_volume DESC, symbol) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
"""

TOP_TAKER_RATIO_SQL = f"""
WITH s AS (
  SELECT symbol, sum(quote_volume) AS dollar_volume,
         sum(taker_buy_quote_volume) / sum(quote_volume) AS taker_ratio
  FROM bars_1m WHERE {VALID} AND open_time >= TIMESTAMPTZ '2025-05-29 00:00:00+00'
  GROUP BY symbol HAVING sum(quote_volume) > 10000)
SELECT CAST(row_number() OVER (ORDER BY taker_ratio DESC, symbol) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
"""

HOURLY_VWAP_SQL = f"""
SELECT date_trunc('hour', open_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
       sum(quote_volume) AS dollar_volume, sum(volume) AS volume,
       CAST(sum(num_trades) AS BIGINT) AS trades
FROM bars_1m
WHERE symbol = 'VEXAUSDT' AND {VALID} AND open_time >= TIMESTAMPTZ '2025-05-23 00:00:00+00'
GROUP BY 1
"""

DESCRIBE_BARS_SQL = """
SELECT name AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (UNPIVOT (SELECT open, high, low, close, volume FROM bars_1m) ON open, high, low, close, volume
      INTO NAME name VALUE v)
GROUP BY name
"""

LIQUIDITY_STATS_SQL = f"""
SELECT symbol, coalesce(sum(quote_volume), 0) AS dollar_volume,
       CASE WHEN sum(volume) > 0 THEN coalesce(sum(quote_volume), 0) / sum(volume) END AS vwap,
       coalesce(sum(quote_volume), 0) / 20.0 AS avg_daily_dv
FROM bars_1m
WHERE {VALID} AND {UTC_DAY} BETWEEN DATE '2025-05-09' AND DATE '2025-05-29'
GROUP BY symbol
"""

DAILY_VOLUME_RANK_SQL = f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL})
SELECT date, symbol, dollar_volume,
       CAST(row_number() OVER (PARTITION BY date ORDER BY dollar_volume DESC, symbol) AS INTEGER) AS rank
FROM d
"""

AVG_DAILY_DOLLAR_VOLUME_SQL = f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL})
SELECT symbol, count(*) AS days, avg(dollar_volume) AS avg_dv
FROM d WHERE date BETWEEN DATE '2025-04-30' AND DATE '2025-05-29'
GROUP BY symbol
"""

BAR_RETURNS_SQL = f"""
SELECT symbol, open_time, close,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
FROM bars_1m WHERE {VALID}
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
"""

CONFORM_SCHEMA_SQL = """
SELECT date, symbol, open, high, low, close, volume, quote_volume, num_trades, vwap,
       coalesce(provisional, false) AS provisional
FROM daily_store
"""

LIVE_VIEW_SQL = """
WITH u AS (
  SELECT symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
         taker_buy_base_volume, taker_buy_quote_volume, true AS is_closed, 0 AS src, appended_at AS written
  FROM live_bars
  UNION ALL
  SELECT symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
         taker_buy_base_volume, taker_buy_quote_volume, is_closed, 1 AS src, updated_at AS written
  FROM current_bars)
SELECT * EXCLUDE (src, written, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                               ORDER BY src, written DESC NULLS LAST, num_trades DESC NULLS LAST,
                                        quote_volume DESC NULLS LAST) AS rn
  FROM u) WHERE rn = 1
"""

LIVE_DAILY_BARS_SQL = f"""
WITH v AS ({LIVE_VIEW_SQL})
SELECT DATE '2025-05-30' AS date, symbol,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       CAST(sum(num_trades) AS BIGINT) AS num_trades,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
       max(open_time) AS last_bar, count(*) AS bars
FROM v WHERE {UTC_DAY} = DATE '2025-05-30'
GROUP BY symbol
"""

DAY_ROLLOVER_SQL = f"""
SELECT * FROM live_bars l
WHERE NOT ({UTC_DAY} < DATE '2025-05-30'
           AND EXISTS (SELECT 1 FROM bars_1m b
                       WHERE b.symbol = l.symbol AND b.date = CAST(l.open_time AT TIME ZONE 'UTC' AS DATE)))
"""

PLAN_BACKFILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-05-16', DATE '2025-05-30', INTERVAL 1 DAY) t(d)),
     syms AS (SELECT DISTINCT symbol FROM bars_1m)
SELECT s.symbol, d.date,
       s.symbol || '-1m-' || strftime(d.date, '%Y-%m-%d') || '.zip' AS zip_name,
       s.symbol || '-1m-' || strftime(d.date, '%Y-%m-%d') || '.zip.CHECKSUM' AS checksum_name
FROM syms s, days d
WHERE NOT EXISTS (SELECT 1 FROM bars_1m b WHERE b.symbol = s.symbol AND b.date = d.date)
"""

FINALIZATION_REPORT_SQL = """
WITH per AS (
  SELECT date, count(*) AS rows, count(*) FILTER (WHERE coalesce(provisional, false)) AS provisional_rows
  FROM daily_store GROUP BY date)
SELECT date, rows, provisional_rows,
       (SELECT count(*) FROM per WHERE provisional_rows > 0) AS days_provisional,
       (SELECT max(date) FROM per WHERE provisional_rows > 0) AS newest_provisional
FROM per ORDER BY date DESC LIMIT 6
"""

DAILY_RETURNS_SQL = f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL}),
w AS (SELECT * FROM d WHERE date BETWEEN DATE '2025-04-30' AND DATE '2025-05-29'),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM w)),
keys AS (
  SELECT w.symbol, cal.date, cal.prev FROM w JOIN cal ON w.date = cal.date
  UNION
  SELECT w.symbol, cal.date, cal.prev FROM w JOIN cal ON w.date = cal.prev),
r AS (
  SELECT k.date, k.symbol,
         CASE WHEN b.close <> 0 THEN a.close / b.close - 1 END AS ret
  FROM keys k
  LEFT JOIN w a ON a.symbol = k.symbol AND a.date = k.date
  LEFT JOIN w b ON b.symbol = k.symbol AND b.date = k.prev)
SELECT date, symbol, ret FROM r
WHERE date IN (SELECT date FROM r GROUP BY date HAVING count(ret) > 0)
"""

ANNUALIZED_VOLATILITY_SQL = f"""
SELECT symbol, CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) * sqrt(252) END AS ann_vol
FROM ({DAILY_RETURNS_SQL}) GROUP BY symbol
"""

VOLATILITY_FILTER_SQL = f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL}),
w AS (SELECT * FROM d WHERE date BETWEEN DATE '2025-05-09' AND DATE '2025-05-29'),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM w)),
r AS (
  SELECT a.symbol,
         CASE WHEN b.close <> 0 AND a.close / b.close > 0 THEN ln(a.close / b.close) END AS r
  FROM w a JOIN cal c ON a.date = c.date JOIN w b ON b.symbol = a.symbol AND b.date = c.prev),
s AS (
  SELECT u.symbol, count(r.r) AS returns,
         CASE WHEN count(r.r) >= 2 THEN stddev_samp(r.r) * sqrt(365) END AS ann_vol
  FROM (SELECT DISTINCT symbol FROM w) u LEFT JOIN r ON r.symbol = u.symbol
  GROUP BY u.symbol)
SELECT symbol, returns, ann_vol, coalesce(ann_vol >= 0.20, false) AS passes FROM s
"""

_LIVE_RANKED = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                 ORDER BY src, written DESC NULLS LAST, num_trades DESC NULLS LAST,
                                          quote_volume DESC NULLS LAST) AS rn
    FROM (
      SELECT symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
             taker_buy_base_volume, taker_buy_quote_volume, 0 AS src, appended_at AS written FROM live_bars
      UNION ALL
      SELECT symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
             taker_buy_base_volume, taker_buy_quote_volume, 1 AS src, updated_at AS written FROM current_bars))
  WHERE rn = 1
"""

_BAR_COLS = """symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
       taker_buy_base_volume, taker_buy_quote_volume"""


def stitched_sql(since: str, today: str, symbol_filter: str = "TRUE", end: str = "9999-12-31") -> str:
    """History in [since, today) beats completed live bars, which beat the current bar; all before ``end``."""
    return f"""
WITH lv AS ({_LIVE_RANKED}),
u AS (
  SELECT {_BAR_COLS}, 'history' AS source, 0 AS pri FROM bars_1m
  WHERE {VALID} AND date >= DATE '{since}' AND date < least(DATE '{today}', DATE '{end}') AND {symbol_filter}
  UNION ALL
  SELECT {_BAR_COLS}, CASE WHEN src = 0 THEN 'completed' ELSE 'current' END AS source, 1 + src AS pri FROM lv
  WHERE open_time >= TIMESTAMPTZ '{since} 00:00:00+00' AND open_time < TIMESTAMPTZ '{end} 00:00:00+00'
    AND {symbol_filter})
SELECT {_BAR_COLS}, source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY pri) AS k FROM u)
WHERE k = 1
"""


STITCH_SYMBOL_SQL = stitched_sql("2025-05-27", "2025-05-30", "symbol = 'VEXAUSDT'")
STITCH_CROSS_SECTION_SQL = stitched_sql("2025-05-25", "2025-05-30")
STITCH_DATE_RANGE_SQL = stitched_sql("2025-05-26", "2025-05-30", end="2025-05-30")

LATEST_ROWS_SQL = f"""
SELECT symbol, open_time, close, volume, quote_volume, source, CAST(rn AS INTEGER) AS rn FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rn
  FROM ({STITCH_CROSS_SECTION_SQL}))
WHERE rn <= 5
"""

MAX_BAR_GAP_SQL = f"""
SELECT symbol, count(*) AS bars,
       CAST(max(epoch(open_time) - epoch(prev)) AS BIGINT) AS max_gap_seconds
FROM (SELECT symbol, open_time, lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev
      FROM ({STITCH_CROSS_SECTION_SQL}))
GROUP BY symbol
"""

SYMBOL_SUMMARY_SQL = f"""
WITH v AS (SELECT * FROM bars_1m WHERE {VALID}),
days AS (SELECT symbol, {UTC_DAY} AS d, coalesce(sum(quote_volume), 0) AS dv FROM v GROUP BY 1, 2)
SELECT v.symbol, count(*) AS bars, min(open_time) AS first_time, max(open_time) AS last_time,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS last_close,
       (SELECT avg(dv) FROM days WHERE days.symbol = v.symbol) AS avg_daily_dv,
       avg(CASE WHEN quote_volume <> 0 THEN taker_buy_quote_volume / quote_volume END) AS avg_taker_ratio,
       arg_max(CASE WHEN volume <> 0 THEN quote_volume / volume END, open_time) AS last_vwap
FROM v GROUP BY v.symbol
"""

STORE_STATUS_SQL = """
WITH r AS (SELECT symbol, min(date) AS f, max(date) AS l, count(DISTINCT date) AS n FROM bars_1m GROUP BY symbol)
SELECT count(*) AS symbols,
       CAST(coalesce(sum(date_diff('day', f, l) + 1), 0) AS BIGINT) AS span_days,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS stored_days,
       count(*) FILTER (WHERE l < DATE '2025-05-29') AS stale_symbols,
       coalesce(list_sort(list(symbol) FILTER (WHERE l < DATE '2025-05-29')), []) AS stale_list
FROM r
"""

FEED_HEALTH_SQL = """
WITH rows AS (SELECT symbol, open_time FROM live_bars UNION ALL SELECT symbol, open_time FROM current_bars),
s AS (SELECT max(open_time) AS newest_bar, count(DISTINCT symbol) AS live_symbols,
             count(DISTINCT symbol) FILTER (WHERE CAST(open_time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-05-30')
               AS symbols_today
      FROM rows)
SELECT newest_bar,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-05-30 23:52:00+00') - epoch_us(newest_bar)) / 1000000) AS BIGINT)
         AS age_seconds,
       floor((epoch_us(TIMESTAMPTZ '2025-05-30 23:52:00+00') - epoch_us(newest_bar)) / 1000000) > 600 AS stale,
       live_symbols, symbols_today, symbols_today * 2 < live_symbols AS degraded
FROM s
"""

SCAN_CROSS_SECTION_SQL = """
SELECT * FROM bars_1m
WHERE symbol IN (SELECT symbol FROM instruments WHERE status = 'TRADING' UNION SELECT 'VEXAUSDT')
  AND date >= DATE '2025-05-01' AND date < DATE '2025-05-15'
"""

LOG_RETURNS_SQL = f"""
SELECT symbol, open_time, close,
       CASE WHEN lag(close) OVER w <> 0 AND close / lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END
         AS log_ret
FROM bars_1m
WHERE symbol = 'VEXAUSDT' AND {VALID} AND open_time >= TIMESTAMPTZ '2025-05-23 00:00:00+00'
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, open_time, log_ret,
       CASE WHEN count(log_ret) OVER f >= 2 THEN stddev_samp(log_ret) OVER f * sqrt(525600) END AS vol
FROM ({LOG_RETURNS_SQL})
WINDOW f AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TOP_LATEST_VOLATILITY_SQL = f"""
WITH r AS (
  SELECT symbol, open_time,
         CASE WHEN lag(close) OVER w <> 0 AND close / lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END
           AS log_ret
  FROM bars_1m
  WHERE {VALID} AND open_time >= TIMESTAMPTZ '2025-05-28 00:00:00+00'
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time)),
v AS (
  SELECT symbol, open_time,
         CASE WHEN count(log_ret) OVER f >= 2 THEN stddev_samp(log_ret) OVER f * sqrt(525600) END AS vol,
         row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS newest
  FROM r
  WINDOW f AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
l AS (SELECT symbol, open_time AS last_time, round(vol * 100, 2) AS vol_pct FROM v WHERE newest = 1 AND vol IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY vol_pct DESC, symbol) AS INTEGER) AS rank, symbol, last_time, vol_pct
FROM l ORDER BY rank LIMIT 15
"""

WIDE_MATRIX_SQL = """
SELECT date, map_from_entries(list((symbol, close))) AS "values"
FROM (SELECT DISTINCT date, symbol, close FROM daily_store
      WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-28')
GROUP BY date
"""

TIMESTAMP_REPAIR_SQL = """
SELECT symbol, date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_ms(open_time) > 5000000000000) AS fixed_rows,
       CASE WHEN count(*) FILTER (WHERE epoch_ms(open_time) > 5000000000000) > 0 THEN 'fixed' ELSE 'ok' END AS status
FROM bars_1m GROUP BY symbol, date
"""

DISCOVER_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM instruments
WHERE quote_asset = 'USDT' AND status = 'TRADING' AND contract_type = 'PERPETUAL'
  AND regexp_full_match(symbol, '[A-Za-z0-9]+')
"""

DAILY_BARS_SQL = f"""
SELECT {UTC_DAY} AS date, symbol,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
       false AS provisional
FROM bars_1m WHERE {VALID}
GROUP BY 1, 2
"""

DAILY_BARS_UPSERT_SQL = f"""
WITH fresh AS (
  SELECT * FROM ({DAILY_BARS_SQL}) WHERE date BETWEEN DATE '2025-05-16' AND DATE '2025-05-29'),
old AS (
  SELECT DISTINCT date, symbol, open, high, low, close, volume, quote_volume, num_trades, vwap,
         coalesce(provisional, false) AS provisional
  FROM daily_store)
SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.date = old.date AND f.symbol = old.symbol)
UNION ALL
SELECT * FROM fresh
"""

_COINS = """
SELECT DISTINCT upper(trim(c)) AS coin
FROM coin_lists, unnest(regexp_split_to_array(body, '[,\\s]+')) AS t(c)
WHERE trim(c) <> ''
"""

_LISTED = """
SELECT DISTINCT symbol FROM instruments
WHERE quote_asset = 'USDT' AND status = 'TRADING' AND contract_type = 'PERPETUAL'
  AND regexp_full_match(symbol, '[A-Za-z0-9]+')
"""

SYMBOL_MAP_SQL = f"""
WITH coins AS ({_COINS}),
cand AS (
  SELECT coin, 0 AS pos, '1000' || substr(coin, 2) || 'USDT' AS symbol FROM coins
  WHERE coin LIKE 'K%' AND length(coin) > 1
  UNION ALL
  SELECT coin, 1 AS pos, coin || 'USDT' AS symbol FROM coins),
hit AS (SELECT coin, arg_min(symbol, pos) AS symbol FROM cand WHERE symbol IN ({_LISTED}) GROUP BY coin),
rev AS (SELECT symbol, max(coin) AS reverse_coin FROM hit GROUP BY symbol)
SELECT c.coin, h.symbol, h.symbol IS NOT NULL AS matched, r.reverse_coin
FROM coins c LEFT JOIN hit h ON h.coin = c.coin LEFT JOIN rev r ON r.symbol = h.symbol
"""

TRANSLATE_SYMBOLS_SQL = f"""
WITH m AS ({SYMBOL_MAP_SQL}),
names AS (SELECT DISTINCT symbol FROM live_bars),
r AS (SELECT DISTINCT symbol, reverse_coin FROM m WHERE matched)
SELECT n.symbol, r.reverse_coin AS coin, f.symbol AS back
FROM names n LEFT JOIN r ON r.symbol = n.symbol LEFT JOIN m f ON f.coin = r.reverse_coin
"""

RETURN_CORRELATION_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
p AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS ra, b.ret AS rb
  FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT symbol_a, symbol_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(ra) > 1e-24 AND var_samp(rb) > 1e-24
            THEN round_even(corr(ra, rb), 2) END AS corr
FROM p GROUP BY symbol_a, symbol_b
"""


def universe_sql(as_of: str, size: int = 10, buffer_days: int = 5, lookback: int = 20) -> str:
    """The liquid universe as of one date, with or without the entry buffer."""
    pool = int(size * 1.5)
    first = f"DATE '{as_of}' - INTERVAL {lookback + buffer_days + 5} DAY"
    start = f"DATE '{as_of}' - INTERVAL {lookback} DAY"
    survivors = "SELECT symbol FROM cand"
    if buffer_days > 1:
        survivors = f"""
  SELECT c.symbol FROM cand c
  WHERE (SELECT count(*) FROM recent r JOIN ranks k ON k.date = r.date AND k.symbol = c.symbol AND k.rk <= {pool})
        = (SELECT count(*) FROM recent)"""
    return f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL}),
data AS (SELECT * FROM d WHERE date BETWEEN {first} AND DATE '{as_of}'),
win AS (SELECT * FROM data WHERE date >= {start}),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM win)),
lr AS (
  SELECT a.symbol, CASE WHEN b.close <> 0 AND a.close / b.close > 0 THEN ln(a.close / b.close) END AS r
  FROM win a JOIN cal c ON a.date = c.date JOIN win b ON b.symbol = a.symbol AND b.date = c.prev),
vol AS (SELECT symbol FROM lr GROUP BY symbol HAVING count(r) >= 2 AND stddev_samp(r) * sqrt(365) >= 0.20),
tot AS (SELECT symbol, sum(dollar_volume) AS total_dv FROM win GROUP BY symbol),
cand AS (
  SELECT symbol, total_dv FROM tot WHERE symbol IN (SELECT symbol FROM vol)
  QUALIFY row_number() OVER (ORDER BY total_dv DESC, symbol) <= {pool}),
recent AS (SELECT date FROM (SELECT DISTINCT date FROM data) ORDER BY date DESC LIMIT {max(buffer_days, 1)}),
ranks AS (SELECT date, symbol, row_number() OVER (PARTITION BY date ORDER BY dollar_volume DESC, symbol) AS rk
          FROM data),
ok AS ({survivors})
SELECT symbol, total_dv, CAST(row_number() OVER (ORDER BY total_dv DESC, symbol) AS INTEGER) AS rank
FROM cand WHERE symbol IN (SELECT symbol FROM ok)
QUALIFY rank <= {size}
"""


BUILD_UNIVERSE_SQL = f"SELECT DATE '2025-05-29' AS as_of, symbol, total_dv FROM ({universe_sql('2025-05-29')})"
UNIVERSE_TOP_N_SQL = f"SELECT rank, symbol, total_dv FROM ({universe_sql('2025-05-29', buffer_days=1)})"

PROVISIONAL_CLOSE_SQL = f"""
WITH v AS ({LIVE_VIEW_SQL}),
day AS (SELECT * FROM v WHERE {UTC_DAY} = DATE '2025-05-30'),
g AS (
  SELECT (SELECT count(*) FROM day) > 0
     AND coalesce(epoch_us(TIMESTAMPTZ '2025-05-30 23:52:00+00') - (SELECT epoch_us(max(open_time)) FROM day)
                  <= 600000000, false)
     AND NOT EXISTS (SELECT 1 FROM daily_store WHERE date = DATE '2025-05-30' AND NOT coalesce(provisional, false))
     AS ok),
rows AS (
  SELECT true AS written, DATE '2025-05-30' AS date, symbol,
         arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low,
         arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
         sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades,
         CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
         max(open_time) AS last_bar, true AS provisional
  FROM day GROUP BY symbol)
SELECT * FROM rows WHERE (SELECT ok FROM g)
UNION ALL
SELECT false, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM g WHERE NOT ok
"""


def _members(as_of: str, size: int = 10) -> str:
    return f"SELECT symbol, total_dv, rank FROM ({universe_sql(as_of, size=size)})"


UNIVERSE_TURNOVER_SQL = f"""
WITH o AS ({_members('2025-05-15')}), n AS ({_members('2025-05-29')})
SELECT symbol, 'added' AS change FROM n WHERE symbol NOT IN (SELECT symbol FROM o)
UNION ALL
SELECT symbol, 'removed' AS change FROM o WHERE symbol NOT IN (SELECT symbol FROM n)
"""

UNIVERSE_COVERAGE_SQL = f"""
SELECT u.symbol, min(b.date) AS first_date, max(b.date) AS last_date, count(DISTINCT b.date) AS stored_days
FROM ({_members('2025-05-29')}) u LEFT JOIN bars_1m b ON b.symbol = u.symbol
GROUP BY u.symbol
"""


def _date_list(first: str, last: str) -> list[str]:
    import datetime as _dt

    a, b = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


UNIVERSE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS as_of, symbol, total_dv, rank FROM ({_members(d)})"
    for d in _date_list("2025-05-01", "2025-05-29")
)


def momentum_sql(as_of: str, size: int = 20) -> str:
    """Momentum, ranks, z-scores and long/short weights as of one date."""
    return f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL}),
members AS (SELECT symbol FROM ({universe_sql(as_of, size=size)})),
panel AS (SELECT * FROM d WHERE symbol IN (SELECT symbol FROM members)
          AND date BETWEEN DATE '{as_of}' - INTERVAL 24 DAY AND DATE '{as_of}'),
dates AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS age FROM (SELECT DISTINCT date FROM panel)),
m AS (
  SELECT s.symbol,
         CASE WHEN b.close <> 0 THEN l.close / b.close - 1 END AS m
  FROM members s
  LEFT JOIN panel l ON l.symbol = s.symbol AND l.date = (SELECT date FROM dates WHERE age = 1)
  LEFT JOIN panel b ON b.symbol = s.symbol AND b.date = (SELECT date FROM dates WHERE age = 21)),
liq AS (SELECT symbol, sum(dollar_volume) / 20.0 AS adv FROM d
        WHERE date BETWEEN DATE '{as_of}' - INTERVAL 20 DAY AND DATE '{as_of}' GROUP BY symbol),
j AS (SELECT m.symbol, m.m AS momentum_20d, liq.adv AS avg_daily_dv FROM m JOIN liq ON liq.symbol = m.symbol
      WHERE m.m IS NOT NULL AND liq.adv IS NOT NULL),
r AS (SELECT *, rank() OVER (ORDER BY momentum_20d) + (count(*) OVER (PARTITION BY momentum_20d) - 1) / 2.0 AS rk,
             count(*) OVER () AS n, avg(momentum_20d) OVER () AS mu, stddev_samp(momentum_20d) OVER () AS sd
      FROM j),
p AS (SELECT *, CASE WHEN rk > n - floor(n * 0.3) THEN 1.0 WHEN rk <= floor(n * 0.3) THEN -1.0 ELSE 0.0 END AS position
      FROM r)
SELECT symbol, momentum_20d, avg_daily_dv, CAST(rk AS DOUBLE) AS rank,
       CASE WHEN sd > 0 THEN (momentum_20d - mu) / sd END AS z_score, position,
       CASE WHEN position = 0 THEN 0.0
            ELSE position * avg_daily_dv / sum(avg_daily_dv) OVER (PARTITION BY position) END AS weight
FROM p
"""


MOMENTUM_SIGNAL_SQL = momentum_sql("2025-05-29")

PORTFOLIO_EXPOSURE_SQL = f"""
SELECT coalesce(sum(abs(weight)), 0) AS gross, coalesce(sum(weight), 0) AS net, count(*) AS symbols,
       count(*) FILTER (WHERE position = 1) AS longs, count(*) FILTER (WHERE position = -1) AS shorts
FROM ({MOMENTUM_SIGNAL_SQL})
"""


def _backtest_day(f: str) -> str:
    return f"""
SELECT DATE '{f}' AS formation_date,
       coalesce(sum(CASE WHEN c0.close <> 0 AND c1.close IS NOT NULL
                         THEN s.weight * (c1.close / c0.close - 1) END), 0) AS pnl,
       coalesce(sum(abs(s.weight)), 0) AS gross,
       count(*) FILTER (WHERE c0.close <> 0 AND c1.close IS NOT NULL) AS symbols
FROM ({momentum_sql(f)}) s
LEFT JOIN ({DAILY_DOLLAR_VOLUME_SQL}) c0 ON c0.symbol = s.symbol AND c0.date = DATE '{f}'
LEFT JOIN ({DAILY_DOLLAR_VOLUME_SQL}) c1 ON c1.symbol = s.symbol AND c1.date = DATE '{f}' + INTERVAL 1 DAY
"""


MOMENTUM_BACKTEST_SQL = "\nUNION ALL\n".join(_backtest_day(f) for f in _date_list("2025-05-05", "2025-05-28"))

FILTER_VALID_DATES_SQL = f"SELECT * FROM bars_1m WHERE {VALID}"

NORMALIZE_SYMBOLS_SQL = _COINS

VERIFY_CHECKSUMS_SQL = """
SELECT archive_id, symbol, trade_date, file_name, sha256(content) AS checksum,
       lower(regexp_extract(checksum_text, '^\\s*(\\S*)', 1)) AS sidecar_digest,
       CASE WHEN checksum_text IS NOT NULL
                 AND lower(regexp_extract(checksum_text, '^\\s*(\\S*)', 1)) <> sha256(content)
            THEN 'bad_checksum' ELSE 'ok' END AS status
FROM archives
"""

MOMENTUM_SQL = f"""
WITH d AS ({DAILY_DOLLAR_VOLUME_SQL}),
members AS (SELECT symbol FROM ({universe_sql('2025-05-29', size=20)})),
panel AS (SELECT * FROM d WHERE symbol IN (SELECT symbol FROM members)
          AND date BETWEEN DATE '2025-05-29' - INTERVAL 24 DAY AND DATE '2025-05-29'),
dates AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS age FROM (SELECT DISTINCT date FROM panel))
SELECT DATE '2025-05-29' AS as_of, s.symbol,
       CASE WHEN b.close <> 0 THEN l.close / b.close - 1 END AS momentum_20d
FROM members s
LEFT JOIN panel l ON l.symbol = s.symbol AND l.date = (SELECT date FROM dates WHERE age = 1)
LEFT JOIN panel b ON b.symbol = s.symbol AND b.date = (SELECT date FROM dates WHERE age = 21)
"""

UNIVERSE_SPELLS_SQL = f"""
WITH m AS ({" UNION ALL ".join(f"SELECT DATE '{d}' AS as_of, symbol FROM ({universe_sql(d)})" for d in _date_list("2025-03-03", "2025-05-29"))}),
n AS (SELECT *, as_of - CAST(row_number() OVER (PARTITION BY symbol ORDER BY as_of) AS INTEGER) AS spell FROM m)
SELECT symbol, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS days FROM n GROUP BY symbol, spell
"""

_WEIGHTS = " UNION ALL ".join(
    f"SELECT DATE '{d}' AS f, symbol, weight FROM ({momentum_sql(d)}) WHERE weight <> 0"
    for d in _date_list("2025-05-05", "2025-05-29")
)

REBALANCE_TRADES_SQL = f"""
WITH w AS ({_WEIGHTS}),
k AS (SELECT f, symbol FROM w UNION SELECT f + 1, symbol FROM w WHERE f < DATE '2025-05-29'),
c AS (SELECT DISTINCT symbol, reverse_coin FROM ({SYMBOL_MAP_SQL}) WHERE matched),
t AS (
  SELECT k.f, k.symbol, coalesce(o.weight, 0) AS old_weight, coalesce(n.weight, 0) AS new_weight, p.close AS price
  FROM k LEFT JOIN w n ON n.f = k.f AND n.symbol = k.symbol LEFT JOIN w o ON o.f = k.f - 1 AND o.symbol = k.symbol
  LEFT JOIN ({DAILY_DOLLAR_VOLUME_SQL}) p ON p.symbol = k.symbol AND p.date = k.f)
SELECT f AS formation_date, t.symbol, reverse_coin AS coin, old_weight, new_weight, new_weight - old_weight AS change,
       price, CASE WHEN price <> 0 THEN 1000000 * (new_weight - old_weight) / price END AS quantity
FROM t LEFT JOIN c ON c.symbol = t.symbol
"""

_SIGNAL_DAYS = f"""WITH official AS (SELECT date, symbol, open, close, volume FROM ({DAILY_BARS_SQL})),
d AS (
  SELECT * FROM official
  UNION ALL
  SELECT date, symbol, open, close, volume FROM ({LIVE_DAILY_BARS_SQL}) l
  WHERE NOT EXISTS (SELECT 1 FROM official o WHERE o.date = l.date AND o.symbol = l.symbol)),
p AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM d)),
r AS (SELECT d.*, i FROM d JOIN p ON p.date = d.date)"""

OPEN_VOLUME_SIGNALS_SQL = f"""
{_SIGNAL_DAYS},
v AS (
  SELECT a.date, a.symbol,
         CASE WHEN count(b.open + b.volume) = 10 AND max(b.open) - min(b.open) > 1e-9 * max(b.open)
                   AND max(b.volume) - min(b.volume) > 1e-9 * max(b.volume) THEN corr(b.open, b.volume) END AS corr
  FROM r a JOIN r b ON b.symbol = a.symbol AND b.i BETWEEN a.i - 9 AND a.i GROUP BY 1, 2),
g AS (
  SELECT c0.date, c0.symbol, CASE WHEN c1.close <> 0 AND c4.close <> 0
                                  THEN (c0.close / c1.close - 1) - (c3.close / c4.close - 1) END AS delta
  FROM r c0 JOIN r c1 ON c1.symbol = c0.symbol AND c1.i = c0.i - 1 JOIN r c3 ON c3.symbol = c0.symbol AND c3.i = c0.i - 3
  JOIN r c4 ON c4.symbol = c0.symbol AND c4.i = c0.i - 4),
k AS (
  SELECT date, symbol, (rank() OVER (PARTITION BY date ORDER BY delta)
                        + (count(*) OVER (PARTITION BY date, delta) - 1) / 2.0) / count(*) OVER (PARTITION BY date) AS rk
  FROM g WHERE delta IS NOT NULL)
SELECT r.date, r.symbol, -corr AS a006, -rk * corr AS a014
FROM r LEFT JOIN v ON v.date = r.date AND v.symbol = r.symbol LEFT JOIN k ON k.date = r.date AND k.symbol = r.symbol
"""

DAILY_FROM_RESAMPLED_SQL = f"""
SELECT d.* EXCLUDE (provisional), b.buckets, true AS matches
FROM ({DAILY_BARS_SQL}) d
JOIN (SELECT {UTC_DAY} AS date, symbol, count(DISTINCT epoch_us(open_time) // 1800000000) AS buckets
      FROM bars_1m WHERE {VALID} GROUP BY 1, 2) b ON b.date = d.date AND b.symbol = d.symbol
"""

UNIVERSE_BARS_SQL = f"""
SELECT b.symbol, date_trunc('hour', b.open_time) AS hour,
       CASE WHEN sum(b.volume) > 0 THEN sum(b.quote_volume) / sum(b.volume) END AS vwap,
       sum(b.quote_volume) AS dollar_volume, CAST(sum(b.num_trades) AS BIGINT) AS num_trades
FROM ({_members('2025-05-29')}) u JOIN ({stitched_sql('2025-05-29', '2025-05-30', end='2025-05-31')}) b ON b.symbol = u.symbol
GROUP BY 1, 2
"""

TREND_SWEEP_SQL = f"""
WITH b AS (SELECT symbol, open_time, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS i
           FROM ({RESAMPLED_BARS_SQL}) WHERE close > 0),
r AS (
  SELECT b.symbol, l.lookback, b.i, b.close > p.close AS held, ln(n.close / b.close) AS gain
  FROM b, (VALUES (16), (48), (96), (336)) l(lookback), b p, b n
  WHERE p.symbol = b.symbol AND p.i = b.i - l.lookback AND n.symbol = b.symbol AND n.i = b.i + 1),
s AS (
  SELECT *, sum(CASE WHEN held THEN gain ELSE 0 END) OVER w AS total, lag(held) OVER w AS before
  FROM r WINDOW w AS (PARTITION BY symbol, lookback ORDER BY i)),
f AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol, lookback ORDER BY i)) - total AS fall FROM s)
SELECT symbol, lookback, count(*) AS buckets, count(*) FILTER (WHERE held) AS held,
       count(*) FILTER (WHERE held AND NOT coalesce(before, false)) AS trades,
       coalesce(sum(gain) FILTER (WHERE held), 0) AS rule_return, sum(gain) AS hold_return, max(fall) AS drawdown
FROM f GROUP BY symbol, lookback
"""

PORTFOLIO_RISK_SQL = f"""
WITH w AS ({_WEIGHTS}),
d AS ({DAILY_DOLLAR_VOLUME_SQL}),
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM d)),
r AS (SELECT a.symbol, a.date, a.close / b.close - 1 AS ret
      FROM d a JOIN cal ON cal.date = a.date JOIN d b ON b.symbol = a.symbol AND b.date = cal.prev
      WHERE b.close <> 0 AND a.close IS NOT NULL),
k AS (SELECT f, date FROM (SELECT DISTINCT f FROM w), (SELECT DISTINCT date FROM r) WHERE date <= f
      QUALIFY row_number() OVER (PARTITION BY f ORDER BY date DESC) <= 20),
x AS (SELECT w.f, k.date, w.symbol, weight, coalesce(ret, 0) AS ret
      FROM w JOIN k ON k.f = w.f LEFT JOIN r ON r.symbol = w.symbol AND r.date = k.date),
y AS (SELECT *, sum(weight * ret) OVER (PARTITION BY f, date) AS p FROM x)
SELECT f AS formation_date, symbol, any_value(weight) AS weight, stddev_samp(ret) * sqrt(252) AS vol,
       stddev_samp(p) * sqrt(252) AS portfolio_vol,
       CASE WHEN max(p) > min(p) THEN covar_samp(weight * ret, p) / var_samp(p) END AS risk_share
FROM y GROUP BY f, symbol
"""

# The three slopes by Cramer's rule.
VOLATILITY_FORECAST_SQL = f"""
WITH s AS (SELECT symbol, {UTC_DAY} AS date, ln(close / lag(close) OVER (PARTITION BY symbol, {UTC_DAY} ORDER BY open_time)) AS step
           FROM bars_1m WHERE {VALID} AND close > 0),
v AS (SELECT symbol, date, sqrt(sum(step * step)) AS rv FROM s GROUP BY ALL HAVING count(step) > 0),
c AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM v)),
n AS (SELECT v.*, i FROM v JOIN c ON c.date = v.date),
t AS (
  SELECT n.symbol, n.date, n.rv AS day, (SELECT avg(rv) FROM n m WHERE m.symbol = n.symbol AND m.i BETWEEN n.i - 4 AND n.i) AS week,
         (SELECT avg(rv) FROM n m WHERE m.symbol = n.symbol AND m.i BETWEEN n.i - 21 AND n.i) AS month, x.rv AS next
  FROM n LEFT JOIN n x ON x.symbol = n.symbol AND x.i = n.i + 1 WHERE n.i >= 22),
q AS (
  SELECT avg(day) AS md, avg(week) AS mw, avg(month) AS mm, avg(next) AS mn,
         var_pop(day) AS a, covar_pop(day, week) AS b, covar_pop(day, month) AS c, var_pop(week) AS e, covar_pop(week, month) AS f,
         var_pop(month) AS g, covar_pop(day, next) AS y1, covar_pop(week, next) AS y2, covar_pop(month, next) AS y3
  FROM t WHERE next IS NOT NULL),
k AS (SELECT *, a * (e * g - f * f) - b * (b * g - c * f) + c * (b * f - c * e) AS det FROM q),
m AS (
  SELECT md, mw, mm, mn, (y1 * (e * g - f * f) - b * (y2 * g - f * y3) + c * (y2 * f - e * y3)) / det AS k1,
         (a * (y2 * g - f * y3) - y1 * (b * g - c * f) + c * (b * y3 - c * y2)) / det AS k2,
         (a * (e * y3 - f * y2) - b * (b * y3 - c * y2) + y1 * (b * f - c * e)) / det AS k3
  FROM k WHERE det > 0)
SELECT symbol, date AS as_of, day, week, month, mn + k1 * (day - md) + k2 * (week - mw) + k3 * (month - mm) AS forecast
FROM t, m QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
"""

SIGNAL_EVALUATION_SQL = f"""
{_SIGNAL_DAYS},
o AS ({OPEN_VOLUME_SIGNALS_SQL}),
q AS (SELECT symbol, {UTC_DAY} AS date, sum(taker_buy_quote_volume) AS taker, sum(quote_volume) AS quote FROM bars_1m WHERE {VALID} GROUP BY 1, 2),
w AS (
  SELECT r.date, r.symbol, a006, a014, CASE WHEN b.close <> 0 THEN r.close / b.close - 1 END AS momentum_20d,
         CASE WHEN quote <> 0 THEN taker / quote END AS taker_ratio, CASE WHEN r.close <> 0 THEN n.close / r.close - 1 END AS next_ret
  FROM r JOIN o ON o.date = r.date AND o.symbol = r.symbol LEFT JOIN q ON q.date = r.date AND q.symbol = r.symbol
  LEFT JOIN r b ON b.symbol = r.symbol AND b.i = r.i - 20 LEFT JOIN r n ON n.symbol = r.symbol AND n.i = r.i + 1),
l AS (SELECT * FROM (UNPIVOT w ON a006, a014, momentum_20d, taker_ratio INTO NAME signal VALUE value) WHERE next_ret IS NOT NULL),
k AS (
  SELECT signal, date, rank() OVER (PARTITION BY signal, date ORDER BY value) + count(*) OVER (PARTITION BY signal, date, value) / 2.0 AS a,
         rank() OVER (PARTITION BY signal, date ORDER BY next_ret) + count(*) OVER (PARTITION BY signal, date, next_ret) / 2.0 AS b FROM l),
c AS (SELECT signal, date, round(corr(a, b), 6) AS ic FROM k GROUP BY ALL HAVING count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b))
SELECT signal, count(*) AS dates, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic, count(*) FILTER (WHERE ic > 0) / count(*) AS positive
FROM c GROUP BY signal
"""
