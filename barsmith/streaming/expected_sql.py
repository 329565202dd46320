"""Independent SQL statements of what the streaming services end with.

Each states, over the landed tables registered as views (DuckDB dialect), the
batch result a service must reach once every landed message is processed, so
the tests can check that the stream equals the batch.
"""

_EPOCH = """make_timestamp(CASE WHEN e > 5000000000000 THEN e // 1000 ELSE e END * 1000)"""

PARSED_TICKS_SQL = """
WITH m AS (
  SELECT msg_id, received_at,
         coalesce(json_extract(payload, '$.data.k'), json_extract(payload, '$.k')) AS k
  FROM ticks WHERE json_valid(payload)),
f AS (
  SELECT msg_id, received_at,
         json_extract_string(k, '$.s') AS symbol,
         TRY_CAST(json_extract_string(k, '$.t') AS BIGINT) AS t_ms,
         TRY_CAST(json_extract_string(k, '$.T') AS BIGINT) AS c_ms,
         TRY_CAST(trim(json_extract_string(k, '$.o')) AS DOUBLE) AS open,
         TRY_CAST(trim(json_extract_string(k, '$.h')) AS DOUBLE) AS high,
         TRY_CAST(trim(json_extract_string(k, '$.l')) AS DOUBLE) AS low,
         TRY_CAST(trim(json_extract_string(k, '$.c')) AS DOUBLE) AS close,
         TRY_CAST(trim(json_extract_string(k, '$.v')) AS DOUBLE) AS volume,
         TRY_CAST(trim(json_extract_string(k, '$.q')) AS DOUBLE) AS quote_volume,
         TRY_CAST(TRY_CAST(trim(json_extract_string(k, '$.n')) AS DOUBLE) AS BIGINT) AS num_trades,
         TRY_CAST(trim(json_extract_string(k, '$.V')) AS DOUBLE) AS taker_buy_base_volume,
         TRY_CAST(trim(json_extract_string(k, '$.Q')) AS DOUBLE) AS taker_buy_quote_volume,
         TRY_CAST(lower(trim(json_extract_string(k, '$.x'))) AS BOOLEAN) AS is_closed
  FROM m
  WHERE k IS NOT NULL AND json_type(k) = 'OBJECT'
    AND json_extract_string(k, '$.t') IS NOT NULL AND json_extract_string(k, '$.T') IS NOT NULL
    AND json_extract_string(k, '$.s') IS NOT NULL AND json_extract_string(k, '$.o') IS NOT NULL
    AND json_extract_string(k, '$.h') IS NOT NULL AND json_extract_string(k, '$.l') IS NOT NULL
    AND json_extract_string(k, '$.c') IS NOT NULL AND json_extract_string(k, '$.v') IS NOT NULL
    AND json_extract_string(k, '$.q') IS NOT NULL AND json_extract_string(k, '$.n') IS NOT NULL
    AND json_extract_string(k, '$.V') IS NOT NULL AND json_extract_string(k, '$.Q') IS NOT NULL
    AND json_extract_string(k, '$.x') IS NOT NULL)
SELECT msg_id, received_at, symbol,
       make_timestamp(CASE WHEN t_ms > 5000000000000 THEN t_ms // 1000 ELSE t_ms END * 1000) AS open_time,
       make_timestamp(CASE WHEN c_ms > 5000000000000 THEN c_ms // 1000 ELSE c_ms END * 1000) AS close_time,
       open, high, low, close, volume, quote_volume, num_trades, taker_buy_base_volume, taker_buy_quote_volume,
       is_closed
FROM f
"""

SUBSCRIBED_SQL = """
SELECT DISTINCT symbol FROM instruments
WHERE quote_asset = 'USDT' AND status = 'TRADING' AND contract_type = 'PERPETUAL'
  AND regexp_full_match(symbol, '[A-Za-z0-9]+')
"""

_SNAPSHOTS = f"SELECT * FROM ({PARSED_TICKS_SQL}) WHERE symbol IN ({SUBSCRIBED_SQL})"

_BAR = """symbol, open_time, close_time, open, high, low, close, volume, quote_volume, num_trades,
       taker_buy_base_volume, taker_buy_quote_volume"""

CLOSED_BARS_SQL = f"""
SELECT {_BAR} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                               ORDER BY num_trades DESC NULLS LAST, quote_volume DESC NULLS LAST) AS rn
  FROM ({_SNAPSHOTS}) WHERE is_closed)
WHERE rn = 1
"""

CURRENT_BAR_SQL = f"""
SELECT {_BAR}, is_closed FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY open_time DESC NULLS LAST, is_closed DESC NULLS LAST,
                                        num_trades DESC NULLS LAST, quote_volume DESC NULLS LAST) AS rn
  FROM ({_SNAPSHOTS}))
WHERE rn = 1
"""

ROLLING_BUFFER_SQL = f"""
SELECT {_BAR} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rn FROM ({CLOSED_BARS_SQL}))
WHERE rn <= 1440
"""

GAPS_SQL = f"""
SELECT symbol, epoch_ms(prev_close) + 1 AS gap_start_ms, epoch_ms(open_time) AS gap_end_ms,
       CAST((epoch_ms(open_time) - epoch_ms(prev_open)) // 60000 - 1 AS BIGINT) AS missing_bars
FROM (SELECT symbol, open_time,
             lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_open,
             lag(close_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_close
      FROM ({CLOSED_BARS_SQL}))
WHERE prev_open IS NOT NULL AND epoch_ms(open_time) - epoch_ms(prev_open) > 60000
"""

DAILY_FROM_CLOSED_SQL = f"""
SELECT CAST(open_time AS DATE) AS date, symbol,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
       count(*) AS bars
FROM ({CLOSED_BARS_SQL}) GROUP BY 1, 2
"""

FEED_FRESHNESS_SQL = f"""
SELECT symbol, max(received_at) AS last_message, max(open_time) AS last_open_time,
       CAST(floor((epoch_us(TIMESTAMP '2025-05-30 23:52:00') - epoch_us(max(open_time))) / 1000000) AS BIGINT)
         AS age_seconds,
       floor((epoch_us(TIMESTAMP '2025-05-30 23:52:00') - epoch_us(max(open_time))) / 1000000) > 600 AS stale
FROM ({_SNAPSHOTS}) GROUP BY symbol
"""

_PAGE_BARS = f"""
WITH p AS (
  SELECT symbol, start_ms, end_ms, unnest(json_transform(payload, '[["VARCHAR"]]')) AS r
  FROM rest_pages WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
t AS (
  SELECT symbol, start_ms, end_ms,
         TRY_CAST(r[1] AS BIGINT) AS o_ms, TRY_CAST(r[7] AS BIGINT) AS c_ms,
         TRY_CAST(trim(r[2]) AS DOUBLE) AS open, TRY_CAST(trim(r[3]) AS DOUBLE) AS high,
         TRY_CAST(trim(r[4]) AS DOUBLE) AS low, TRY_CAST(trim(r[5]) AS DOUBLE) AS close,
         TRY_CAST(trim(r[6]) AS DOUBLE) AS volume, TRY_CAST(trim(r[8]) AS DOUBLE) AS quote_volume,
         TRY_CAST(TRY_CAST(trim(r[9]) AS DOUBLE) AS BIGINT) AS num_trades,
         TRY_CAST(trim(r[10]) AS DOUBLE) AS taker_buy_base_volume,
         TRY_CAST(trim(r[11]) AS DOUBLE) AS taker_buy_quote_volume
  FROM p WHERE len(r) >= 11),
n AS (
  SELECT *, CASE WHEN o_ms > 5000000000000 THEN o_ms // 1000 ELSE o_ms END AS o2,
            CASE WHEN c_ms > 5000000000000 THEN c_ms // 1000 ELSE c_ms END AS c2
  FROM t),
k AS (
  SELECT symbol, make_timestamp(o2 * 1000) AS open_time, make_timestamp(c2 * 1000) AS close_time,
         open, high, low, close, volume, quote_volume, num_trades, taker_buy_base_volume, taker_buy_quote_volume
  FROM n
  WHERE o2 IS NOT NULL AND c2 IS NOT NULL AND o2 >= start_ms AND c2 < end_ms
    AND symbol IN ({SUBSCRIBED_SQL})),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                 ORDER BY num_trades DESC NULLS LAST, quote_volume DESC NULLS LAST) AS rn
    FROM k) WHERE rn = 1)
"""

BACKFILLED_BARS_SQL = f"""
{_PAGE_BARS}
SELECT {_BAR} FROM b
WHERE NOT EXISTS (SELECT 1 FROM ({CLOSED_BARS_SQL}) c WHERE c.symbol = b.symbol AND c.open_time = b.open_time)
"""

STREAM_PROVISIONAL_SQL = f"""
WITH s AS (
  SELECT * FROM ({_SNAPSHOTS})
  WHERE CAST(open_time AS DATE) = DATE '2025-05-30' AND received_at < TIMESTAMPTZ '2025-05-30 23:58:00+00'),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                 ORDER BY is_closed DESC NULLS LAST, num_trades DESC NULLS LAST,
                                          quote_volume DESC NULLS LAST) AS rn
    FROM s) WHERE rn = 1),
g AS (
  SELECT (SELECT count(*) FROM b) > 0
     AND coalesce(epoch_us(TIMESTAMP '2025-05-30 23:58:00') - (SELECT epoch_us(max(open_time)) FROM b)
                  <= 600000000, false)
     AND NOT EXISTS (SELECT 1 FROM daily_store WHERE date = DATE '2025-05-30' AND NOT coalesce(provisional, false))
     AS ok)
SELECT DATE '2025-05-30' AS date, symbol,
       arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades,
       CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
       max(open_time) AS last_bar, true AS provisional
FROM b WHERE (SELECT ok FROM g)
GROUP BY symbol
"""

STREAM_TICKS_SQL = f"""
SELECT symbol, msg_id, received_at, open_time, close_time, open, high, low, close, volume, quote_volume,
       num_trades, taker_buy_base_volume, taker_buy_quote_volume, is_closed
FROM ({_SNAPSHOTS})
"""

ACTIVE_SYMBOLS_SQL = f"""
SELECT date, count(*) AS symbols FROM (
  SELECT DISTINCT CAST(open_time AT TIME ZONE 'UTC' AS DATE) AS date, symbol FROM bars_1m
  WHERE year(open_time AT TIME ZONE 'UTC') BETWEEN 1900 AND 9999
  UNION
  SELECT DISTINCT CAST(open_time AS DATE) AS date, symbol FROM ({PARSED_TICKS_SQL}) WHERE open_time IS NOT NULL)
GROUP BY date
"""

REST_PAGES_SQL = """
WITH p AS (
  SELECT page_id, symbol, start_ms, end_ms, fetched_at, unnest(json_transform(payload, '[["VARCHAR"]]')) AS r
  FROM rest_pages WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
t AS (
  SELECT *, TRY_CAST(trim(r[1]) AS BIGINT) AS o_ms, TRY_CAST(trim(r[7]) AS BIGINT) AS c_ms FROM p WHERE len(r) >= 11),
n AS (
  SELECT *, CASE WHEN o_ms > 5000000000000 THEN o_ms // 1000 ELSE o_ms END AS o2,
            CASE WHEN c_ms > 5000000000000 THEN c_ms // 1000 ELSE c_ms END AS c2
  FROM t)
SELECT page_id, symbol, start_ms, end_ms, fetched_at,
       TRY_CAST(trim(r[2]) AS DOUBLE) AS open, TRY_CAST(trim(r[3]) AS DOUBLE) AS high,
       TRY_CAST(trim(r[4]) AS DOUBLE) AS low, TRY_CAST(trim(r[5]) AS DOUBLE) AS close,
       TRY_CAST(trim(r[6]) AS DOUBLE) AS volume, TRY_CAST(trim(r[8]) AS DOUBLE) AS quote_volume,
       TRY_CAST(TRY_CAST(trim(r[9]) AS DOUBLE) AS BIGINT) AS num_trades,
       TRY_CAST(trim(r[10]) AS DOUBLE) AS taker_buy_base_volume,
       TRY_CAST(trim(r[11]) AS DOUBLE) AS taker_buy_quote_volume,
       make_timestamp(o2 * 1000) AS open_time, make_timestamp(c2 * 1000) AS close_time
FROM n WHERE o2 IS NOT NULL AND c2 IS NOT NULL AND o2 >= start_ms AND c2 < end_ms
"""

NORMALIZED_EPOCHS_SQL = """
WITH t AS (
  SELECT 'tick' AS source, msg_id AS row_id,
         TRY_CAST(json_extract_string(coalesce(json_extract(payload, '$.data.k'), json_extract(payload, '$.k')), '$.t')
                  AS BIGINT) AS epoch
  FROM ticks WHERE json_valid(payload)),
p AS (
  SELECT 'backfill' AS source, page_id AS row_id, TRY_CAST(trim(r[1]) AS BIGINT) AS epoch
  FROM (SELECT page_id, unnest(json_transform(payload, '[["VARCHAR"]]')) AS r
        FROM rest_pages WHERE json_valid(payload) AND json_type(payload) = 'ARRAY')),
u AS (SELECT * FROM t UNION ALL SELECT * FROM p)
SELECT source, row_id, epoch, CASE WHEN epoch > 5000000000000 THEN 'us' ELSE 'ms' END AS unit,
       make_timestamp(CASE WHEN epoch > 5000000000000 THEN epoch // 1000 ELSE epoch END * 1000) AS utc_time
FROM u WHERE epoch IS NOT NULL
"""

LIVE_SERVICE_SQL = f"""
SELECT {_BAR}, source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS age
  FROM (SELECT *, 'feed' AS source FROM ({CLOSED_BARS_SQL}) UNION ALL
        SELECT *, 'backfill' AS source FROM ({BACKFILLED_BARS_SQL}))) l
WHERE age <= 1440
  AND NOT (CAST(open_time AS DATE) < DATE '2025-05-30'
           AND EXISTS (SELECT 1 FROM bars_1m h WHERE h.symbol = l.symbol AND h.date = CAST(l.open_time AS DATE)))
"""

FILLED_GAPS_SQL = f"""
WITH g AS ({GAPS_SQL}),
q AS (
  SELECT g.symbol, g.gap_start_ms, count(DISTINCT page_id) AS pages
  FROM g JOIN rest_pages p ON p.symbol = g.symbol AND p.start_ms < g.gap_end_ms AND p.end_ms > g.gap_start_ms
  WHERE CASE WHEN json_valid(p.payload) THEN json_type(p.payload) = 'ARRAY' END GROUP BY 1, 2),
f AS (
  SELECT g.symbol, g.gap_start_ms, count(DISTINCT b.open_time) AS filled
  FROM g JOIN ({BACKFILLED_BARS_SQL}) b
    ON b.symbol = g.symbol AND epoch_ms(b.open_time) >= g.gap_start_ms AND epoch_ms(b.open_time) < g.gap_end_ms
  GROUP BY 1, 2)
SELECT g.*, coalesce(pages, 0) AS pages, coalesce(filled, 0) AS filled_bars, missing_bars - coalesce(filled, 0) AS still_missing
FROM g LEFT JOIN q ON q.symbol = g.symbol AND q.gap_start_ms = g.gap_start_ms
LEFT JOIN f ON f.symbol = g.symbol AND f.gap_start_ms = g.gap_start_ms
"""

OPEN_GAPS_SQL = f"""
WITH bars AS (
  SELECT symbol, epoch_ms(open_time) // 60000 AS m FROM ({CLOSED_BARS_SQL})
  UNION ALL SELECT symbol, epoch_ms(open_time) // 60000 FROM ({BACKFILLED_BARS_SQL})),
steps AS (SELECT symbol, m, lead(m) OVER (PARTITION BY symbol ORDER BY m) AS next FROM bars),
missing AS (SELECT symbol, unnest(range(m + 1, next)) AS m FROM steps WHERE next - m > 1),
pages AS (SELECT symbol, start_ms, end_ms FROM rest_pages
          WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'),
unsettled AS (
  SELECT symbol, m, m - row_number() OVER (PARTITION BY symbol ORDER BY m) AS island FROM missing
  WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.symbol = missing.symbol
                    AND p.start_ms <= m * 60000 AND m * 60000 + 59999 < p.end_ms))
SELECT symbol, min(m) * 60000 AS gap_start_ms, (max(m) + 1) * 60000 AS gap_end_ms, count(*) AS open_minutes
FROM unsettled GROUP BY symbol, island
"""

PRICE_ALERTS_SQL = f"""
WITH bars AS (
  SELECT symbol, open_time, close, 'feed' AS source FROM ({CLOSED_BARS_SQL})
  UNION ALL SELECT symbol, open_time, close, 'backfill' FROM ({BACKFILLED_BARS_SQL})),
based AS (
  SELECT *, first_value(open_time) OVER w AS base_time, first_value(close) OVER w AS base
  FROM bars WHERE close > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time
               RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MILLISECOND PRECEDING))
SELECT symbol, open_time, close, base_time, close / base - 1 AS move, source
FROM based WHERE abs(close / base - 1) >= 0.01
"""
