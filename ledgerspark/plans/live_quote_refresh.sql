-- Latest bar date per symbol with that date's latest-fetched close.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL)
SELECT symbol, date AS last_date, close, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, fetched_at DESC, bar_time DESC) AS rn FROM raw)
WHERE rn = 1
