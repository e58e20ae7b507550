-- Twenty-bar mean and two-deviation bands, 2024.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL),
bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_time DESC) AS rn FROM raw)
  WHERE rn = 1), c AS (SELECT symbol, date, close FROM bars WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT symbol, date, close,
       CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w END AS middle,
       CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_samp(close) OVER w END AS upper,
       CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_samp(close) OVER w END AS lower
FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
