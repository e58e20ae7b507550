-- Every 2024 bar with return, bands, support and fitted trend.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL),
bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_time DESC) AS rn FROM raw)
  WHERE rn = 1), c AS (SELECT symbol, date, close FROM bars WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), o AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx
      FROM c WHERE close IS NOT NULL),
fit AS (SELECT symbol, count(*) AS m,
               CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(close, idx) END AS b,
               CASE WHEN count(*) = 1 THEN avg(close) ELSE regr_intercept(close, idx) END AS a
        FROM o GROUP BY symbol),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM c),
ind AS (
  SELECT symbol, date, close,
         (filled / nullif(lag(filled) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS return_pct,
         CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w END AS middle,
       CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_samp(close) OVER w END AS upper,
       CASE WHEN count(*) OVER w = 20 AND count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_samp(close) OVER w END AS lower,
         min(close) OVER (PARTITION BY symbol) AS support
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ind.*, fit.a + fit.b * o.idx AS fitted
FROM ind LEFT JOIN o ON o.symbol = ind.symbol AND o.date = ind.date LEFT JOIN fit ON fit.symbol = ind.symbol
