-- Least-squares line of close on bar number, plus 30 further numbers, 2024.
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
r AS (SELECT symbol, idx, date, close FROM o
      UNION ALL SELECT symbol, m + i, NULL, NULL FROM fit CROSS JOIN (SELECT range AS i FROM range(0, 30)))
SELECT r.symbol, CAST(r.idx AS BIGINT) AS idx, r.date, r.close, fit.a + fit.b * r.idx AS fitted
FROM r JOIN fit ON fit.symbol = r.symbol
