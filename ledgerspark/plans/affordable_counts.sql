-- How many listed companies every holder with savings can afford, and the next price.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL),
bars AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_time DESC) AS rn FROM raw)
  WHERE rn = 1), latest AS (
  SELECT symbol, date AS last_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars WHERE date <= DATE '2024-12-31')
  WHERE rn = 1),
quotes AS (
  SELECT c.position, c.symbol, c.company_name, l.close AS price
  FROM companies c LEFT JOIN latest l ON l.symbol = c.symbol WHERE c.symbol IS NOT NULL), stack AS (SELECT owner, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense FROM income
          UNION ALL SELECT owner, NULL, amount FROM expenses),
bal AS (SELECT owner, CAST(coalesce(sum(income), 0) - coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS remaining
        FROM stack WHERE owner IS NOT NULL GROUP BY owner)
SELECT b.owner, b.remaining, count(*) FILTER (q.price <= CAST(b.remaining AS DOUBLE)) AS affordable,
       min(q.price) FILTER (q.price > CAST(b.remaining AS DOUBLE)) AS next_price
FROM bal b LEFT JOIN quotes q ON q.price IS NOT NULL AND q.price <> 0
WHERE b.remaining > 0 GROUP BY b.owner, b.remaining
