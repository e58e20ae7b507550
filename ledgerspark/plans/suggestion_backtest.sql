-- Five cheapest affordable companies per holder at the ends of the twelve months before December 2024, and their return since.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL),
bars AS (
  SELECT symbol, date, close FROM raw
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_time DESC) = 1),
days AS (
  SELECT CAST(d AS DATE) - 1 AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(d)
  UNION ALL SELECT DATE '2024-12-31'),
latest AS (
  SELECT day, symbol, close FROM days JOIN bars ON date <= day
  QUALIFY row_number() OVER (PARTITION BY day, symbol ORDER BY date DESC) = 1),
ledger AS (SELECT owner, date, amount FROM income UNION ALL SELECT owner, date, -amount FROM expenses),
saved AS (SELECT day, owner, sum(amount) AS remaining FROM days JOIN ledger ON date <= day WHERE owner IS NOT NULL GROUP BY day, owner),
picks AS (
  SELECT day, owner, position, symbol, company_name, close AS price
  FROM saved JOIN latest USING (day) JOIN companies USING (symbol)
  WHERE remaining > 0 AND close <> 0 AND close <= CAST(remaining AS DOUBLE) AND day < DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY day, owner ORDER BY close, position) <= 5)
SELECT picks.day AS suggested_on, position, picks.symbol, company_name, count(*) AS holders, price, latest.close AS later_price,
       (latest.close / price - 1) * 100 AS return_pct
FROM picks LEFT JOIN latest ON latest.symbol = picks.symbol AND latest.day = DATE '2024-12-31'
GROUP BY ALL
