-- Cost and worth of every holder's shares on each day of 2024.
WITH raw AS (
  SELECT symbol, CAST(timezone(exchange_zone, bar_time) AS DATE) AS date, bar_time, fetched_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM price_bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL),
bars AS (
  SELECT symbol, date, close FROM raw
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_time DESC) = 1),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d)),
prices AS (
  SELECT symbol, days.date, arg_max(close, bars.date) AS price
  FROM days JOIN bars ON bars.date <= days.date WHERE close IS NOT NULL GROUP BY symbol, days.date)
SELECT owner, days.date, count(*) AS lots, sum(quantity * purchase_price) AS cost, sum(coalesce(quantity * price, 0)) AS value,
       count(*) FILTER (price IS NULL) AS unpriced
FROM stock_purchases
JOIN days ON days.date >= purchase_date AND (sold IS NOT TRUE OR days.date < sell_date)
LEFT JOIN prices ON symbol = stock_symbol AND prices.date = days.date
WHERE owner IS NOT NULL AND quantity IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY owner, days.date
