-- Cost, value and gain of every stock lot as of 2024-12-31.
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
priced AS (
  SELECT id, owner, stock_symbol, quantity, CASE WHEN sold THEN sell_price ELSE close END AS price, quantity * purchase_price AS cost
  FROM stock_purchases LEFT JOIN latest ON symbol = stock_symbol)
SELECT *, quantity * price AS value, quantity * price - cost AS gain,
       CASE WHEN cost <> 0 THEN (quantity * price - cost) / cost * 100 END AS gain_pct
FROM priced
