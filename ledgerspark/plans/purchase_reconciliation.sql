-- Purchases that are found more often among the lots or among the 'Stocks' expenses.
WITH l AS (
  SELECT owner, purchase_date AS date, stock_name,
         CAST(round(TRY_CAST(CAST(quantity * purchase_price AS VARCHAR) AS DECIMAL(38,14)), 2) AS DECIMAL(38,2)) AS amount, 1 AS lot, 0 AS booking
  FROM stock_purchases
  UNION ALL SELECT owner, date, description, CAST(amount AS DECIMAL(38,2)), 0, 1 FROM expenses WHERE category = 'Stocks')
SELECT owner, date, stock_name, amount, CAST(sum(lot) AS BIGINT) AS lots, CAST(sum(booking) AS BIGINT) AS bookings, CAST(sum(lot) - sum(booking) AS BIGINT) AS missing
FROM l GROUP BY owner, date, stock_name, amount HAVING sum(lot) <> sum(booking)
