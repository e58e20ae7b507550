-- Opening balance and transactions of the year up to 2024-12-31, with the balance after each line.
WITH tx AS (
  SELECT owner, 'Income' AS type, 1 AS rank, id, date, amount, source AS category, description, coalesce(amount, 0) AS change FROM income
  UNION ALL SELECT owner, 'Expense', 2, id, date, amount, category, description, -coalesce(amount, 0) FROM expenses),
due AS (SELECT * FROM tx WHERE owner IS NOT NULL AND date <= DATE '2024-12-31'),
lines AS (
  SELECT * FROM due WHERE date >= DATE '2024-01-01'
  UNION ALL SELECT owner, 'Opening', 0, NULL, DATE '2024-01-01', NULL, NULL, NULL, coalesce(sum(change) FILTER (date < DATE '2024-01-01'), 0)
  FROM due GROUP BY owner HAVING max(date) >= DATE '2024-01-01')
SELECT owner, row_number() OVER w - 1 AS line_no, type, id, date, amount, category, description, CAST(sum(change) OVER w AS DECIMAL(38,2)) AS balance
FROM lines WINDOW w AS (PARTITION BY owner ORDER BY rank > 0, date, rank, id ROWS UNBOUNDED PRECEDING)
