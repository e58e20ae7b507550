-- Twelve zero-filled months of spending per holder category.
WITH cats AS (SELECT DISTINCT owner, category FROM expenses WHERE owner IS NOT NULL AND category IS NOT NULL),
months AS (SELECT CAST(range AS INTEGER) AS month_no FROM range(1, 13)),
sums AS (SELECT owner, category, month(date) AS m, sum(amount) AS s FROM expenses
         WHERE owner IS NOT NULL AND category IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT c.owner, c.category, m.month_no, monthname(make_date(2000, m.month_no, 1)) AS month_name,
       CAST(0 AS DECIMAL(38,2)) AS income, CAST(coalesce(s.s, 0) AS DECIMAL(38,2)) AS expense
FROM cats c CROSS JOIN months m
LEFT JOIN sums s ON s.owner = c.owner AND s.category = c.category AND s.m = m.month_no
