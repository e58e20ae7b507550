-- All-time spending per holder and category.
SELECT owner, category, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM expenses WHERE owner IS NOT NULL AND category IS NOT NULL GROUP BY owner, category
