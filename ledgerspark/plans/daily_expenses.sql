-- Spending per holder and date.
SELECT owner, date, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM expenses WHERE owner IS NOT NULL AND date IS NOT NULL GROUP BY owner, date
