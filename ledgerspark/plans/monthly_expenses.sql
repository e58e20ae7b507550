-- Spending per holder and YYYY-MM.
SELECT owner, strftime(date, '%Y-%m') AS period, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM expenses WHERE owner IS NOT NULL AND date IS NOT NULL GROUP BY ALL
