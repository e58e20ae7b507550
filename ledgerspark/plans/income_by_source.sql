-- All-time income per holder and source.
SELECT owner, source, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM income WHERE owner IS NOT NULL AND source IS NOT NULL GROUP BY owner, source
