-- Pick-list label and grouped money text of every expense.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY id) AS sr_no FROM expenses WHERE owner IS NOT NULL)
SELECT id, owner, sr_no,
       'Sr No: ' || sr_no || ' - ' || coalesce(description, 'None') || ' ('
         || coalesce(CAST(CAST(amount AS DOUBLE) AS VARCHAR), 'None') || ' INR)' AS label,
       CASE WHEN amount IS NULL THEN NULL ELSE '₹' || format('{:,.2f}', CAST(amount AS DOUBLE)) END AS amount_text
FROM s
