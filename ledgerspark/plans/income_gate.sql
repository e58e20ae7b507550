-- Whether each expense poster has any income row.
WITH p AS (SELECT owner, count(DISTINCT seq) AS entries FROM expense_entries WHERE owner IS NOT NULL GROUP BY owner)
SELECT p.owner, EXISTS (SELECT 1 FROM income i WHERE i.owner = p.owner) AS has_income, p.entries FROM p
