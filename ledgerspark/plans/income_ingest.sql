-- Accepted income_add posts with new ids.
WITH sa AS (SELECT DISTINCT * FROM form_posts WHERE form = 'source_add'),
reg AS (SELECT owner, name, -9223372036854775808 AS since FROM sources WHERE owner IS NOT NULL AND name IS NOT NULL
        UNION ALL SELECT username, payload.name, seq FROM sa WHERE coalesce(regexp_matches(payload.name, '[^\s\p{Z}\x{0B}\x{85}]'), false)),
p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'income_add'),
v AS (SELECT p.*,
  CASE WHEN payload.amount IS NULL OR payload.amount < 0 THEN 'bad_amount'
       WHEN payload.date IS NULL OR payload.date > CAST(timezone('UTC', submitted_at) AS DATE) THEN 'bad_date'
       WHEN NOT EXISTS (SELECT 1 FROM reg WHERE reg.owner = p.username AND reg.name = p.payload.source AND reg.since < p.seq)
         THEN 'unregistered_source' END AS reject_reason
  FROM p)
SELECT seq, (SELECT coalesce(max(id), 0) FROM income) + seq AS id, username AS owner, payload.amount AS amount,
       payload.source AS source, payload.date AS date, payload.description AS description
FROM v WHERE reject_reason IS NULL
