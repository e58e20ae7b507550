-- TF-IDF weight of every term of every labelled description, rows scaled to unit norm.
WITH n AS (SELECT count(*) AS n FROM category_labels),
t AS (SELECT id, unnest(regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]{2,}')) AS term
      FROM category_labels),
tf AS (SELECT id, term, count(*) AS tf FROM t GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.id, tf.term, tf.tf * (ln((1.0 + n.n) / (df.df + 1)) + 1) AS w FROM tf JOIN df USING (term) CROSS JOIN n)
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM w
