-- Percentage saved per goal with per-holder serials.
SELECT id, owner, row_number() OVER (PARTITION BY owner ORDER BY id) AS sr_no, goal_amount, saved_amount,
       round_even(CAST(saved_amount AS DOUBLE) / nullif(CAST(goal_amount AS DOUBLE), 0) * 100, 2) AS progress_pct
FROM goals
