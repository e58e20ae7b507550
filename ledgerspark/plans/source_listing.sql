-- Every registered income source of a holder.
SELECT id, owner, name FROM sources WHERE owner IS NOT NULL
