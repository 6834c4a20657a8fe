-- Every day of each month with spending on a named account, and four accounts' sums.
WITH months AS (
  SELECT DISTINCT ledger_id, date_trunc('month', txn_date) AS start FROM spending_rows WHERE account IS NOT NULL
), days AS (
  SELECT ledger_id, CAST(unnest(generate_series(start, last_day(start), INTERVAL 1 DAY)) AS DATE) AS day FROM months
)
SELECT d.ledger_id, d.day,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Groceries'), 0) AS DECIMAL(28,2)) AS groceries,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Dining'), 0) AS DECIMAL(28,2)) AS dining,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Shopping'), 0) AS DECIMAL(28,2)) AS shopping,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Mortgage'), 0) AS DECIMAL(28,2)) AS mortgage
FROM days d LEFT JOIN spending_rows s ON s.ledger_id = d.ledger_id AND s.txn_date = d.day
GROUP BY ALL
