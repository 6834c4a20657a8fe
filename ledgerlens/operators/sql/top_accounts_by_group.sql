WITH r AS (
  SELECT ledger_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
         spend_group, account, value
  FROM spending_rows WHERE account IS NOT NULL
), x AS (
  SELECT * FROM r UNION ALL SELECT ledger_id, year, 0, spend_group, account, value FROM r
), t AS (
  SELECT ledger_id, year, month, account,
         CAST(row_number() OVER (PARTITION BY ledger_id, year, month ORDER BY sum(value) DESC, account) AS INTEGER) AS rank
  FROM x GROUP BY ledger_id, year, month, account
), g AS (
  SELECT DISTINCT ledger_id, year, month, spend_group, account FROM x
)
SELECT g.ledger_id, g.year, g.month, g.spend_group, g.account, t.rank
FROM g JOIN t ON t.ledger_id = g.ledger_id AND t.year = g.year AND t.month = g.month AND t.account = g.account
WHERE t.rank <= 5
