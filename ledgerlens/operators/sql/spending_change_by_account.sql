-- Every account's spending in a year against the same months of the year before.
WITH years AS (
  SELECT ledger_id, year(txn_date) AS year, max(month(txn_date)) AS m FROM spending_rows GROUP BY ALL
), compared AS (
  SELECT y.* FROM years y JOIN years p ON p.ledger_id = y.ledger_id AND p.year = y.year - 1
), rows AS (
  SELECT c.ledger_id, c.year, s.account, s.value AS spending, 0 AS prev_spending
  FROM compared c JOIN spending_rows s ON s.ledger_id = c.ledger_id AND year(s.txn_date) = c.year
  UNION ALL
  SELECT c.ledger_id, c.year, s.account, 0, s.value
  FROM compared c JOIN spending_rows s ON s.ledger_id = c.ledger_id AND year(s.txn_date) = c.year - 1 AND month(s.txn_date) <= c.m
), totals AS (
  SELECT ledger_id, CAST(year AS INTEGER) AS year, account, CAST(sum(spending) AS DECIMAL(28,2)) AS spending,
         CAST(sum(prev_spending) AS DECIMAL(28,2)) AS prev_spending
  FROM rows GROUP BY ALL
)
SELECT *, spending - prev_spending AS change,
       CAST(row_number() OVER (PARTITION BY ledger_id, year ORDER BY spending - prev_spending DESC, account NULLS LAST) AS INTEGER) AS change_rank
FROM totals
