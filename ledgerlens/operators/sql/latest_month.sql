WITH c AS (
  SELECT ledger_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
         CASE WHEN category = 'INCOME' THEN 'income'
              WHEN category IN ('EXPENSES','PAYMENTS','UTILITIES','INSURANCE') THEN 'spending'
              WHEN category = 'DEBT' THEN 'debt' WHEN category = 'CASH_ON_HAND' THEN 'cash' END AS measure
  FROM clean_ledger
)
SELECT ledger_id, year, 'all' AS measure, max(month) AS last_month FROM c GROUP BY ledger_id, year
UNION ALL
SELECT ledger_id, year, measure, max(month) FROM c WHERE measure IS NOT NULL GROUP BY ledger_id, year, measure
