WITH t AS (
  SELECT ledger_id, CASE WHEN category = 'INCOME' THEN 'income' ELSE 'spending' END AS measure, account,
         CAST(sum(CASE WHEN category = 'INCOME' THEN amount ELSE -amount END) AS DECIMAL(28,2)) AS total
  FROM clean_ledger
  WHERE account IS NOT NULL AND category IN ('INCOME','EXPENSES','PAYMENTS','UTILITIES','INSURANCE')
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id, measure ORDER BY total DESC, account) AS INTEGER) AS rank FROM t
