WITH m AS (
  SELECT ledger_id, 'debt' AS measure, year, month, debt AS balance, debt_rows AS rows FROM monthly_summary WHERE debt_rows > 0
  UNION ALL
  SELECT ledger_id, 'cash', year, month, cash, cash_rows FROM monthly_summary WHERE cash_rows > 0
)
SELECT ledger_id, measure, year, month, month AS snapshot_month, balance, rows FROM m
UNION ALL
SELECT ledger_id, measure, year, 0, month, balance, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, measure, year ORDER BY month DESC) AS rn FROM m
) WHERE rn = 1
