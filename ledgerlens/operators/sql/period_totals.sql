WITH m AS (
  SELECT ledger_id, 'income' AS measure, year, month, income AS total, income_rows AS rows FROM monthly_summary
  UNION ALL
  SELECT ledger_id, 'spending', year, month, spending, spending_rows FROM monthly_summary
)
SELECT ledger_id, measure, year, month, total, rows FROM m WHERE rows > 0
UNION ALL
SELECT ledger_id, measure, year, 0, CAST(sum(total) AS DECIMAL(28,2)), sum(rows)::BIGINT
FROM m WHERE rows > 0 GROUP BY ledger_id, measure, year
