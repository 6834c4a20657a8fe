-- Per ledger and year: totals, row counts and last month with rows of each measure.
SELECT ledger_id, year,
  CAST(sum(income) AS DECIMAL(28,2)) AS income, sum(income_rows) AS income_rows,
  max(CASE WHEN income_rows > 0 THEN month END) AS income_last,
  CAST(sum(spending) AS DECIMAL(28,2)) AS spending, sum(spending_rows) AS spending_rows,
  max(CASE WHEN spending_rows > 0 THEN month END) AS spending_last,
  CAST(sum(payments) AS DECIMAL(28,2)) AS payments,
  sum(debt_rows) AS debt_rows, max(CASE WHEN debt_rows > 0 THEN month END) AS debt_last,
  sum(cash_rows) AS cash_rows, max(CASE WHEN cash_rows > 0 THEN month END) AS cash_last,
  year = max(year) OVER (PARTITION BY ledger_id) AS is_latest
FROM monthly_summary GROUP BY ledger_id, year
