WITH b AS (
  SELECT y.ledger_id, y.year, y.income, y.spending,
         CASE WHEN y.debt_rows > 0 THEN d.debt END AS debt,
         CASE WHEN y.cash_rows > 0 AND y.debt_rows > 0 AND c.debt <> 0 THEN c.cash::DOUBLE / c.debt::DOUBLE END AS cash_debt_ratio
  FROM year_totals y
  LEFT JOIN monthly_summary d ON d.ledger_id = y.ledger_id AND d.year = y.year AND d.month = y.debt_last
  LEFT JOIN monthly_summary c ON c.ledger_id = y.ledger_id AND c.year = y.year AND c.month = y.cash_last
)
SELECT b.ledger_id, b.year, b.income, b.spending, b.debt, b.cash_debt_ratio,
       b.income - p.income AS income_change, b.spending - p.spending AS spending_change,
       b.debt - p.debt AS debt_change,
       regr_slope(b.income::DOUBLE, b.year::DOUBLE) OVER w AS income_slope,
       regr_slope(b.spending::DOUBLE, b.year::DOUBLE) OVER w AS spending_slope,
       regr_slope(b.debt::DOUBLE, b.year::DOUBLE) OVER w AS debt_slope
FROM b LEFT JOIN b p ON p.ledger_id = b.ledger_id AND p.year = b.year - 1
WINDOW w AS (PARTITION BY b.ledger_id)
