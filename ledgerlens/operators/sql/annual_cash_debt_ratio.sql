WITH n AS (
  SELECT y.ledger_id, y.year, CAST(m.cash AS DECIMAL(28,2)) AS num, CAST(m.debt AS DECIMAL(28,2)) AS den
  FROM year_totals y JOIN monthly_summary m ON m.ledger_id = y.ledger_id AND m.year = y.year AND m.month = y.cash_last
  WHERE y.cash_rows > 0 AND y.debt_rows > 0
)
SELECT ledger_id, year, num AS numerator, den AS denominator,
       CASE WHEN den <> 0 THEN num::DOUBLE / den::DOUBLE END AS ratio, den = 0 AS zero_denominator,
       den = 0 OR (den > 0 AND num >= den) OR (den < 0 AND num <= den) AS favourable
FROM n
