WITH e AS (
  SELECT s.ledger_id, s.year, s.month,
         CASE WHEN s.month = 0 THEN least(y.cash_last, y.debt_last) ELSE s.month END AS c
  FROM period_spine s JOIN year_totals y ON y.ledger_id = s.ledger_id AND y.year = s.year
  WHERE y.cash_rows > 0 AND y.debt_rows > 0
), n AS (
  SELECT e.ledger_id, e.year, e.month, CAST(coalesce(m.cash, 0) AS DECIMAL(28,2)) AS num,
         CAST(abs(coalesce(m.debt, 0)) AS DECIMAL(28,2)) AS den
  FROM e LEFT JOIN monthly_summary m ON m.ledger_id = e.ledger_id AND m.year = e.year AND m.month = e.c
)
SELECT ledger_id, year, month, num AS numerator, den AS denominator,
       CASE WHEN den = 0 THEN 2.0 ELSE num::DOUBLE / den::DOUBLE END AS ratio,
       den = 0 AS zero_denominator,
       CASE WHEN den = 0 THEN 'Excellent'
            WHEN num >= 1.0 * den THEN 'Excellent'
            WHEN num >= 0.5 * den THEN 'Good'
            WHEN num >= 0.2 * den THEN 'Caution'
            ELSE 'Risky' END AS rating
FROM n
