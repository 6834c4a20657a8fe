WITH e AS (
  SELECT s.ledger_id, s.year, s.month, least(y.income_last, y.spending_last) AS c
  FROM period_spine s JOIN year_totals y ON y.ledger_id = s.ledger_id AND y.year = s.year
  WHERE y.income_rows > 0 AND y.spending_rows > 0
), n AS (
  SELECT e.ledger_id, e.year, e.month,
    CAST(coalesce((SELECT sum(m.income) FROM monthly_summary m WHERE m.ledger_id = e.ledger_id AND m.year = e.year
         AND ((e.month = 0 AND m.month <= e.c) OR m.month = e.month)), 0) AS DECIMAL(28,2)) AS num,
    CAST(coalesce((SELECT sum(m.spending) FROM monthly_summary m WHERE m.ledger_id = e.ledger_id AND m.year = e.year
         AND ((e.month = 0 AND m.month <= e.c) OR m.month = e.month)), 0) AS DECIMAL(28,2)) AS den
  FROM e
)
SELECT ledger_id, year, month, num AS numerator, den AS denominator,
       CASE WHEN den = 0 THEN 2.0 ELSE num::DOUBLE / den::DOUBLE END AS ratio,
       den = 0 AS zero_denominator,
       CASE WHEN den = 0 THEN 'Excellent'
            WHEN (den > 0 AND num >= 1.5 * den) OR (den < 0 AND num <= 1.5 * den) THEN 'Excellent'
            WHEN (den > 0 AND num >= 1.2 * den) OR (den < 0 AND num <= 1.2 * den) THEN 'Good'
            WHEN (den > 0 AND num >= 1.0 * den) OR (den < 0 AND num <= 1.0 * den) THEN 'Moderate'
            ELSE 'Risky' END AS rating
FROM n
