WITH n AS (
  SELECT s.ledger_id, s.year, s.month,
    CAST(coalesce((SELECT sum(m.payments) FROM monthly_summary m WHERE m.ledger_id = s.ledger_id AND m.year = s.year
         AND (s.month = 0 OR m.month = s.month)), 0) AS DECIMAL(28,2)) AS num,
    CAST(coalesce((SELECT sum(m.income) FROM monthly_summary m WHERE m.ledger_id = s.ledger_id AND m.year = s.year
         AND (s.month = 0 OR m.month = s.month)), 0) AS DECIMAL(28,2)) AS den
  FROM period_spine s
)
SELECT ledger_id, year, month, num AS numerator, den AS denominator,
       CASE WHEN den = 0 THEN 1.0 ELSE num::DOUBLE / den::DOUBLE END AS ratio,
       den = 0 AS zero_denominator,
       CASE WHEN den = 0 THEN 'Risky'
            WHEN (den > 0 AND num <= 0.2 * den) OR (den < 0 AND num >= 0.2 * den) THEN 'Excellent'
            WHEN (den > 0 AND num <= 0.36 * den) OR (den < 0 AND num >= 0.36 * den) THEN 'Good'
            WHEN (den > 0 AND num <= 0.43 * den) OR (den < 0 AND num >= 0.43 * den) THEN 'Caution'
            ELSE 'Risky' END AS rating
FROM n
