WITH l AS (SELECT ledger_id, max(year) AS ly FROM monthly_summary GROUP BY ALL
), a AS (
  SELECT m.*, l.ly FROM monthly_summary m JOIN l ON l.ledger_id = m.ledger_id
  WHERE m.year >= l.ly - 3 AND (m.income_rows > 0 OR m.spending_rows > 0)
)
SELECT ledger_id, CAST(ly - 3 AS INTEGER) AS first_year, CAST(ly AS INTEGER) AS last_year, count(*) AS months,
       sum(income)::DOUBLE / count(*) AS avg_income, sum(spending)::DOUBLE / count(*) AS avg_spending,
       sum(spending) > sum(income) AS overspending
FROM a GROUP BY ledger_id, ly
