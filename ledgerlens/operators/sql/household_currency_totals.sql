-- The four overviews added up over all ledgers of a currency; totals keep their sign.
WITH signed AS (
  SELECT 'income' AS measure, ledger_id, year, month, total, prev_total, change FROM income_overview
  UNION ALL SELECT 'cash', ledger_id, year, month, total, prev_total, change FROM cash_overview
  UNION ALL
  SELECT 'spending', o.ledger_id, o.year, o.month, coalesce((SELECT sum(s.spending) FROM monthly_summary s
         WHERE s.ledger_id = o.ledger_id AND s.year = o.year AND (o.month = 0 OR s.month = o.month)), 0), prev_total, change
  FROM expense_overview o
  UNION ALL
  SELECT 'debt', o.ledger_id, o.year, o.month, coalesce((SELECT sum(s.debt) FROM monthly_summary s
         WHERE s.ledger_id = o.ledger_id AND s.year = o.year AND s.month = o.snapshot_month), 0), prev_total, change
  FROM debt_overview o
), named AS (
  SELECT s.*, nullif(upper(regexp_replace(h.currency, '^\s+|\s+$', '', 'g')), '') AS currency
  FROM signed s LEFT JOIN households h ON h.ledger_id = s.ledger_id
), totals AS (
  SELECT currency, measure, year, month, count(*) AS ledgers, CAST(sum(total) AS DECIMAL(28,2)) AS total,
         count(change) AS compared_ledgers, CAST(sum(prev_total) FILTER (WHERE change IS NOT NULL) AS DECIMAL(28,2)) AS prev_total,
         CAST(sum(change) AS DECIMAL(28,2)) AS change
  FROM named GROUP BY ALL
)
SELECT *, CASE WHEN prev_total <> 0 THEN 100.0 * change::DOUBLE / prev_total::DOUBLE END AS change_pct FROM totals
