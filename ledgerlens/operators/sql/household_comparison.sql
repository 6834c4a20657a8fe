-- Monthly spending per account against all households of the same currency.
WITH active AS (
  SELECT ledger_id, year(txn_date) AS year, count(DISTINCT month(txn_date)) AS months FROM spending_rows GROUP BY ALL
), named AS (
  SELECT ledger_id, nullif(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency FROM households
), totals AS (
  SELECT s.ledger_id, CAST(a.year AS INTEGER) AS year, s.account, n.currency, a.months, CAST(sum(s.value) * 100 AS HUGEINT) AS cents
  FROM spending_rows s JOIN active a ON a.ledger_id = s.ledger_id AND a.year = year(s.txn_date)
  JOIN named n ON n.ledger_id = s.ledger_id
  WHERE s.account IS NOT NULL AND n.currency IS NOT NULL
  GROUP BY s.ledger_id, a.year, a.months, s.account, n.currency
), spent AS (
  -- Whole cents, halves away from zero; a division would give a floating-point number.
  SELECT ledger_id, year, account, currency,
         CAST(sign(cents) * ((2 * abs(cents) + months) // (2 * months)) * 0.01 AS DECIMAL(28,2)) AS monthly_spending
  FROM totals
)
SELECT *, count(*) OVER w AS households, CAST(quantile_cont(monthly_spending::DOUBLE, 0.5) OVER w AS DOUBLE) AS median_spending,
       (rank() OVER (PARTITION BY currency, year, account ORDER BY monthly_spending) - 1) / count(*) OVER w AS lower_share
FROM spent WINDOW w AS (PARTITION BY currency, year, account)
