WITH r AS (
  SELECT ledger_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
         merchant_key, filled_description, value
  FROM filled_rows WHERE merchant_key IS NOT NULL
), x AS (
  SELECT * FROM r UNION ALL SELECT ledger_id, year, 0, merchant_key, filled_description, value FROM r
), d AS (
  SELECT ledger_id, year, month, merchant_key, filled_description, count(*) AS n FROM x GROUP BY ALL
), top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, year, month, merchant_key
                                             ORDER BY n DESC, filled_description) AS rn FROM d) WHERE rn = 1
), s AS (
  SELECT ledger_id, year, month, merchant_key, count(*) AS txn_count, CAST(sum(value) AS DECIMAL(28,2)) AS total
  FROM x GROUP BY ALL
)
SELECT s.*, top.filled_description AS top_description
FROM s JOIN top ON top.ledger_id = s.ledger_id AND top.year = s.year AND top.month = s.month
               AND top.merchant_key = s.merchant_key
