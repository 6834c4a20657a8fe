WITH t AS (
  SELECT ledger_id, spend_group, account, CAST(sum(value) AS DECIMAL(28,2)) AS total
  FROM spending_rows WHERE account IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id, spend_group ORDER BY total DESC, account) AS INTEGER) AS rank FROM t
