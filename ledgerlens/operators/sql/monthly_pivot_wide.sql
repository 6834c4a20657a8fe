SELECT ledger_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Groceries'), 0) AS DECIMAL(28,2)) AS groceries,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Dining'), 0) AS DECIMAL(28,2)) AS dining,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Shopping'), 0) AS DECIMAL(28,2)) AS shopping,
  CAST(coalesce(sum(value) FILTER (WHERE account = 'Mortgage'), 0) AS DECIMAL(28,2)) AS mortgage
FROM spending_rows WHERE account IS NOT NULL GROUP BY ALL
