WITH t AS (
  SELECT ledger_id, account, row_number() OVER (PARTITION BY ledger_id ORDER BY sum(value) DESC, account) AS rk
  FROM spending_rows WHERE account IS NOT NULL GROUP BY ledger_id, account
), top AS (SELECT ledger_id, account FROM t WHERE rk <= 3)
SELECT s.ledger_id, CAST(year(s.txn_date) AS INTEGER) AS year, CAST(month(s.txn_date) AS INTEGER) AS month,
       CAST(coalesce(sum(s.value) FILTER (WHERE top.account IS NOT NULL), 0) AS DECIMAL(28,2)) AS top_spending,
       CAST(sum(s.value) AS DECIMAL(28,2)) AS spending,
       CASE WHEN sum(s.value) <> 0
            THEN coalesce(sum(s.value) FILTER (WHERE top.account IS NOT NULL), 0)::DOUBLE / sum(s.value)::DOUBLE END AS share
FROM spending_rows s LEFT JOIN top ON top.ledger_id = s.ledger_id AND top.account = s.account
GROUP BY 1, 2, 3
