WITH r AS (
  SELECT ledger_id, year(txn_date) AS y, month(txn_date) AS m, account, sum(-amount) AS x
  FROM clean_ledger WHERE category = 'EXPENSES' AND account IS NOT NULL GROUP BY ALL
), mo AS (SELECT DISTINCT ledger_id, y, m FROM r
), ac AS (SELECT DISTINCT ledger_id, account FROM r
), dense AS (
  SELECT mo.ledger_id, mo.y, mo.m, ac.account, coalesce(r.x, 0)::DOUBLE AS x
  FROM mo JOIN ac ON ac.ledger_id = mo.ledger_id
  LEFT JOIN r ON r.ledger_id = mo.ledger_id AND r.y = mo.y AND r.m = mo.m AND r.account = ac.account
), pairs AS (
  SELECT a.ledger_id, a.account AS account_a, b.account AS account_b, least(1.0, greatest(-1.0, corr(a.x, b.x))) AS correlation,
         var_pop(a.x) AS va, var_pop(b.x) AS vb, count(*) AS months
  FROM dense a JOIN dense b ON a.ledger_id = b.ledger_id AND a.y = b.y AND a.m = b.m AND a.account < b.account
  GROUP BY ALL
), s AS (SELECT * FROM pairs WHERE va > 0 AND vb > 0)
SELECT ledger_id, 'positive' AS direction, rank, account_a, account_b, correlation, months FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY round(correlation, 12) DESC, account_a, account_b) AS INTEGER) AS rank FROM s
) WHERE rank <= 5
UNION ALL
SELECT ledger_id, 'negative', rank, account_a, account_b, correlation, months FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY round(correlation, 12) ASC, account_a, account_b) AS INTEGER) AS rank FROM s
) WHERE rank <= 5
