WITH m AS (
  SELECT * FROM spending_rows WHERE regexp_matches(lower(description), 'fresh') AND account IS NOT NULL
), f AS (
  SELECT ledger_id, account, upload_id, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, account ORDER BY upload_id, line_no) AS rn FROM m)
  WHERE rn = 1
), k AS (
  SELECT ledger_id, account,
         CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY upload_id, line_no) AS INTEGER) AS first_seen_rank
  FROM f
)
SELECT g.ledger_id, g.spend_group, g.account, k.first_seen_rank
FROM k JOIN (SELECT DISTINCT ledger_id, spend_group, account FROM spending_rows WHERE account IS NOT NULL) g
  ON g.ledger_id = k.ledger_id AND g.account = k.account
