WITH f AS (
  SELECT ledger_id, spend_group, account, upload_id AS first_upload_id, line_no AS first_line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, spend_group, account ORDER BY upload_id, line_no) AS rn
        FROM spending_rows WHERE account IS NOT NULL)
  WHERE rn = 1
)
SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id, spend_group ORDER BY first_upload_id, first_line_no) AS INTEGER) AS seen_rank
FROM f
