-- Transactions that only one of two consecutive versions of a file has, by month.
WITH versions AS (
  SELECT upload_id, ledger_id, lag(upload_id) OVER (PARTITION BY ledger_id, file_name ORDER BY uploaded_at, upload_id) AS replaced_upload_id
  FROM ledger_uploads
), pairs AS (
  SELECT * FROM versions WHERE replaced_upload_id IS NOT NULL
), counted AS (
  SELECT upload_id, txn_date, category_raw AS category, account_raw, description_raw, amount, memo_raw, count(*) AS n
  FROM parsed_lines WHERE txn_date IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), later AS (
  SELECT p.upload_id AS later_id, c.* FROM pairs p JOIN counted c ON c.upload_id = p.upload_id
), earlier AS (
  SELECT p.upload_id AS later_id, c.* FROM pairs p JOIN counted c ON c.upload_id = p.replaced_upload_id
), differences AS (
  SELECT coalesce(l.later_id, e.later_id) AS upload_id, coalesce(l.txn_date, e.txn_date) AS txn_date,
         CASE WHEN l.later_id IS NULL THEN e.category ELSE l.category END AS category,
         coalesce(l.amount, e.amount) AS amount, coalesce(l.n, 0) - coalesce(e.n, 0) AS n
  FROM later l FULL JOIN earlier e
    ON l.later_id = e.later_id AND l.txn_date = e.txn_date AND l.amount = e.amount
   AND l.category IS NOT DISTINCT FROM e.category AND l.account_raw IS NOT DISTINCT FROM e.account_raw
   AND l.description_raw IS NOT DISTINCT FROM e.description_raw AND l.memo_raw IS NOT DISTINCT FROM e.memo_raw
)
SELECT d.upload_id, p.replaced_upload_id, p.ledger_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
       CAST(sum(greatest(-n, 0)) AS BIGINT) AS removed, CAST(sum(greatest(n, 0)) AS BIGINT) AS added,
       CAST(coalesce(sum(n * amount) FILTER (WHERE category = 'INCOME'), 0) AS DECIMAL(28,2)) AS income_change,
       CAST(coalesce(sum(-n * amount) FILTER (WHERE category IN ('EXPENSES','PAYMENTS','UTILITIES','INSURANCE')), 0) AS DECIMAL(28,2)) AS spending_change
FROM differences d JOIN pairs p ON p.upload_id = d.upload_id
WHERE n <> 0
GROUP BY ALL
