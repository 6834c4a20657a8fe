-- Distinct, parsed lines of every upload (valid and invalid).
SELECT d.upload_id, d.line_no, d.ledger_id, d.date_raw, d.category_raw, d.account_raw,
       d.description_raw, d.amount_raw, d.memo_raw,
       CASE
         WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
              AND substr(dt, 1, 4) <> '0000'
           THEN try_cast(substr(dt, 1, 10) AS DATE)
         WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND split_part(dt, '/', 3) <> '0000'
           THEN try_cast(split_part(dt, '/', 3) || '-' || lpad(split_part(dt, '/', 1), 2, '0')
                         || '-' || lpad(split_part(dt, '/', 2), 2, '0') AS DATE)
       END AS txn_date,
       CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(amt AS DECIMAL(18,2)) END AS amount
FROM (
  SELECT l.*,
         regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS dt,
         regexp_replace(regexp_replace(amount_raw, '^\s+|\s+$', '', 'g'), '[,$]', '', 'g') AS amt
  FROM (SELECT DISTINCT ON (upload_id, line_no) * FROM ledger_lines) l
) d
