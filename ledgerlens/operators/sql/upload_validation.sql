WITH pl AS (
  SELECT upload_id, line_no, count(*) AS copies, any_value(date_raw) AS date_raw, any_value(amount_raw) AS amount_raw
  FROM ledger_lines GROUP BY ALL
), t AS (
  SELECT *, trim(date_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS dt,
         replace(replace(trim(amount_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ',', ''), '$', '') AS amt
  FROM pl
), p AS (
  SELECT upload_id, copies,
    (CASE
       WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            AND substr(dt, 1, 4) <> '0000' THEN try_cast(substr(dt, 1, 10) AS DATE)
       WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(dt, '/', 3) <> '0000'
         THEN try_cast(split_part(dt, '/', 3) || '-' || lpad(split_part(dt, '/', 1), 2, '0')
                       || '-' || lpad(split_part(dt, '/', 2), 2, '0') AS DATE)
     END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN try_cast(amt AS DECIMAL(18,2)) END) IS NOT NULL AS ok
  FROM t
), per AS (
  SELECT upload_id, count(*) AS received, sum(copies) AS deliveries, count(*) FILTER (WHERE ok) AS valid
  FROM p GROUP BY ALL
), cur AS (
  SELECT upload_id FROM (
    SELECT upload_id, row_number() OVER (PARTITION BY ledger_id, file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM ledger_uploads) WHERE rn = 1
)
SELECT u.upload_id, u.ledger_id, u.file_name, u.declared_rows,
       coalesce(per.received, 0)::BIGINT AS received_rows,
       (coalesce(per.deliveries, 0) - coalesce(per.received, 0))::BIGINT AS repeated_deliveries,
       u.declared_rows = coalesce(per.received, 0) AS count_ok,
       len(string_split(regexp_replace(u.header_line, '^' || chr(65279), ''), ',')) = 6
         AND list_sort(string_split(regexp_replace(u.header_line, '^' || chr(65279), ''), ',')) =
             ['Amount', 'Category', 'Date', 'Description (Transaction Detail)', 'Note / Comment / Memo',
              'Sub-Category (Account)'] AS header_ok,
       u.upload_id IN (SELECT upload_id FROM cur) AS is_current,
       coalesce(per.valid, 0)::BIGINT AS valid_rows,
       (coalesce(per.received, 0) - coalesce(per.valid, 0))::BIGINT AS rejected_rows
FROM ledger_uploads u LEFT JOIN per ON per.upload_id = u.upload_id
