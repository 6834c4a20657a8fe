SELECT upload_id, line_no, ledger_id, txn_date,
       CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
       CAST(day(txn_date) AS INTEGER) AS day,
       CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
       CAST(last_day(txn_date) AS DATE) AS month_end,
       monthname(txn_date) AS month_name, left(monthname(txn_date), 3) AS month_abbr
FROM clean_ledger
