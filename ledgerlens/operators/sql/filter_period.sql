SELECT upload_id, line_no, ledger_id, txn_date, category, account, description, amount, memo
FROM clean_ledger WHERE year(txn_date) = 2024 AND month(txn_date) = 2
