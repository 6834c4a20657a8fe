SELECT upload_id, line_no, ledger_id, txn_date, category, spend_group, account, description, value
FROM spending_rows
