SELECT upload_id, line_no, ledger_id, txn_date, category, account, value
FROM spending_rows WHERE account IN ('Mortgage', 'Auto', 'Groceries')
