SELECT upload_id, line_no, ledger_id, txn_date, account, description, value
FROM spending_rows WHERE regexp_matches(lower(description), 'fresh|café')
