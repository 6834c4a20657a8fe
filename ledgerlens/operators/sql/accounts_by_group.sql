SELECT DISTINCT ledger_id, spend_group, account FROM spending_rows WHERE account IS NOT NULL
