"""Key columns of each query's result (one row per key)."""

KEYS = {
    "clean_ledger": ["upload_id", "line_no"],
    "rejected_lines": ["upload_id", "line_no"],
    "upload_validation": ["upload_id"],
    "read_ledger_csv": ["upload_id", "line_no"],
    "ledger_upsert": ["upload_id", "line_no"],
    "monthly_summary": ["ledger_id", "year", "month"],
    "monthly_summary_upsert": ["ledger_id", "year", "month"],
    "spending_view": ["upload_id", "line_no"],
    "with_calendar": ["upload_id", "line_no"],
    "filter_years": ["upload_id", "line_no"],
    "filter_period": ["upload_id", "line_no"],
    "filter_accounts": ["upload_id", "line_no"],
    "period_totals": ["ledger_id", "measure", "year", "month"],
    "available_years": ["ledger_id", "year"],
    "latest_month": ["ledger_id", "year", "measure"],
    "ytd_totals": ["ledger_id", "measure", "year"],
    "balance_snapshot": ["ledger_id", "measure", "year", "month"],
    "comparison_basis": ["ledger_id", "year", "month"],
    "account_ranking": ["ledger_id", "measure", "account"],
    "spending_group_ranking": ["ledger_id", "spend_group", "account"],
    "period_account_ranking": ["ledger_id", "measure", "year", "month", "account"],
    "top_categories": ["ledger_id", "year", "month", "rank"],
    "distinct_accounts": ["ledger_id", "spend_group", "account"],
    "accounts_by_group": ["ledger_id", "spend_group", "account"],
    "top_accounts_by_group": ["ledger_id", "year", "month", "spend_group", "account"],
    "search_transactions": ["upload_id", "line_no"],
    "search_accounts": ["ledger_id", "spend_group", "account"],
    "search_accounts_batch": ["search_id", "spend_group", "account"],
    "category_correlation": ["ledger_id", "direction", "rank"],
    "overspending": ["ledger_id"],
    "expense_concentration": ["ledger_id", "year", "month"],
    "annual_trends": ["ledger_id", "year"],
    "upload_corrections": ["upload_id", "year", "month"],
    "closed_ledger_activity": ["upload_id", "line_no"],
    "spending_change_by_account": ["ledger_id", "year", "account"],
    "household_currency_totals": ["currency", "measure", "year", "month"],
    "search_top_accounts": ["search_id", "spend_group", "account"],
    "household_comparison": ["ledger_id", "year", "account"],
    "budget_overruns": ["ledger_id", "year", "month", "account"],
    "year_end_forecast": ["ledger_id", "year", "month", "measure"],
    "category_suggestions": ["upload_id", "line_no"],
}
