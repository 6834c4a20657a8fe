"""Output schema of every library query: column names, order and types."""

SCHEMAS = {
    "clean_ledger": (
        "ledger_id bigint, upload_id bigint, line_no bigint, txn_date date, "
        "category string, account string, description string, amount decimal(18,2), "
        "memo string"
    ),
    "rejected_lines": (
        "upload_id bigint, line_no bigint, ledger_id bigint, reason string, "
        "date_raw string, amount_raw string"
    ),
    "upload_validation": (
        "upload_id bigint, ledger_id bigint, file_name string, declared_rows int, "
        "received_rows bigint, repeated_deliveries bigint, count_ok boolean, "
        "header_ok boolean, is_current boolean, valid_rows bigint, rejected_rows bigint"
    ),
    "spending_view": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, "
        "category string, spend_group string, account string, description string, "
        "value decimal(18,2)"
    ),
    "with_calendar": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, year int, "
        "month int, day int, month_start date, month_end date, month_name string, "
        "month_abbr string"
    ),
    "filter_years": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, "
        "category string, account string, description string, amount decimal(18,2), "
        "memo string"
    ),
    "filter_period": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, "
        "category string, account string, description string, amount decimal(18,2), "
        "memo string"
    ),
    "filter_accounts": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, "
        "category string, account string, value decimal(18,2)"
    ),
    "monthly_summary": (
        "ledger_id bigint, year int, month int, income decimal(28,2), "
        "spending decimal(28,2), payments decimal(28,2), debt decimal(28,2), "
        "cash decimal(28,2), income_rows bigint, spending_rows bigint, "
        "payments_rows bigint, debt_rows bigint, cash_rows bigint, other_rows bigint"
    ),
    "period_totals": (
        "ledger_id bigint, measure string, year int, month int, total decimal(28,2), "
        "rows bigint"
    ),
    "available_years": "ledger_id bigint, year int, is_first boolean, is_latest boolean",
    "latest_month": "ledger_id bigint, year int, measure string, last_month int",
    "ytd_totals": (
        "ledger_id bigint, measure string, year int, total decimal(28,2), last_month int, "
        "divisor int, monthly_average double"
    ),
    "balance_snapshot": (
        "ledger_id bigint, measure string, year int, month int, snapshot_month int, "
        "balance decimal(28,2), rows bigint"
    ),
    "comparison_basis": "ledger_id bigint, year int, month int, basis string",
    "account_ranking": (
        "ledger_id bigint, measure string, account string, total decimal(28,2), rank int"
    ),
    "spending_group_ranking": (
        "ledger_id bigint, spend_group string, account string, total decimal(28,2), "
        "rank int"
    ),
    "period_account_ranking": (
        "ledger_id bigint, measure string, year int, month int, account string, "
        "total decimal(28,2), rank int"
    ),
    "top_categories": (
        "ledger_id bigint, year int, month int, rank int, account string, "
        "total decimal(28,2), share_pct double"
    ),
    "distinct_accounts": (
        "ledger_id bigint, spend_group string, account string, first_upload_id bigint, "
        "first_line_no bigint, seen_rank int"
    ),
    "accounts_by_group": "ledger_id bigint, spend_group string, account string",
    "top_accounts_by_group": (
        "ledger_id bigint, year int, month int, spend_group string, account string, "
        "rank int"
    ),
    "search_transactions": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, "
        "account string, description string, value decimal(18,2)"
    ),
    "search_accounts": "ledger_id bigint, spend_group string, account string, first_seen_rank int",
    "search_accounts_batch": (
        "search_id bigint, ledger_id bigint, spend_group string, account string, "
        "first_seen_rank int, invalid_term boolean"
    ),
    "category_correlation": (
        "ledger_id bigint, direction string, rank int, account_a string, account_b string, "
        "correlation double, months bigint"
    ),
    "overspending": (
        "ledger_id bigint, first_year int, last_year int, months bigint, "
        "avg_income double, avg_spending double, overspending boolean"
    ),
    "expense_concentration": (
        "ledger_id bigint, year int, month int, top_spending decimal(28,2), "
        "spending decimal(28,2), share double"
    ),
    "annual_trends": (
        "ledger_id bigint, year int, income decimal(28,2), spending decimal(28,2), "
        "debt decimal(28,2), cash_debt_ratio double, income_change decimal(28,2), "
        "spending_change decimal(28,2), debt_change decimal(28,2), income_slope double, "
        "spending_slope double, debt_slope double"
    ),
    "upload_corrections": (
        "upload_id bigint, replaced_upload_id bigint, ledger_id bigint, year int, month int, "
        "removed bigint, added bigint, income_change decimal(28,2), spending_change decimal(28,2)"
    ),
    "closed_ledger_activity": (
        "upload_id bigint, line_no bigint, ledger_id bigint, txn_date date, closed_on date, "
        "after_household_close boolean, category string, account string, amount decimal(18,2)"
    ),
    "spending_change_by_account": (
        "ledger_id bigint, year int, account string, spending decimal(28,2), "
        "prev_spending decimal(28,2), change decimal(28,2), change_rank int"
    ),
    "household_currency_totals": (
        "currency string, measure string, year int, month int, ledgers bigint, total decimal(28,2), "
        "compared_ledgers bigint, prev_total decimal(28,2), change decimal(28,2), change_pct double"
    ),
    "search_top_accounts": (
        "search_id bigint, ledger_id bigint, spend_group string, account string, rank int, total decimal(28,2)"
    ),
    "household_comparison": (
        "ledger_id bigint, year int, account string, currency string, monthly_spending decimal(28,2), "
        "households bigint, median_spending double, lower_share double"
    ),
    "year_end_forecast": (
        "ledger_id bigint, year int, month int, measure string, to_date decimal(28,2), forecast double"
    ),
    "category_suggestions": (
        "upload_id bigint, line_no bigint, ledger_id bigint, category string, suggested_category string"
    ),
}
