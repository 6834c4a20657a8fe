"""Reference SQL (DuckDB dialect) for the queries, used to test them.

Each query's SQL lives in ``ledgerlens/operators/sql/<name>.sql`` and reads
the raw tables (``ledger_lines``, ``ledger_uploads``, ``households``, ...)
registered as views under their names, or the results of other SQL files it
depends on. ``reference_sql(name)`` returns one self-contained statement with
the dependencies prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# name -> names of the SQL results it reads (besides the raw tables).
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "parsed_lines": (),
    "current_lines": ("parsed_lines",),
    "clean_ledger": ("current_lines",),
    "rejected_lines": ("current_lines",),
    "upload_validation": (),
    "monthly_summary": ("clean_ledger",),
    "year_totals": ("monthly_summary",),
    "period_spine": ("year_totals",),
    "spending_rows": ("clean_ledger",),
    "filled_rows": ("spending_rows",),
    "spending_view": ("spending_rows",),
    "with_calendar": ("clean_ledger",),
    "filter_years": ("clean_ledger",),
    "filter_period": ("clean_ledger",),
    "filter_accounts": ("spending_rows",),
    "period_totals": ("monthly_summary",),
    "available_years": ("monthly_summary",),
    "latest_month": ("clean_ledger",),
    "ytd_totals": ("year_totals",),
    "balance_snapshot": ("monthly_summary",),
    "comparison_basis": ("period_spine",),
    "income_overview": ("period_spine",),
    "expense_overview": ("period_spine",),
    "debt_overview": ("period_spine",),
    "cash_overview": ("period_spine",),
    "balance_composition": ("year_totals",),
    "income_to_expense_ratio": ("period_spine",),
    "cash_to_debt_ratio": ("period_spine",),
    "debt_to_income_ratio": ("period_spine",),
    "annual_income_expense_ratio": ("year_totals",),
    "annual_cash_debt_ratio": ("year_totals",),
    "income_vs_expenses": ("monthly_summary",),
    "income_vs_expenses_selected": ("clean_ledger",),
    "account_ranking": ("clean_ledger",),
    "spending_group_ranking": ("spending_rows",),
    "period_account_ranking": ("clean_ledger",),
    "top_categories": ("spending_rows",),
    "top_transactions": ("filled_rows",),
    "distinct_accounts": ("spending_rows",),
    "accounts_by_group": ("spending_rows",),
    "top_accounts_by_group": ("spending_rows",),
    "merchant_key": ("filled_rows",),
    "merchant_summary": ("filled_rows",),
    "top_merchants": ("merchant_summary",),
    "search_transactions": ("spending_rows",),
    "search_accounts": ("spending_rows",),
    "income_breakdown": ("clean_ledger",),
    "expense_breakdown": ("spending_rows",),
    "monthly_pivot_wide": ("spending_rows",),
    "category_correlation": ("clean_ledger",),
    "overspending": ("monthly_summary",),
    "expense_concentration": ("spending_rows",),
    "annual_trends": ("year_totals",),
    "upload_corrections": ("parsed_lines",),
    "closed_ledger_activity": ("clean_ledger",),
    "spending_change_by_account": ("spending_rows",),
    "household_comparison": ("spending_rows",),
    "daily_pivot_wide": ("spending_rows",),
    "income_vs_expenses_selected_by_year": ("clean_ledger",),
    "household_currency_totals": ("income_overview", "expense_overview", "debt_overview", "cash_overview"),
    "period_overview": ("income_overview", "expense_overview", "debt_overview", "cash_overview", "income_to_expense_ratio", "cash_to_debt_ratio", "debt_to_income_ratio", "comparison_basis"),
}
# Building blocks that are not queries of their own.
INTERNAL = ("parsed_lines", "current_lines", "year_totals", "period_spine", "spending_rows", "filled_rows")


def sql_text(name: str) -> str:
    return resources.files("ledgerlens.operators").joinpath("sql", f"{name}.sql").read_text()


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDENCIES.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """A self-contained DuckDB statement computing query ``name``."""
    names: list[str] = []
    _order(name, names)
    ctes = ",\n".join(f"{n} AS (\n{sql_text(n).strip()}\n)" for n in names)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def available() -> list[str]:
    """Query names that have reference SQL (internal steps excluded)."""
    return [n for n in DEPENDENCIES if n not in INTERNAL]
