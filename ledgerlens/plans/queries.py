"""Named queries over a folder of upload tables.

Each function takes a session and the folder holding the Parquet tables
(``ledger_lines``, ``ledger_uploads``, ``search_terms`` ...) and returns a
DataFrame.

The analytics queries plan the cleaning of the raw lines as part of themselves.
Building one starts no job and writes nothing, but for ``summary_page_text`` and the
queries that answer all logged searches: they read the clean ledger several times and
first write it to a work folder. Where a clean ledger table
is maintained, name it in the session setting CLEAN_TABLE and they scan that.

The fixed parameters below (years, account selections, search term) are the
example selections of the dashboard pages these queries reproduce.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (changes, cleaning, closings, corrections, currencies, forecasts,
                                  insights, periods, rankings, search,
                                  suggestions, summary, views)
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import LedgerTables

#: Session setting with the path of a written clean ledger table.
CLEAN_TABLE = "spark.ledgerlens.cleanTable"

# Example selections used by the parameterised queries.
TREND_YEARS = (2021, 2023, 2024)
TREND_INCOME_ACCOUNTS = ("Salary", "Bonus")
TREND_PAYMENTS = ("Mortgage",)
TREND_UTILITIES_INSURANCE = ("Electric", "Auto")
TREND_GENERAL = ("Groceries", "Dining")
FILTER_YEARS = (2017, 2019, 2024)
FILTER_PERIOD = (2024, 2)
ACCOUNT_SELECTION = {"payments": ("Mortgage",), "utilities_insurance": ("Auto",),
                     "general": ("Groceries",)}
PIVOT_ACCOUNTS = ("Groceries", "Dining", "Shopping", "Mortgage")
SEARCH_TERM = " Fresh|Café "
ACCOUNT_SEARCH_TERM = "fresh"

# Text columns of the clean ledger that queries about accounts and about descriptions read.
BY_ACCOUNT = ("category", "account")
BY_DESCRIPTION = (*BY_ACCOUNT, "description")


def _tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables(spark, folder)


def ledger(spark: SparkSession, folder: str, texts: Iterable[str] = cleaning.TEXT_COLUMNS) -> DataFrame:
    """The folder's clean ledger: planned from its raw lines, or the table that the session names.

    ``texts`` names the text columns that the query reads.
    """
    table = spark.conf.get(CLEAN_TABLE, None)
    if table:
        return spark.read.parquet(table)
    t = _tables(spark, folder)
    return cleaning.clean_ledger(t.lines(), t.uploads(), texts=texts)


def _stored(spark: SparkSession, folder: str, texts: Iterable[str] = cleaning.TEXT_COLUMNS,
            categories: Iterable[str] | None = None) -> DataFrame:
    """The clean ledger, or its rows of some categories, written once for a query that reads it several times."""
    rows = ledger(spark, folder, texts)
    if categories is not None:
        rows = rows.filter(rows["category"].isin(*categories))
    if spark.conf.get(CLEAN_TABLE, None):
        return rows
    path = f"{work_dir(spark, 'clean-ledger')}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.monthly_summary(ledger(spark, folder, ["category"]))


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return periods.year_facts(_summary(spark, folder))


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_frame(_facts(spark, folder))


# ---- cleaning --------------------------------------------------------------

def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleaning.clean_ledger(t.lines(), t.uploads()).select(*cleaning.CLEAN_COLUMNS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleaning.rejected_lines(t.lines(), t.uploads())


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleaning.upload_validation(t.lines(), t.uploads())


def upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return corrections.upload_corrections(t.lines(), t.uploads())


def closed_ledger_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return closings.closed_ledger_activity(ledger(spark, folder, BY_ACCOUNT), t.households(), t.closing_notices())


# ---- views and filters -----------------------------------------------------

def spending_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.spending_view(ledger(spark, folder, BY_DESCRIPTION))


def with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return views.with_calendar(ledger(spark, folder, []))


# Row-level views list the row key first.
KEYED_COLUMNS = ["upload_id", "line_no", "ledger_id", "txn_date", "category", "account",
                 "description", "amount", "memo"]


def filter_years(spark: SparkSession, folder: str) -> DataFrame:
    return views.filter_years(ledger(spark, folder), FILTER_YEARS).select(*KEYED_COLUMNS)


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    year, month = FILTER_PERIOD
    return views.filter_period(ledger(spark, folder), year, month).select(*KEYED_COLUMNS)


def filter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    rows = views.filter_accounts(views.spending_rows(ledger(spark, folder, BY_ACCOUNT)),
                                 **ACCOUNT_SELECTION)
    return rows.select("upload_id", "line_no", "ledger_id", "txn_date", "category",
                       "account", "value")


# ---- summary, periods and KPIs --------------------------------------------

def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.period_totals(_summary(spark, folder))


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    return periods.available_years(_summary(spark, folder))


def latest_month(spark: SparkSession, folder: str) -> DataFrame:
    return periods.latest_month(_summary(spark, folder))


def ytd_totals(spark: SparkSession, folder: str) -> DataFrame:
    return periods.ytd_totals(_facts(spark, folder))


def balance_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return periods.balance_snapshot(_facts(spark, folder))


def comparison_basis(spark: SparkSession, folder: str) -> DataFrame:
    return periods.comparison_basis(_periods(spark, folder))


def household_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    return currencies.household_currency_totals(_periods(spark, folder), _tables(spark, folder).households())


def household_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return currencies.household_comparison(ledger(spark, folder, BY_ACCOUNT), _tables(spark, folder).households())


# ---- trends -----------------------------------------------------------------


# ---- rankings and top lists -------------------------------------------------

def account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.account_ranking(ledger(spark, folder, BY_ACCOUNT))


def spending_group_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.spending_group_ranking(ledger(spark, folder, BY_ACCOUNT))


def period_account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.period_account_ranking(ledger(spark, folder, BY_ACCOUNT))


def spending_change_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return changes.spending_change_by_account(ledger(spark, folder, BY_ACCOUNT))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_categories(ledger(spark, folder, BY_ACCOUNT))


def distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.distinct_accounts(ledger(spark, folder, BY_ACCOUNT))


def accounts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.accounts_by_group(ledger(spark, folder, BY_ACCOUNT))


def top_accounts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_accounts_by_group(ledger(spark, folder, BY_ACCOUNT))


# ---- merchants and search -----------------------------------------------------


def search_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_transactions(ledger(spark, folder, BY_DESCRIPTION), SEARCH_TERM)


def search_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_accounts(ledger(spark, folder, BY_DESCRIPTION), ACCOUNT_SEARCH_TERM)


def search_accounts_batch(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_accounts_batch(_stored(spark, folder, BY_DESCRIPTION, views.SPENDING_CATEGORIES), _tables(spark, folder).searches())


def search_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_top_accounts(_stored(spark, folder, BY_DESCRIPTION, views.SPENDING_CATEGORIES), _tables(spark, folder).searches())


# ---- breakdowns -------------------------------------------------------------


# ---- insights and reports ---------------------------------------------------

def category_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_correlation(ledger(spark, folder, BY_ACCOUNT))


def overspending(spark: SparkSession, folder: str) -> DataFrame:
    return insights.overspending(_summary(spark, folder))


def expense_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return insights.expense_concentration(ledger(spark, folder, BY_ACCOUNT))


def annual_trends(spark: SparkSession, folder: str) -> DataFrame:
    return insights.annual_trends(_facts(spark, folder))


def year_end_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.year_end_forecast(_summary(spark, folder))


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.category_suggestions(ledger(spark, folder, BY_DESCRIPTION))
