"""Hand-checked answers on the golden ledger."""

from decimal import Decimal

import pytest

from golden import golden_tables
from ledgerlens.operators import (cleaning, periods, rankings,
                                  search, summary, views)


@pytest.fixture(scope="module")
def ledger(spark):
    lines, uploads = golden_tables(spark)
    return cleaning.clean_ledger(lines, uploads).cache()


@pytest.fixture(scope="module")
def frame(ledger):
    return periods.period_frame(periods.year_facts(summary.monthly_summary(ledger))).cache()


def by_period(df, *cols):
    return {(r.year, r.month): tuple(r[c] for c in cols) for r in df.collect()}


def test_clean_ledger_keeps_29_rows(ledger):
    assert ledger.count() == 29


def test_latest_month_is_true_month(ledger):
    rows = periods.latest_month(summary.monthly_summary(ledger)).collect()
    got = {(r.year, r.measure): r.last_month for r in rows}
    assert got[(2024, "all")] == 3
    assert got[(2024, "income")] == 2


def test_search_accounts(ledger):
    rows = search.search_accounts(ledger, "fresh").collect()
    assert {(r.spend_group, r.account) for r in rows} == {("general", "Groceries"),
                                                          ("general", "Dining")}


def test_top_categories(ledger):
    rows = (rankings.top_categories(ledger).filter("year = 2024 AND month = 0")
            .orderBy("rank").collect())
    assert [(r.account, float(r.total), r.share_pct) for r in rows] == [
        ("Mortgage", 3600.0, 51.4), ("Auto", 2750.0, 39.3), ("Groceries", 300.0, 4.3),
        ("Electric", 160.0, 2.3), ("Shopping", 150.0, 2.1)]


def test_top_accounts_by_group(ledger):
    rows = rankings.top_accounts_by_group(ledger).filter("year = 2024 AND month = 0").collect()
    assert {(r.spend_group, r.account) for r in rows} == {
        ("payments", "Mortgage"), ("utilities_insurance", "Auto"),
        ("utilities_insurance", "Electric"), ("general", "Auto"), ("general", "Groceries"),
        ("general", "Shopping")}


def test_reported_values_are_positive_for_spending_and_debt(ledger):
    assert {r.value for r in views.category_view(ledger, "DEBT").filter("txn_date = '2024-02-29'").collect()} == {15000, 1100, -100}
    both = views.union_categories(ledger, ["INCOME", "UTILITIES"]).filter("year(txn_date) = 2024 and month(txn_date) = 2")
    assert sorted(r.value for r in both.collect()) == [160, 200, 5000]
