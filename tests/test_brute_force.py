"""Queries without reference SQL, checked against direct pandas computations.

The search batch matches Java regular expressions; the terms in the tables use
the part of the syntax Python's ``re`` shares with Java, so ``re`` is a fair
brute-force matcher here (terms it rejects are expected to be reported as
invalid).
"""

import re
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from conftest import data_dir
from ledgerlens.functions.parsing import WHITESPACE
from ledgerlens.operators import search
from ledgerlens.plans import queries as Q

SPENDING = {"EXPENSES": "general", "PAYMENTS": "payments", "UTILITIES": "utilities_insurance",
            "INSURANCE": "utilities_insurance"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def spending(spark, folder):
    df = Q.clean_ledger(spark, folder).toPandas()
    df = df[df.category.isin(list(SPENDING))].copy()
    df["spend_group"] = df.category.map(SPENDING)
    df["value"] = -df.amount
    df["year"] = pd.to_datetime(df.txn_date).dt.year
    df["month"] = pd.to_datetime(df.txn_date).dt.month
    return df


@pytest.fixture(scope="module")
def searches(spark, folder):
    df = Q._tables(spark, folder).searches().toPandas()
    df["pattern"] = df.term.fillna("").map(lambda t: t.strip(WHITESPACE).lower())
    return df


def _compile(pattern):
    try:
        return re.compile(pattern)
    except re.error:
        return None


def _matching(spending, s):
    rows = spending[spending.ledger_id == s.ledger_id]
    if pd.notna(s.year):
        rows = rows[rows.year == s.year]
        if s.month:
            rows = rows[rows.month == s.month]
    if s.pattern == "":
        return rows
    rx = _compile(s.pattern)
    mask = rows.description.map(lambda d: d is not None and rx.search(d.lower()) is not None)
    return rows.loc[mask.astype(bool)]


def test_search_accounts_batch(spark, folder, spending, searches):
    expected = set()
    groups = spending[spending.account.notna()].groupby(["ledger_id", "account"]).spend_group
    membership = {k: set(v) for k, v in groups}
    for s in searches.itertuples():
        if _compile(s.pattern) is None:
            expected.add((s.search_id, None, None, None, True))
            continue
        rows = _matching(spending, s)
        rows = rows[rows.account.notna()].sort_values(["upload_id", "line_no"])
        order = list(dict.fromkeys(rows.account))
        for rank, account in enumerate(order, 1):
            for group in membership[(s.ledger_id, account)]:
                expected.add((s.search_id, group, account, rank, False))
    got = {(r.search_id, r.spend_group, r.account, r.first_seen_rank, r.invalid_term)
           for r in Q.search_accounts_batch(spark, folder).collect()}
    assert got == expected


def test_search_top_accounts(spark, folder, spending, searches):
    expected = set()
    named = spending[spending.account.notna()]
    for s in searches.itertuples():
        if pd.isna(s.year) or _compile(s.pattern) is None:
            continue
        rows = _matching(spending, s)
        totals = rows[rows.account.notna()].groupby("account").value.sum()
        period = named[(named.ledger_id == s.ledger_id) & (named.year == s.year) & ((named.month == s.month) | (s.month == 0))]
        for rank, (account, total) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            for group in set(period[period.account == account].spend_group):
                expected.add((s.search_id, s.ledger_id, group, account, rank, total))
    got = [tuple(r) for r in Q.search_top_accounts(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_an_empty_search_finds_the_top_accounts_of_the_period(spark, folder):
    top = Q.top_accounts_by_group(spark, folder)
    periods = top.select("ledger_id", "year", "month").distinct().selectExpr(
        "xxhash64(ledger_id, year, month) search_id", "ledger_id", "' ' term", "year", "month")
    got = search.search_top_accounts(Q.ledger(spark, folder), periods).join(periods.select("search_id", "year", "month"), "search_id")
    assert sorted(got.select(*top.columns).collect()) == sorted(top.collect())


def test_a_large_ledger_is_matched_in_parts(spark, folder, monkeypatch):
    whole = sorted(Q.search_top_accounts(spark, folder).collect())
    monkeypatch.setattr(search, "ROWS", 30)
    assert sorted(Q.search_top_accounts(spark, folder).collect()) == whole


def _money(value):
    rounded = Decimal(str(value)).quantize(Decimal("1"), rounding=ROUND_HALF_EVEN)
    return f"${int(rounded):,}"


def _plain(value, places, pattern="{:,}"):
    return pattern.format(Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN) + 0)
