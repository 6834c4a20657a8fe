"""Laws that hold whatever the data: rollups add up and ledgers are independent."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from golden import GOLDEN_LINES, HEADER, LINE_SCHEMA, UPLOAD_SCHEMA, line_rows
from ledgerlens.operators import (closings, corrections,
                                  rankings, summary)
from ledgerlens.plans import queries as Q


@pytest.fixture(scope="module")
def ledger(spark):
    return Q.ledger(spark, data_dir("sf0.001"))


def test_months_add_up_to_the_year(ledger):
    totals = summary.period_totals(summary.monthly_summary(ledger)).collect()
    years, months = {}, defaultdict(lambda: [0, 0])
    for r in totals:
        key = (r.ledger_id, r.measure, r.year)
        if r.month == 0:
            years[key] = (r.total, r.rows)
        else:
            months[key][0] += r.total
            months[key][1] += r.rows
    assert years and {k: tuple(v) for k, v in months.items()} == years


def test_groups_add_up_to_spending(ledger):
    rows = rankings.period_account_ranking(ledger).filter("measure != 'income'").collect()
    groups, spending = defaultdict(int), {}
    for r in rows:
        key = (r.ledger_id, r.year, r.month, r.account)
        if r.measure == "spending":
            spending[key] = r.total
        else:
            groups[key] += r.total
    assert spending and dict(groups) == spending


def test_adding_ledgers_leaves_others_unchanged(ledger):
    ids = [r.ledger_id for r in ledger.select("ledger_id").distinct().collect()]
    some = sorted(ids)[: max(1, len(ids) // 3)]
    alone = summary.monthly_summary(ledger.filter(F.col("ledger_id").isin(some)))
    together = summary.monthly_summary(ledger).filter(F.col("ledger_id").isin(some))
    assert sorted(alone.collect()) == sorted(together.collect())


def _corrections(spark, *versions):
    """Corrections of one file whose versions have these lines, in that order."""
    lines = [row for k, version in enumerate(versions, 1) for row in line_rows(version, upload_id=k)]
    uploads = [(k, 0, "a.csv", dt.datetime(2024, 1, k), HEADER, 0) for k in range(1, len(versions) + 1)]
    rows = corrections.upload_corrections(spark.createDataFrame([*lines, *lines[:1]], LINE_SCHEMA), spark.createDataFrame(uploads, UPLOAD_SCHEMA))
    return sorted(tuple(r) for r in rows.collect())


def test_corrections_count_repeats_and_ignore_order(spark):
    coffee, rent, pay = (("2024-02-05", "EXPENSES", "Dining", None, "-4.00", None), ("2024-02-01", "PAYMENTS", "Rent", "x", "-900", None),
                         ("2024-03-01", "INCOME", "Salary", "x", "2,000.00", None))
    assert _corrections(spark, [coffee] * 3 + [rent], [rent, coffee]) == [(2, 1, 0, 2024, 2, 2, 0, Decimal(0), Decimal(-8))]
    assert _corrections(spark, [coffee, rent, pay], [pay, rent, coffee]) == []
    dearer = (*rent[:4], "-950", None)
    assert _corrections(spark, [rent], [dearer, pay], []) == [
        (2, 1, 0, 2024, 2, 1, 1, Decimal(0), Decimal(50)), (2, 1, 0, 2024, 3, 0, 1, Decimal(2000), Decimal(0)),
        (3, 2, 0, 2024, 2, 1, 0, Decimal(0), Decimal(-950)), (3, 2, 0, 2024, 3, 1, 0, Decimal(-2000), Decimal(0))]
    assert _corrections(spark, GOLDEN_LINES) == []


def test_a_later_closing_notice_changes_nothing(spark, ledger):
    folder = data_dir("sf0.001")
    t = Q._tables(spark, folder)
    before = sorted(Q.closed_ledger_activity(spark, folder).collect())
    later = t.closing_notices().withColumn("closed_on", F.col("closed_on") + 1)
    after = closings.closed_ledger_activity(ledger, t.households(), t.closing_notices().union(later))
    assert before and sorted(after.collect()) == before
