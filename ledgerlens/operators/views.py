"""Category views, sign normalisation, filters and calendar columns.

Ledger amounts are signed as exported: ``INCOME`` and ``CASH_ON_HAND`` are
stored positive; ``EXPENSES``, ``PAYMENTS``, ``UTILITIES``, ``INSURANCE`` and
``DEBT`` negative. Reported values flip the negative categories, so spending
and debt read positive and a refund reduces spending. Categories match exactly
(case and spaces count); any other category feeds no measure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCOME = "INCOME"
EXPENSES = "EXPENSES"
PAYMENTS = "PAYMENTS"
UTILITIES = "UTILITIES"
INSURANCE = "INSURANCE"
DEBT = "DEBT"
CASH_ON_HAND = "CASH_ON_HAND"

# The four spending categories and the group each belongs to.
SPENDING_CATEGORIES = (EXPENSES, PAYMENTS, UTILITIES, INSURANCE)
SPEND_GROUPS = {PAYMENTS: "payments", UTILITIES: "utilities_insurance",
                INSURANCE: "utilities_insurance", EXPENSES: "general"}
# Categories whose reported value is minus the stored amount.
NEGATED_CATEGORIES = (EXPENSES, PAYMENTS, UTILITIES, INSURANCE, DEBT)


def spend_group(category: Column | None = None) -> Column:
    category = F.col("category") if category is None else category
    return (F.when(category == PAYMENTS, "payments")
            .when(category.isin(UTILITIES, INSURANCE), "utilities_insurance")
            .when(category == EXPENSES, "general"))


def signed_value(category: Column | None = None,
                 amount: Column | None = None) -> Column:
    category = F.col("category") if category is None else category
    amount = F.col("amount") if amount is None else amount
    return F.when(category.isin(*NEGATED_CATEGORIES), -amount).otherwise(amount)


def normalize_signs(ledger: DataFrame) -> DataFrame:
    """Add ``value``: the amount with spending and debt flipped positive."""
    return ledger.withColumn("value", signed_value())


def category_view(ledger: DataFrame, category: str) -> DataFrame:
    """Rows of one category, with ``value``."""
    return normalize_signs(ledger.filter(F.col("category") == category))


def union_categories(ledger: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Rows of several categories (one scan; the category views are disjoint)."""
    return normalize_signs(ledger.filter(F.col("category").isin(*categories)))


def spending_rows(ledger: DataFrame) -> DataFrame:
    """Spending rows with ``value`` and ``spend_group``; all ledger columns kept."""
    return union_categories(ledger, SPENDING_CATEGORIES).withColumn("spend_group", spend_group())


def spending_view(ledger: DataFrame) -> DataFrame:
    """Spending rows of the clean ledger with their positive value and group."""
    return spending_rows(ledger).select(
        "upload_id", "line_no", "ledger_id", "txn_date", "category",
        "spend_group", "account", "description", "value")


# Stored clean ledgers are partitioned by this column, the year of the transaction.
YEAR_PARTITION = "txn_year"


def _between(ledger: DataFrame, start: dt.date, end: dt.date) -> Column:
    """Dates from ``start`` up to but not including ``end``, which lie in one year.

    Half-open date ranges reach a Parquet scan as pushed filters, unlike
    year(txn_date) = y. A partitioned table skips all other years.
    """
    within = (F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(end))
    return (F.col(YEAR_PARTITION) == start.year) & within if YEAR_PARTITION in ledger.columns else within


def _year_range(ledger: DataFrame, year: int) -> Column:
    return _between(ledger, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def filter_years(ledger: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Rows of a set of calendar years; ``None`` keeps all, an empty set none."""
    if years is None:
        return ledger
    years = sorted(set(int(y) for y in years))
    if not years:
        return ledger.filter(F.lit(False))
    condition = _year_range(ledger, years[0])
    for year in years[1:]:
        condition = condition | _year_range(ledger, year)
    return ledger.filter(condition)


def filter_period(ledger: DataFrame, year: int, month: int = 0) -> DataFrame:
    """Rows of one year (``month=0``) or of one month of it."""
    if not month:
        return ledger.filter(_year_range(ledger, year))
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return ledger.filter(_between(ledger, start, end))


def filter_accounts(spending: DataFrame, payments: Iterable[str] = (),
                    utilities_insurance: Iterable[str] = (),
                    general: Iterable[str] = ()) -> DataFrame:
    """Spending rows whose account is selected in any of the three groups.

    The selections are pooled into one set of names, so a name picked in one
    group matches rows of every group. An empty set keeps nothing.
    """
    names = sorted(set(payments) | set(utilities_insurance) | set(general))
    if not names:
        return spending.filter(F.lit(False))
    return spending.filter(F.col("account").isin(*names))


def with_period_keys(df: DataFrame) -> DataFrame:
    """Each row twice: under its month (``month`` 1-12) and its whole year (0).

    Aggregating the result gives month and year totals in one pass over the
    rows, instead of a second aggregation over the first one's output (which
    Spark would plan as a second read of everything upstream).
    """
    return (df.withColumn("year", F.year("txn_date"))
            .withColumn("month", F.explode(F.array(F.month("txn_date"), F.lit(0)))))


def by_ledger_year(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the rows, with ``year`` and ``month``, dealt by ledger and year.

    What is then counted or ranked within a period needs no further shuffle. One year of
    a ledger is a small share of all rows, however large the ledger.
    """
    return (rows.select("ledger_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), *columns)
            .repartition("ledger_id", "year"))


def with_year_rows(months: DataFrame) -> DataFrame:
    """Each monthly row also under month 0, its year: for partial results that merge into years."""
    return months.withColumn("month", F.explode(F.array("month", F.lit(0))))


MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def with_calendar(ledger: DataFrame) -> DataFrame:
    """Calendar columns of each transaction: year, month, day, month bounds, names."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    month = F.month("txn_date")
    return ledger.select(
        "upload_id", "line_no", "ledger_id", "txn_date",
        F.year("txn_date").alias("year"),
        month.alias("month"),
        F.dayofmonth("txn_date").alias("day"),
        F.trunc("txn_date", "month").alias("month_start"),
        F.last_day("txn_date").alias("month_end"),
        F.element_at(names, month).alias("month_name"),
        F.substring(F.element_at(names, month), 1, 3).alias("month_abbr"))
