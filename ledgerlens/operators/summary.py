"""The monthly summary: the reduced table every overview and ratio reads.

One row per ``(ledger_id, year, month)`` holding, for each measure, the sum
and the number of rows behind it. The counts separate "no rows" from "sums
to zero", which the KPI guards need. Months that hold only other categories
are kept (with ``other_rows``) because they still make a year available.

Measures: income (INCOME), spending (minus EXPENSES, PAYMENTS, UTILITIES and
INSURANCE), payments (minus PAYMENTS), debt (minus DEBT, owed is positive) and
cash (CASH_ON_HAND).

The aggregate combines map-side, so the shuffle carries at most one partial
row per ledger-month per task, however large a ledger is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.views import (CASH_ON_HAND, DEBT, INCOME, PAYMENTS,
                                        SPENDING_CATEGORIES)

MONEY = "decimal(28,2)"

# measure name -> (categories, sign applied to the stored amount)
MEASURES = {
    "income": ((INCOME,), 1),
    "spending": (SPENDING_CATEGORIES, -1),
    "payments": ((PAYMENTS,), -1),
    "debt": ((DEBT,), -1),
    "cash": ((CASH_ON_HAND,), 1),
}
KNOWN_CATEGORIES = tuple(sorted({INCOME, DEBT, CASH_ON_HAND, *SPENDING_CATEGORIES}))

SUMMARY_COLUMNS = ["ledger_id", "year", "month", "income", "spending", "payments",
                   "debt", "cash", "income_rows", "spending_rows", "payments_rows",
                   "debt_rows", "cash_rows", "other_rows"]


def measure_condition(measure: str) -> Column:
    categories, _ = MEASURES[measure]
    return F.col("category").isin(*categories)


def measure_value(measure: str) -> Column:
    _, sign = MEASURES[measure]
    return F.col("amount") if sign > 0 else -F.col("amount")


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def monthly_summary(ledger: DataFrame, keys: Sequence[str] = ("ledger_id",)) -> DataFrame:
    """Sums and row counts per ledger -- or other ``keys`` -- year and month for each measure."""
    sums = [F.coalesce(F.sum(F.when(measure_condition(m), measure_value(m))),
                       zero_money()).cast(MONEY).alias(m) for m in MEASURES]
    counts = [F.count_if(measure_condition(m)).alias(f"{m}_rows") for m in MEASURES]
    other = F.count_if(F.col("category").isNull()
                       | ~F.col("category").isin(*KNOWN_CATEGORIES)).alias("other_rows")
    return (ledger
            .groupBy(*keys, F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
            .agg(*sums, *counts, other)
            .select(*[k for k in keys if k != "ledger_id"], *SUMMARY_COLUMNS))


def add_up_months(months: DataFrame) -> DataFrame:
    """The monthly summary from those of its parts, such as single uploads."""
    return (months.groupBy("ledger_id", "year", "month")
            .agg(*[F.sum(m).cast(MONEY).alias(m) for m in MEASURES],
                 *[F.sum(c).alias(c) for c in SUMMARY_COLUMNS if c.endswith("_rows")]))


def period_totals(summary: DataFrame) -> DataFrame:
    """Income and spending totals and row counts per month and per year (month 0).

    A row exists where the measure has at least one row in the period. Each
    summary row is keyed by its month and by its year and summed once.
    """
    measures = F.array(
        F.struct(F.lit("income").alias("measure"), F.col("income").alias("total"),
                 F.col("income_rows").alias("rows")),
        F.struct(F.lit("spending").alias("measure"), F.col("spending").alias("total"),
                 F.col("spending_rows").alias("rows")))
    keyed = (summary.select("ledger_id", "year",
                            F.explode(F.array("month", F.lit(0))).alias("month"),
                            F.explode(measures).alias("m"))
             .filter(F.col("m.rows") > 0))
    return (keyed.groupBy("ledger_id", F.col("m.measure").alias("measure"), "year", "month")
            .agg(F.sum("m.total").cast(MONEY).alias("total"), F.sum("m.rows").alias("rows"))
            .select("ledger_id", "measure", "year", "month", "total", "rows"))
