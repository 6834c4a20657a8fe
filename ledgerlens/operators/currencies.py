"""Figures of many households together, never mixing currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import strip_ws
from ledgerlens.operators.overview import cash_parts, debt_parts, expense_parts, income_parts
from ledgerlens.operators.summary import MONEY
from ledgerlens.operators.views import spending_rows

OVERVIEWS = {"income": income_parts, "spending": lambda: expense_parts(signed=True), "debt": lambda: debt_parts(signed=True), "cash": cash_parts}


def household_currencies(households: DataFrame) -> DataFrame:
    """``ledger_id`` and ``currency``: upper-cased without surrounding white space, null if nothing is left."""
    code = F.upper(strip_ws(F.col("currency")))
    return households.groupBy("ledger_id").agg(F.min(F.when(code != "", code)).alias("currency"))


def household_currency_totals(periods: DataFrame, households: DataFrame) -> DataFrame:
    """The income, spending, debt and cash overviews added up over all ledgers of a currency.

    The comparison adds up only ledgers that have one, and ``compared_ledgers``
    counts them, so a ledger's first year doesn't look like growth. Spending and debt
    keep their sign: a refund or credit lowers the total.
    """
    measures = F.array(*[F.when(condition, F.struct(F.lit(name).alias("measure"), *[columns[c].cast(MONEY).alias(c) for c in ("total", "prev_total", "change")]))
                         for name, (condition, columns) in ((name, parts()) for name, parts in OVERVIEWS.items())])
    rows = periods.select("ledger_id", "year", "month", F.explode(measures).alias("m")).filter(F.col("m").isNotNull()).select("ledger_id", "year", "month", "m.*")
    compared = F.col("change").isNotNull()
    totals = (rows.join(household_currencies(households), "ledger_id", "left").groupBy("currency", "measure", "year", "month")
              .agg(F.count("*").alias("ledgers"), F.sum("total").cast(MONEY).alias("total"), F.count("change").alias("compared_ledgers"),
                   F.sum(F.when(compared, F.col("prev_total"))).cast(MONEY).alias("prev_total"), F.sum("change").cast(MONEY).alias("change")))
    return totals.withColumn("change_pct", F.when(F.col("prev_total") != 0, F.lit(100.0) * F.col("change").cast("double") / F.col("prev_total").cast("double")))


def household_comparison(ledger: DataFrame, households: DataFrame) -> DataFrame:
    """How a household's monthly spending on an account compares with all others of its currency.

    Spending per year and account is divided by the months in which the ledger spent
    anything. Households without a currency are left out. Equal amounts are counted
    before they are put in order, so a comparison holds one row per different amount,
    however many households there are.
    """
    months = (spending_rows(ledger).groupBy("ledger_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), "account")
              .agg(F.sum("value").cast(MONEY).alias("total")))
    # Each month counts once: on its first account.
    first = F.row_number().over(Window.partitionBy("ledger_id", "year", "month").orderBy("account")) == 1
    active = F.sum(F.when(F.col("first"), 1)).over(Window.partitionBy("ledger_id", "year"))
    spent = (months.withColumn("first", first).withColumn("months", active).filter(F.col("account").isNotNull())
             .groupBy("ledger_id", "year", "account", "months").agg(F.sum("total").cast(MONEY).alias("total"))
             .join(household_currencies(households).filter(F.col("currency").isNotNull()), "ledger_id")
             .select("ledger_id", "year", "account", "currency", F.round(F.col("total") / F.col("months"), 2).cast(MONEY).alias("monthly_spending")))
    compared = ["currency", "year", "account"]
    amounts = spent.groupBy(*compared, "monthly_spending").agg(F.count("*").alias("n"))
    every = Window.partitionBy(*compared)
    placed = amounts.select("*", F.sum("n").over(every).alias("households"), F.sum("n").over(every.orderBy("monthly_spending")).alias("through"))

    def at(place):
        return F.max(F.when((F.col("through") - F.col("n") < place) & (place <= F.col("through")), F.col("monthly_spending"))).over(every).cast("double")

    lower, upper = F.floor((F.col("households") + 1) / 2), F.floor(F.col("households") / 2) + 1
    figures = placed.select(*compared, "monthly_spending", "households", ((at(lower) + at(upper)) / 2).alias("median_spending"),
                            ((F.col("through") - F.col("n")) / F.col("households")).alias("lower_share"))
    return spent.join(figures, [*compared, "monthly_spending"]).select("ledger_id", "year", "account", "currency", "monthly_spending", "households",
                                                                     "median_spending", "lower_share")
