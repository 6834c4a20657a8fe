"""Spending against monthly limits per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.summary import MONEY
from ledgerlens.operators.views import spending_rows


def budget_overruns(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Budgets exceeded, with the month, its whole spending and the first day above the limit.

    ``budgets`` has one row per ``ledger_id`` and ``account`` with its ``monthly_limit``.
    Names match exactly, across spending groups. Days count as a whole: a refund on the
    same day can keep a budget, a later one can't undo the overrun. Spending is summed
    to days first, so the running sum of a month has 31 rows at most.
    """
    days = (spending_rows(ledger).groupBy("ledger_id", "account", "txn_date").agg(F.sum("value").cast(MONEY).alias("value"))
            .join(budgets.select("ledger_id", "account", F.col("monthly_limit").cast(MONEY).alias("monthly_limit")), ["ledger_id", "account"])
            .withColumn("year", F.year("txn_date")).withColumn("month", F.month("txn_date")))
    so_far = F.sum("value").over(Window.partitionBy("ledger_id", "account", "year", "month").orderBy("txn_date"))
    return (days.withColumn("over", so_far > F.col("monthly_limit")).groupBy("ledger_id", "year", "month", "account", "monthly_limit")
            .agg(F.sum("value").cast(MONEY).alias("spent"), F.min(F.when(F.col("over"), F.col("txn_date"))).alias("exceeded_on"))
            .filter(F.col("exceeded_on").isNotNull()))
