"""Which accounts drove a year's change in spending.

A year is compared with the same months of the year before: those up to the year's
last month with spending, whichever account it was on. Spending is summed to months
and accounts first; every such sum then counts in its own year and, if its month is
within the cut-off, as the past of the next. The windows that find the neighbouring
years hold a ledger's month-and-account sums, never its transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.summary import MONEY, zero_money
from ledgerlens.operators.views import spending_rows


def spending_change_by_account(ledger: DataFrame) -> DataFrame:
    """Every account's spending in a year, in the same months of the year before, and the change.

    Years whose previous year has no spending are left out. An account with spending
    in only one of the two counts 0 in the other; rows without an account form one
    account, ranked last among equal changes.
    """
    cells = (spending_rows(ledger).groupBy("ledger_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), "account")
             .agg(F.sum("value").cast(MONEY).alias("total")))
    years = Window.partitionBy("ledger_id").orderBy("year")
    seen = cells.select("*", F.max("month").over(years.rangeBetween(-1, -1)).isNotNull().alias("has_previous"),
                        F.max("month").over(years.rangeBetween(1, 1)).alias("next_last_month"))
    now = F.when(F.col("has_previous"), F.struct("year", F.col("total").alias("spending"), zero_money().alias("prev_spending")))
    later = F.when(F.col("month") <= F.col("next_last_month"),
                   F.struct((F.col("year") + 1).alias("year"), zero_money().alias("spending"), F.col("total").alias("prev_spending")))
    counted = seen.select("ledger_id", "account", F.explode(F.array(now, later)).alias("c")).filter(F.col("c").isNotNull())
    totals = (counted.groupBy("ledger_id", F.col("c.year").alias("year"), "account")
              .agg(F.sum("c.spending").cast(MONEY).alias("spending"), F.sum("c.prev_spending").cast(MONEY).alias("prev_spending"))
              .withColumn("change", (F.col("spending") - F.col("prev_spending")).cast(MONEY)))
    largest = Window.partitionBy("ledger_id", "year").orderBy(F.col("change").desc(), F.col("account").asc_nulls_last())
    return totals.withColumn("change_rank", F.row_number().over(largest).cast("int"))
