"""End-of-year estimates from what is known at the end of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.summary import MONEY

# Months whose average stands for each month still to come.
RECENT_MONTHS = 24


def year_end_forecast(summary: DataFrame, recent: int = RECENT_MONTHS) -> DataFrame:
    """Income and spending of the whole year, estimated at the end of each month but December.

    The months to come are expected at the average of the last ``recent`` calendar
    months, or of all since the ledger's first if there are fewer; a month without rows
    counts 0. Two years hold every yearly payment twice, which makes a far better guess
    than stretching the current year. Nothing later than the month has any influence.
    """
    number = F.col("year") * 12 + F.col("month")
    known = Window.partitionBy("ledger_id").orderBy(number)
    this_year = Window.partitionBy("ledger_id", "year").orderBy("month")
    months = F.least(F.lit(recent), number - F.min(number).over(known) + 1)
    measures = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.sum(m).over(this_year).cast(MONEY).alias("to_date"),
        (F.sum(m).over(known.rangeBetween(1 - recent, 0)).cast("double") / months).alias("average")) for m in ("income", "spending")])
    rows = summary.select("ledger_id", "year", "month", measures.alias("measures")).filter("month < 12")
    return (rows.select("ledger_id", "year", "month", F.explode("measures").alias("m"))
            .select("ledger_id", "year", "month", "m.measure", "m.to_date",
                    (F.col("m.to_date").cast("double") + (12 - F.col("month")) * F.col("m.average")).alias("forecast")))
