"""What a corrected upload changed against the version of the file it replaced.

Two versions are compared as bags of transactions: order and line numbers don't
matter, repeats do. Every line of a file with several versions counts +1 in the
comparison in which its version is the later one and -1 where it is the earlier
one, so one aggregation of the transactions' fields gives all differences, and
unchanged transactions cancel out without any join between versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import distinct_lines, parse_lines, to_clean
from ledgerlens.operators.summary import MONEY, measure_condition, measure_value


def replaced_versions(uploads: DataFrame) -> DataFrame:
    """Every upload that has an earlier version of its file, and the last one before it."""
    versions = Window.partitionBy("ledger_id", "file_name").orderBy("uploaded_at", "upload_id")
    return (uploads.select("ledger_id", "upload_id", F.lag("upload_id").over(versions).alias("replaced_upload_id"))
            .filter(F.col("replaced_upload_id").isNotNull()))


def upload_corrections(lines: DataFrame, uploads: DataFrame, strip_currency: bool = True) -> DataFrame:
    """Per corrected upload and month: transactions removed and added, and the effect on
    the month's income and spending.

    A changed transaction is one removed and one added. Months in which nothing
    changed have no row; a version without valid lines removes all that came before.
    """
    pairs = replaced_versions(uploads).withColumnRenamed("upload_id", "later_id")
    sides = pairs.select("later_id", F.explode(F.array(
        F.struct(F.col("later_id").alias("upload_id"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_upload_id").alias("upload_id"), F.lit(-1).alias("sign")))).alias("s")).select("later_id", "s.*")
    compared = lines.drop("received_at").join(sides.select("upload_id").distinct(), "upload_id", "left_semi")
    rows = to_clean(parse_lines(distinct_lines(compared), strip_currency)).join(sides, "upload_id")
    different = (rows.groupBy("later_id", "txn_date", "category", "account", "description", "amount", "memo")
                 .agg(F.sum("sign").alias("n")).filter("n != 0"))

    def effect(measure: str):
        return F.coalesce(F.sum(F.when(measure_condition(measure), measure_value(measure) * F.col("n"))), F.lit(0)).cast(MONEY)

    months = (different.groupBy("later_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
              .agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.sum(F.greatest("n", F.lit(0))).alias("added"),
                   effect("income").alias("income_change"), effect("spending").alias("spending_change")))
    return months.join(pairs, "later_id").select(F.col("later_id").alias("upload_id"), "replaced_upload_id", "ledger_id", "year", "month",
                                                 "removed", "added", "income_change", "spending_change")
