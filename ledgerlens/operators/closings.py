"""Activity after a ledger was closed.

A ledger may have a closing date on record and any number of notices that name
one. All of them shrink to one row per ledger before the transactions are read, so
a transaction meets at most one row and appears once however many notices came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closing_dates(households: DataFrame, notices: DataFrame) -> DataFrame:
    """Per ledger with a closing date: the earliest of all, and the one on record (null without)."""
    recorded = households.select("ledger_id", "closed_on", F.col("closed_on").alias("household_closed_on"))
    named = notices.select("ledger_id", "closed_on", F.lit(None).cast("date").alias("household_closed_on"))
    return (recorded.unionByName(named).filter(F.col("closed_on").isNotNull()).groupBy("ledger_id")
            .agg(F.min("closed_on").alias("closed_on"), F.min("household_closed_on").alias("household_closed_on")))


def closed_ledger_activity(ledger: DataFrame, households: DataFrame, notices: DataFrame) -> DataFrame:
    """Transactions dated after at least one closing date of their ledger.

    The closing date itself still counts as open. ``after_household_close`` tells
    whether the date on record has passed too.
    """
    late = ledger.join(closing_dates(households, notices), "ledger_id").filter(F.col("txn_date") > F.col("closed_on"))
    return late.select("upload_id", "line_no", "ledger_id", "txn_date", "closed_on",
                       F.coalesce(F.col("txn_date") > F.col("household_closed_on"), F.lit(False)).alias("after_household_close"),
                       "category", "account", "amount")
