"""Categories for transactions that no measure counts because theirs is missing or unknown.

Transactions with a known category teach which one goes with an account, the beginning
of a description and the sign of the amount. A transaction takes the commonest category
of those that agree with it in all three; if there are none, of those that agree in
less, down to all transactions. Both sides are reduced to their different combinations
before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import strip_ws
from ledgerlens.functions.text import MERCHANT_PREFIX_LEN
from ledgerlens.operators.summary import KNOWN_CATEGORIES

SIGNS = ["account_name", "merchant", "described", "received"]
# What must agree, from the most telling to nothing at all.
LEVELS = (("account_name", "merchant", "received"), ("account_name", "described", "received"), ("account_name", "received"),
          ("merchant", "received"), ("described", "received"), ("received",), ())


def _with_signs(ledger: DataFrame) -> DataFrame:
    text = F.coalesce("description", F.lit(""))
    return (ledger.withColumn("account_name", F.coalesce(F.lower(strip_ws(F.col("account"))), F.lit("")))
            .withColumn("merchant", F.upper(F.substring(text, 1, MERCHANT_PREFIX_LEN)))
            .withColumn("described", (text != "").cast("string")).withColumn("received", (F.col("amount") > 0).cast("string")))


def _with_levels(signs: DataFrame) -> DataFrame:
    """Each combination once for every level, ``key`` holding the level and what must agree."""
    keys = F.array(*[F.array(F.lit(str(level)), *names) for level, names in enumerate(LEVELS)])
    return signs.select("*", F.posexplode(keys).alias("level", "key"))


def category_suggestions(ledger: DataFrame) -> DataFrame:
    """A known category for every transaction without one; null only if no transaction has one.

    Equally common categories go to the last by name.
    """
    rows = _with_signs(ledger)
    known = F.coalesce(F.col("category").isin(*KNOWN_CATEGORIES), F.lit(False))
    seen = rows.filter(known).groupBy(*SIGNS, "category").agg(F.count("*").alias("n"))
    commonest = (_with_levels(seen).groupBy("key", "category").agg(F.sum("n").alias("n"))
                 .groupBy("key").agg(F.max(F.struct("n", "category")).alias("best")))
    open_rows = rows.filter(~known)
    found = (_with_levels(open_rows.select(*SIGNS).distinct()).join(commonest, "key")
             .groupBy(*SIGNS).agg(F.min(F.struct("level", F.col("best.category").alias("category"))).alias("s")))
    return open_rows.join(found, SIGNS, "left").select("upload_id", "line_no", "ledger_id", "category", F.col("s.category").alias("suggested_category"))
