"""Account rankings, top categories and group membership.

Every ranking aggregates first -- to one row per ledger, period and account --
and only then numbers the accounts with a window over ``(ledger, period)``.
The windows therefore hold one row per account, never raw transactions, and
a ledger with a third of all rows costs no more here than its account list.
Ties are broken by account name in code-point order, so ranks are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import rounded_percent
from ledgerlens.operators.summary import MONEY
from ledgerlens.operators.views import (INCOME, SPENDING_CATEGORIES, by_ledger_year, spend_group, spending_rows,
                                        with_period_keys, with_year_rows)

TOP_K = 5


def rank_by_total(df: DataFrame, keys: list[str], rank_name: str = "rank") -> DataFrame:
    """Number accounts 1, 2, ... per ``keys`` by total descending, then name."""
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc(), F.col("account").asc())
    return df.withColumn(rank_name, F.row_number().over(w).cast("int"))


def account_ranking(ledger: DataFrame) -> DataFrame:
    """All-time ranking of income accounts and of spending accounts per ledger."""
    cat = F.col("category")
    rows = ledger.filter(F.col("account").isNotNull()
                         & cat.isin(INCOME, *SPENDING_CATEGORIES))
    measure = F.when(cat == INCOME, "income").otherwise("spending")
    value = F.when(cat == INCOME, F.col("amount")).otherwise(-F.col("amount"))
    totals = (rows.groupBy("ledger_id", measure.alias("measure"), "account")
              .agg(F.sum(value).cast(MONEY).alias("total")))
    return rank_by_total(totals, ["ledger_id", "measure"]).select(
        "ledger_id", "measure", "account", "total", "rank")


def spending_group_ranking(ledger: DataFrame) -> DataFrame:
    """All-time ranking of accounts inside each spending group."""
    rows = spending_rows(ledger).filter(F.col("account").isNotNull())
    totals = (rows.groupBy("ledger_id", "spend_group", "account")
              .agg(F.sum("value").cast(MONEY).alias("total")))
    return rank_by_total(totals, ["ledger_id", "spend_group"]).select(
        "ledger_id", "spend_group", "account", "total", "rank")


def period_account_totals(ledger: DataFrame) -> DataFrame:
    """Per ledger, period (months 1-12 and month 0) , measure group and account
    (null kept): total and rows. ``group`` is 'income' or the spending group."""
    cat = F.col("category")
    rows = with_period_keys(ledger.filter(cat.isin(INCOME, *SPENDING_CATEGORIES)))
    group = F.when(cat == INCOME, "income").otherwise(spend_group())
    value = F.when(cat == INCOME, F.col("amount")).otherwise(-F.col("amount"))
    return (rows.groupBy("ledger_id", "year", "month", group.alias("group"), "account")
            .agg(F.sum(value).cast(MONEY).alias("total"),
                 F.count(F.lit(1)).alias("rows")))


def period_account_ranking(ledger: DataFrame) -> DataFrame:
    """Per ledger and period, accounts ranked within income, each spending group
    and all spending together -- the summary page's account choices."""
    cat = F.col("category")
    rows = with_year_rows(by_ledger_year(ledger.filter(F.col("account").isNotNull() & cat.isin(INCOME, *SPENDING_CATEGORIES)),
                                         "category", "account", "amount"))
    # A spending row counts for its group and for all spending.
    measures = F.when(cat == INCOME, F.array(F.lit("income"))).otherwise(
        F.array(spend_group(), F.lit("spending")))
    value = F.when(cat == INCOME, F.col("amount")).otherwise(-F.col("amount"))
    totals = (rows.select("ledger_id", "year", "month", "account", value.alias("value"),
                          F.explode(measures).alias("measure"))
              .groupBy("ledger_id", "measure", "year", "month", "account")
              .agg(F.sum("value").cast(MONEY).alias("total")))
    return rank_by_total(totals, ["ledger_id", "measure", "year", "month"]).select(
        "ledger_id", "measure", "year", "month", "account", "total", "rank")


def spending_account_periods(ledger: DataFrame) -> DataFrame:
    """Spending per ledger, period (months and month 0) and account, null account kept."""
    rows = with_year_rows(by_ledger_year(spending_rows(ledger), "account", "value"))
    return (rows.groupBy("ledger_id", "year", "month", "account")
            .agg(F.sum("value").cast(MONEY).alias("total")))


def top_categories(ledger: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest spending accounts of every ledger and period with their share.

    The share is of all spending in the period (rows without an account
    included), as a percentage rounded to one decimal, halves to even.
    """
    totals = spending_account_periods(ledger)
    period_w = Window.partitionBy("ledger_id", "year", "month")
    with_total = totals.withColumn("period_total", F.sum("total").over(period_w))
    named = rank_by_total(with_total.filter(F.col("account").isNotNull()),
                          ["ledger_id", "year", "month"]).filter(F.col("rank") <= k)
    share = rounded_percent(F.col("total"), F.col("period_total"), 1).cast("double")
    return named.select("ledger_id", "year", "month", "rank", "account", "total",
                        share.alias("share_pct"))


def accounts_by_group(ledger: DataFrame) -> DataFrame:
    """Every spending group in which each account name occurs, per ledger."""
    return (spending_rows(ledger).filter(F.col("account").isNotNull())
            .select("ledger_id", "spend_group", "account").distinct())


def first_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``first`` row of each group in row order, as ``(upload_id, line_no)``.

    Each upload's first line is found by plain numbers, which needs no sorting of the
    rows; only these few are then compared as pairs.
    """
    return (rows.groupBy(*keys, "upload_id").agg(F.min("line_no").alias("line_no"))
            .groupBy(*keys).agg(F.min(F.struct("upload_id", "line_no")).alias("first")))


def distinct_accounts(ledger: DataFrame) -> DataFrame:
    """Distinct accounts per spending group in first-seen row order."""
    firsts = first_rows(spending_rows(ledger).filter(F.col("account").isNotNull()),
                        ["ledger_id", "spend_group", "account"])
    w = Window.partitionBy("ledger_id", "spend_group").orderBy("first")
    return firsts.select("ledger_id", "spend_group", "account",
                         F.col("first.upload_id").alias("first_upload_id"),
                         F.col("first.line_no").alias("first_line_no"),
                         F.row_number().over(w).cast("int").alias("seen_rank"))


def top_accounts_by_group(ledger: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest spending accounts of each period, listed under every group
    in which the name has rows that period."""
    by_group = (period_account_totals(ledger)
                .filter((F.col("group") != "income") & F.col("account").isNotNull()))
    period = ["ledger_id", "year", "month"]
    account_total = F.sum("total").over(Window.partitionBy(*period, "account"))
    ranked = by_group.withColumn("account_total", account_total).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*period).orderBy(
            F.col("account_total").desc(), F.col("account").asc())).cast("int"))
    return (ranked.filter((F.col("rank") <= k) & (F.col("rows") > 0))
            .select("ledger_id", "year", "month", F.col("group").alias("spend_group"),
                    "account", "rank"))
