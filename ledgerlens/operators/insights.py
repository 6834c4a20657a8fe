"""Longer-range analyses of a ledger: correlations, overspending, concentration
and year-over-year trends. All start from monthly or yearly aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators import periods as P
from ledgerlens.operators.summary import MONEY
from ledgerlens.operators.views import EXPENSES, category_view, spending_rows

# Monthly account totals.
CELL = "decimal(20,2)"
TOP_PAIRS = 5
TOP_ACCOUNTS = 3
OVERSPENDING_YEARS = 4
RANK_DECIMALS = 12


# Accounts of one ledger that a task correlates with as many others.
ACCOUNT_BLOCK = 500


def category_correlation(ledger: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Most positively and most negatively correlated pairs of expense accounts.

    Each EXPENSES account of a ledger has a monthly series over the months in
    which the ledger has such rows, 0 where the account has none; pairs with
    a constant series are left out.

    Spark sums the rows to monthly cells and folds each account's into one series.
    A ledger's accounts are dealt to blocks, and every two blocks are one matrix
    product in a task of their own, so no task holds all accounts of a large ledger.
    Only the first and last k pairs of each product leave its task, and the best of
    these are the ledger's.
    """
    decimals = RANK_DECIMALS

    # Defined here so it travels to the Python workers by value.
    def best_pairs(batch: pa.Table) -> pa.Table:
        month, lengths = np.concatenate(batch["at"].to_numpy()), [len(x) for x in batch["at"].to_numpy()]
        months = batch["months"][0].as_py()
        series = np.zeros((len(batch), months))
        series[np.repeat(np.arange(len(batch)), lengths), month] = np.concatenate(batch["x"].to_numpy())
        series -= series.mean(axis=1, keepdims=True)  # centred first, which keeps r accurate
        series /= np.sqrt((series ** 2).sum(axis=1, keepdims=True))
        names, own = batch["account"].to_numpy().astype(str), batch["own"].to_numpy()
        order = np.argsort(names)
        names, own, series = names[order], own[order], series[order]
        r = np.clip(series @ series.T, -1.0, 1.0)
        a, b = np.nonzero(np.triu((own[:, None] != own) | (batch["i"][0] == batch["j"][0]), 1))
        # Pairs that correlate equally (often exactly +1 or -1) differ in the last bits
        # and must fall to the order of names instead.
        rounded, chosen = np.round(r[a, b], decimals), set()
        for key in (-rounded, rounded):
            chosen.update(np.lexsort((b, a, key))[:k].tolist())
        found = np.array(sorted(chosen), np.int64)
        return pa.table({"ledger_id": pa.array(np.repeat(batch["ledger_id"][0].as_py(), len(found)), pa.int64()), "account_a": pa.array(names[a[found]], pa.string()),
                         "account_b": pa.array(names[b[found]], pa.string()), "correlation": pa.array(r[a[found], b[found]], pa.float64()),
                         "rounded": pa.array(rounded[found], pa.float64()), "months": pa.array(np.repeat(months, len(found)), pa.int64())})

    ledger_w = Window.partitionBy("ledger_id")
    cells = (category_view(ledger, EXPENSES).filter(F.col("account").isNotNull())
             .groupBy("ledger_id", F.trunc("txn_date", "month").alias("month"), "account")
             .agg(F.sum("value").cast(CELL).alias("x")))
    at = F.dense_rank().over(ledger_w.orderBy("month")) - 1
    series = (cells.withColumn("at", at).withColumn("months", F.max("at").over(ledger_w) + 1)
              .groupBy("ledger_id", "account", "months")
              .agg(F.collect_list("at").alias("at"), F.collect_list(F.col("x").cast("double")).alias("x"),
                   F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
              # A month without rows counts as 0, so a varying series has it or two amounts.
              .filter((F.col("low") != F.col("high")) | ((F.col("n") < F.col("months")) & (F.col("low") != 0))))
    blocks = F.ceil(F.count("*").over(ledger_w) / ACCOUNT_BLOCK).cast("int")
    dealt = (series.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("account"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("ledger_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "account", "months", "at", "x"))
    pairs = dealt.groupBy("ledger_id", "i", "j").applyInArrow(
        best_pairs, "ledger_id long, account_a string, account_b string, correlation double, rounded double, months long")
    placed = pairs.select("*", *[F.row_number().over(ledger_w.orderBy(order, "account_a", "account_b")).alias(direction)
                                 for direction, order in (("positive", F.desc("rounded")), ("negative", F.asc("rounded")))])
    ranks = F.explode(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(d).cast("int").alias("rank")) for d in ("positive", "negative")]))
    return (placed.select("*", ranks.alias("r")).filter(F.col("r.rank") <= k)
            .select("ledger_id", "r.direction", "r.rank", "account_a", "account_b", "correlation", "months"))


def overspending(summary: DataFrame, years: int = OVERSPENDING_YEARS) -> DataFrame:
    """Average monthly spending against income over a ledger's last ``years`` years.

    Months counted are those in the window where income or spending has rows;
    a missing side counts 0.
    """
    with_last = summary.withColumn("last_year",
                                   F.max("year").over(Window.partitionBy("ledger_id")))
    active = with_last.filter((F.col("year") >= F.col("last_year") - (years - 1))
                              & ((F.col("income_rows") > 0) | (F.col("spending_rows") > 0)))
    agg = active.groupBy("ledger_id", "last_year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("income").alias("income"), F.sum("spending").alias("spending"))
    return agg.select(
        "ledger_id", (F.col("last_year") - (years - 1)).cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"), "months",
        (F.col("income").cast("double") / F.col("months")).alias("avg_income"),
        (F.col("spending").cast("double") / F.col("months")).alias("avg_spending"),
        (F.col("spending") > F.col("income")).alias("overspending"))


def expense_concentration(ledger: DataFrame, k: int = TOP_ACCOUNTS) -> DataFrame:
    """Share of each month's spending taken by the ledger's k largest accounts.

    Accounts are ranked by all-time spending across groups (null excluded,
    ties by name); the month's spending includes rows without an account.
    Ranking uses windows over the month-account totals, so they are
    computed once.
    """
    monthly = (spending_rows(ledger)
               .groupBy("ledger_id", F.year("txn_date").alias("year"),
                        F.month("txn_date").alias("month"), "account")
               .agg(F.sum("value").cast(MONEY).alias("total")))
    overall = F.sum("total").over(Window.partitionBy("ledger_id", "account"))
    ranked = monthly.withColumn("overall", overall).withColumn(
        "account_rank",
        F.when(F.col("account").isNotNull(),
               F.dense_rank().over(Window.partitionBy("ledger_id").orderBy(
                   F.col("account").isNull(), F.col("overall").desc(), F.col("account")))))
    zero = F.lit(0).cast(MONEY)
    per_month = ranked.groupBy("ledger_id", "year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("account_rank") <= k, F.col("total"))), zero).cast(MONEY)
        .alias("top_spending"),
        F.sum("total").cast(MONEY).alias("spending"))
    return per_month.select(
        "ledger_id", "year", "month", "top_spending", "spending",
        F.when(F.col("spending") != 0,
               F.col("top_spending").cast("double") / F.col("spending").cast("double"))
        .alias("share"))


def _slope(figure: Column, w) -> Column:
    return F.regr_slope(figure.cast("double"), F.col("year").cast("double")).over(w)


def annual_trends(facts: DataFrame) -> DataFrame:
    """Year-by-year income, spending, year-end debt and cash-to-debt per ledger,
    with the change on the previous year and the slope across years."""
    cash_m = P.month_value("cash", F.col("cash_last"))
    debt_m = P.month_value("debt", F.col("cash_last"))
    cash_debt = F.when((F.col("cash_rows") > 0) & (F.col("debt_rows") > 0) & (debt_m != 0),
                       cash_m.cast("double") / debt_m.cast("double"))
    debt = F.when(F.col("debt_rows") > 0, P.month_value("debt", F.col("debt_last")))
    prev_debt = F.when(F.col("prev.debt_rows") > 0,
                       P.month_value("debt", F.col("prev.debt_last"), "prev."))
    base = facts.select(
        "ledger_id", "year",
        F.col("income_total").alias("income"), F.col("spending_total").alias("spending"),
        debt.cast(MONEY).alias("debt"), cash_debt.alias("cash_debt_ratio"),
        (F.col("income_total") - F.col("prev.income_total")).cast(MONEY).alias("income_change"),
        (F.col("spending_total") - F.col("prev.spending_total")).cast(MONEY)
        .alias("spending_change"),
        (debt - prev_debt).cast(MONEY).alias("debt_change"))
    w = Window.partitionBy("ledger_id")
    return base.select(
        "ledger_id", "year", "income", "spending", "debt", "cash_debt_ratio",
        "income_change", "spending_change", "debt_change",
        _slope(F.col("income"), w).alias("income_slope"),
        _slope(F.col("spending"), w).alias("spending_slope"),
        _slope(F.col("debt"), w).alias("debt_slope"))
