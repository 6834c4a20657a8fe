"""The nightly build: from raw uploads to every table that the dashboard's pages read.

A build writes all its tables into a folder of its own, checks them and only then adds
one row to the list of published builds. Readers take the tables of the newest row, so
they see all tables of one build or all of the one before, and a build that fails a
check changes nothing for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import breakdowns, cleaning, merchants, overview, periods, rankings, report, summary, transactions, trends
from ledgerlens.operators.views import SPENDING_CATEGORIES
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import LedgerTables

# Tables made from the clean ledger, and from the periods of its monthly summary.
FROM_LEDGER: dict[str, Callable[[DataFrame], DataFrame]] = {
    "balance_composition": overview.balance_composition,
    "period_account_ranking": rankings.period_account_ranking,
    "top_categories": rankings.top_categories,
    "top_transactions": transactions.top_transactions,
    "top_merchants": lambda ledger: merchants.top_merchants(merchants.merchant_summary(ledger)),
    "income_breakdown": breakdowns.income_breakdown,
    "expense_breakdown": breakdowns.expense_breakdown,
}
FROM_PERIODS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "period_overview": report.period_overview,
    "income_overview": overview.income_overview,
    "expense_overview": overview.expense_overview,
    "debt_overview": overview.debt_overview,
    "cash_overview": overview.cash_overview,
}
TABLES = ("clean_ledger", "rejected_lines", "monthly_summary", "income_vs_expenses", *FROM_PERIODS, *FROM_LEDGER)
PUBLISHED = "build string, built_at timestamp"


class CheckFailed(Exception):
    """A build's tables contradict each other or its input."""


def published_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A table of the build published last; the clean ledger also has its partition column, the year."""
    builds = spark.read.schema(PUBLISHED).parquet(f"{output_dir}/published")
    build = builds.orderBy(F.desc("built_at"), F.desc("build")).first().build
    return spark.read.parquet(f"{output_dir}/{build}/{name}")


def _write_tables(spark: SparkSession, input_dir: str, folder: str) -> None:
    t = LedgerTables(spark, input_dir)

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cleaning.write_ledger(cleaning.clean_ledger(t.lines(), t.uploads()), f"{folder}/clean_ledger")
    ledger = spark.read.parquet(f"{folder}/clean_ledger")
    written("rejected_lines", cleaning.rejected_lines(t.lines(), t.uploads()))
    months = written("monthly_summary", summary.monthly_summary(ledger))
    written("income_vs_expenses", trends.trends_of_summary(months))
    frame = periods.period_frame(written("year_facts", periods.year_facts(months)))
    for name, make in FROM_PERIODS.items():
        written(name, make(frame))
    for name, make in FROM_LEDGER.items():
        written(name, make(ledger))


def _check_lines(spark: SparkSession, input_dir: str, folder: str) -> None:
    """Clean and rejected lines together are the distinct lines of the current uploads, each once."""
    t = LedgerTables(spark, input_dir)
    current = cleaning.current_uploads(t.uploads()).select("upload_id")
    expected = t.lines().select(*cleaning.LINE_KEY).join(current, "upload_id", "left_semi").distinct()
    got = reduce(DataFrame.union, [spark.read.parquet(f"{folder}/{name}").select(*cleaning.LINE_KEY) for name in ("clean_ledger", "rejected_lines")])
    figures = [F.count("*"), F.sum(F.xxhash64(*cleaning.LINE_KEY).cast("decimal(38,0)"))]
    if expected.agg(*figures).first() != got.agg(*figures).first():
        raise CheckFailed("clean and rejected lines are not the lines of the current uploads")


def _check_money(spark: SparkSession, folder: str) -> None:
    """Income and spending add up to the same in the ledger, its months and each grain of the trends."""
    ledger, months, series = (spark.read.parquet(f"{folder}/{name}") for name in ("clean_ledger", "monthly_summary", "income_vs_expenses"))
    spent = F.when(F.col("category").isin(*SPENDING_CATEGORIES), -F.col("amount"))
    totals = [rows.agg(F.coalesce(F.sum(income), F.lit(0)), F.coalesce(F.sum(spending), F.lit(0))).first() for rows, income, spending in (
        (ledger, F.when(F.col("category") == "INCOME", F.col("amount")), spent), (months, "income", "spending"),
        (series.filter("grain = 'month'"), "income", "spending"), (series.filter("grain = 'year'"), "income", "spending"))]
    if any(tuple(t) != tuple(totals[0]) for t in totals):
        raise CheckFailed(f"income and spending differ between tables: {totals}")


def build_dashboard(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write, check and publish all tables; returns ``table_name``, ``rows`` and ``ledgers`` of each.

    ``CheckFailed`` is raised, and nothing published, if a check fails.
    """
    build = f"build-{uuid.uuid4().hex}"
    _write_tables(spark, input_dir, f"{output_dir}/{build}")
    _check_lines(spark, input_dir, f"{output_dir}/{build}")
    _check_money(spark, f"{output_dir}/{build}")
    spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("built_at")).write.mode("append").parquet(f"{output_dir}/published")
    sizes = [spark.read.parquet(f"{output_dir}/{build}/{name}").agg(F.count("*").alias("rows"), F.count_distinct("ledger_id").alias("ledgers"))
             .select(F.lit(name).alias("table_name"), "rows", "ledgers") for name in TABLES]
    return reduce(DataFrame.union, sizes)


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One build into a new folder."""
    return build_dashboard(spark, folder, work_dir(spark, "dashboard"))
