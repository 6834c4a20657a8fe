"""Period facts: years, last months, year-to-date figures and balance snapshots.

Everything here reads the monthly summary. ``year_facts`` folds it into one
row per ledger and year that carries, for every measure, the twelve monthly
sums and row counts as fixed-size arrays, the year's total and row count and
its last month with rows -- plus the same facts for the previous calendar
year, fetched with a one-year range window. Every KPI period (month 0 for the
whole year, 1-12 for a month) is then a projection of that row: previous
months, previous-year cut-offs and snapshot months become array lookups, not
joins. The arrays are built with conditional sums, so the aggregate stays a
map-side-combining hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.summary import MEASURES, MONEY, zero_money

MONTHS = range(1, 13)
FACT_MEASURES = tuple(MEASURES)


def _arr(measure: str) -> str:
    return f"{measure}_by_month"


def _rows_arr(measure: str) -> str:
    return f"{measure}_rows_by_month"


def _all_rows() -> Column:
    """Rows of any category (payments are part of spending, so not added)."""
    return (F.col("income_rows") + F.col("spending_rows") + F.col("debt_rows")
            + F.col("cash_rows") + F.col("other_rows"))


def _month_slots(column: str, dtype: str) -> Column:
    """Aggregate: a 12-slot array of ``column`` summed per month (0 when absent).

    Written as one SQL expression: the 12 conditional sums are plain
    aggregate buffers, so the whole year-facts aggregate stays a hash
    aggregate that combines map-side.
    """
    slots = ", ".join(f"cast(coalesce(sum(if(month = {k}, {column}, null)), 0) as {dtype})"
                      for k in MONTHS)
    return F.expr(f"array({slots})")


def year_facts(summary: DataFrame) -> DataFrame:
    """One row per ledger and year with any row, with this and last year's facts.

    Columns per measure ``m``: ``m_total``, ``m_rows``, ``m_last`` (last month
    with rows, null if none), ``m_by_month`` and ``m_rows_by_month`` (12-slot
    arrays), and the same under ``prev.`` for year - 1 (null struct when the
    ledger has no rows that year). Also ``is_first`` and ``is_latest``.
    """
    aggs = []
    for m in FACT_MEASURES:
        rows = F.col(f"{m}_rows")
        aggs += [
            F.sum(m).cast(MONEY).alias(f"{m}_total"),
            F.sum(rows).alias(f"{m}_rows"),
            F.max(F.when(rows > 0, F.col("month"))).alias(f"{m}_last"),
            _month_slots(m, MONEY).alias(_arr(m)),
            _month_slots(f"{m}_rows", "bigint").alias(_rows_arr(m)),
        ]
    aggs.append(F.sum(_all_rows()).alias("all_rows"))
    aggs.append(F.max("month").alias("all_last"))
    facts = summary.groupBy("ledger_id", "year").agg(*aggs)

    fact_cols = [c for c in facts.columns if c not in ("ledger_id", "year")]
    ledger_w = Window.partitionBy("ledger_id")
    prev_w = ledger_w.orderBy("year").rangeBetween(-1, -1)
    return facts.select(
        "*",
        F.first(F.struct(*fact_cols)).over(prev_w).alias("prev"),
        (F.col("year") == F.min("year").over(ledger_w)).alias("is_first"),
        (F.col("year") == F.max("year").over(ledger_w)).alias("is_latest"))


def period_frame(facts: DataFrame) -> DataFrame:
    """The period spine: each fact row repeated for months 0 (whole year) to 12."""
    return facts.select("*", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("month"))


# ---- lookups used by the KPI operators ------------------------------------

def month_value(measure: str, month: Column, prefix: str = "") -> Column:
    """The measure's sum in ``month`` (1-12) of this year, or of ``prev.``."""
    return F.element_at(F.col(f"{prefix}{_arr(measure)}"), month)


def month_rows(measure: str, month: Column, prefix: str = "") -> Column:
    return F.element_at(F.col(f"{prefix}{_rows_arr(measure)}"), month)


def sum_through(measure: str, month: Column, prefix: str = "") -> Column:
    """The measure's sum over months 1..``month`` of this year (or ``prev.``)."""
    return F.aggregate(F.slice(F.col(f"{prefix}{_arr(measure)}"), 1, month),
                       zero_money(), lambda acc, x: (acc + x).cast(MONEY))


def previous_month_value(measure: str) -> Column:
    """Sum in the previous calendar month; January looks at December of year - 1."""
    month = F.col("month")
    return F.when(month > 1, month_value(measure, month - 1)).otherwise(
        F.coalesce(month_value(measure, F.lit(12), "prev."), zero_money()))


def previous_month_rows(measure: str) -> Column:
    month = F.col("month")
    return F.when(month > 1, month_rows(measure, month - 1)).otherwise(
        F.coalesce(month_rows(measure, F.lit(12), "prev."), F.lit(0)))


def prev_year_has(measure: str) -> Column:
    return F.coalesce(F.col(f"prev.{measure}_rows"), F.lit(0)) > 0


# ---- period operators -----------------------------------------------------

def available_years(summary: DataFrame) -> DataFrame:
    """Years with any clean row per ledger, first and latest flagged."""
    years = summary.select("ledger_id", "year").distinct()
    w = Window.partitionBy("ledger_id")
    return years.select(
        "ledger_id", "year",
        (F.col("year") == F.min("year").over(w)).alias("is_first"),
        (F.col("year") == F.max("year").over(w)).alias("is_latest"))


def latest_month(summary: DataFrame) -> DataFrame:
    """Last month with rows in each year, for all rows and for each measure."""
    all_rows = _all_rows()
    measures = {"all": all_rows, "income": F.col("income_rows"),
                "spending": F.col("spending_rows"), "debt": F.col("debt_rows"),
                "cash": F.col("cash_rows")}
    per_year = summary.groupBy("ledger_id", "year").agg(
        *[F.max(F.when(rows > 0, F.col("month"))).alias(name)
          for name, rows in measures.items()])
    stacked = per_year.select(
        "ledger_id", "year",
        F.explode(F.array(*[F.struct(F.lit(name).alias("measure"),
                                     F.col(name).alias("last_month"))
                            for name in measures])).alias("m"))
    return (stacked.select("ledger_id", "year", "m.measure", "m.last_month")
            .filter(F.col("last_month").isNotNull()))


def ytd_totals(facts: DataFrame) -> DataFrame:
    """Year total and monthly average of income and spending.

    The divisor is the measure's last month with rows when the year is the
    ledger's latest year (any category), otherwise 12.
    """
    per_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_total").alias("total"),
                 F.col(f"{m}_rows").alias("rows"), F.col(f"{m}_last").alias("last_month"))
        for m in ("income", "spending")])
    rows = (facts.select("ledger_id", "year", "is_latest", F.explode(per_measure).alias("m"))
            .filter(F.col("m.rows") > 0))
    divisor = F.when(F.col("is_latest"), F.col("m.last_month")).otherwise(F.lit(12))
    return rows.select(
        "ledger_id", "m.measure", "year", "m.total", "m.last_month",
        divisor.cast("int").alias("divisor"),
        (F.col("m.total").cast("double") / divisor).alias("monthly_average"))


def balance_snapshot(facts: DataFrame) -> DataFrame:
    """Debt and cash balance per month with snapshots, and per year at its last one.

    Balances are not carried forward: a month's balance is the sum of all of
    its rows of the measure. The year row (month 0) takes the balance and row
    count of the year's last month with rows, named in ``snapshot_month``.
    """
    per_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(_arr(m)).alias("balances"),
                 F.col(_rows_arr(m)).alias("counts"), F.col(f"{m}_last").alias("last"))
        for m in ("debt", "cash")])
    measures = facts.select("ledger_id", "year", F.explode(per_measure).alias("m"))
    # Months 1-12, plus month 0 pointing at the last month with rows.
    periods = F.transform(F.sequence(F.lit(0), F.lit(12)), lambda k: F.struct(
        k.alias("month"), F.when(k == 0, F.col("m.last")).otherwise(k).alias("snapshot_month")))
    rows = measures.select("ledger_id", "year", "m", F.explode(periods).alias("p"))
    snap = F.col("p.snapshot_month")
    return (rows.filter(snap.isNotNull() & (F.element_at("m.counts", snap) > 0))
            .select("ledger_id", F.col("m.measure").alias("measure"), "year",
                    F.col("p.month").alias("month"), snap.alias("snapshot_month"),
                    F.element_at("m.balances", snap).alias("balance"),
                    F.element_at("m.counts", snap).alias("rows")))


def basis_label() -> Column:
    """'YTD' for the latest year, 'Last Year' for other years, 'Last Month' for months."""
    return (F.when(F.col("month") > 0, "Last Month")
            .when(F.col("is_latest"), "YTD")
            .otherwise("Last Year"))


def comparison_basis(periods: DataFrame) -> DataFrame:
    """What each period's change is measured against."""
    return periods.select("ledger_id", "year", "month", basis_label().alias("basis"))
