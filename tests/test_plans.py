"""Plan shape: no Python in the hot path, no cross products, pushed filters."""

import pytest

from conftest import data_dir
from ledgerlens.operators import cleaning, insights, views
from ledgerlens.plans import queries as Q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_moves_the_lines_once(spark):
    """Lines are shuffled by upload; the other two shuffles move uploads."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(Q.clean_ledger(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 3


def test_period_filter_skips_other_years_and_reaches_the_scan(spark, tmp_path):
    t = Q._tables(spark, data_dir("sf0.001"))
    path = str(tmp_path / "clean")
    cleaning.write_ledger(cleaning.clean_ledger(t.lines(), t.uploads()), path)
    stored = spark.read.parquet(path)
    for rows in (views.filter_period(stored, 2024, 2), views.filter_years(stored, [2024])):
        plan = plan_text(rows)
        assert "txn_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert "txn_date" in plan.split("PushedFilters")[1][:300]
        assert {r.txn_year for r in rows.select("txn_year").distinct().collect()} == {2024}


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    base = sorted(Q.monthly_summary(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(Q.monthly_summary(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_correlations_do_not_depend_on_the_block_size(spark, monkeypatch):
    folder = data_dir("sf0.001")
    whole = Q.category_correlation(spark, folder).orderBy("ledger_id", "direction", "rank").collect()
    monkeypatch.setattr(insights, "ACCOUNT_BLOCK", 3)
    parts = Q.category_correlation(spark, folder).orderBy("ledger_id", "direction", "rank").collect()
    assert [r[:5] + r[6:] for r in parts] == [r[:5] + r[6:] for r in whole]
    assert [r.correlation for r in parts] == pytest.approx([r.correlation for r in whole])


@pytest.mark.parametrize("name, unread", [("with_calendar", ["category_raw", "account_raw", "description_raw", "memo_raw"]),
                                          ("latest_month", ["account_raw", "description_raw", "memo_raw"]),
                                          ("closed_ledger_activity", ["description_raw", "memo_raw"]),
                                          ("category_suggestions", ["memo_raw"])])
def test_cleaning_reads_only_what_a_query_needs(spark, name, unread):
    plan = plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert [column for column in unread if column in plan] == []


@pytest.mark.parametrize("name, shuffles", [ ("period_account_ranking", 4), ("top_categories", 4)])
def test_later_steps_find_rows_where_the_first_left_them(spark, name, shuffles):
    """Three shuffles clean the lines; a breakdown reads them twice in its plan."""
    plan = plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= shuffles


@pytest.mark.parametrize("name", ["search_accounts_batch", "search_top_accounts"])
def test_logged_searches_clean_the_lines_once(spark, name):
    """What they look up several times is a stored clean ledger."""
    assert "date_raw" not in plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
