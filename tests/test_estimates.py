"""Estimates are measured on rows whose answer is known but hidden from them."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import forecasts, suggestions, summary
from ledgerlens.operators.summary import KNOWN_CATEGORIES
from ledgerlens.plans import queries as Q


@pytest.fixture(scope="module")
def ledger(spark):
    return Q.ledger(spark, data_dir("sf0.001")).cache()


def test_hidden_categories_are_found_again(ledger):
    hidden = F.pmod(F.xxhash64("upload_id", "line_no"), F.lit(10)) == 0
    known = F.col("category").isin(*KNOWN_CATEGORIES)
    rows = suggestions.category_suggestions(ledger.withColumn("category", F.when(~(hidden & known), F.col("category"))))
    assert rows.filter("suggested_category is null").count() == 0
    truth = ledger.filter(hidden & known).select("upload_id", "line_no", F.col("category").alias("truth"))
    assert rows.join(truth, ["upload_id", "line_no"]).agg(F.avg((F.col("truth") == F.col("suggested_category")).cast("int"))).first()[0] > 0.95


def test_suggestions_cover_unknown_categories_only(ledger):
    rows = suggestions.category_suggestions(ledger).select("upload_id", "line_no")
    expected = ledger.filter(F.col("category").isNull() | ~F.col("category").isin(*KNOWN_CATEGORIES)).select("upload_id", "line_no")
    assert expected.count() and sorted(rows.collect()) == sorted(expected.collect())
    none = ledger.filter("category is null").limit(3)
    assert [r.suggested_category for r in suggestions.category_suggestions(none).collect()] == [None] * none.count()


def test_forecasts_beat_extrapolation_and_ignore_the_future(ledger):
    months = summary.monthly_summary(ledger)
    rows = forecasts.year_end_forecast(months)
    actual = months.groupBy("ledger_id", "year").agg(F.sum("income").alias("income"), F.sum("spending").alias("spending"))
    truth = F.when(F.col("measure") == "income", F.col("income")).otherwise(F.col("spending")).cast("double")
    plain = F.col("to_date").cast("double") * 12 / F.col("month")
    for r in rows.join(actual, ["ledger_id", "year"]).groupBy("measure").agg(
            F.sum(F.abs(F.col("forecast") - truth)).alias("ours"), F.sum(F.abs(plain - truth)).alias("plain")).collect():
        assert r.ours < 0.9 * r.plain
    early = forecasts.year_end_forecast(months.filter("year < 2021 or (year = 2021 and month <= 5)"))
    assert sorted(early.collect()) == sorted(rows.filter("year < 2021 or (year = 2021 and month <= 5)").collect())
