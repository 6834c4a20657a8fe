"""Edge cases of the field parsers and description rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlens.functions.parsing import parse_amount, parse_ledger_date


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("2024-02-05", dt.date(2024, 2, 5)),
    (" 2024-02-05", dt.date(2024, 2, 5)),
    ("2024-02-05 13:45:10", dt.date(2024, 2, 5)),
    ("2/5/2024", dt.date(2024, 2, 5)),
    ("12/31/2017", dt.date(2017, 12, 31)),
    ("02/05/2024", dt.date(2024, 2, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None), ("2024-02-30", None), ("13/13/2021", None), ("2/5/24", None),
    ("0000-00-00", None), ("not a date", None), ("TBD", None), ("", None), (None, None),
    ("2024-02-05 24:00:00", None), ("2024-2-5", None), ("N/A", None),
])
def test_dates(spark, text, expected):
    assert one(spark, parse_ledger_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("-$1,200.50", Decimal("-1200.50")), ("4,000.00", Decimal("4000.00")),
    (" -10.76 ", Decimal("-10.76")), ("1e3", Decimal("1000.00")),
    ("1.005", Decimal("1.01")), ("-10.045", Decimal("-10.05")), ("-10", Decimal("-10.00")),
    ("(45.00)", None), ("inf", None), ("NaN", None), ("abc", None), ("--5.00", None),
    ("", None), ("$", None), ("-", None), ("1 200.00", None), ("12.3.4", None), (None, None),
])
def test_amounts(spark, text, expected):
    assert one(spark, parse_amount, text) == expected


def test_dollar_sign_kept_invalid_when_not_stripped(spark):
    assert one(spark, lambda c: parse_amount(c, strip_currency=False), "-$1,200.50") is None
    assert one(spark, lambda c: parse_amount(c, strip_currency=False), "-1,200.50") == Decimal(
        "-1200.50")
