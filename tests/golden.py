"""A small hand-checked ledger: 31 CSV lines of one household, two invalid.

The rows are made up for the tests. Expected answers were worked out by hand
from the rules each operator documents.
"""

import datetime as dt

from pyspark.sql import types as T

GOLDEN_LINES = [
    ("2023-01-15", "INCOME", "Salary", "Employer", "4,000.00", None),
    ("2023-02-15", "INCOME", "Salary", "Employer", "4,000.00", None),
    ("2023-12-15", "INCOME", "Salary", "Employer", "4,000.00", None),
    ("2023-01-03", "PAYMENTS", "Mortgage", None, "-1,500.00", None),
    ("2023-02-10", "EXPENSES", "Groceries", "Fresh Mart 12", "-500.00", None),
    ("2023-12-20", "EXPENSES", "Shopping", "AMAZON.COM", "-1,000.00", "gifts"),
    ("2023-02-28", "DEBT", "Mortgage", None, "-20,000.00", None),
    ("2023-12-31", "DEBT", "Mortgage", None, "-18,000.00", None),
    ("2023-02-28", "CASH_ON_HAND", "Checking", None, "3,000.00", None),
    ("2023-12-31", "CASH_ON_HAND", "Checking", None, "9,000.00", None),
    ("2024-01-15", "INCOME", "Salary", "Employer", "5,000.00", None),
    ("2024-02-15", "INCOME", "Salary", "Employer", "5,000.00", None),
    ("2024-02-29", "INCOME", "Interest", "Bank", "200.00", "leap day"),
    ("2024-01-03", "PAYMENTS", "Mortgage", None, "-1,800.00", "january"),
    ("2024-02-03", "PAYMENTS", "Mortgage", None, "-1,800.00", "february"),
    ("2024-02-05", "EXPENSES", "Shopping", "AMZN Mktp", "-120.00", None),
    ("2024-02-06", "EXPENSES", "Shopping", "Amazon.com", "-80.00", None),
    ("2024-02-07", "EXPENSES", "Shopping", "AMZN Mktp", "50.00", "refund"),
    ("2024-02-10", "EXPENSES", "Groceries", "Fresh Mart 12", "-300.00", None),
    ("2024-02-10", "EXPENSES", "Dining", "Freshly Cafe", "-40.00", None),
    ("2024-02-12", "UTILITIES", "Electric", "City Power", "-160.00", None),
    ("2024-02-20", "INSURANCE", "Auto", "Safe Co", "-100.00", None),
    ("2024-03-02", "EXPENSES", "Auto", "BP Gas 7", "-2,650.00", "repair"),
    ("2024-02-29", "DEBT", "Mortgage", None, "-15,000.00", None),
    ("2024-02-29", "DEBT", "Card", None, "-1,100.00", None),
    ("2024-02-29", "DEBT", "Store Card", None, "100.00", "in credit"),
    ("2024-02-29", "CASH_ON_HAND", "Checking", None, "8,000.00", None),
    ("2024-03-31", "CASH_ON_HAND", "Checking", None, "7,200.00", None),
    ("2024-02-11", "TRANSFER", "Checking", "To savings", "-500.00", None),
    ("not a date", "EXPENSES", "Groceries", "Fresh Mart 12", "-10.00", None),
    ("2024-02-12", "EXPENSES", "Groceries", "Fresh Mart 12", "abc", None),
]

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("ledger_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("date_raw", T.StringType()), T.StructField("category_raw", T.StringType()),
    T.StructField("account_raw", T.StringType()), T.StructField("description_raw", T.StringType()),
    T.StructField("amount_raw", T.StringType()), T.StructField("memo_raw", T.StringType()),
])
UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("ledger_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("header_line", T.StringType()), T.StructField("declared_rows", T.IntegerType()),
])
HEADER = ("Date,Category,Sub-Category (Account),Description (Transaction Detail),Amount,"
          "Note / Comment / Memo")
ARRIVED = dt.datetime(2024, 4, 2, 12, 0, 0)


def line_rows(lines, upload_id=1, ledger_id=0, first_line=1):
    return [(upload_id, first_line + i, ledger_id, ARRIVED + dt.timedelta(seconds=i), *fields)
            for i, fields in enumerate(lines)]


def golden_tables(spark):
    lines = spark.createDataFrame(line_rows(GOLDEN_LINES), LINE_SCHEMA)
    uploads = spark.createDataFrame(
        [(1, 0, "golden.csv", ARRIVED, HEADER, len(GOLDEN_LINES))], UPLOAD_SCHEMA)
    return lines, uploads
