"""Reading the raw upload tables from a folder of Parquet files.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``ledger_uploads`` -- one row per uploaded CSV export;
* ``ledger_lines``   -- one row per CSV data line, fields still raw text;
* ``households``     -- one row per ledger;
* ``search_terms``   -- one row per logged merchant search;
* ``closing_notices`` -- one row per notice that a ledger closes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns each consumer needs; selecting them up front keeps the Parquet scan
# narrow (the raw memo and description columns are the bulk of the bytes).
LINE_COLUMNS = ("upload_id", "line_no", "ledger_id", "received_at", "date_raw",
                "category_raw", "account_raw", "description_raw", "amount_raw",
                "memo_raw")
UPLOAD_COLUMNS = ("upload_id", "ledger_id", "file_name", "uploaded_at",
                  "header_line", "declared_rows")
SEARCH_COLUMNS = ("search_id", "ledger_id", "searched_at", "term", "year", "month")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LedgerTables:
    """The raw tables of one table folder, read lazily."""

    spark: SparkSession
    folder: str

    def lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ledger_lines").select(*LINE_COLUMNS)

    def uploads(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ledger_uploads").select(*UPLOAD_COLUMNS)

    def households(self) -> DataFrame:
        return read_table(self.spark, self.folder, "households")

    def closing_notices(self) -> DataFrame:
        return read_table(self.spark, self.folder, "closing_notices")

    def searches(self) -> DataFrame:
        return read_table(self.spark, self.folder, "search_terms").select(*SEARCH_COLUMNS)
