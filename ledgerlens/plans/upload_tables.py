"""The clean ledger and its monthly summary, kept current as uploads arrive.

Three append-only Parquet tables under one folder hold everything:

* ``lines``   -- the parsed lines of every applied upload, valid or not;
* ``months``  -- the monthly sums of each upload's own valid lines;
* ``applied`` -- the uploads applied so far, each with the batch that wrote its rows.

A batch adds rows for its own uploads and touches nothing else. Which version of a
file counts is decided when the tables are read, by joining the current uploads, so a
corrected export replaces the earlier one as soon as it is listed as applied, and an
older one that arrives late changes nothing. The list is written last: rows of a batch
that stopped before are not listed and never read, and its uploads are applied anew by
the next attempt. Uploads that are listed already are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import (current_uploads, distinct_lines, parse_lines, to_clean,
                                           to_rejected)
from ledgerlens.operators.summary import SUMMARY_COLUMNS, add_up_months, monthly_summary

APPLIED = "upload_id long, ledger_id long, file_name string, uploaded_at timestamp, batch string"


def applied_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The uploads applied so far, and the batch that holds each one's rows."""
    return spark.read.schema(APPLIED).parquet(f"{root}/applied")


def apply_uploads(spark: SparkSession, root: str, uploads: DataFrame, lines: DataFrame) -> None:
    """Add uploads with their lines; ``lines`` may hold those of other uploads too."""
    spark.createDataFrame([], APPLIED).write.mode("ignore").parquet(f"{root}/applied")
    new = (uploads.select("upload_id", "ledger_id", "file_name", "uploaded_at")
           .join(applied_uploads(spark, root), "upload_id", "left_anti"))
    if new.isEmpty():
        return
    batch = f"b-{uuid.uuid4().hex}"
    own = lines.drop("received_at").join(new.select("upload_id"), "upload_id", "left_semi")
    parse_lines(distinct_lines(own)).write.parquet(f"{root}/lines/batch={batch}")
    written = spark.read.parquet(f"{root}/lines/batch={batch}")
    monthly_summary(to_clean(written), ["upload_id", "ledger_id"]).write.parquet(f"{root}/months/batch={batch}")
    new.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{root}/applied")


def _current(spark: SparkSession, root: str, table: str) -> DataFrame:
    applied = applied_uploads(spark, root)
    current = applied.join(current_uploads(applied).select("upload_id"), "upload_id", "left_semi")
    return spark.read.parquet(f"{root}/{table}").join(current.select("upload_id", "batch"), ["upload_id", "batch"], "left_semi")


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger of all uploads applied so far."""
    return to_clean(_current(spark, root, "lines"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of current uploads that the clean ledger drops, with the reason."""
    return to_rejected(_current(spark, root, "lines"))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary, added up from the current uploads' own months."""
    return add_up_months(_current(spark, root, "months")).select(*SUMMARY_COLUMNS)
