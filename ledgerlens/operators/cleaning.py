"""From raw upload lines to the clean ledger.

Every ledger is uploaded as CSV exports, usually one file per calendar year.
A file may be uploaded again later as a corrected export; the latest upload
of a ``(ledger_id, file_name)`` is the current version and the only one that
counts. Lines can also be delivered twice; a line is named by
``(upload_id, line_no)`` and its copies are identical.

Plan shape: lines are parsed and filtered where they are read, and only the columns
that are asked for are shuffled, once, by upload. Where an upload's lines come
together, they are checked against the current uploads and their copies dropped.
An upload is one exported file, so none holds a large share of all lines. Tasks
that read the raw table keep no lines: their memory doesn't follow a file's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_ledger_date
from ledgerlens.operators.views import YEAR_PARTITION

LINE_KEY = ["upload_id", "line_no"]

CLEAN_COLUMNS = ["ledger_id", "upload_id", "line_no", "txn_date", "category",
                 "account", "description", "amount", "memo"]
TEXT_COLUMNS = ("category", "account", "description", "memo")

# The six field names of a ledger export, as its header row spells them.
STANDARD_FIELDS = ("Date", "Category", "Sub-Category (Account)",
                   "Description (Transaction Detail)", "Amount",
                   "Note / Comment / Memo")


def current_uploads(uploads: DataFrame) -> DataFrame:
    """The current upload of each ``(ledger_id, file_name)``.

    Latest ``uploaded_at`` wins; equal times go to the larger ``upload_id``.
    An aggregate (not a window) so it combines map-side.
    """
    latest = (uploads.groupBy("ledger_id", "file_name")
              .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("latest")))
    return latest.select("ledger_id", "file_name",
                         F.col("latest.upload_id").alias("upload_id"))


def with_current_flag(uploads: DataFrame) -> DataFrame:
    """``uploads`` with ``is_current``: whether each is its file's current version.

    A window over each file's uploads (a handful of rows), so the upload
    table is read once.
    """
    latest = F.max(F.struct("uploaded_at", "upload_id")).over(
        Window.partitionBy("ledger_id", "file_name"))
    return uploads.withColumn("is_current", latest.upload_id == F.col("upload_id"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(upload_id, line_no)``: repeated deliveries dropped.

    A repeated delivery equals the first in every column, so whole rows are
    compared, which needs no sorting.
    """
    return lines.distinct()


def parse_lines(lines: DataFrame, strip_currency: bool = True) -> DataFrame:
    """Add ``txn_date`` and ``amount`` (null when the raw text is invalid)."""
    return (lines
            .withColumn("txn_date", parse_ledger_date(F.col("date_raw")))
            .withColumn("amount", parse_amount(F.col("amount_raw"), strip_currency)))


def current_rows(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Distinct rows of current uploads; ``rows`` hold the line key and whatever else is needed of a line."""
    current = current_uploads(uploads).select("upload_id").hint("shuffle_hash")
    return rows.join(current, "upload_id", "left_semi").distinct()


def _is_valid() -> Column:
    return F.col("txn_date").isNotNull() & F.col("amount").isNotNull()


def to_clean(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines in the clean-ledger schema."""
    return parsed.filter(_is_valid()).select(
        "ledger_id", "upload_id", "line_no", "txn_date",
        F.col("category_raw").alias("category"),
        F.col("account_raw").alias("account"),
        F.col("description_raw").alias("description"),
        "amount",
        F.col("memo_raw").alias("memo"))


def to_rejected(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines with the reason: 'date', 'amount' or 'both'."""
    bad_date = F.col("txn_date").isNull()
    bad_amount = F.col("amount").isNull()
    reason = (F.when(bad_date & bad_amount, "both")
              .when(bad_date, "date")
              .otherwise("amount"))
    return parsed.filter(~_is_valid()).select(
        "upload_id", "line_no", "ledger_id", reason.alias("reason"),
        "date_raw", "amount_raw")


def clean_ledger(lines: DataFrame, uploads: DataFrame, strip_currency: bool = True,
                 texts: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """The clean ledger: one typed row per valid line of each current upload.

    Columns: ledger_id, upload_id, line_no, txn_date, category, account,
    description, amount (decimal(18,2)), memo. Text fields are the raw values;
    ``texts`` names those to keep, so that a summary needn't move descriptions.
    Row order, where an operator needs it, is ``(upload_id, line_no)``.
    """
    unused = set(TEXT_COLUMNS) - set(texts)
    rows = to_clean(parse_lines(lines, strip_currency)).drop(*unused)
    return current_rows(rows, uploads).select(*[c for c in CLEAN_COLUMNS if c not in unused])


def write_ledger(clean: DataFrame, path: str) -> None:
    """Write a clean ledger as the table that all queries can read.

    It is partitioned by year, so queries about a period skip all other years, and
    sorted by ledger and date within files, so Parquet statistics let ledger filters
    skip row groups. Rows are written where cleaning left them, so that no line is
    moved a second time. ``path`` must be new.
    """
    (clean.withColumn(YEAR_PARTITION, F.year("txn_date"))
     .sortWithinPartitions(YEAR_PARTITION, "ledger_id", "txn_date")
     .write.partitionBy(YEAR_PARTITION).parquet(path))


def rejected_lines(lines: DataFrame, uploads: DataFrame,
                   strip_currency: bool = True) -> DataFrame:
    """Quarantine: distinct lines of current uploads that the clean ledger drops."""
    return current_rows(to_rejected(parse_lines(lines, strip_currency)), uploads)


def header_ok(header: Column) -> Column:
    """Whether a raw header row names the six standard fields, each once."""
    fields = F.split(F.regexp_replace(header, "^\ufeff", ""), ",", -1)
    expected = F.array(*[F.lit(name) for name in STANDARD_FIELDS])
    return ((F.size(fields) == len(STANDARD_FIELDS))
            & (F.size(F.array_distinct(fields)) == len(STANDARD_FIELDS))
            & (F.size(F.array_except(fields, expected)) == 0))


def upload_validation(lines: DataFrame, uploads: DataFrame,
                      strip_currency: bool = True) -> DataFrame:
    """Validation report, one row per upload (uploads with no lines included).

    received_rows counts distinct lines, repeated_deliveries the extra copies,
    valid_rows and rejected_rows the distinct lines passing or failing the
    date and amount rules -- for every upload, current or not.
    """
    # Copies of a line are identical, so each raw row can be checked first and
    # only fixed-width counts and flags aggregated (a hash aggregate that
    # combines map-side).
    checked = parse_lines(lines.select(*LINE_KEY, "date_raw", "amount_raw"), strip_currency)
    parsed = (checked.groupBy(*LINE_KEY)
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.max(_is_valid().cast("int")).alias("valid")))
    per_upload = parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.sum("copies").alias("deliveries"),
        F.sum("valid").alias("valid_rows"))
    report = (with_current_flag(uploads)
              .join(per_upload, "upload_id", "left"))
    received = F.coalesce("received_rows", F.lit(0)).cast("bigint")
    return report.select(
        "upload_id", "ledger_id", "file_name", "declared_rows",
        received.alias("received_rows"),
        (F.coalesce("deliveries", F.lit(0)) - received).cast("bigint")
        .alias("repeated_deliveries"),
        (F.col("declared_rows").cast("bigint") == received).alias("count_ok"),
        header_ok(F.col("header_line")).alias("header_ok"),
        "is_current",
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        (received - F.coalesce("valid_rows", F.lit(0))).cast("bigint")
        .alias("rejected_rows"))
