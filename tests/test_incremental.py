"""The tables of applied uploads, the streaming ingestion and the CSV reader.

Inputs are small made-up uploads built here; every result is compared with
the batch cleaning of the same tables, which is the definition they follow.
"""

import datetime as dt
import os
import tempfile

import pytest

from golden import GOLDEN_LINES, HEADER, LINE_SCHEMA, UPLOAD_SCHEMA, line_rows
from ledgerlens.operators import cleaning, summary
from ledgerlens.plans import upload_tables
from ledgerlens.sources.csv_ledger import read_ledger_csv

T0 = dt.datetime(2024, 1, 10)


def _tables(spark):
    """Two files of one ledger, the second uploaded twice (corrected), plus a
    second ledger; one line is delivered twice."""
    first = line_rows(GOLDEN_LINES[:10], upload_id=1)
    second = line_rows(GOLDEN_LINES[10:], upload_id=2)
    corrected = line_rows(GOLDEN_LINES[10:20], upload_id=3)
    other = line_rows(GOLDEN_LINES[:5], upload_id=4, ledger_id=7)
    lines = first + second + corrected + other + [second[3]]
    uploads = [
        (1, 0, "2023.csv", T0, HEADER, 10),
        (2, 0, "2024.csv", T0 + dt.timedelta(days=1), HEADER, 21),
        (3, 0, "2024.csv", T0 + dt.timedelta(days=30), HEADER, 10),
        (4, 7, "2023.csv", T0 + dt.timedelta(days=2), HEADER, 5),
        (5, 7, "empty.csv", T0 + dt.timedelta(days=3), HEADER, 0),
    ]
    return (spark.createDataFrame(lines, LINE_SCHEMA),
            spark.createDataFrame(uploads, UPLOAD_SCHEMA))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


LEDGER_COLS = ["ledger_id", "upload_id", "line_no", "txn_date", "category", "account",
               "description", "amount", "memo"]


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="store-")


def _uploads_in(uploads, *ids):
    return uploads.filter(uploads.upload_id.isin(*ids))


def _expect(spark, root, lines, uploads):
    expected = cleaning.clean_ledger(lines, uploads)
    assert _rows(upload_tables.clean_ledger(spark, root), LEDGER_COLS) == _rows(expected, LEDGER_COLS)
    cols = summary.SUMMARY_COLUMNS
    assert _rows(upload_tables.monthly_totals(spark, root), cols) == _rows(summary.monthly_summary(expected), cols)
    assert _rows(upload_tables.rejected_lines(spark, root), ["upload_id", "line_no"]) == _rows(
        cleaning.rejected_lines(lines, uploads), ["upload_id", "line_no"])


def test_uploads_applied_in_batches_match_batch_cleaning(spark, root):
    lines, uploads = _tables(spark)
    for ids in ([1, 4], [3], [2, 5]):  # upload 2 is older than 3, the same file's current version
        upload_tables.apply_uploads(spark, root, _uploads_in(uploads, *ids), lines)
    _expect(spark, root, lines, uploads)
    batches = {p for p, _, _ in os.walk(f"{root}/lines")}
    upload_tables.apply_uploads(spark, root, _uploads_in(uploads, 3, 2), lines)
    assert {p for p, _, _ in os.walk(f"{root}/lines")} == batches
    _expect(spark, root, lines, uploads)


def test_a_batch_that_stopped_half_way_is_applied_anew(spark, root, monkeypatch):
    lines, uploads = _tables(spark)
    upload_tables.apply_uploads(spark, root, _uploads_in(uploads, 1, 2, 4), lines)
    with monkeypatch.context() as broken:
        broken.setattr(upload_tables, "monthly_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upload_tables.apply_uploads(spark, root, _uploads_in(uploads, 3, 5), lines)
    _expect(spark, root, lines, _uploads_in(uploads, 1, 2, 4))
    upload_tables.apply_uploads(spark, root, _uploads_in(uploads, 3, 5), lines)
    _expect(spark, root, lines, uploads)


def test_csv_reader_keeps_fields_past_the_sixth(spark, root):
    folder = os.path.join(root, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "21.csv"), "w", encoding="utf-8") as f:  # a made-up export with an id column
        f.write("Id," + HEADER + "\n")
        f.write('"7","2024-03-01","DEBT","Card","Bank","-10.00","paid late"\n')
    row = read_ledger_csv(spark, folder).first()
    assert (row.date_raw, row.amount_raw, row.memo_raw) == ("2024-03-01", "-10.00", "paid late")


def test_csv_reader_reads_each_file_once_and_moves_no_record(spark, root):
    folder = os.path.join(root, "csv")
    os.makedirs(folder)
    for upload_id, header in ((31, "Date,Amount"), (32, "Amount,Date")):  # made-up exports, longer than a batch
        with open(os.path.join(folder, f"{upload_id}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join([header, *(f"{i},{i}" if i % 2 else f"{header[0]}{i}," for i in range(1, 25_001))]))
    rows = read_ledger_csv(spark, folder)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan csv") == 1 and "Exchange" not in plan
    got = {(r.upload_id, r.line_no): (r.date_raw, r.amount_raw) for r in rows.collect()}
    assert len(got) == 50_000
    assert got[31, 24_999] == got[32, 24_999] == ("24999", "24999")
    assert got[31, 25_000] == ("D25000", None) and got[32, 25_000] == (None, "A25000")


def test_csv_reader_maps_fields_by_header(spark, root):
    folder = os.path.join(root, "csv")
    os.makedirs(folder)
    # Made-up exports: reordered header behind a byte-order mark, quoted
    # commas, doubled quotes, a line break inside a field, empty vs missing.
    with open(os.path.join(folder, "11.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeffAmount,Date,Category,Sub-Category (Account),"
                "Description (Transaction Detail),Note / Comment / Memo\n")
        f.write('"-1,200.50","2024-02-05","EXPENSES","Groceries","Fresh ""Mart"", 12",\n')
        f.write('"5","2/6/2024","INCOME","Salary","","two\nlines"\n')
    with open(os.path.join(folder, "12.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        f.write('"2024-03-01","DEBT","Card",,"-10.00",\n')
    uploads = spark.createDataFrame([(11, 3), (12, 4)], "upload_id bigint, ledger_id bigint")
    got = {(r.upload_id, r.line_no): r for r in read_ledger_csv(spark, folder, uploads).collect()}
    assert set(got) == {(11, 1), (11, 2), (12, 1)}
    a = got[(11, 1)]
    assert (a.ledger_id, a.date_raw, a.amount_raw, a.description_raw, a.memo_raw) == (
        3, "2024-02-05", "-1,200.50", 'Fresh "Mart", 12', None)
    b = got[(11, 2)]
    assert (b.description_raw, b.memo_raw, b.category_raw) == ("", "two\nlines", "INCOME")
    c = got[(12, 1)]
    assert (c.account_raw, c.description_raw, c.amount_raw) == ("Card", None, "-10.00")
