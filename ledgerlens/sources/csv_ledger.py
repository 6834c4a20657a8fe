"""Reading uploaded CSV ledger exports.

Each file is one upload, named ``<upload_id>.csv``: a header row naming the
six ledger fields in any order, perhaps among others (possibly behind a byte-order mark), then one
record per line. Quoted fields may hold commas, doubled quotes and line
breaks; a quoted empty field is an empty string, an unwritten one null.

Fields are mapped by each file's own header, not by position: the files are
read without a header, the first record of every file is taken as its header,
and each target column picks the field whose header names it. One task reads all
records of a file in order, so it knows the header and counts the records as they
pass, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of the ledger fields and the raw columns they fill.
FIELD_COLUMNS = {
    "Date": "date_raw",
    "Category": "category_raw",
    "Sub-Category (Account)": "account_raw",
    "Description (Transaction Detail)": "description_raw",
    "Amount": "amount_raw",
    "Note / Comment / Memo": "memo_raw",
}
NULL_MARKER = "\u0000"


def widest_header(spark: SparkSession, folder: str) -> int:
    """The most fields that any file's first line can have, but at least the ledger's own.

    A quoted comma counts as two fields, which only makes room for one more.
    """
    lines = (spark.read.text(folder).where("_metadata.file_block_start = 0")
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("seq")))
    first = lines.groupBy("file").agg(F.min_by(F.size(F.split("value", ",")), "seq").alias("fields"))
    return max(len(FIELD_COLUMNS), first.agg(F.max("fields")).first()[0] or 0)


def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ledger's fields of records ``file``, ``f0``, ``f1``..., and the place ``line_no`` of each after its file's header."""
    file, header, seen = None, [], 0
    for batch in batches:
        parts, names = [], pc.run_end_encode(batch["file"])
        ends = names.run_ends.to_pylist()
        for name, start, end in zip(names.values.to_pylist(), [0, *ends], ends):
            part = batch.slice(start, end - start)
            if name != file:
                file, header, seen = name, [(f[0].as_py() or "").removeprefix("\ufeff") for f in part.columns[1:]], 0
                part = part.slice(1)
            fields = [part.column(header.index(h) + 1) if h in header else pa.nulls(len(part), pa.string()) for h in FIELD_COLUMNS]
            parts.append(pa.RecordBatch.from_arrays([part["file"], pa.array(np.arange(seen + 1, seen + len(part) + 1)), *fields],
                                                    ["file", "line_no", *FIELD_COLUMNS.values()]))
            seen += len(part)
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def read_ledger_csv(spark: SparkSession, folder: str, uploads: DataFrame | None = None) -> DataFrame:
    """Raw typed rows of every CSV export in ``folder``.

    Columns: upload_id, line_no (1-based record position), ledger_id (from
    ``uploads`` when given, else null), then the six raw fields as strings.
    """
    count = widest_header(spark, folder)
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(count)])
    records = (spark.read.schema(schema)
               .option("header", False).option("multiLine", True)
               .option("quote", '"').option("escape", '"')
               # An unwritten field is null and a quoted empty one an empty
               # string: give unquoted empties a marker no field can hold.
               .option("nullValue", NULL_MARKER).option("emptyValue", "")
               .option("mode", "PERMISSIVE")
               .csv(folder)
               .select(F.col("_metadata.file_name").alias("file"), *schema.names))
    upload_id = F.regexp_extract("file", r"^([0-9]+)\.csv$", 1).cast("bigint")
    out = (records.mapInArrow(by_header, f"file string, line_no long, {', '.join(f'{c} string' for c in FIELD_COLUMNS.values())}")
           .withColumn("upload_id", upload_id))
    if uploads is not None:
        out = out.join(uploads.select("upload_id", "ledger_id"), "upload_id", "left")
    else:
        out = out.withColumn("ledger_id", F.lit(None).cast("bigint"))
    return out.select("upload_id", "line_no", "ledger_id", *FIELD_COLUMNS.values())
