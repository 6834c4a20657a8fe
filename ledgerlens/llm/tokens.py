"""Token files whose documents can be read one at a time.

A file holds one zstandard frame for each document, in order, and ends with a
seek table: for each document its id, the frame's place and size, the number of
tokens and a crc32 of the frame. A footer gives the table's size, so a reader
needs the end of the file and then only the frames it asks for::

    frame ... frame | table of TABLE rows | crc32 of the table, number of rows, b"TOKF"

Tokens are little-endian unsigned 32-bit numbers inside the frames. Zstandard
decoders find independent frames and skip nothing but the trailing table.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import cut
from ledgerlens.llm.words import pieces
from ledgerlens.session import open_file

TABLE = np.dtype([("doc_id", "<i8"), ("has_id", "<u1"), ("at", "<u8"), ("size", "<u8"), ("n_tokens", "<u8"), ("crc32", "<u4")])
FOOTER = "<IQ4s"
MAGIC = b"TOKF"
#: Words a task keeps the tokens of.
REMEMBERED = 500_000


class WordTokens(dict):
    """Tokens of each word as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.marks = [a.content for a in self.model.get_added_tokens_decoder().values() if a.content]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isascii() and word.isalpha():  # nothing to normalize or split
            ids = [t.id for t in self.model.model.tokenize(word)]
        else:
            ids = self.model.encode(word, add_special_tokens=False).ids
        found = self[word] = np.array(ids, "<u4").tobytes()
        return found


def encoder(tokenizer: str) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids that tokenizes each different word once.

    For tokenizers that lower-case, drop white space, part letters from other
    signs and join nothing across a space, so that a text's tokens are those of
    its words in order. ``tokenizer`` is the content of a tokenizers JSON file.
    """
    words = WordTokens(tokenizer)
    stop = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|\Z)")

    def encode(text: str | None) -> bytes:
        text = text or ""
        lower = text.encode().lower().decode()  # A-Z only: the same tokens from fewer different words
        if any(m in text or m in lower for m in words.marks):  # they are tokens of their own
            return np.array(words.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([b"".join(map(words.__getitem__, stop.sub(r" \1", piece).replace("\n", " ").split(" "))) for piece in pieces(lower)])

    return encode


def frames(docs: DataFrame, tokenizer: str, end: int | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's compressed frame: ``doc_id``, ``n_tokens``, ``frame``. A null text is an empty one."""
    @F.arrow_udf("n_tokens long, frame binary")
    def framed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, press, close = encoder(tokenizer), zstandard.ZstdCompressor(level=3), b"" if end is None else end.to_bytes(4, "little")
        for texts in batches:
            ids = [encode(t.as_py()) + close for t in texts]
            yield pa.StructArray.from_arrays([pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([press.compress(i) for i in ids], pa.binary())],
                                             ["n_tokens", "frame"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), framed(F.col(text)).alias("f")).select("doc_id", "f.*")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, files: int, end: int | None = None,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write documents in ascending key order as token files; return one row per file.

    ``folder`` must be shared by all executors. Files cut the key range into
    about equal parts; rows of one key stay together in any order, and null keys
    come first. ``end`` is appended to each document's tokens. Returns ``part``
    (the file's place in the order), ``path``, ``n_docs``, ``n_tokens``; the
    files are complete when this returns. A repeated task writes a new file and
    only the files of successful tasks are listed.
    """
    place = F.col(key).cast("long")
    cuts = docs.select(F.percentile_approx(place, [i / files for i in range(1, files)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts)) if files > 1 else []
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.expr(f"size(filter(array({','.join(f'{c}L' for c in cuts)}), c -> c < doc_id))" if cuts else "0"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_file(folder)
        ordered = ((p, d, n, f) for x in batches for p, d, n, f in zip(x["part"].to_pylist(), x["doc_id"].to_pylist(), x["n_tokens"].to_pylist(), x["frame"], strict=True))
        for number, rows in groupby(ordered, lambda r: r[0]):
            name, seek, at = f"part-{number:05d}-{uuid.uuid4().hex}.tok", [], 0
            with store.open_output_stream(f"{root}/{name}") as out:
                for _, doc, n_tokens, frame in rows:
                    data = frame.as_buffer()
                    out.write(data)
                    seek.append((doc or 0, doc is not None, at, len(data), n_tokens, zlib.crc32(data)))
                    at += len(data)
                table = np.array(seek, TABLE)
                out.write(table.tobytes())
                out.write(struct.pack(FOOTER, zlib.crc32(table.tobytes()), len(table), MAGIC))
            yield pa.RecordBatch.from_pydict({"part": [number], "path": [f"{folder.rstrip('/')}/{name}"], "n_docs": [len(table)],
                                              "n_tokens": [int(table["n_tokens"].sum())]})

    rows = frames(docs, tokenizer, end, key, text).withColumn("part", part.cast("int"))
    ordered = rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id")
    return cut(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))


class TokenFile:
    """Reads single documents of a token file, checking every checksum on the way."""

    def __init__(self, path: str) -> None:
        store, at = open_file(path)
        self.file = store.open_input_file(at)
        size = self.file.size()
        end = size - struct.calcsize(FOOTER)
        crc, rows, magic = struct.unpack(FOOTER, self.file.read_at(size - end, end))
        table = self.file.read_at(rows * TABLE.itemsize, end - rows * TABLE.itemsize)
        if magic != MAGIC or zlib.crc32(table) != crc:
            raise ValueError(f"{path} is no whole token file")
        self.table = np.frombuffer(table, TABLE)

    def tokens(self, row: int) -> np.ndarray:
        """Token ids of the document in this row of the seek table."""
        entry = self.table[row]
        frame = self.file.read_at(int(entry["size"]), int(entry["at"]))
        if zlib.crc32(frame) != entry["crc32"]:
            raise ValueError(f"frame {row} is damaged")
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), "<u4")


def read_token_files(files: DataFrame, wanted: list[int] | None = None, ids: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, unless left out, ``ids``.

    ``files`` is what writing returned. ``start`` counts the tokens of all
    documents before. Only the frames of ``wanted`` ids are read, if given.
    """
    spark, listed, start = files.sparkSession, [], 0
    for file in files.orderBy("part").collect():  # a row for each file
        listed.append((len(listed), file.path, start))
        start += file.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for x in batches for p, s in zip(x["path"].to_pylist(), x["start"].to_pylist(), strict=True)):
            file = TokenFile(path)
            docs, sizes = file.table["doc_id"].astype(np.int64), file.table["n_tokens"].astype(np.int64)
            no_id, starts = file.table["has_id"] == 0, start + np.cumsum(sizes) - sizes
            rows = np.arange(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs, wanted) & ~no_id)
            for k in range(0, len(rows), 256):
                own = rows[k:k + 256]
                found = [file.tokens(r) for r in own]
                columns = {"doc_id": pa.array(docs[own], mask=no_id[own]), "start": pa.array(starts[own]), "n_tokens": pa.array(sizes[own]),
                           "ids_crc32": pa.array([zlib.crc32(i.tobytes()) for i in found], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(found, pa.list_(pa.int64()))} if ids else {}))

    rows = spark.createDataFrame(listed, "part int, path string, start long").repartitionById(max(1, len(listed)), F.col("part"))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids)
