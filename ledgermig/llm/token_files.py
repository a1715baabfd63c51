"""Token ids of documents in seekable binary files.

A file is a run of independent Zstandard frames and ends with a seek table. A
frame holds the ids of neighbouring documents as little-endian unsigned 32-bit
integers. The seek table is a skippable frame, so any Zstandard tool can unpack
the whole file; it lists each document's id, token count and frame, and each
frame's place, sizes and CRC-32, so that a reader unpacks only the frames it
needs and notices damage. Files are written by Spark's own writer, which commits
them as a whole on any file system and survives lost executors; the empty
skippable frame that follows every frame is its line separator.

Layout of the table's content: documents (``DOCUMENT``), frames (``FRAME``), then
``FOOTER``. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, stored, text_or_empty
from ledgermig.llm.words import WordEncoder, in_groups
from ledgermig.session import new_run_dir

SKIPPABLE, TABLE = 0x184D2A50, 0x184D2A5E
SEPARATOR = struct.pack("<II", SKIPPABLE, 0)
DOCUMENT = np.dtype([("id", "<i8"), ("known", "u1"), ("tokens", "<u8"), ("frame", "<u4")])
FRAME = np.dtype([("start", "<u8"), ("size", "<u4"), ("raw", "<u8"), ("crc", "<u4")])
FOOTER = struct.Struct("<II8s")  # documents, frames, mark
MARK = b"TOKSEEK1"
FRAME_BYTES = 1 << 18
# Text that goes into one file, about.
TEXT_BYTES_PER_FILE = 32 << 20
END_ID = 2
# White space of Unicode. The pre-tokeniser never joins a word with white space after
# it, nor letters with these marks.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER, MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]", ".,;:!?%&#|"
WORDS = re.compile(f"[{SPACE}]*{LETTER}+(?![^{SPACE}{MARKS}])|[{SPACE}]*[{MARKS}]+(?={LETTER})|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_file: str) -> WordEncoder:
    """Encoder of whole texts with a byte-level BPE of the tokenizers library: the
    same ids as encoding each text at once, without special tokens added."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 10_000):
            for found in tokenizer.encode_batch_fast(words[at:at + 10_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    return WordEncoder(WORDS.findall, encode)


def frames(docs: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The frames of one file, the seek table last, for documents of (id, token bytes)."""
    listed, table, held, size, start = [], [], [], 0, 0
    packer = zstandard.ZstdCompressor(level=3)

    def pack() -> bytes:
        raw = b"".join(held)
        packed = packer.compress(raw)
        table.append((start, len(packed), len(raw), zlib.crc32(packed)))
        return packed

    for doc_id, ids in docs:
        listed.append((doc_id or 0, doc_id is not None, len(ids) // 4, len(table)))
        held.append(ids)
        size += len(ids)
        if size >= FRAME_BYTES:
            packed = pack()
            yield packed
            start += len(packed) + len(SEPARATOR)
            held, size = [], 0
    if held:
        yield pack()
    if listed:
        body = (np.array(listed, DOCUMENT).tobytes() + np.array(table, FRAME).tobytes()
                + FOOTER.pack(len(listed), len(table), MARK))
        yield struct.pack("<II", TABLE, len(body)) + body


class TokenFile:
    """Reads documents from a file, given its length and a function that reads (start, size) of it."""

    def __init__(self, length: int, read: Callable[[int, int], bytes]):
        self.read = read
        end = length - len(SEPARATOR)
        docs, count, mark = FOOTER.unpack(read(end - FOOTER.size, FOOTER.size))
        if mark != MARK:
            raise ValueError("no seek table at the end of the file")
        at = end - FOOTER.size - count * FRAME.itemsize
        self.frames = np.frombuffer(read(at, count * FRAME.itemsize), FRAME)
        at -= docs * DOCUMENT.itemsize
        self.documents = np.frombuffer(read(at, docs * DOCUMENT.itemsize), DOCUMENT)
        self.firsts = np.searchsorted(self.documents["frame"], np.arange(count))
        self.ends = np.cumsum(self.documents["tokens"], dtype=np.int64)

    def _frame(self, frame: int) -> np.ndarray:
        start, size, raw, crc = self.frames[frame].tolist()
        packed = self.read(start, size)
        if zlib.crc32(packed) != crc:
            raise ValueError(f"frame {frame} is damaged")
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed, max_output_size=max(raw, 1)), "<u4")

    def __getitem__(self, place: int) -> np.ndarray:
        """Token ids of the document at ``place`` in the file."""
        frame = int(self.documents["frame"][place])
        first = self.firsts[frame]
        before = int(self.ends[first] - self.documents["tokens"][first].astype(np.int64))
        end = int(self.ends[place]) - before
        return self._frame(frame)[end - int(self.documents["tokens"][place]):end]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, unpacking each frame once."""
        for frame, first in enumerate(self.firsts.tolist()):
            ids, at = self._frame(frame), 0
            last = self.firsts[frame + 1] if frame + 1 < len(self.firsts) else len(self.documents)
            for doc_id, known, tokens, _ in self.documents[first:last].tolist():
                yield doc_id if known else None, ids[at:at + tokens]
                at += tokens


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, bytes_per_file: int = TEXT_BYTES_PER_FILE) -> None:
    """Write the token ids of every text, null as empty, with ``end_id`` after each,
    to files under ``path`` whose names follow ascending ids, null ids first. An
    empty table writes no file with content. ``tokenizer_file`` must be readable on every executor."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(tokenizer_file)

        def tokens() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                ids = iter([None if missing else int(i) for i, missing in zip(batch["id"], batch["id"].isna())])
                for texts in in_groups(batch["text"]):
                    for encoded in encoder(texts):
                        yield next(ids), encoded + end

        for frame in frames(tokens()):
            yield pd.DataFrame({"frame": [frame]})

    (rows.repartitionByRange(size // bytes_per_file + 1, "id").sortWithinPartitions("id", "text")
     .mapInPandas(encode, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode("ascii")).option("compression", "none").text(path))


def file_number(path: Column) -> Column:
    """The number that Spark gave a part file. Names have five digits at least, so their order as text ends at 99,999."""
    return F.regexp_extract(path, r"part-([0-9]+)[^/]*\z", 1).cast("long")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: ``id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, start = [], 0
                for doc_id, ids in TokenFile(len(content), lambda at, size: content[at:at + size]):
                    rows.append((name, doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                out = pd.DataFrame(rows, columns=["path", "id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    rows = stored(files.select("path", "content").mapInPandas(
        read, "path string, id long, start long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy(file_number(F.col("path"))).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("tokens")).select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(totals, "path").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """All documents encoded to token files in a new folder under the work root, and read back."""
    path = new_run_dir(spark, "token-files")
    write_tokens(documents(spark, tables_dir, "doc_id", "text"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).withColumnRenamed("id", "doc_id")
