"""Undecoded text files: charset detection, decoding to lines and validation.

The input is a table of ``(file_path, content)`` with the raw bytes, such as
Spark's ``binaryFile`` source gives (its ``path`` renamed). Decoding runs in
Arrow batches on the executors; one file is one row, so files spread over
tasks and a bad file only affects its own row.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import CELL_SPACES

# Bytes of a file's head that decide its charset.
HEAD_BYTES = 200_000

# Rows per Arrow batch when a file is cut into lines.
LINE_BATCH = 8192

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


def _decodes(head: bytes, charset: str, cut: bool) -> bool:
    """True when ``head`` decodes; a sequence cut at the end is allowed if the head was cut."""
    decoder = codecs.getincrementaldecoder(charset)("strict")
    try:
        decoder.decode(head, final=not cut)
    except UnicodeDecodeError:
        return False
    return True


def guess_encoding(head: bytes | None, total: int | None) -> str | None:
    """Charset of a file from its first bytes, by the first rule that holds.

    NULL content gives NULL; a UTF-8 byte-order mark gives 'utf-8-sig'; a
    UTF-16 one gives 'utf-16'; then strict UTF-8, strict GB18030, else Latin-1.
    """
    if head is None:
        return None
    if head.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if head.startswith(codecs.BOM_UTF16_LE) or head.startswith(codecs.BOM_UTF16_BE):
        return "utf-16"
    cut = total is not None and total > len(head)
    if _decodes(head, "utf-8", cut):
        return "utf-8"
    if _decodes(head, "gb18030", cut):
        return "gb18030"
    return "latin-1"


def decode_text(content: bytes, charset: str) -> str:
    """The whole content as text without its byte-order mark; each undecodable sequence becomes U+FFFD."""
    text = content.decode(charset, errors="replace")
    marked = charset in ("utf-8-sig", "utf-16")  # these drop the mark themselves
    return text if marked else text.removeprefix("\ufeff")


def split_text_lines(text: str) -> list[str]:
    """Lines at LF, CRLF or CR; a final terminator does not start a new line."""
    if text == "":
        return []
    lines = _LINE_BREAK.split(text)
    if lines and lines[-1] == "" and _LINE_BREAK.search(text[-2:]):
        lines.pop()
    return lines


def file_heads(files: DataFrame) -> DataFrame:
    """``(file_path, head, total)``: only the head bytes travel to Python."""
    return files.select(
        "file_path",
        F.substring("content", 1, HEAD_BYTES).alias("head"),
        F.length("content").cast("bigint").alias("total"),
    )


def detect_encoding(files: DataFrame) -> DataFrame:
    """One row per file: ``(file_path, encoding)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column("head").to_pylist()
            totals = batch.column("total").to_pylist()
            enc = [guess_encoding(h, t) for h, t in zip(heads, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_path"), pa.array(enc, pa.string())], ["file_path", "encoding"]
            )

    return file_heads(files).mapInArrow(run, "file_path string, encoding string")


def charset_of(content: bytes | None) -> str | None:
    return None if content is None else guess_encoding(content[:HEAD_BYTES], len(content))


def transcode_lines(files: DataFrame) -> DataFrame:
    """Decoded lines ``(file_path, line_no, line)``, blank lines included.

    Missing and empty files give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                charset = charset_of(content)
                if charset is None:
                    continue
                lines = split_text_lines(decode_text(content, charset))
                for start in range(0, len(lines), LINE_BATCH):
                    chunk = lines[start:start + LINE_BATCH]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(chunk), pa.string()),
                         pa.array(range(start + 1, start + 1 + len(chunk)), pa.int64()),
                         pa.array(chunk, pa.string())],
                        ["file_path", "line_no", "line"],
                    )

    return files.select("file_path", "content").mapInArrow(run, "file_path string, line_no bigint, line string")


def classify(content: bytes | None, charset: str | None) -> str:
    if content is None:
        return "missing"
    if len(content) == 0:
        return "empty"
    if decode_text(content, charset or "latin-1").strip() == "":
        return "blank"
    return "valid"


def validate_files(files: DataFrame) -> DataFrame:
    """``(file_path, status, size_bytes)``: missing, empty, blank (white space only) or valid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            status = [classify(c, charset_of(c)) for c in contents]
            sizes = [None if c is None else len(c) for c in contents]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_path"), pa.array(status, pa.string()), pa.array(sizes, pa.int64())],
                ["file_path", "status", "size_bytes"],
            )

    return files.select("file_path", "content").mapInArrow(run, "file_path string, status string, size_bytes bigint")


def encoded(lines: list[str], charset: str, content: bytes) -> bytes:
    """Lines, each followed by LF, in a file's own charset with the byte-order mark that ``content`` starts with."""
    text = "".join(line + "\n" for line in lines)
    if charset == "utf-16":
        little = content.startswith(codecs.BOM_UTF16_LE)
        return (codecs.BOM_UTF16_LE if little else codecs.BOM_UTF16_BE) + text.encode("utf-16-le" if little else "utf-16-be", "replace")
    return text.encode(charset, "replace")


def clean_content(content: bytes | None) -> tuple[str, str | None, int | None, bytes | None]:
    """A file's status, charset, number of kept lines and cleaned content; the last two only if it is valid."""
    charset = charset_of(content)
    status = classify(content, charset)
    if status != "valid":
        return status, charset, None, None
    trimmed = (line.strip(CELL_SPACES) for line in split_text_lines(decode_text(content, charset)))
    kept = [line for line in dict.fromkeys(trimmed) if line]
    return status, charset, len(kept), encoded(kept, charset, content)


def clean_files(files: DataFrame) -> DataFrame:
    """``(file_path, status, encoding, lines, content)``: each file cleaned in its own charset.

    Lines are trimmed, blank ones dropped and the first of equal ones kept, within one file.
    Unusable files keep their row, without content. A file is one row and stays in one task.
    """
    kinds = pa.schema([("file_path", pa.string()), ("status", pa.string()), ("encoding", pa.string()), ("lines", pa.int64()), ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("file_path"), batch.column("content")):
                row = dict(zip(kinds.names, (path.as_py(), *clean_content(content.as_py()))))
                yield pa.RecordBatch.from_pylist([row], kinds)

    return files.select("file_path", "content").mapInArrow(run, "file_path string, status string, encoding string, lines long, content binary")


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as ``(file_path, content, modified_at)``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file_path"), "content", F.col("modificationTime").alias("modified_at")
    )
