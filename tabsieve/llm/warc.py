"""WARC archives of web pages, and an index of their captures in global order.

Archives are written by Spark's own text writer, one record per row and one gzip
file per task, so a lost executor leaves no half-written archive behind. A page whose
payload equals that of an earlier page becomes a revisit record without payload.

Each archive read back gives a run of index entries sorted by URL key and time. The
runs are dealt out by ranges of that order, and each task merges its parts of all
runs with a loser tree. One range after the other, the result is the capture history
of every URL in global order, and no task holds more than its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from operator import itemgetter
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored_table

BREAK = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
RECORDS_PER_FILE = 20_000

CAPTURE = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                     ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])
CAPTURE_SQL = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
               "payload_digest string, refers_to long, archive string, offset long")


def base32(digits: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex: four characters from every five digits."""
    characters = []
    for at in range(0, 40, 5):
        bits = F.conv(F.substring(digits, at + 1, 5), 16, 10).cast("int")
        characters += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*characters)


def write_archives(pages: DataFrame, folder: str, captured_at: Column, least_bytes: int = 0) -> None:
    """Write a WARC record for every row ``(page_id, url, html)`` into a new folder.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest
    id is a response and the others revisit it. A null html is an empty payload. A page
    without an id is always a response.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    first = pages.filter(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeats = (pages.select("page_id", "digest").join(first.filter("n > 1"), "digest")
               .filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct())
    rows = pages.join(repeats, ["page_id", "digest"], "left")

    revisit, size = F.col("refers_to").isNotNull(), F.octet_length("html")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    size.cast("string"), F.lit(BREAK * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record_id = lambda number: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("digest"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("refers_to"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    record = F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK * 2), block)
    (rows.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of one site and its subdomains sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}" if host else url or ""


def header_lines(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode("utf-8", "replace")
    return found


def page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def records(content: bytes, archive: str) -> Iterator[dict[str, Any]]:
    """Index entries of all records of one archive; a damaged payload or record is an error."""
    with gzip.open(io.BytesIO(content)) as file:
        offset = 0
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{archive}: no record at byte {offset}")
            headers = header_lines(file)
            block = io.BytesIO(file.read(int(headers["content-length"])))
            block.readline()
            payload_bytes = int(header_lines(block)["content-length"])
            payload, digest = block.read(), headers["warc-payload-digest"].removeprefix("sha1:")
            revisit = headers["warc-type"] == "revisit"
            if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (payload_bytes, digest):
                raise ValueError(f"{archive}: the payload at byte {offset} does not match its digest")
            url = headers.get("warc-target-uri")
            yield {"url_key": url_key(url), "captured_at": headers["warc-date"], "page_id": page_number(headers["warc-record-id"]),
                   "url": url, "record_type": headers["warc-type"], "payload_bytes": payload_bytes, "payload_digest": digest,
                   "refers_to": page_number(headers.get("warc-refers-to")), "archive": archive, "offset": offset}
            file.read(2 * len(BREAK))
            offset = file.tell()


def order(entry: dict[str, Any]) -> tuple[str, str, int, str, int]:
    return entry["url_key"], entry["captured_at"], -1 if entry["page_id"] is None else entry["page_id"], entry["archive"], entry["offset"]


def archive_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries for each archive."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            archive = path.as_py().rpartition("/")[2]
            yield pa.RecordBatch.from_pylist(sorted(records(content.as_py(), archive), key=order), CAPTURE)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next winner needs one match per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * self.size  # place 0 holds the winner of all
        for run in range(self.size):
            self.play(run)

    def before(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes first; an empty place goes before all, an ended run after all."""
        if a < 0 or b < 0:
            return a < 0
        return self.heads[b] is None or (self.heads[a] is not None and self.heads[a] <= self.heads[b])

    def play(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            if self.before(self.losers[node], run):
                run, self.losers[node] = self.losers[node], run
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.size and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self.play(winner)


def merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of the order; parts of a run arrive in any order."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    runs: dict[str, list[tuple]] = {}
    for number, row in enumerate(rows):
        runs.setdefault(row["archive"], []).append((order(row), number))
    merged = [rows[number] for _, number in LoserTree([iter(sorted(run, key=itemgetter(0))) for run in runs.values()])]
    for at in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[at:at + 10_000], CAPTURE)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of the archives in a folder, ordered by URL key, time and id from the first partition to the last."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stored_table(files.mapInArrow(archive_runs, CAPTURE_SQL), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged_runs, CAPTURE_SQL)
