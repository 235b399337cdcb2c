"""Fetching the pages of a snapshot service that fails at times and whose credentials expire.

The pages to fetch are a table, so they spread over the executors: one task works through
all pages of a partition of a day, because these share a credential. What a call needs
besides the page comes in further columns of that table. Every page ends with an outcome;
none stops the others, and the caller decides what an incomplete day means.
"""

from __future__ import annotations

import html
import json
import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

PAGE = ["day", "partition", "page"]
ATTEMPTS = 5
FETCHED = "day string, partition string, page int, calls long, outcome string, body string"

# Fetches a page with a credential: ``fetch(credential, page, call)`` gives a status, null if there
# was no answer, and a body. ``page`` is the page's row, ``call`` counts its calls from 1.
Fetch = Callable[[Any, dict, int], tuple[int | None, str | None]]
# Gives the partition of a day a new credential: ``renew(day, partition)``.
Renew = Callable[[str, str], Any]


def backoff(call: int) -> float:
    """Seconds to wait after a call that may succeed if repeated."""
    return min(2.0 ** call, 10.0)


def page_items(text: str) -> list | None:
    """The items of a reply, none if it has no list of them; null if the text is no JSON object."""
    try:
        reply = json.loads(text)
    except ValueError:
        return None
    if not isinstance(reply, dict):
        return None
    result = reply.get("result")
    items = result.get("items") if isinstance(result, dict) else None
    return items if isinstance(items, list) else []


class Partition:
    """The calls for one partition of a day, with the credential that they share."""

    def __init__(self, fetch: Fetch, renew: Renew, day: str, partition: str):
        self.fetch, self.renew, self.key = fetch, renew, (day, partition)
        self.credential, self.renewed = None, False

    def reply(self, page: dict, call: int) -> tuple[int | None, str | None]:
        """One counted call; a refused credential is renewed once, and an exception counts as no answer."""
        try:
            status, body = self.fetch(self.credential, page, call)
            if status in (401, 403) and not self.renewed:
                self.credential, self.renewed = self.renew(*self.key), True
                status, body = self.fetch(self.credential, page, call)
        except Exception:  # whatever the caller's client raises: the call brought nothing
            return None, None
        return status, body

    def page(self, page: dict, attempts: int, pause: Callable[[int], float]) -> tuple[int, str, str | None]:
        """Calls made, ``ok`` or ``failed``, and the good reply's text.

        A first reply without items is asked for again, a later one is final, and so is any
        status from 400 to 499 but 429.
        """
        for call in range(1, attempts + 1):
            status, body = self.reply(page, call)
            text = html.unescape(body) if status == 200 and body is not None else None
            items = page_items(text) if text is not None else None
            if items:
                return call, "ok", text
            if (items == [] and call > 1) or (status is not None and 400 <= status < 500 and status != 429):
                return call, "failed", None
            if call < attempts:
                time.sleep(pause(call))
        return attempts, "failed", None


def fetch_pages(pages: DataFrame, fetch: Fetch, renew: Renew, attempts: int = ATTEMPTS,
                pause: Callable[[int], float] = backoff) -> DataFrame:
    """``(day, partition, page, calls, outcome, body)`` for every row of ``pages``; the body is free of HTML entities.

    Calls run when the result is read, so store it before using it twice.
    """
    kinds = pa.schema([("day", pa.string()), ("partition", pa.string()), ("page", pa.int32()),
                       ("calls", pa.int64()), ("outcome", pa.string()), ("body", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            for at in range(batch.num_rows):
                page = batch.slice(at, 1).to_pylist()[0]
                if part is None or part.key != (page["day"], page["partition"]):
                    part = Partition(fetch, renew, page["day"], page["partition"])
                found = dict(zip(("calls", "outcome", "body"), part.page(page, attempts, pause)))
                yield pa.RecordBatch.from_pylist([{k: page[k] for k in PAGE} | found], kinds)

    return pages.repartition("day", "partition").sortWithinPartitions(*PAGE).mapInArrow(run, FETCHED)
