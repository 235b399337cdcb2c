"""Arrow arrays from and to the Python values that the operators work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts(batch: pa.Array) -> Iterator[str]:
    """The texts of a string array one by one; null counts as empty, broken UTF-8 is replaced."""
    for value in batch.cast(pa.binary()) if pa.types.is_string(batch.type) else batch.cast(pa.large_binary()):
        raw = value.as_buffer() if value.is_valid else None
        yield str(raw, "utf-8", "replace") if raw else ""


def list_array(rows: list[bytes], kind: str = "<i4") -> pa.Array:
    """A list array whose rows are the given little-endian number buffers."""
    size = np.dtype(kind).itemsize
    offsets = np.zeros(len(rows) + 1, "i4")
    np.cumsum([len(r) // size for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), kind)))


def small_parts(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same values in smaller arrays, so that a worker holds the results of few long texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
