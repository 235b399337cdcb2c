"""Text quality by compression: which kind of text does a document compress like?

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A document is compressed with both, in blocks that each start afresh,
so that all of a long text is compared with the dictionaries and not with its own
beginning; the difference of the two sizes, divided by the length, is positive for good text. A logistic curve
fitted on labelled texts outside the dictionaries turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import texts

DICTIONARY_BYTES = 110_000
LEVEL = 3
PIECE, PIECES = 400, 3  # characters and number of the pieces that a labelled text gives to a dictionary
BLOCK = 2_000  # bytes of a text that are compressed together
SHORT = 100  # bytes added to each length, so that a few bytes decide little in short texts


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    base: float = 0.0


class SizeDifference:
    """Normalised difference of the compressed sizes of a text under the two dictionaries."""

    def __init__(self, model: QualityModel):
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                     write_content_size=False, write_dict_id=False) for d in (model.good, model.bad))

    def __call__(self, text: str) -> float:
        raw = text.encode("utf-8", "replace")
        blocks = (raw[at:at + BLOCK] for at in range(0, len(raw), BLOCK))
        return sum(len(self.bad.compress(b)) - len(self.good.compress(b)) for b in blocks) / (len(raw) + SHORT)


def trained(pieces: list[str]) -> bytes:
    """A dictionary of the pieces; their plain text if they are too few to train one."""
    samples = [p.encode("utf-8", "replace") for p in pieces if p]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton steps with a light penalty."""
    rows, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    penalty = np.diag([1e-6, 1e-3])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        weights += np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + penalty, rows.T @ (y - p) - penalty @ weights)
    return float(weights[0]), float(weights[1])


def size_difference(text: Column, model: QualityModel) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = SizeDifference(shared.value)
        for batch in batches:
            yield pa.array([of(t) for t in texts(batch)], pa.float64())

    return difference(text)


def fit_quality(rows: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit dictionaries and curve on texts labelled 1 (good) or 0 (bad).

    ``rows`` is a bounded sample of some thousands of texts. Half of them give pieces
    to the dictionaries, the rest fit the curve. Without any label the score is 0.5.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    fits = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    step = F.greatest(F.lit(PIECE), F.floor(F.length("text") / PIECES))
    cut = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring("text", (i * step + 1).cast("int"), F.lit(PIECE)))
    pieces = sorted(rows.filter(fits).select("label", F.explode(cut).alias("piece")).filter("piece <> ''").collect())
    model = QualityModel(*(trained([r["piece"] for r in pieces if r["label"] == kind]) for kind in (1, 0)))
    points = rows.filter(~fits).select(size_difference(F.col("text"), model).alias("x"), "label").collect()
    if not points:
        return model
    slope, base = logistic(np.array([r["x"] for r in points]), np.array([float(r["label"]) for r in points]))
    return QualityModel(model.good, model.bad, slope, base)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; a null text is scored like an empty one."""
    return 1 / (1 + F.exp(-(size_difference(text, model) * model.slope + model.base)))
