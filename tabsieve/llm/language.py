"""Language identification by naive Bayes over hashed character n-grams.

A multinomial model keeps, for each language, the log-probability of each of
``BUCKETS`` n-gram hashes. The whole model is a matrix of a few MB that every
worker gets once. A batch of texts is scored as a sparse product: one row of the
matrix for each n-gram occurrence, summed text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import texts

BUCKETS = 1 << 16
LONGEST = 3  # characters of the longest n-gram
SMOOTHING = 0.5
UNKNOWN = "und"

# Characters scored at a time, which bounds memory whatever the length of a text.
BLOCK = 1 << 19

LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # one row for each bucket, one column for each language


def characters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything but letters as spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    return np.where(LETTERS[codes], codes, np.uint32(32))


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """Buckets of all n-grams by length, placed at their first character."""
    found, value = [], np.zeros(len(codes), "u4")
    for n in range(1, LONGEST + 1):
        value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        mixed = value * np.uint32(0x9E3779B1)
        found.append((mixed >> np.uint32(16)).astype("i4"))
    return found


def gram_counts(group: Iterator[str]) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for text in group:
        for found in grams(characters(f" {text} ")):
            counts += np.bincount(found, minlength=BUCKETS)
    return counts


def fit_languages(rows: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit the model on labelled texts, a bounded sample of which is enough.

    One task counts the n-grams of one language, so ``rows`` should hold some
    thousands of texts per language. Null texts and languages are left out.
    """
    def count(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"language": [group["language"].iloc[0]], "counts": [gram_counts(iter(group["text"]))]})

    labelled = rows.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    found = sorted(labelled.groupBy("language").applyInPandas(count, "language string, counts array<double>").collect())
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    counts = np.array([r["counts"] for r in found]).T + SMOOTHING
    return LanguageModel([r["language"] for r in found], np.log(counts / counts.sum(axis=0)))


def log_likelihoods(batch: list[str], model: LanguageModel) -> np.ndarray:
    """Sums of n-gram log-probabilities, one row for each text, one column for each language."""
    totals = np.zeros((len(batch), len(model.languages)))
    gap = np.full(LONGEST - 1, 32, "u4")  # wide enough that no n-gram holds letters of two texts
    parts, owners, size = [], [], 0

    def score() -> None:
        nonlocal parts, owners, size
        if parts:
            starts = np.cumsum([0, *map(len, parts[:-1])])
            codes = np.concatenate(parts)
            for found in grams(codes):
                inside = starts < len(found)
                sums = np.add.reduceat(model.log_probabilities[found], starts[inside], axis=0)
                np.add.at(totals, np.array(owners)[inside], sums)
        parts, owners, size = [], [], 0

    for owner, text in enumerate(batch):
        codes = np.concatenate([gap[:1], characters(text), gap])
        for at in range(0, len(codes), BLOCK):
            parts.append(codes[at:at + BLOCK])
            owners.append(owner)
            size += len(parts[-1])
            if size >= BLOCK:
                score()
    score()
    return totals


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred:string,score:double>``: the likeliest language and its posterior probability.

    A null or empty text and one without any letter is ``und`` with score 0, as is
    every text if the model knows no language. Equally likely languages go by name.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            rows = list(texts(batch))
            totals = log_likelihoods(rows, model)
            known = np.array([any(map(str.isalpha, t)) for t in rows], bool) & bool(model.languages)
            names, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            if known.any():
                ahead = totals[known]
                names[known] = np.array(model.languages, object)[ahead.argmax(axis=1)]
                scores[known] = 1 / np.exp(ahead - ahead.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=list(kind))

    return predict(text)
