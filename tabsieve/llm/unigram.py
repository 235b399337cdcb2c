"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text into the pieces with the highest total score.
For a count it is enough to carry, for each position, the best score so far and
the number of pieces behind it. An Aho-Corasick automaton lists all vocabulary
pieces that end at a position; of equal scores the longest last piece wins, as in
the tokenizer itself. A character that no piece covers counts as its UTF-8 bytes.

No piece runs on into a following space, so a text can be counted word by word,
and a Python worker remembers the words it has counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .arrow import texts
from .bpe import Remembered

SPACE = "▁"  # written for a space in vocabulary pieces
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece

# A word with the spaces before it, or a line break, which no piece contains.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class UnigramCounter:
    """Counts the pieces of texts; ``pieces`` are ``(text, score)`` pairs of a unigram vocabulary."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        pieces = list(pieces)
        if joined := next((p for p, _ in pieces if "\n" in p or re.search(f"[^{SPACE}]{SPACE}", p)), None):
            raise ValueError(f"the piece {joined!r} spans two words")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words = Remembered(self.count_word)

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of one word."""
        scores, counts = [0.0] + [-float("inf")] * len(word), [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        at, match = next(matches, (len(word), None))
        for end, character in enumerate(word):
            best, count, single = -float("inf"), 0, False
            while at == end:
                length, score = match
                total = scores[end + 1 - length] + score
                if total > best:
                    best, count = total, counts[end + 1 - length] + 1
                single |= length == 1
                at, match = next(matches, (len(word), None))
            if not single and scores[end] + self.unknown > best:
                best, count = scores[end] + self.unknown, counts[end] + len(character.encode("utf-8", "replace"))
            scores[end + 1], counts[end + 1] = best, count
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text, which is read as if a space stood before it; 0 for an empty one."""
        return sum(map(self.words.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


_loaded: dict[int, UnigramCounter] = {}


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the scored pieces of a sentencepiece file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The pieces and scores are read as a unigram vocabulary, whatever kind of model the file holds.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return spark.sparkContext.broadcast([
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))])


def token_count(text: Column, pieces: Broadcast) -> Column:
    """Number of pieces (``long``) that the unigram vocabulary cuts a text into; 0 if it is null or empty."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(tuple(pieces.value))
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = UnigramCounter(pieces.value)
        for batch in batches:
            yield pa.array([_loaded[key].count(t) for t in texts(batch)], pa.int64())

    return count(text)
