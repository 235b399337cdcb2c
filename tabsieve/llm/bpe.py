"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Plain byte-pair encoding merges symbols step by step. Its result has a useful
property: a token sequence is the encoding of its text exactly when every two
neighbouring tokens are the encoding of their own joined text. So every prefix of
a word has one possible last token, and a single left-to-right pass finds it: an
automaton over the vocabulary lists the tokens that end at a position, and the
one that is compatible with the last token before it is kept. Following these
last tokens back from the end gives the exact ids, in time linear in the length
of the word, however long it is.

The tokenizer file is read by the driver and broadcast (a vocabulary of a few MB);
words are encoded once per Python worker and remembered in a table of bounded size.
Decoding needs only the texts of the tokens, so its workers never build the encoder.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .arrow import list_array, small_parts, texts

# Stands for the end of a word inside the automaton; never part of a byte-level symbol.
WORD_END = "\ue000"

# Characters at which Python splits words but the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")

# Bytes that one Python worker uses to remember words, and pairs of tokens, before it starts
# afresh; and what an entry takes besides its text.
REMEMBERED_BYTES = 120 << 20
PAIR_BYTES = 40 << 20
ENTRY_BYTES = 160

# Longer words are encoded by their prefixes, since the time of merging grows faster than the length.
MERGED_LENGTH = 100

# Characters beyond this are private or unassigned in every version of Unicode.
ASSIGNED = 0x40000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


class Remembered(dict):
    """Values by word, computed when first asked for, in at most ``limit`` bytes.

    Once half of them are used, the values become the older ones, and those that were older are
    forgotten. An older value that is asked for again is kept, so frequent words stay.
    """

    def __init__(self, compute: Callable, limit: int | None = None):
        super().__init__()
        self.compute, self.held, self.limit, self.older = compute, 0, limit or REMEMBERED_BYTES, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        # A character takes up to 4 bytes, and so do the ids for it.
        self.held += ENTRY_BYTES + 8 * len(key)
        if 2 * self.held > self.limit:
            self.older = self.copy()
            self.clear()
            self.held = 0
        self[key] = value
        return value


class Definition(NamedTuple):
    """A tokenizer's JSON file with what this Python's Unicode tables don't know.

    ``changed`` maps characters to their normal form, ``kinds`` to a character that is
    split like them: a letter, a digit or a sign.
    """

    text: str
    names: pa.Array
    changed: dict[int, str]
    kinds: dict[int, str]


def split_pattern(data: dict) -> regex.Pattern:
    """The pattern by which a tokenizer file splits texts into words."""
    pattern = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))


@functools.lru_cache(2)
def read_definition(text: str) -> Definition:
    """Token texts by id, and how the tokenizer treats characters that are newer than Python's Unicode tables."""
    data, library = json.loads(text), Tokenizer.from_str(text)
    names = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
    new = [c for c in map(chr, range(ASSIGNED)) if unicodedata.category(c) == "Cn"]
    normal = library.normalizer.normalize_str(".".join(new)).split(".")
    # A letter stays in one word with a letter before it, a sign with a sign, a digit with nothing.
    pairs = {before: library.pre_tokenizer.pre_tokenize_str(" ".join(before + c[0] for c in normal)) for before in "a!"}
    whole = {before: {start // 3 for _, (start, end) in pieces if end - start == 2} for before, pieces in pairs.items()}
    found = {c: next((kind for kind in "a!" if i in whole[kind]), "0") for i, c in enumerate(new)}
    letter, digit = regex.compile(r"\p{L}"), regex.compile(r"\p{N}")
    known = {c: "a" if letter.match(c) else "0" if digit.match(c) else "!" for c in new}
    return Definition(text, pa.array([names.get(i) for i in range(max(names) + 1)]),
                      {ord(c): n for c, n in zip(new, normal) if n != c}, {ord(c): kind for c, kind in found.items() if kind != known[c]})


class WordBpe:
    """A lower-casing BPE tokenizer with word-end tokens, read from its JSON file."""

    def __init__(self, definition: Definition):
        data = json.loads(definition.text)
        end = data["model"]["end_of_word_suffix"]
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.word, self.changed, self.kinds = split_pattern(data), definition.changed, definition.kinds
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        byte_of = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}

        self.rank: dict[tuple[int, int], int] = {}
        # For each token, the parts at its left and right edge with the rank of the merge that uses them up.
        self.left = {i: [(i, math.inf)] for t, i in vocab.items() if len(t.removesuffix(end)) == 1}
        self.right = dict(self.left)
        for rank, merge in enumerate(data["model"]["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocab[first], vocab[second], vocab[first + second]
            self.rank[a, b] = rank
            if whole not in self.left and a in self.left and b in self.left and self._separate((a, b), rank):
                self.left[whole] = [(whole, math.inf), (a, rank), *self.left[a][1:]]
                self.right[whole] = [(whole, math.inf), (b, rank), *self.right[b][1:]]
        self.separate = Remembered(self._separate, PAIR_BYTES)

        self.automaton = ahocorasick.Automaton()
        for token, number in vocab.items():
            if number in self.left:
                form = token.removesuffix(end).translate(byte_of) + WORD_END * token.endswith(end)
                self.automaton.add_word(form, (number, len(form)))
        self.automaton.make_automaton()
        self.ids = Remembered(self.encode_chunk)

    def _separate(self, pair: tuple[int, int], before: float = math.inf) -> bool:
        """Whether no merge of rank under ``before`` joins two neighbouring tokens across their border.

        An edge part can merge across the border only before its own token uses it
        up; of equal merges the leftmost comes first.
        """
        for x, x_used in self.right[pair[0]]:
            for y, y_used in self.left[pair[1]]:
                rank = self.rank.get((x, y), math.inf)
                if rank < before and rank < x_used and rank <= y_used:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word, by the last token of each of its prefixes."""
        text = (word if word.isascii() else word.encode("utf-8", "replace").decode("latin-1")) + WORD_END  # a character per byte
        last: list[tuple[int, int] | None] = [None] * len(text)
        separate = self.separate
        for end, match in self.automaton.iter(text):
            if last[end] is None:
                token, length = match
                if length > end:
                    last[end] = match
                elif (previous := last[end - length]) and separate[previous[0], token]:
                    last[end] = match
        ids, at = [], len(text) - 1
        while at >= 0:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def words(self, chunk: str) -> list[str]:
        """The words that a run of characters is split into."""
        if chunk.isascii() or not self.kinds:
            return self.word.findall(chunk)
        return [chunk[slice(*found.span())] for found in self.word.finditer(chunk.translate(self.kinds))]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters without white space; a word split from it is itself such a run."""
        if chunk.isalpha():  # one word, and no character that is newer than Python's tables
            return packed_ids(self.encode_word(chunk))
        words = self.words(chunk)
        if words == [chunk]:
            return packed_ids(self.encode_word(chunk.translate(self.changed)))
        return b"".join(map(self.ids.__getitem__, words))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens: composed, lower-cased character by character, split."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATORS.search(text):
            return b"".join(map(self.ids.__getitem__, self.words(text)))
        return b"".join(map(self.ids.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self.marks is None or not self.marks.search(text):
            return self.encode_plain(text)
        parts, at = [], 0
        for mark in self.marks.finditer(text):
            parts += [self.encode_plain(text[at:mark.start()]), packed_ids([self.special[mark[0]]])]
            at = mark.end()
        return b"".join([*parts, self.encode_plain(text[at:])])


class MergingBpe(WordBpe):
    """The same ids in less time: a word's merges are made by native code and confirmed token by token.

    Native merging joins any two neighbours that make up a token, also where the tokenizer file has
    no merge for them. So its result counts only if all neighbouring tokens stay separate, which
    makes it the encoding; another word is encoded by its prefixes.
    """

    def __init__(self, definition: Definition):
        super().__init__(definition)
        data = json.loads(definition.text)
        end, vocab = data["model"]["end_of_word_suffix"], data["model"]["vocab"]
        byte_of = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        merged = [first + second for first, second in
                  (merge if isinstance(merge, list) else merge.split(" ") for merge in data["model"]["merges"])]
        # The end of a word is written as a zero byte, which joins the last byte before all merges.
        ranks = {bytes([byte]): byte for byte in range(256)}
        self.numbers = [vocab[symbol] for symbol in byte_symbols()]
        for token in [*(symbol + end for symbol in byte_symbols()), *merged]:
            form = token.removesuffix(end).translate(byte_of).encode("latin-1") + b"\0" * token.endswith(end)
            if vocab[token] in self.left and form not in ranks:
                ranks[form] = len(self.numbers)
                self.numbers.append(vocab[token])
        self.merge = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word."""
        if "\0" in word or len(word) > MERGED_LENGTH:
            return super().encode_word(word)
        ids = list(map(self.numbers.__getitem__, self.merge(word + "\0")))
        return ids if all(map(self.separate.__getitem__, itertools.pairwise(ids))) else super().encode_word(word)


_loaded: dict[tuple[type, int], WordBpe] = {}


def loaded(definition: Broadcast, kind: type[WordBpe] = WordBpe) -> WordBpe:
    """This worker's tokenizer, built once for all its tasks."""
    key = kind, hash(definition.value.text)
    if key not in _loaded:
        _loaded[key] = kind(definition.value)
    return _loaded[key]


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(read_definition(file.read()))


def encoded(tokenizer: WordBpe, batch: pa.Array) -> pa.ListArray:
    return list_array([tokenizer.encode(t) for t in texts(batch)])


def decoded(names: pa.Array, batch: pa.ListArray) -> pa.Array:
    """Token texts joined by spaces, as a tokenizer file without a decoder section defines it."""
    ids = pc.if_else(batch.is_valid(), batch, pa.scalar([], batch.type))
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")


def token_ids(text: Column, definition: Broadcast) -> Column:
    """``array<int>`` of the token ids of a text column; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded(definition)
        for batch in small_parts(batches):
            yield encoded(tokenizer, batch)

    return encode(text)


def decoded_text(ids: Column, definition: Broadcast) -> Column:
    """The text that a column of token ids decodes to, special tokens included; null ids count as none."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_parts(batches):
            yield decoded(definition.value.names, batch)

    return decode(ids)


def round_trip(text: Column, definition: Broadcast) -> Column:
    """``struct<ids:array<int>,text:string>``: token ids and the text they decode to, by one pass through a worker."""

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded(definition)
        for batch in small_parts(batches):
            ids = encoded(tokenizer, batch)
            yield pa.StructArray.from_arrays([ids, decoded(definition.value.names, ids)], ["ids", "text"])

    return there_and_back(text)
