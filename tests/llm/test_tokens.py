"""Encoding, counting and packing of tokens against the tokenizers library and exact recounts."""

from __future__ import annotations

import os
import random
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tabsieve.llm import bpe, packing, unigram

# Made up for the test: odd spacing, special tokens, long words, marks and emoji.
TEXTS = [None, "", "   ", "The cat's hat, isn't it?", "<|endoftext|>Hi <|startoftext|> THE", "a" * 3000, "ΑΣ ΟΔΟΣ İstanbul",
         "日本語テキスト 12345 ½", "🎉🎉 !!!???...", "tabs\tand\nlines\r\n  two  spaces ", "a\x1cb"]


@pytest.fixture(scope="module")
def word_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_words(count: int) -> list[str]:
    pick = random.Random(7)
    return ["".join(pick.choice("etaoinshrdlu'é9") for _ in range(pick.randint(1, 25))) for _ in range(count)]


def test_ids_and_decoded_text_equal_the_library(spark, word_bpe):
    texts = [*TEXTS, " ".join(random_words(5000))]
    definition, library = bpe.tokenizer_file(spark, word_bpe), Tokenizer.from_file(word_bpe)
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", bpe.token_ids(F.col("t"), definition).alias("ids"))
    once = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", bpe.round_trip(F.col("t"), definition).alias("once"))
    for row in rows.withColumn("back", bpe.decoded_text(F.col("ids"), definition)).join(once, "n").collect():
        assert (row["once"]["ids"], row["once"]["text"]) == (row["ids"], row["back"])
        expected = library.encode(texts[row["n"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["back"] == library.decode(expected, skip_special_tokens=False)


def test_characters_newer_than_pythons_tables_are_split_like_the_library_does(word_bpe):
    with open(word_bpe, encoding="utf-8") as file:
        encoder = bpe.WordBpe(bpe.read_definition(file.read()))
    library, pick = Tokenizer.from_file(word_bpe), random.Random(1)
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["x" + c + "'s1" + c for c in characters if unicodedata.category(c) == "Cn"]
    texts += ["".join(pick.choices(characters, k=4)) + "a" for _ in range(3000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        if not any(unicodedata.combining(c) for c in text):
            assert np.frombuffer(encoder.encode(text), "<i4").tolist() == expected.ids, ascii(text)


def test_forgetting_words_changes_nothing(word_bpe, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(bpe, "PAIR_BYTES", 2000)
    with open(word_bpe, encoding="utf-8") as file:
        encoder = bpe.WordBpe(bpe.read_definition(file.read()))
    text = " ".join([*random_words(500), "b" * 5000])
    assert np.frombuffer(encoder.encode(text), "<i4").tolist() == Tokenizer.from_file(word_bpe).encode(text, add_special_tokens=False).ids


def test_merged_words_equal_the_library_and_need_no_second_encoding(word_bpe, monkeypatch):
    with open(word_bpe, encoding="utf-8") as file:
        encoder = bpe.MergingBpe(bpe.read_definition(file.read()))
    library, by_prefixes, slow = Tokenizer.from_file(word_bpe), bpe.WordBpe.encode_word, []
    monkeypatch.setattr(bpe.WordBpe, "encode_word", lambda self, word: slow.append(word) or by_prefixes(self, word))
    for text in [*filter(None, TEXTS), "nul\0 \0", *random_words(3000)]:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
    assert all("\0" in word or len(word) > bpe.MERGED_LENGTH for word in slow)


def test_merges_that_stop_early_are_not_taken(word_bpe):
    with open(word_bpe, encoding="utf-8") as file:
        encoder = bpe.MergingBpe(bpe.read_definition(file.read()))
    encoder.merge = lambda word: [*word.encode()[:-2], 256 + word.encode()[-2]]  # only the end of the word is joined
    text = " ".join(["a", "the", *random_words(300)])
    assert np.frombuffer(encoder.encode(text), "<i4").tolist() == Tokenizer.from_file(word_bpe).encode(text, add_special_tokens=False).ids


def test_unigram_counts_equal_the_library(spark):
    pieces = unigram.vocabulary(spark)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *[(f"<0x{b:02X}>", 0.0) for b in range(256)], *pieces.value], 0, True))
    texts = [*TEXTS, " ".join(random_words(2000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", unigram.token_count(F.col("t"), pieces).alias("c"))
    for row in rows.collect():
        text = texts[row["n"]]
        spaced = unigram.SPACE + text.replace(" ", unigram.SPACE) if text else ""
        assert row["c"] == len(library.encode(spaced, add_special_tokens=False).ids)


def test_equal_scores_prefer_the_longest_last_piece():
    counter = unigram.UnigramCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0)])
    assert counter.count("ab") == 2


def test_pieces_cover_each_document(spark, word_bpe):
    library = Tokenizer.from_file(word_bpe)
    texts = ["", None, "the " * 25, "one two three"]
    pieces = packing.token_pieces(F.col("t"), bpe.tokenizer_file(spark, word_bpe), 10, 1)
    found = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", F.inline(pieces)).orderBy("n", "piece").collect()
    for n, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [ids[at:at + 10] for at in range(0, len(ids), 10)]
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found if r["n"] == n] == [
            (k, 10 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]


@pytest.mark.parametrize("seed", range(20))
def test_plan_gives_every_item_its_own_place(seed):
    pick = random.Random(seed)
    capacity = pick.choice([7, 100, 4096])
    counts = {pick.randint(1, capacity): pick.randint(1, 300) for _ in range(40)}
    ranks, sequences = {length: [] for length in counts}, {}
    for length, first, last, each, sequence, offset in packing.best_fit_plan(counts.items(), capacity):
        for turn in range(last - first + 1):
            ranks[length].append(first + turn)
            sequences.setdefault(sequence + turn // each, []).append((offset + turn % each * length, length))
    assert all(sorted(found) == list(range(counts[length])) for length, found in ranks.items())
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packing_places_repeated_rows_and_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, 60, 9)] * 5 + [(2, 40, 9)] * 5 + [(None, 100, None)], "id int, length long, offset int")
    packed = packing.pack(rows, 100)
    assert packed.columns == ["id", "length", "sequence_id", "offset"]
    found = packed.collect()
    assert len(found) == 11 and len({r["sequence_id"] for r in found}) == 6
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == 11
    assert packing.pack(rows.limit(0), 100).count() == 0
