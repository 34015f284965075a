"""Packing of documents into windows, on rows that the tests make up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import packing
from riverbed.llm.storage import ship_package
from riverbed.llm.word_tokens import WordTokens


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_the_tightest_window_is_found_like_by_looking_at_all():
    chance = random.Random(3)
    windows, plain = packing.OpenWindows(100), []
    for place in range(3000):
        if chance.random() < 0.5:
            room = chance.randrange(1, 101)
            windows.add(room, place)
            plain.append((room, place))
        else:
            size = chance.randrange(1, 101)
            best = min((room for room, _ in plain if room >= size), default=None)
            found = windows.take_tightest(size)
            assert (found and found[0]) == best
            if found:
                plain.remove(found)


@pytest.mark.parametrize("lengths", [[], [1], [64], [65, 0, 63], [7] * 50, [1000, 3, 3, 60, 61]])
def test_every_token_is_packed_once_without_padding(lengths):
    for extra in range(30):
        sizes = lengths + [random.Random(extra * 99 + i).randrange(0, 150) for i in range(extra)]
        sequences = packing.pack(sizes, 64)
        totals = [sum(length for _, _, length in pieces) for pieces in sequences]
        assert all(total <= 64 and total & (total - 1) == 0 for total in totals)
        assert len([total for total in totals if total < 64]) <= 6
        for doc, size in enumerate(sizes):
            parts = sorted((start, length) for pieces in sequences for d, start, length in pieces if d == doc)
            assert [start for start, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
            assert sum(length for _, length in parts) == size


def test_most_short_documents_stay_whole():
    sizes = [random.Random(i).randrange(5, 3000) for i in range(2000)]
    pieces = Counter(doc for sequence in packing.pack(sizes, 4096) for doc, _, _ in sequence)
    assert sum(parts > 1 for parts in pieces.values()) < 0.02 * len(sizes)


def test_words_encode_like_whole_texts():
    words = WordTokens(open(vocabulary(), encoding="utf-8").read(), most_words=50)
    chance = random.Random(5)
    parts = ["a", "The", " ", "  ", "\n", "\t", " ", " ", "\x1c", "'s", "'", "!", "12", "é", "é", "́", "日本", "🙂",
             "<|endoftext|>", "<|", "ing", "Σ", "İ", "½", "\x00"]
    for _ in range(2000):
        text = "".join(chance.choices(parts, k=chance.randrange(30)))
        whole = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole


def test_packed_documents_give_back_their_tokens(spark):
    ship_package(spark)
    words = WordTokens(open(vocabulary(), encoding="utf-8").read())
    texts = [None, "", "one two", "word " * 9000, "one two"] + [f"text {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, start string")
    docs = docs.union(docs.where("doc_id = 2")).repartition(5)
    rows = packing.pack_documents(docs, vocabulary(), lot_tokens=5000).collect()
    tokens, sequences = {}, {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.start)):
        assert len(row.tokens) == 4 * row.length
        tokens.setdefault(row.doc_id, []).extend(np.frombuffer(row.tokens, "<u4").tolist())
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        want = np.frombuffer(words.encode(text or ""), "<u4").tolist() + [2]
        assert sorted(tokens[doc_id]) == sorted(want * 2) if doc_id == 2 else tokens[doc_id] == want
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(length for _, length in parts)
        assert total <= 4096 and total & (total - 1) == 0
    assert packing.pack_documents(docs.limit(0), vocabulary()).count() == 0
    assert packing.pack_documents(docs.where("text is null"), vocabulary(), end_id=None).count() == 0
