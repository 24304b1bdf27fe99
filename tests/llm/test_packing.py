"""Packing of documents into training sequences.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelens.llm import packing


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 64), max_size=60))
def test_balancing_places_every_token_once_and_fills_sequences(lengths):
    placed = packing.balance(lengths, 64)
    covered = Counter((piece, start + k) for piece, start, length, _, _ in placed for k in range(length))
    assert covered == Counter((piece, k) for piece, n in enumerate(lengths) for k in range(n))
    filled = defaultdict(list)
    for _, _, length, sequence, offset in placed:
        filled[sequence].append((offset, length))
    for own in filled.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        assert sum(own[-1]).bit_count() == 1
    assert sum(sum(sorted(own)[-1]) == 64 for own in filled.values()) == sum(lengths) // 64


def test_costs_are_balanced():
    rng = random.Random(2)
    lengths = sorted((min(400, int(rng.lognormvariate(4, 1)) + 1) for _ in range(4000)), reverse=True)
    cost = lambda n: n + packing.QUADRATIC * n * n
    balanced, first_fit, room = Counter(), Counter(), []
    for _, _, length, where, _ in packing.balance(lengths, 1024):
        balanced[where] += cost(length)
    for length in lengths:
        where = next((k for k, free in enumerate(room) if free >= length), len(room))
        room += [1024] * (where == len(room))
        room[where] -= length
        first_fit[where] += cost(length)
    full = sum(lengths) // 1024
    assert np.std([balanced[k] for k in range(full)]) < 0.5 * np.std(list(first_fit.values())[:full])


def test_packed_documents_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = [" ".join(rng.choices("one two three Straße naïve  \n\n 42 !?".split(" "), k=rng.randrange(400))) for _ in range(80)]
    texts += [None, "", "  ", "a<|endoftext|>b", "long text \U0001f600 " * 30_000, texts[0]]
    docs = spark.createDataFrame([(i, "x", text) for i, text in enumerate([*texts, texts[1]])], "doc_id long, group string, text string").repartition(3)
    docs = docs.union(docs.where("doc_id = 1"))  # a repeated row
    pieces = packing.pack_documents(docs, path, group_bytes=200_000).toPandas()
    library = Tokenizer.from_file(path)
    held = defaultdict(list)
    for row in pieces.sort_values("start").itertuples():
        assert len(row.ids) == 4 * row.length
        held[row.id].append(row)
    for key, text in enumerate([*texts, texts[1]]):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        copies = 2 if key == 1 else 1
        found = Counter((row.start + k, int(x)) for row in held[key] for k, x in enumerate(np.frombuffer(row.ids, "<u4")))
        assert found == Counter({(k, x): copies for k, x in enumerate(expected)})
        assert {row.doc_tokens for row in held[key]} == {len(expected)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset.to_numpy() == np.append(0, own.length.cumsum()[:-1])).all()
        assert own.length.sum() <= 1024 and int(own.length.sum()).bit_count() == 1


def test_new_words_are_encoded_in_one_text():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    encoder, library = packing.PieceEncoder(text), Tokenizer.from_str(text)
    pieces = [" one", "\n\nStraße", "  \U0001f600!?", " a<|endoftext|>b", " 42"]
    encoder._learn_joined(pieces)
    assert {piece: np.frombuffer(ids, "<u4").tolist() for piece, ids in encoder.known.items()} == {
        piece: library.encode(piece, add_special_tokens=False).ids for piece in pieces}


def test_empty_table_and_capacity(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, path, capacity=1000)
