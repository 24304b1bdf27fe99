"""Spelling variants against a plain edit distance.  All words here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from sitelens.llm import spelling


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.text("abé", min_size=1, max_size=6), st.data())
def test_scanning_a_sorted_list_finds_all_near_entries(word, data):
    longer = st.text("abé", min_size=len(word), max_size=len(word) + 1)
    entries = sorted(data.draw(st.sets(longer, max_size=40)))
    shared = [0, *(len(commonprefix(pair)) for pair in zip(entries, entries[1:]))]
    assert spelling.one_edit_away(word, entries, shared) == [k for k, x in enumerate(entries) if distance(word, x) == 1]


def test_near_words_of_crowded_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 8))) for _ in range(700)} | {"a" * 40, "a" * 41, "a" * 20 + "b" + "a" * 20})
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long").repartition(3)
    expected = {(a, b, j + 1) for a in words for j, b in enumerate(words) if abs(len(a) - len(b)) < 2 and distance(a, b) == 1}
    spelling.ensure_checkpoint_dir(spark)
    for crowded in (10, 100_000):
        found = [tuple(r) for r in spelling.near_words(table, crowded, rows_per_task=500).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_variants_of_texts(spark):
    rng = random.Random(4)
    words = ["garden", "Gardens", "gardn", "gardenss", "wardens", "straße", "strasse", "naïvely", "naively", "tiny"]
    texts = [" ".join(rng.choices(words, [400, 80, 9, 7, 80, 60, 6, 12, 70, 90], k=60)) + "9x-Über" for _ in range(20)] + [None, "", "42 !"]
    texts.append("averylongword" * 3000)
    docs = spark.createDataFrame([(t,) for t in texts], "body string")
    counts = Counter(w for t in texts for w in re.findall("[a-zß-ÿÀ-Þ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in kept.items():
        near = sorted((-m, w) for w, m in kept.items() if distance(w, word) == 1)
        form = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        expected[word] = [form[1], n, len(near), form[0] and -form[0]]
    found = {r.word: r for r in spelling.spelling_variants(docs, "body").collect()}
    assert {w: [r.form, r.n, r.n_near, r.form_n] for w, r in found.items()} == expected
    for word, row in found.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root
    assert found["gardenss"].root == "garden" and found["gardenss"].form == "gardens"
    assert spelling.spelling_variants(docs.limit(0), "body").count() == 0
