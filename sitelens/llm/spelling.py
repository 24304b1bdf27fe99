"""Group the spellings of a corpus' words: which frequent word a rarer one, one edit away, stands for.

An edit leaves all of a word but one place as it is.  So two words within one edit agree in what lies before a
window of the word and in what lies behind it, for one of the windows that divide the word.  Words are grouped
by what lies outside a window, crowded groups by narrower windows, until a group fits a task.

In a group, the parts inside the window form a sorted list.  Each word is compared with the whole list by
dynamic programming over a band of three cells a row: a row for each character of the list's entry.  An entry
takes over the rows of the prefix it shares with the one before it, and where a row holds only costs above one
edit, all entries of that prefix are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import text_slices
from sitelens.session import ensure_checkpoint_dir

WORD = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CROWDED = 1000  #: words of a group beyond which its window is divided
_LAST = "\U0010ffff"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct word of the texts and how often it occurs: (word, n).

    Words are the longest runs of Latin letters, with A to Z in lower case; a null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        pour = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                counts.update(WORD.findall("\n".join(texts).encode().translate(LOWER).decode()))
                if len(counts) > 500_000:
                    yield pour()
                    counts.clear()
        yield pour()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_away(word: str, entries: list[str], shared: list[int]) -> list[int]:
    """Places of the sorted ``entries`` exactly one edit from ``word``.

    Entries are as long as the word or one character longer; ``shared`` is the length of the prefix that each
    shares with the one before it.
    """
    padded = word + "\0\0"
    rows, found, k = [(2, 0, 1)], [], 0  # a row's costs against the word's first i - 1, i and i + 1 characters
    while k < len(entries):
        entry = entries[k]
        del rows[shared[k] + 1 :]
        before, at, after = rows[-1]
        for i in range(len(rows), len(entry) + 1):
            c = entry[i - 1]
            first = min(before + (c != padded[i - 2]), at + 1)
            second = min(at + (c != padded[i - 1]), after + 1, first + 1)
            before, at, after = first, second, min(after + (c != padded[i]), second + 1)
            if before > 1 and at > 1 and after > 1:
                k = bisect_left(entries, entry[:i] + _LAST, k + 1)
                break
            rows.append((before, at, after))
        else:
            if (at if len(entry) == len(word) else before) == 1:
                found.append(k)
            k += 1
    return found


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of every group that a task holds, in both directions."""
    split = []
    for word, n, size, start, stop in rows[["word", "n", "size", "start", "stop"]].itertuples(index=False, name=None):
        end = stop + len(word) - size
        split.append((size, start, stop, word[:start], word[end:], word[start:end], word, n))
    split.sort()
    out = []
    for key, group in groupby(split, key=lambda row: row[:5]):
        group = list(group)
        if len(group) > 1:
            entries = [row[5] for row in group]
            shared = [0, *(len(commonprefix(pair)) for pair in zip(entries, entries[1:]))]
            for row in group:
                if len(row[6]) == key[0]:
                    for k in one_edit_away(row[5], entries, shared):
                        near = group[k]
                        out.append((row[6], near[6], near[7]))
                        if len(near[6]) > key[0]:
                            out.append((near[6], row[6], row[7]))
    return pd.DataFrame(out, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, crowded: int = CROWDED, rows_per_task: int = 50_000) -> DataFrame:
    """All pairs of words exactly one inserted, deleted or replaced character apart: (word, near, near_n), both ways.

    ``words`` has distinct, non-empty words in ``word`` and counts in ``n``.
    """
    # A word meets those of its own length and the longer ones under its own size, the shorter ones under theirs.
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    cut = lambda low, high: F.explode(F.array_distinct(F.array(
        F.struct(low.alias("start"), F.floor((low + high) / 2).cast("int").alias("stop")),
        F.struct(F.floor((low + high) / 2).cast("int").alias("start"), high.alias("stop")))))
    divide = lambda rows, low, high: rows.select("word", "n", "size", cut(low, high).alias("w")).select("word", "n", "size", "w.*").where("start < stop")
    outside = F.struct("size", "start", "stop", F.expr("substring(word, 1, start)").alias("head"),
                       F.expr("substring(word, stop + char_length(word) - size + 1)").alias("tail"))
    level, settled = divide(sized, F.lit(0), F.col("size")), []
    while True:
        level = level.withColumn("outside", outside).checkpoint()
        full = level.where("stop - start > 1").groupBy("outside").count().where(F.col("count") > crowded).select("outside").checkpoint()
        if full.isEmpty():
            break
        settled.append(level.join(full, "outside", "left_anti"))
        level = divide(level.join(full, "outside", "left_semi"), F.col("start"), F.col("stop"))
    for rows in settled:
        level = level.unionByName(rows)
    tasks = max(1, -(-level.count() // rows_per_task))
    dealt = level.select("word", "n", "size", "start", "stop", F.pmod(F.xxhash64("outside"), F.lit(tasks)).alias("task"))
    found = dealt.groupBy("task").applyInPandas(_pairs, "word string, near string, near_n long")
    return found.repartition("word").groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def spelling_groups(words: DataFrame, ratio: float = 5) -> DataFrame:
    """The frequent word that each word stands for: (word, form, root, n, n_near, form_n).

    ``words`` has distinct words and their counts n.  A word's form is the most frequent word one edit away
    (of several, the first in code-point order) if that occurs at least ``ratio`` times as often; ``root`` is
    the end of the chain of forms.  Words without a form are their own root.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than the words that stand for them")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = F.col("best.less") * -1 >= F.col("n") * ratio
    linked = words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():  # each round doubles the links followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return linked.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5, ratio: float = 5) -> DataFrame:
    """``spelling_groups`` of the texts' words of at least ``shortest`` characters and ``fewest`` occurrences."""
    frequent = word_counts(docs, text_col).where((F.char_length("word") >= shortest) & (F.col("n") >= fewest))
    return spelling_groups(frequent, ratio)
