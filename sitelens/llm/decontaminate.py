"""Find and remove passages of evaluation benchmarks in training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices

#: Benchmark text that one pass over the documents looks for; more is looked for in further passes.
MAX_BROADCAST_BYTES = 64 << 20

#: Words after lower-casing: runs of ASCII digits and letters and of everything outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_HITS = "struct<n_words:long,words:array<long>,starts:array<long>,ends:array<long>,items:array<string>>"


def words_of(text: str) -> list[bytes]:
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class BenchmarkWindows:
    """The word windows of benchmark items, with a word's number standing for the word.

    A window is ``size`` consecutive words of an item; an item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, str]], size: int = 10):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text or "")]
            length = min(size, len(found))
            for i in range(len(found) - length + 1 if found else 0):
                self.items[length][np.array(found[i : i + length]).tobytes()].add(item)
        self.items = {length: dict(windows) for length, windows in self.items.items()}
        self.mix = np.random.default_rng(0).integers(1, 1 << 62, size, np.uint64) * np.uint64(2) + np.uint64(1)
        self.hashes = {length: np.unique(self._hash(np.array([np.frombuffer(w, np.int64) for w in windows]).T)) for length, windows in self.items.items()}

    def _hash(self, columns: np.ndarray) -> np.ndarray:
        return sum(column.astype(np.uint64) * m for column, m in zip(columns, self.mix))

    def find(self, numbers: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, length and items of every window that occurs in a sequence of word numbers."""
        for length, hashes in self.hashes.items():
            if len(numbers) < length:
                continue
            n = len(numbers) - length + 1
            hashed = self._hash([numbers[k : k + n] for k in range(length)])
            near = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
            for i in np.flatnonzero(hashes[near] == hashed).tolist():
                if items := self.items[length].get(numbers[i : i + length].tobytes()):  # the words themselves
                    yield i, length, items

    def scan(self, texts: list[str]) -> list[dict]:
        """For each text its word count, the numbers and byte spans of its hit words, and the items found."""
        found = [words_of(x) for x in texts]
        ends = np.cumsum([0, *(len(w) + 1 for w in found)])  # one place between texts, which no window has
        get, numbers = self.numbers.get, np.zeros(int(ends[-1]), np.int64)
        for start, words in zip(ends.tolist(), found):
            numbers[start : start + len(words)] = [get(w, 0) for w in words]
        hit, items = np.zeros(len(numbers), bool), defaultdict(set)
        for i, length, those in self.find(numbers):
            hit[i : i + length] = True
            items[int(np.searchsorted(ends, i, "right")) - 1] |= those
        rows = []
        for k, (text, words) in enumerate(zip(texts, found)):
            row = {"n_words": len(words), "words": [], "starts": [], "ends": [], "items": sorted(items.get(k, ()))}
            if row["items"]:
                spans = np.array([m.span() for m in _WORD.finditer(text.encode("utf-8", "surrogatepass").lower())])
                where = np.flatnonzero(hit[ends[k] : ends[k] + len(words)])
                row |= {"words": where.tolist(), "starts": spans[where, 0].tolist(), "ends": spans[where, 1].tolist()}
            rows.append(row)
        return rows


def _benchmark_parts(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in parts of at most ``limit`` bytes of text, or of one item."""
    part, held = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).where(F.length(text_col) > 0).toLocalIterator():
        size = len(text.encode("utf-8", "surrogatepass"))
        if part and held + size > limit:
            yield part
            part, held = [], 0
        part.append((str(item), text))
        held += size
    yield part


def benchmark_hits(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 10, max_broadcast: int = MAX_BROADCAST_BYTES) -> Column:
    """Struct column: the text's word count, its words inside benchmark windows, their byte spans, the items found.

    The windows go to every executor, ``max_broadcast`` bytes of benchmark text at a time; a larger
    benchmark scans the texts once for each part.  Null and wordless texts and items match nothing.
    """
    sent = benchmark.sparkSession.sparkContext.broadcast
    passes = []
    for part in _benchmark_parts(benchmark, id_col, text_col, max_broadcast):
        held = sent(part)

        @F.arrow_udf(_HITS)
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            windows = BenchmarkWindows(held.value, size)
            kind = pa.struct([("n_words", pa.int64()), *((k, pa.list_(pa.int64())) for k in ("words", "starts", "ends")), ("items", pa.list_(pa.string()))])
            for texts in batches:
                yield pa.array([row for some in text_slices(texts) for row in windows.scan(some)], kind)

        passes.append(scan(text))
    return reduce(lambda a, b: F.struct(
        a["n_words"].alias("n_words"), *(F.array_union(a[k], b[k]).alias(k) for k in ("words", "starts", "ends", "items"))), passes)


def without_spans(text: Column, hits: Column) -> Column:
    """The text without its hit words and what stands between neighbouring ones; a null text stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, words: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for k, found in enumerate(words):
            whole = texts[k].as_py()
            if whole and len(found):
                order = np.argsort(n := np.array(found.as_py()))
                n, a, b = n[order], np.sort(starts[k].as_py()), np.sort(ends[k].as_py())
                first = np.flatnonzero(np.diff(n, prepend=-2) != 1)
                last = np.append(first[1:] - 1, len(n) - 1)
                data, kept, at = whole.encode("utf-8", "surrogatepass"), [], 0
                for i, j in zip(a[first].tolist(), b[last].tolist()):
                    kept.append(data[at:i])
                    at = j
                whole = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
            out.append(whole)
        return pa.array(out, pa.string())

    return cut(text, hits["words"], hits["starts"], hits["ends"])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie inside benchmark windows, and which items it holds."""
    hits = benchmark_hits(F.col("text"), read_table(spark, root, "benchmark"))
    return read_table(spark, root, "documents").select("doc_id", hits.alias("hit")).select(
        "doc_id",
        F.col("hit.n_words").alias("n_words"),
        F.size("hit.words").cast("long").alias("n_hit"),
        F.size("hit.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit.items")), 256).alias("items_sha256"),
        (F.size("hit.words") > 0).alias("contaminated"),
    )
