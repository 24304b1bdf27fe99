"""Score documents by an n-gram language model with stupid backoff, counted on the corpus itself.

The count tables are partitioned by a hash of the n-gram.  Documents are dealt into blocks; a block sends
its distinct n-grams with their counts to the partitions, gets their totals back, joins them to the n-grams
of its texts and sums the scores of each document.  An occurrence never vouches for itself: one is taken
off every count before it is used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table
from sitelens.llm.suffixes import BLOCK_BYTES, deal_blocks, pack, unpack

ORDERS = (1, 2, 3)
BACKOFF = 0.4  #: what each step to a shorter history costs
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ["block", "bucket", "kind", "size", "packed", "counts"]


class Grams:
    """The words of a block's texts as numbers, joined, and the n-grams that stay inside a text."""

    def __init__(self, texts: list[bytes | None]):
        """``texts`` are compressed UTF-8, as blocks hold them; a null has no words."""
        numbers: dict[str, int] = {}
        plain = ("" if text is None else zstandard.decompress(text).decode() for text in texts)
        words = [[numbers.setdefault(w, len(numbers)) for w in text.lower().split()] for text in plain]
        hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in numbers], np.uint64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.words = hashes[np.array([n for w in words for n in w], np.int64)]
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def of(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Last word's position and hash of every n-gram."""
        ends = np.flatnonzero(self.place >= order - 1)
        total = np.full(len(ends), order, np.uint64)
        for k in range(order - 1, -1, -1):
            total = (total ^ (total >> np.uint64(29)) ^ self.words[ends - k]) * _MIX
        return ends, (total ^ (total >> np.uint64(32))) * _MIX


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and how often each occurs."""
    ordered = np.sort(hashes)
    runs = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[runs], np.diff(np.append(runs, len(ordered)))


def ranks(hashes: np.ndarray) -> np.ndarray:
    """Each hash's place among the sorted distinct ones."""
    order = np.argsort(hashes)
    ordered, rank = hashes[order], np.empty(len(hashes), np.int64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(ordered)])
    return rank


def _squeeze(counts: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _expand(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def total_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up a partition's counts over all blocks and give each block the totals of its n-grams."""
    out = []
    for _, own in rows.groupby("kind"):
        hashes = np.concatenate([unpack(x) for x in own.packed])
        counts = np.concatenate([_expand(x) for x in own.counts])
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        rank = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])) - 1
        totals = np.empty(len(hashes), np.int64)
        totals[order] = np.bincount(rank, counts[order])[rank]
        parts = np.split(totals, np.cumsum(own["size"].to_numpy())[:-1])
        out.append(own.assign(packed=b"", counts=[_squeeze(x) for x in parts]))
    return pd.concat(out)[_COLUMNS]


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log score of every document under the corpus' n-grams of up to three words: (id, n_words, log_score).

    A word scores the share of its history's occurrences that it follows, or 0.4 times its score under a
    shorter history where that n-gram occurs nowhere else.  A word that occurs nowhere else scores as if it
    occurred once more in the corpus.  Texts without words have the score 0.  N-grams are told apart by
    hashes of 64 bits.
    """
    blocks, count, _ = deal_blocks(docs, id_col, text_col, block_bytes)
    words = docs.agg(F.sum(F.regexp_count(text_col, F.lit(r"\S+")).cast("long"))).first()[0] or 1
    message = "block int, bucket int, kind int, size long, packed binary, counts binary"
    width = (1 << 64) // count + 1

    def tell(rows: pd.DataFrame) -> pd.DataFrame:
        grams, block, out = Grams(rows.text.tolist()), int(rows.block.iloc[0]), []
        for order in ORDERS:
            hashes, counts = distinct(grams.of(order)[1])
            cuts = np.searchsorted(hashes, np.array([width * b for b in range(1, count)], np.uint64))
            for b, (part, n) in enumerate(zip(np.split(hashes, cuts), np.split(counts, cuts))):
                if len(part):
                    out.append((block, b, order, len(part), pack(part), _squeeze(n)))
        return pd.DataFrame(out, columns=_COLUMNS)

    def score(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["id", "n_words", "log_score"])
        grams, others = Grams(rows.text.tolist()), {}
        for order in ORDERS:
            ends, hashes = grams.of(order)
            counted = np.concatenate([np.zeros(0, np.int64), *map(_expand, totals[totals.kind == order].sort_values("bucket").counts)])
            others[order] = np.zeros(len(grams.words), np.int64)
            others[order][ends] = counted[ranks(hashes)] - 1
        result = np.log(np.maximum(others[1], 1) / max(words, 1)) + (len(ORDERS) - 1) * np.log(BACKOFF)
        for order in ORDERS[1:]:
            history = np.append(0, others[order - 1][:-1])
            seen = np.flatnonzero((others[order] > 0) & (history > 0))
            result[seen] = np.log(others[order][seen] / history[seen]) + (len(ORDERS) - order) * np.log(BACKOFF)
        sums = np.diff(np.append(0, np.cumsum(result))[np.append(0, np.cumsum(grams.lengths))])
        return pd.DataFrame({"id": rows.id, "n_words": grams.lengths, "log_score": sums})

    totals = blocks.groupBy("block").applyInPandas(tell, message).groupBy("bucket").applyInPandas(total_counts, message)
    kind = blocks.schema["id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score, f"id {kind}, n_words long, log_score double")


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document and its mean for each word; texts without words have none."""
    return backoff_scores(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
