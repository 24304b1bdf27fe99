"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices
from sitelens.operators.components import connected_components
from sitelens.session import ensure_checkpoint_dir

BITS = 64
#: Fingerprints compared at once; a block's bit planes then fit the processor cache.
BLOCK = 512


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: bit i is set if it is set in over half of their hashes.

    A text of fewer words has one shingle, one without words the fingerprint 0.
    """
    w = text.encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    grams = zip(*(w[i:] for i in range(words))) if len(w) >= words else [w]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), seed) for g in grams], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 3, seed: int = 42) -> Column:
    """Fingerprint column (a signed long holding the 64 bits); a null text counts as empty."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint(x, words, seed) for part in text_slices(texts) for x in part]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return of(text)


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of a block: row p packs bit p of every fingerprint."""
    return np.packbits(np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Matrix of which fingerprints of two blocks differ in at most ``radius`` bits.

    Each step adds one bit plane of all pairs to vertical counters: a carry runs through ``ones``,
    ``twos``, ... and whatever leaves the last counter marks the pair as too far.  The comparison ends
    once every pair is.
    """
    flip = np.where(np.unpackbits(left.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, 255, 0).astype(np.uint8)
    planes = _planes(right)
    counters = [np.zeros((len(left), planes.shape[1]), np.uint8) for _ in range(max(1, radius.bit_length()))]
    far = np.zeros_like(counters[0])
    for p in range(BITS):
        carry = planes[p][None, :] ^ flip[p][:, None]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        far |= carry
        if p % 16 == 15 and (far == 255).all():
            return np.zeros((len(left), len(right)), bool)
    near = np.unpackbits(~far, axis=1, count=len(right)).astype(bool)
    if radius + 1 != 1 << len(counters):  # the counters hold more than the radius
        i, j = np.nonzero(near)
        near[i, j] = np.bitwise_count(left[i] ^ right[j]) <= radius
    return near


class Forest:
    """Union-find over positions, so that a group of close fingerprints yields one link per member."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def _spanning(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (row, column) that connect the same rows and columns as the whole matrix does."""
    rows = np.flatnonzero(near.any(1))
    left = near[rows]
    while len(rows):
        reached, seen = left[0].copy(), np.zeros(len(rows), bool)
        seen[0] = True
        yield from ((int(rows[0]), int(c)) for c in np.flatnonzero(reached))
        while (new := ~seen & (left & reached).any(1)).any():
            for r in np.flatnonzero(new):
                yield int(rows[r]), int(np.argmax(left[r] & reached))
                fresh = left[r] & ~reached
                yield from ((int(rows[r]), int(c)) for c in np.flatnonzero(fresh))
                reached |= fresh
            seen |= new
        rows, left = rows[~seen], left[~seen]


def link_sorted(prints: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key, as (member, root) arrays without the roots themselves.

    Rows are compared block by block in the order of their keys, and further blocks as long as they go
    on with the last key.  Close pairs of different keys that share a block are kept; they are links too.
    """
    order = np.argsort(keys, kind="stable")
    prints, keys = prints[order], keys[order]
    forest = Forest(len(prints))
    starts = range(0, len(prints), BLOCK)
    for a in starts:
        last = keys[min(a + BLOCK, len(keys)) - 1]
        for b in range(a, len(prints), BLOCK):
            if b > a and keys[b] != last:
                break
            near = close_pairs(prints[a : a + BLOCK], prints[b : b + BLOCK], radius)
            if a == b:
                np.fill_diagonal(near, False)
            if near.any():
                for i, j in _spanning(near):
                    forest.join(a + i, b + j)
    roots = np.array([forest.root(i) for i in range(len(prints))], np.int64)
    member = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[member], prints[roots[member]]


def fingerprint_links(prints: DataFrame, radius: int = 3, rows_per_task: int = 50_000, rows_per_chunk: int = 20_000) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``radius`` bits of each other.

    Cut into ``radius + 1`` bands, two such fingerprints agree on one band at least.  Bands with a common
    value are compared together.  A value shared by more than ``rows_per_chunk`` fingerprints is dealt
    into chunks, and each pair of chunks is one task's work, so no value has to fit one task.
    """
    bands = radius + 1
    edges = [BITS * i // bands for i in range(bands + 1)]
    total = prints.count()
    slabs = max(1, -(-total // rows_per_task))
    banded = prints.select("print", F.posexplode(F.array(*(
        F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])
    ))).alias("band", "key"))
    crowded = banded.groupBy("band", "key").count().where(F.col("count") > rows_per_chunk).select(
        "band", "key", F.ceil(F.col("count") / rows_per_chunk).cast("int").alias("chunks"))
    dealt = banded.join(crowded, ["band", "key"], "left").withColumn(
        "own", F.when(F.col("chunks").isNotNull(), F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")))
    tasks = dealt.select("print", "key", "band", F.explode(
        F.when(F.col("chunks").isNull(), F.array(F.concat_ws("-", F.lit("slab"), F.pmod(F.hash("key"), F.lit(slabs)))))
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.concat_ws(
            "-", "key", F.least("own", other), F.greatest("own", other))))).alias("task"))

    def link(group: pa.Table) -> pa.Table:
        found = group.column("print").to_numpy().view(np.uint64)
        member, root = link_sorted(np.ascontiguousarray(found), group.column("key").to_numpy(), radius)
        return pa.table({"src": member.view(np.int64), "dst": root.view(np.int64)})

    return tasks.groupBy("band", "task").applyInArrow(link, "src long, dst long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """Fingerprint and group of every document: (id, print, component).

    Documents belong together when a chain of fingerprints, each at most ``radius`` bits from the next,
    leads from one to the other; the group is named by its smallest id.  Equal fingerprints, those of
    texts without words included, always belong together.  Repeated rows give repeated rows; a null id
    never names a group unless all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words, seed).alias("print")).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    links = fingerprint_links(distinct.select("print"), radius).distinct().checkpoint()
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    labels = distinct.join(linked.select(F.col("id").alias("print"), "label"), "print", "left").select(
        "print", "first", F.coalesce("label", "print").alias("label"))
    named = labels.join(labels.groupBy("label").agg(F.min("first").alias("component")), "label").select("print", "component")
    return marked.join(named, "print").select("id", "print", "component")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group that it belongs to."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
