"""Remove long passages that repeat across documents, by sorting suffixes on a difference cover.

Two equal strings of ``LENGTH`` bytes start at positions i and j.  A difference cover holds, for every i
and j, a shift below ``PERIOD`` that moves both to sampled positions.  So the passages that repeat can be
found among sampled positions alone:

1. Sort the windows of ``SAMPLE`` bytes at sampled positions and name them; only names that occur in
   several blocks or documents can belong to a repeated string.
2. Go on with the suffixes from which such a name can be reached, the sampled ones and those between
   them: sort their first ``LENGTH`` bytes and compare neighbours.

Documents are dealt into blocks by ranges of their ids.  A block sends sorted fingerprints of its windows
to the tasks that merge them and gets two bits back for each: whether another block holds it, and whether
an earlier one does.  Thus a text is moved once, and equal windows of a block count once.  Names only
narrow the search down and need few bits; the first ``LENGTH`` bytes of suffixes have 64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sitelens.llm.batches import read_table

LENGTH = 50
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  #: every difference modulo 21 is one between two of these
SAMPLE = LENGTH - PERIOD + 1
BLOCK_BYTES = 6 << 20
_STEP = 1 << 14  #: positions gone through at once; their arrays stay in the processor's cache

#: What a message between blocks and merging tasks holds.
NAMES, TEXTS, SUFFIXES, PLACES, COPIES = range(5)


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_STEP + LENGTH, base, np.uint64)])


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def window_prints(data: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the window of ``length`` bytes at each place ``at`` of a step: a difference of two running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _DOWN[: len(data)], out=sums[1:])
    total = (sums[at + length] - sums[at]) * _UP[at]
    for shift, factor in ((31, 0x7FB5D329728EA185), (27, 0x81DADEF4BC2DD44D)):
        total ^= total >> np.uint64(shift)
        total *= np.uint64(factor)
    return total ^ (total >> np.uint64(33))


def pack(prints: np.ndarray) -> bytes:
    """Sorted fingerprints as compressed differences, one byte plane after the other."""
    gaps = np.diff(prints, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class Block:
    """The texts of a range of ids; rows of one id are one document.

    Texts that an earlier row of the block repeats as a whole, and those too short to hold a passage, are
    left out of ``data``, the joined texts that all steps go through.
    """

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values("id", kind="stable", na_position="first").reset_index(drop=True)
        self.texts = [b"" if x is None else zstandard.decompress(x) for x in self.rows.text]
        ids = self.rows.id
        self.number = np.cumsum(((ids != ids.shift()) & ~(ids.isna() & ids.shift().isna())).to_numpy(), dtype=np.int32)
        first: dict[bytes, int] = {}
        self.source = [first.setdefault(x, k) for k, x in enumerate(self.texts)]
        self.own = np.array([k for k, x in enumerate(self.texts) if self.source[k] == k and len(x) >= LENGTH], np.int64)
        self.data = np.frombuffer(b"".join(self.texts[k] for k in self.own), np.uint8)
        self.ends = np.cumsum([len(self.texts[k]) for k in self.own], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[: len(self.ends)]

    def inside(self, length: int) -> np.ndarray:
        """Mask of the positions whose window of ``length`` bytes stays in its text."""
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[self.starts] = 1
        steps[self.ends - length + 1] = -1
        return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)

    def windows(self, length: int, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of a mask and the fingerprints of the windows there."""
        places, prints = np.flatnonzero(where), [np.zeros(0, np.uint64)]
        for start in range(0, len(self.data), _STEP):
            at = np.flatnonzero(where[start : start + _STEP])
            if len(at):
                prints.append(window_prints(self.data[start : start + _STEP + length - 1], length, at))
        return places, np.concatenate(prints)

    def names(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the difference cover and the names of the windows there: the first ``bits`` bits of fingerprints."""
        cover = np.resize(np.isin(np.arange(PERIOD), COVER), len(self.data))
        places, prints = self.windows(SAMPLE, cover & self.inside(SAMPLE))
        return places, prints & ~np.uint64((1 << 64 - bits) - 1)

    def whole_prints(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(self.texts[k], 1) for k in self.own], np.uint64)

    def documents_at(self, places: np.ndarray) -> np.ndarray:
        return self.number[self.own[np.searchsorted(self.ends, places, "right")]]


def sorted_order(prints: np.ndarray) -> np.ndarray:
    """The stable order of fingerprints.

    Their leading bits are sorted with the places below them, as whole numbers sort much faster than places
    do; where different fingerprints agree in the leading bits, those few are sorted again.
    """
    low = np.uint64(len(prints).bit_length())
    places = (np.uint64(1) << low) - np.uint64(1)
    order = (np.sort(prints & ~places | np.arange(len(prints), dtype=np.uint64)) & places).astype(np.int64)
    ordered = prints[order]
    back = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(back):
        again = np.flatnonzero(np.isin(ordered >> low, ordered[back] >> low))
        order[again] = order[again][np.argsort(ordered[again], kind="stable")]
    return order


def compare(prints: np.ndarray, owners: np.ndarray, shared: np.ndarray | bool = False, earlier: np.ndarray | bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints, compare neighbours and tell for each whether several owners hold it and whether an earlier one does.

    ``owners`` ascend.  ``shared`` and ``earlier`` say the same of owners elsewhere, for each distinct fingerprint in order.
    """
    if not len(prints):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = sorted_order(prints)
    ordered, held = prints[order], owners[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    runs, rank = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1
    first, last = held[runs], held[np.append(runs[1:], len(held)) - 1]
    out = np.empty((2, len(prints)), bool)
    out[0, order] = ((first < last) | shared)[rank]
    out[1, order] = (first[rank] < held) | np.broadcast_to(earlier, len(runs))[rank]
    return out[0], out[1]


class Message(NamedTuple):
    size: int
    packed: bytes


_MESSAGE = ["block", "bucket", "kind", "size", "packed"]


def messages(block: int, prints: np.ndarray, buckets: int, kind: int) -> pd.DataFrame:
    """A block's distinct fingerprints, dealt to buckets by ranges of values."""
    prints = np.sort(prints)
    prints = prints[np.append(True, prints[1:] != prints[:-1])] if len(prints) else prints
    width = (1 << 64) // buckets + 1
    parts = np.split(prints, np.searchsorted(prints, np.array([width * b for b in range(1, buckets)], np.uint64)))
    return pd.DataFrame([(block, b, kind, len(part), pack(part)) for b, part in enumerate(parts) if len(part)], columns=_MESSAGE)


def merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge the blocks' fingerprints of a bucket and tell each block which ones others hold.

    What a block left for itself goes through as it is.
    """
    out = [rows[rows.kind >= PLACES]]
    for kind in (NAMES, TEXTS, SUFFIXES):
        own = rows[rows.kind == kind].sort_values("block")
        if len(own):
            prints = np.concatenate([unpack(x) for x in own.packed])
            shared, earlier = compare(prints, np.repeat(own.block.to_numpy(), own["size"]))
            cuts = np.cumsum(own["size"].to_numpy())[:-1]
            own = own.assign(packed=[np.packbits(np.concatenate(pair)).tobytes() for pair in zip(np.split(shared, cuts), np.split(earlier, cuts))])
            out.append(own)
    return pd.concat(out)[_MESSAGE]


def answers(replies: pd.DataFrame, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """For a block's sorted distinct fingerprints: held by another block, held by an earlier one."""
    shared, earlier = [np.zeros(0, bool)], [np.zeros(0, bool)]
    for size, packed in replies[replies.kind == kind].sort_values("bucket")[["size", "packed"]].itertuples(index=False):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=2 * size).astype(bool)
        shared.append(bits[:size])
        earlier.append(bits[size:])
    return np.concatenate(shared), np.concatenate(earlier)


def candidate_places(block: Block, replies: pd.DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which a shared name is reached within a period, and which texts repeat earlier ones."""
    whole = block.whole_prints()
    copies = compare(whole, np.zeros(len(whole), np.int32), *answers(replies, TEXTS))[1]
    places, prints = block.names(bits)
    shared = compare(prints, block.documents_at(places), *answers(replies, NAMES))[0]
    reached = np.zeros(len(block.data) + PERIOD + 1, np.int32)
    reached[places[shared] + 1] = 1
    reached = np.cumsum(reached, dtype=np.int32)
    where = (reached[PERIOD:-1] > reached[: -PERIOD - 1]) & block.inside(LENGTH)
    for k in np.flatnonzero(copies):
        where[block.starts[k] : block.ends[k]] = False
    return where, copies


def removed_bytes(block: Block, where: np.ndarray, copies: np.ndarray, replies: pd.DataFrame) -> list[np.ndarray]:
    """For each text of the block a mask of the bytes that documents of smaller ids hold too."""
    places, prints = block.windows(LENGTH, where)
    earlier = compare(prints, block.documents_at(places), *answers(replies, SUFFIXES))[1]
    started = np.zeros(len(block.data) + LENGTH, np.int32)
    started[places[earlier] + LENGTH] = 1
    started = np.cumsum(started, dtype=np.int32)
    gone = started[LENGTH:] > started[:-LENGTH]
    for k in np.flatnonzero(copies):
        gone[block.starts[k] : block.ends[k]] = True
    own = {k: gone[a:b] for k, a, b in zip(block.own.tolist(), block.starts, block.ends)}
    masks = []
    for k, source in enumerate(block.source):
        size = len(block.texts[k])
        if size < LENGTH or block.number[source] < block.number[k]:
            masks.append(np.full(size, size >= LENGTH))
        else:
            masks.append(own[source])
    return masks


@F.arrow_udf(BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of texts, compressed so that less is moved; a null is kept."""
    return pa.array([None if x is None else zstandard.compress(x) for x in texts.cast(pa.binary()).to_pylist()], pa.binary())


def deal_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, others: tuple[str, ...] = ()) -> tuple[DataFrame, int, int]:
    """Documents dealt into blocks of about ``block_bytes`` by ranges of their ids, the number of blocks, all bytes."""
    slim = docs.select(F.col(id_col).alias("id"), compressed(F.col(text_col)).alias("text"), *(F.col(c).alias(f"other_{c}") for c in others))
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    points = [i / count for i in range(1, count)]
    cuts = sorted(set(slim.approxQuantile("id", points, 0.2 / count))) if points else []
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>")
    place = F.size(F.filter(bounds, lambda x: x < F.col("id"))) if cuts else F.lit(0)
    return slim.withColumn("block", F.coalesce(place, F.lit(0)).cast("int")), len(cuts) + 1, size


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut from every text the bytes covered by a 50-byte string that also starts in a document of a smaller id.

    Returns id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and the columns ``others``.  Ids are numbers.  Strings are
    judged on the input and never cross documents.  Rows of one id are one document and keep what only they
    share; a null id precedes all others.  Null and empty texts stay empty.
    """
    blocks, count, size = deal_blocks(docs, id_col, text_col, block_bytes, others)
    bits = min(64, size.bit_length() + 8)  # one name in 256 at most is shared by chance
    message = "block int, bucket int, kind int, size long, packed binary"

    def name(rows: pd.DataFrame) -> pd.DataFrame:
        block, number = Block(rows), int(rows.block.iloc[0])
        return pd.concat([messages(number, block.names(bits)[1], count, NAMES), messages(number, block.whole_prints(), count, TEXTS)])

    def sort_suffixes(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=_MESSAGE)
        block, number = Block(rows), int(rows.block.iloc[0])
        where, copies = candidate_places(block, replies, bits)
        kept = [(number, number % count, kind, len(mask), zstandard.compress(np.packbits(mask).tobytes())) for kind, mask in ((PLACES, where), (COPIES, copies))]
        return pd.concat([messages(number, block.windows(LENGTH, where)[1], count, SUFFIXES), pd.DataFrame(kept, columns=_MESSAGE)])

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows):
            block = Block(rows)
            where, copies = (np.unpackbits(np.frombuffer(zstandard.decompress(m.packed), np.uint8), count=m.size).astype(bool) for kind in (PLACES, COPIES) for m in [Message(*replies[replies.kind == kind][["size", "packed"]].iloc[0])])
            for key, text, gone in zip(block.rows.id, block.texts, removed_bytes(block, where, copies, replies)):
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((key, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        result = pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])
        return result.assign(**{c: block.rows[f"other_{c}"] if len(rows) else [] for c in others})

    together = lambda replies: blocks.groupBy("block").cogroup(replies.groupBy("block"))
    named = blocks.groupBy("block").applyInPandas(name, message).groupBy("bucket").applyInPandas(merge_bucket, message)
    compared = together(named).applyInPandas(sort_suffixes, message).groupBy("bucket").applyInPandas(merge_bucket, message)
    kind = blocks.schema["id"].dataType.simpleString()
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return together(compared).applyInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary{carried}")


def whole_characters(data: Column) -> Column:
    """UTF-8 bytes as text, without what is left of characters that were cut through."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in values.to_pylist()], pa.string())

    return decode(data)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats smaller documents, and a digest of what remains."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
