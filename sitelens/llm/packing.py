"""Pack documents into training sequences whose attention costs are alike.

Texts are encoded in Spark tasks and dealt, in pieces of at most a sequence, over groups of bounded size.  A
group packs its pieces in descending order of length: each goes to the sequence of lowest cost that has room
for it.  A piece costs its tokens and, for attention within it, their square.  A piece that no sequence has
room for is cut, so every sequence fills up.  What is left of a group's tokens after full sequences goes to
shorter ones whose lengths are powers of two, which batches take without padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices
from sitelens.llm.tokens import PIECE, cut_long

GROUP_BYTES = 4 << 20  #: text that is packed together; its tokens are at most as many
LOOKED_UP_AT_ONCE = 2 << 20  #: characters of texts whose pieces are looked up together
QUADRATIC = 1 / 2048  #: cost of a pair of tokens that attend to each other, in costs of a token's other work


class PieceEncoder:
    """Encodes texts piece by piece into little-endian 32-bit ids; each distinct piece is encoded once while cached."""

    def __init__(self, tokenizer_json: str, cache_size: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}
        added = {i: len(x.content.encode()) for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: len(x) for x, i in self.tokenizer.get_vocab(with_added_tokens=False).items()} | added
        self.token_bytes = np.zeros(max(vocabulary, default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary)] = list(vocabulary.values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; short texts are looked up together, long ones part by part."""
        if sum(map(len, texts)) > LOOKED_UP_AT_ONCE:
            return [b"".join(self._look_up([part])[0] for part in cut_long(text)) for text in texts]
        return self._look_up(texts)

    def _look_up(self, texts: list[str]) -> list[bytes]:
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.known) > self.cache_size:
            self.known.clear()
        if new := [piece for piece in set().union(*pieces) if piece not in self.known]:
            # pieces that begin with white space can follow one another in one text
            self._learn_joined([piece for piece in new if piece[0] in " \n" and not piece.isspace()])
            rest = [piece for piece in new if piece not in self.known]
            encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            self.known.update((piece, np.array(x.ids, "<u4").tobytes()) for piece, x in zip(rest, encoded))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def _learn_joined(self, pieces: list[str]) -> None:
        """Encode pieces as one text and cut its ids where pieces end; learns nothing if a token does not end there."""
        if not pieces:
            return
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(piece.encode("utf-8", "surrogatepass")) for piece in pieces])
        reached = np.cumsum(self.token_bytes[ids])
        cuts = np.searchsorted(reached, ends) + 1
        if not len(ids) or cuts[-1] != len(ids) or (reached[cuts - 1] != ends).any():
            return
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        self.known.update((piece, data[start:stop]) for piece, start, stop in zip(pieces, [0, *cuts], cuts))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process; its cache serves all tasks that the worker runs."""
    return PieceEncoder(tokenizer_json)


def room_for(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def balance(lengths: list[int], capacity: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Assign pieces to sequences: (piece, start in the piece, length, sequence, offset in the sequence).

    Longest first, each piece goes to the sequence of lowest cost that has room for all of it.  Where none has,
    the piece fills the roomiest sequence and its rest queues up again by length.  Ties take the first piece
    and the first sequence.
    """
    room = np.array(room_for(sum(lengths), capacity), np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    queue = [(-n, k, 0) for k, n in enumerate(lengths) if n]
    heapify(queue)
    placed = []
    while queue:
        length, piece, start = heappop(queue)
        length = -length
        costs = np.where(room >= length, cost, np.inf)
        sequence = int(costs.argmin())
        if room[sequence] < length:
            sequence = int(room.argmax())
            taken = int(room[sequence])
            heappush(queue, (taken - length, piece, start + taken))
            length = taken
        placed.append((piece, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + quadratic * length * length
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                   end_id: int = 0, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` tokens, a power of two.

    Returns id, start (the document's tokens before the piece), length, ids (little-endian unsigned 32-bit
    token ids), doc_tokens, sequence_id and offset (the piece's place in its sequence).  A document's tokens are
    those of its text under the byte-level ``tokenizer.json`` at ``tokenizer_path``, without added special
    tokens, and ``end_id``; a null or empty text has only that one.  Each token lies in exactly one piece and
    sequences have no gaps.  Rows of one id are packed as documents of their own.  Groups hold pieces from all
    over the table, so which documents share a sequence depends on how the table is split.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"the capacity must be a power of two, not {capacity}")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1)).cast("long")).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    kind = docs.schema[id_col].dataType.simpleString()
    piece = f"id {kind}, start long, length long, ids binary, doc_tokens long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        group = TaskContext.get().partitionId() * 7919  # tasks start at different groups
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1)):
                rows, starts, parts, totals = [], [], [], []
                for ids in encoder.encode(texts):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        rows.append(row)
                        starts.append(start // 4)
                        parts.append(ids[start : start + 4 * capacity])
                        totals.append(len(ids) // 4)
                    row += 1
                dealt = (np.arange(len(rows)) + group) % groups
                group += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in parts], pa.int64()),
                     pa.array(parts, pa.binary()), pa.array(totals, pa.int64()), pa.array(dealt, pa.int64())],
                    ["id", "start", "length", "ids", "doc_tokens", "group"])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "start"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
        placed = pd.DataFrame(balance(rows.length.tolist(), capacity), columns=["piece", "within", "length", "sequence", "offset"])
        out = rows.iloc[placed.piece].reset_index(drop=True)
        ids = [x[4 * a : 4 * (a + n)] for x, a, n in zip(out.ids, placed.within, placed.length)]
        return out.assign(start=out.start + placed.within, length=placed.length, ids=ids,
                          sequence_id=placed.sequence * groups + out.group, offset=placed.offset).drop(columns="group")

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, f"{piece}, group long")
    return pieces.groupBy("group").applyInPandas(pack, f"{piece}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 1,024 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, root, "documents"), path).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
