"""Token counts of whole texts under a given tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices

#: White space as the tokenizer's split pattern sees it; Python's \s also holds four separators that the pattern takes for symbols.
_SPACE = r"[^\S\x1c-\x1f]"
_SOLID = r"[\S\x1c-\x1f]"

#: A byte-level split never joins a character with white space that follows it, so texts may be cut there.
PIECE = re.compile(rf"{_SPACE}*{_SOLID}+|{_SPACE}+")
_CUT = re.compile(rf"(?<={_SOLID})(?={_SPACE})")


def cut_long(text: str, limit: int = 1 << 20) -> Iterator[str]:
    """Parts of at least ``limit`` characters (the last may be shorter) whose token counts add up to the text's."""
    start = 0
    while len(text) - start > limit and (cut := _CUT.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceCounter:
    """Counts tokens piece by piece; each distinct piece is encoded once while it stays in the cache."""

    def __init__(self, tokenizer_json: str, cache_size: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cache_size = cache_size
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        return [sum(self._count_part(part) for part in cut_long(text)) for text in texts]

    def _count_part(self, text: str) -> int:
        pieces = PIECE.findall(text)
        if len(self.known) > self.cache_size:
            self.known.clear()
        if new := [piece for piece in set(pieces) if piece not in self.known]:
            self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> PieceCounter:
    """The counter of this worker process; its cache serves all tasks that the worker runs."""
    return PieceCounter(tokenizer_json)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without added special tokens, truncation or padding.

    ``tokenizer_path`` is a byte-level ``tokenizer.json`` readable by the driver, which ships it to the
    executors.  Special strings inside a text count as the tokenizer treats them by default.  A null or
    empty text has no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(tokenizer_json)
        for texts in batches:
            yield pa.array([n for part in text_slices(texts) for n in counter.count(part)], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, root: str, context_length: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = read_table(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > context_length)
