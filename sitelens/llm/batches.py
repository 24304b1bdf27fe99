"""Helpers shared by the text operators: reading tables and walking Arrow batches in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive rows as lists of strings of about ``limit`` bytes each; a null is an empty text.

    Every row comes whole, so a slice holds more than ``limit`` bytes only when one text does.
    """
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        yield [x or "" for x in texts.slice(start, stop - start).to_pylist()]
