"""Whiten embeddings: uncorrelated components of unit variance, most spread first.

Centred vectors are rows of a distributed block matrix.  The blocks' products with their own transpose add up
to the scatter matrix, whose eigenvectors are found on the driver; it is as wide as a vector, whatever the
number of rows.  Multiplying the rows' blocks by the whitening matrix projects every vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table
from sitelens.session import write_stage

BLOCK_ENTRIES = 1 << 18  #: numbers of a block, 2 MB
BLOCKS_PER_PRODUCT = 16  #: blocks whose products one task adds up


class Whitening(NamedTuple):
    """What was learnt from the distinct vectors."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray  #: one column for each component
    explained: np.ndarray  #: the components' shares of the variance


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder, with places from 0 without gaps in ``row``."""
    # The number of the writing task lies above the lowest 33 bits of the id.
    kept = write_stage(rows.withColumn("written", F.monotonically_increasing_id()), rows.sparkSession, name)
    task = F.shiftright("written", 33)
    before, offsets = 0, []
    for number, count in sorted(kept.groupBy(task).count().collect()):  # one row for each task that wrote
        offsets.append((number, before))
        before += count
    starts = kept.sparkSession.createDataFrame(offsets, "task long, before long")
    place = F.col("before") + F.col("written").bitwiseAND((1 << 33) - 1)
    return kept.join(F.broadcast(starts), task == F.col("task")).select(*rows.columns, place.alias("row"))


def centred_blocks(rows: DataFrame, count: int, means: np.ndarray) -> BlockMatrix:
    """Vectors ``x`` less their means as blocks of a matrix with ``count`` rows."""
    centred = F.zip_with("x", F.lit(means), lambda value, mean: value - mean)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, len(means)).toBlockMatrix(max(1, BLOCK_ENTRIES // len(means)), len(means))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself, added up by many tasks."""
    splits = max(1, blocks.numRows() // blocks.rowsPerBlock // BLOCKS_PER_PRODUCT)
    # PySpark's multiply has no parameter for the splits of the long dimension; without them one task gets all blocks.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def project(blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """The rows times a small matrix."""
    block = ((0, 0), Matrices.dense(*matrix.shape, matrix.ravel("F").tolist()))
    context = SparkSession.active().sparkContext
    return blocks.multiply(BlockMatrix(context.parallelize([block], 1), *matrix.shape))


def fit(count: int, sums: np.ndarray, blocks: BlockMatrix, components: int) -> Whitening:
    """Unit eigenvectors of the covariance over their standard deviations, largest variance first.

    A component without variance, up to rounding, gets a column of zeros.
    """
    covariance = scatter(blocks) / count
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    spread = values > total * len(sums) * np.finfo(float).eps
    return Whitening(count, sums, np.where(spread, vectors / np.sqrt(np.where(spread, values, 1)), 0), np.where(spread, values, 0) / (total or 1))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Whitened components of every vector: (id, n, deviation, whitened, explained, identity_error).

    Entries count in whole steps of 1/``steps``, rounded down, so sums are exact and vectors that differ by less
    are copies.  Means and covariances are those of the ``n`` distinct vectors.  ``whitened`` and ``explained``
    (shares of the variance) have an entry for each component; one without variance is null in ``whitened``.
    ``deviation`` is the sum over dimensions of (n * x - sum)², null beyond 64 bits.  ``identity_error`` is the
    largest difference between the whitened distinct vectors' covariance and the identity.

    Rows whose vector is null, empty or holds null or non-finite entries are left out; repeated rows are kept.
    Vectors of different lengths are an error.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    counted = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps))
    rows = numbered(embeddings.where((F.size(vector_col) > 0) & finite).select(F.col(id_col).alias("id"), counted.alias("x")), "embedding-rows")
    distinct = numbered(rows.select("x").distinct(), "distinct-embeddings")
    sums = sorted(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).collect())
    kind = f"id {rows.schema['id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not sums:
        return embeddings.sparkSession.createDataFrame([], kind)
    n, width = sums[0][2], len(sums)
    if any(count != n for _, _, count in sums):
        raise ValueError("vectors differ in length")
    totals = np.array([total for _, total, _ in sums], np.int64)
    fitted = centred_blocks(distinct, n, totals / n)
    model = fit(n, totals, fitted, components)
    spread = np.flatnonzero(model.explained)
    error = None
    if len(spread):
        covariance = scatter(project(fitted, model.matrix[:, spread])) / n
        error = float(np.abs(covariance - np.eye(len(spread))).max())

    places = project(centred_blocks(rows, rows.count(), totals / n), model.matrix).toIndexedRowMatrix().rows
    gaps = model.explained == 0
    placed = places.map(lambda r: (r.index, [None if gap else float(v) for v, gap in zip(r.vector.toArray(), gaps)])).toDF("row long, whitened array<double>")
    away = F.zip_with("x", F.lit(totals), lambda x, total: F.try_subtract(F.try_multiply(F.lit(n), x), total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return rows.select("row", "id", deviation.alias("deviation")).join(placed, "row").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.lit(model.explained).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, a row for each component, numbered from 1."""
    return whiten(read_table(spark, root, "embeddings")).select(
        F.col("id").alias("vec_id"), "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("place")).alias("explained"), "identity_error")
