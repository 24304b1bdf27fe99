"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours of neighbours.

The graph starts from vectors that fall into the same cell along random directions.  In each round the
neighbours of every vector meet and the closest ones found are kept.  Rounds go on until one ties hardly any
more vectors together and a brute-force audit of sampled vectors is met; where it is not, the links it found
are added and vectors meet in new cells.  A vector whose whole list lies above the threshold may
have more links than its list holds; its list is then enlarged to all vectors that links lead to, which are
compared block by block in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table
from sitelens.llm.simhash import Forest
from sitelens.operators.components import connected_components
from sitelens.session import ensure_checkpoint_dir

#: Vectors compared at once in a task.
TILE = 1024
#: The search runs in single precision and keeps what lies this little below the threshold.
SLACK = 1e-4
#: Vectors that the audit draws at once, and how many of those drawn must have links before it tells anything.
AUDITED, LINKED = 4096, 300
#: Random directions along which vectors are dealt into cells at once.
DIRECTIONS = 8
_EDGES = "src long, dst long, cos float"


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, unit): vectors scaled to length one in double precision; null where that is undefined."""
    v = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (norm > 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(sound, F.transform(v, lambda x: x / norm)).alias("unit"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _edges(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    src, dst, cos = (np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in zip((np.int64, np.int64, np.float32), zip(*found) if found else ((), (), ())))
    return pa.table({"src": src, "dst": dst, "cos": cos.astype(np.float32)})


def closest(ids: np.ndarray, units: np.ndarray, keep: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector of a group its ``keep`` closest others, and links that connect all pairs above the threshold."""
    forest, out = Forest(len(ids)), []
    k = min(keep, len(ids) - 1)
    for a in range(0, len(ids) if k > 0 else 0, TILE):
        likeness = units[a : a + TILE] @ units.T
        rows = np.arange(len(likeness))
        likeness[rows, rows + a] = -2
        best = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        out.append((np.repeat(ids[a : a + TILE], k), ids[best].ravel(), np.take_along_axis(likeness, best, 1).ravel()))
        near = likeness >= threshold
        for i in np.flatnonzero(near.sum(1) > k):  # links that its list has no room for
            for j in np.flatnonzero(near[i]):
                forest.join(a + int(i), int(j))
    roots = np.array([forest.root(i) for i in range(len(ids))], np.int64)
    tied = np.flatnonzero(roots != np.arange(len(ids)))
    out.append((ids[tied], ids[roots[tied]], np.full(len(tied), threshold)))  # a chain of links leads there
    return tuple(np.concatenate(x) for x in zip(*out))


def _first_graph(units: DataFrame, rows: int, keep: int, threshold: float, size: int, directions: int, seed: int) -> DataFrame:
    """Closest vectors within cells of about ``size``, dealt by the signs of random projections."""
    bits = max(0, int(np.ceil(np.log2(max(1, rows / size)))))

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        matrix, random = _matrix(pa.chunked_array([vectors])), np.random.default_rng(seed)
        codes = []
        for d in range(directions):
            planes = random.normal(size=(matrix.shape[1], bits))
            codes.append(((matrix @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(matrix), np.int64)) * directions + d)
        return pa.array(np.array(codes).T.tolist(), pa.list_(pa.int64()))

    placed = units.select("id", F.explode(cells("unit")).alias("cell"))
    crowded = placed.groupBy("cell").count().where(F.col("count") > 4 * size).select("cell", F.ceil(F.col("count") / (2 * size)).alias("chunks"))
    dealt = placed.join(crowded, "cell", "left").withColumn("chunk", F.coalesce(F.pmod(F.xxhash64("id", "cell"), "chunks"), F.lit(0)))

    def compare(group: pa.Table) -> pa.Table:
        return _edges([closest(group.column("id").to_numpy(), _matrix(group.column("unit")), keep, threshold)])

    return dealt.join(units, "id").select("id", "unit", "cell", "chunk").groupBy("cell", "chunk").applyInArrow(compare, _EDGES)


def _shorten(graph: DataFrame, keep: int, end: str = "src") -> DataFrame:
    """The ``keep`` closest edges of every vector."""
    order = Window.partitionBy(end).orderBy(F.desc("cos"), "src", "dst")
    return graph.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def _meet(graph: DataFrame, units: DataFrame, keep: int, threshold: float, tasks: int) -> DataFrame:
    """Let the neighbours of every vector meet, in both directions of the graph."""
    back = _shorten(graph, keep, "dst").select(F.col("dst").alias("host"), F.col("src").alias("id"))
    met = graph.select(F.col("src").alias("host"), F.col("dst").alias("id")).union(back).union(units.select(F.col("id").alias("host"), "id")).distinct()

    def compare(group: pa.Table) -> pa.Table:
        host, ids = group.column("host").to_numpy(), group.column("id").to_numpy()
        order = np.argsort(host, kind="stable")
        host, ids, matrix = host[order], ids[order], _matrix(group.column("unit"))[order]
        cuts = np.flatnonzero(np.append(True, host[1:] != host[:-1])).tolist()
        found = [closest(ids[a:b], matrix[a:b], keep, threshold) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        edges = _edges(found).group_by(["src", "dst"]).aggregate([("cos", "max")])
        return edges.select(["src", "dst", "cos_max"]).rename_columns(["src", "dst", "cos"])

    return met.join(units, "id").withColumn("task", F.pmod(F.xxhash64("host"), F.lit(tasks))).groupBy("task").applyInArrow(compare, _EDGES)


def _directions_needed(rows: int, size: int, threshold: float, recall: float) -> int:
    """Directions after which two vectors at the threshold have shared a cell with probability ``recall``."""
    bits = max(0, int(np.ceil(np.log2(max(1, rows / size)))))
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    return 1 if together >= recall else int(np.ceil(np.log(1 - recall) / np.log(1 - max(together, 1e-3))))


def _audit(ties: DataFrame, units: DataFrame, rows: int, start: float, threshold: float) -> tuple[DataFrame | None, float, float]:
    """Compare sampled vectors with all others: links that the ties lack, their share, and where sampling ended.

    Vectors are drawn in the order of a hash, from ``start`` (0 to 1) on, until enough of them have links or
    none are left.  The share is that of links or that of linked vectors, whichever is larger.
    """
    placed = units.join(ties.select(F.col("src").alias("id"), F.col("dst").alias("label")), "id", "left").select(
        "id", "unit", F.coalesce("label", "id").alias("label"), (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)).alias("draw"))
    lacking, linked, cut, links, apart = None, 0, 0, 0, 0
    while start < 1 and linked < LINKED:
        end = start + AUDITED / max(1, rows)
        sample = placed.where((F.col("draw") >= start) & (F.col("draw") < end)).select("id", "unit", "label").toArrow()
        start = end
        if not len(sample):
            continue
        ids, labels, matrix = sample.column("id").to_numpy(), sample.column("label").to_numpy(), _matrix(sample.column("unit"))

        def compare(batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, labels: np.ndarray = labels, matrix: np.ndarray = matrix) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a in range(0, len(batch), TILE):
                    some, unit, label = (batch.slice(a, TILE).column(k) for k in range(3))
                    some, label = some.to_numpy(), label.to_numpy()
                    near = (_matrix(pa.chunked_array([unit])) @ matrix.T >= threshold + SLACK) & (some[:, None] != ids)
                    same = label[:, None] == labels
                    inside = (near & same).sum(0)
                    row, column = np.nonzero(near & ~same)
                    held = np.flatnonzero(inside)
                    yield pa.record_batch({"src": np.append(ids[held], ids[column]), "dst": np.append(labels[held], label[row]),
                                           "n": np.append(inside[held], np.ones(len(row), np.int64)), "apart": np.arange(len(held) + len(row)) >= len(held)})

        seen = placed.select("id", "unit", "label").mapInArrow(compare, "src long, dst long, n long, apart boolean").groupBy("src", "dst", "apart").agg(F.sum("n").alias("n")).checkpoint()
        of_vector = seen.groupBy("src").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("apart"), F.col("n")).otherwise(0)).alias("apart"))
        found = of_vector.agg(F.count(F.lit(1)), F.count_if(F.col("apart") > 0), F.sum("n"), F.sum("apart")).first()
        linked, cut, links, apart = (x + (y or 0) for x, y in zip((linked, cut, links, apart), found))
        if found[1]:
            more = seen.where("apart").select("src", "dst")
            lacking = more if lacking is None else lacking.union(more)
    return lacking, max(cut / max(1, linked), apart / max(1, links)), start


def _tie(links: DataFrame) -> DataFrame:
    """Replace links by one from each vector to the smallest id that they lead to."""
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    return groups.where(F.col("id") != F.col("label")).select(F.col("id").alias("src"), F.col("label").alias("dst")).checkpoint()


def _compare_groups(members: DataFrame, threshold: float, rows_per_chunk: int, tasks: int) -> DataFrame:
    """Count each vector's links inside its group and name a vector that links lead to: (id, links, root).

    Small groups share tasks.  A group of more than ``rows_per_chunk`` vectors is dealt into chunks, and each
    pair of chunks is one task's work.
    """
    crowded = members.groupBy("label").count().where(F.col("count") > rows_per_chunk).select(
        "label", F.ceil(F.col("count") / rows_per_chunk).cast("int").alias("chunks"))
    dealt = members.join(crowded, "label", "left").withColumn("chunk", F.coalesce(F.pmod(F.xxhash64("id"), "chunks"), F.lit(0)).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1))).select(
        "id", "unit", "weight", "chunk", F.when(F.col("chunks").isNull(), F.pmod(F.xxhash64("label"), F.lit(tasks))).otherwise(F.col("label")).alias("task"),
        F.col("chunks").isNotNull().alias("large"), F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        ids, weight, matrix, chunk = group.column("id").to_numpy(), group.column("weight").to_numpy(), _matrix(group.column("unit")), group.column("chunk").to_numpy()
        left = np.flatnonzero(chunk == chunk.min())
        within = len(left) == len(ids)
        right = left if within else np.flatnonzero(chunk != chunk.min())
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for a in range(0, len(left), TILE):
            rows = left[a : a + TILE]
            near = matrix[rows] @ matrix[right].T >= threshold
            if within:
                near[np.arange(len(rows)), np.arange(a, a + len(rows))] = False
            links[rows] += near @ weight[right]
            if not within:
                links[right] += weight[rows] @ near
            for i in np.flatnonzero(near.any(1)):
                at = right[near[i]]
                for j in at[np.array([forest.parent[x] for x in at]) != forest.root(int(rows[i]))].tolist():
                    forest.join(int(rows[i]), j)
        return pa.table({"id": ids, "links": links, "root": ids[[forest.root(i) for i in range(len(ids))]]})

    return paired.groupBy("task", "large", "low", "high").applyInArrow(compare, "id long, links long, root long")


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, keep: int = 10, recall: float = 0.99, rows_per_chunk: int = 8192, seed: int = 11) -> DataFrame:
    """Links of every vector to others of at least ``threshold`` cosine: (id, n_links, component).

    ``component`` is the smallest id that links lead to.  Vectors that are null, zero or hold a null or
    non-finite component link with nothing.  Equal vectors are compared once and count as often as they
    occur.  The search ends once the audit finds at least ``recall`` of the links, or has compared all vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = unit_vectors(vectors, id_col, vector_col).checkpoint()
    distinct = every.where(F.col("unit").isNotNull()).groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")).where(F.col("id").isNotNull()).checkpoint()
    units = distinct.select("id", F.col("unit").cast("array<float>").alias("unit"))
    rows, low = distinct.count(), threshold - SLACK
    directions = _directions_needed(rows, 500, threshold, recall)
    graph, ties = spark.createDataFrame([], _EDGES), spark.createDataFrame([], "src long, dst long")

    def add(found: DataFrame) -> None:
        nonlocal graph, ties
        new = graph.union(found).groupBy("src", "dst").agg(F.max("cos").alias("cos")).checkpoint()
        ties = ties.union(new.where(F.col("cos") >= low).select("src", "dst")).distinct().checkpoint()
        graph = _shorten(new, keep).checkpoint()

    dealt, drawn, missed = 0, 0.0, 1.0
    while missed > 1 - recall and drawn < 1:
        for _ in range(0, directions, DIRECTIONS):
            add(_first_graph(units, rows, keep, low, 500, min(DIRECTIONS, directions), seed + dealt))
            dealt += 1
        ties, tied, before = _tie(ties), 0, -1
        while before < 0 or tied - before > (1 - recall) / 10 * tied:
            before = ties.count()
            add(_meet(graph, units, keep, low, tasks))
            ties = _tie(ties)
            tied = ties.count()
        lacking, missed, drawn = _audit(ties, units, rows, drawn, low)
        if lacking is not None:
            ties = _tie(ties.union(lacking))
    groups = ties.select(F.col("src").alias("id"), F.col("dst").alias("label")).union(ties.select("dst", "dst").distinct())
    members = distinct.join(groups, "id")
    counted = _compare_groups(members, threshold, rows_per_chunk, tasks).checkpoint()
    chains = counted.where(F.col("id") != F.col("root")).select(F.col("id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(chains.select(F.explode(F.array("src", "dst")).alias("id")), chains)
    totals = distinct.join(counted.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("label", "id").alias("component"))
    return every.join(totals, "unit", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every vector, and whether it is the one that its component keeps."""
    return embedding_links(read_table(spark, root, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
