"""Session helpers: where staged tables and checkpoints go.

Staged tables (the site master, station master, district labels, saved
models) are written below a shared folder.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; when the session names none, the
session's warehouse folder is used instead.  Every write goes to a fresh
sub-folder, so a run never removes or overwrites files of another run.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder below which this library stages its tables."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the context has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/sitelens-checkpoints")


def stage_path(spark: SparkSession, name: str, source_root: str | None = None) -> str:
    """A fresh, unique folder for one staged table of this run."""
    tag = hashlib.sha1((source_root or "").encode()).hexdigest()[:10]
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{shared_root(spark)}/sitelens-stage/{name}/{tag}/{run}"


def write_stage(df: DataFrame, spark: SparkSession, name: str, source_root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh staged folder and read it back.

    Reading back cuts the lineage, so later stages start from the typed table
    instead of recomputing the plan that built it.
    """
    path = stage_path(spark, name, source_root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


_STAGED: dict[tuple[str, str, str], str] = {}


def is_staged(spark: SparkSession, root: str, name: str) -> bool:
    """Whether this application has built the staged table ``name`` of ``root``."""
    return (spark.sparkContext.applicationId, root.rstrip("/"), name) in _STAGED


def staged(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Build a table once per session and input folder, write it, and reuse it.

    ``build()`` returns the lazy plan of the table.  The first call writes it
    to a fresh staged folder; later calls in the same application read that
    Parquet table back instead of recomputing the plan.  Reading back also
    cuts the lineage, so a lost executor re-reads the table rather than
    recomputing every upstream join.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name)
    path = _STAGED.get(key)
    if path is None:
        path = stage_path(spark, name, root)
        build().write.mode("errorifexists").parquet(path)
        _STAGED[key] = path
    return spark.read.parquet(path)


def register_model(spark: SparkSession, kind: str, root: str, path: str) -> None:
    """Note where a complete model of the tables in ``root`` was saved, so that later applications find it."""
    row = [(root.rstrip("/"), path, time.time_ns())]
    spark.createDataFrame(row, "root string, path string, saved long").coalesce(1).write.mode("append").parquet(f"{shared_root(spark)}/sitelens-models/index/{kind}")


def latest_model(spark: SparkSession, kind: str, root: str) -> str | None:
    """The folder of the last model of this kind saved for ``root``, if there is one."""
    try:
        known = spark.read.parquet(f"{shared_root(spark)}/sitelens-models/index/{kind}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = known.where(known.root == root.rstrip("/")).orderBy(known.saved.desc()).first()
    return last and last.path


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sitelens",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for command-line runs and tests.

    ``checkpoint_dir`` is only applied when given; a cluster session names
    its own shared folder.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
