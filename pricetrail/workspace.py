"""Where jobs keep the tables they write, and size checks before a broadcast.

Tables and checkpoints go under the shared folder the cluster names in
`spark.checkpoint.dir`. Each job run takes a fresh sub-folder of its own, so
overwriting inside it never touches data the run did not write.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master with no folder configured, a fresh one is created and set, so that
    tests and single-machine runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="pricetrail-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/pricetrail/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Path for Python file APIs: drops a 'file:' scheme."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


@contextmanager
def shuffles_deleted_after(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of each query run inside as soon as it ends.

    For writes, whose plans are not run again. Otherwise the files of every finished step stay on
    the executors' disks until the driver's JVM happens to collect its plan.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialize a derived side table once and broadcast it only if it is proven small.

    The table is written to the checkpoint folder (which also cuts its lineage), counted,
    and hinted for broadcast only when it has at most `max_rows` rows; beyond that the
    caller's join stays a shuffle join.
    """
    shared_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def python_workers_import_package(spark: SparkSession) -> None:
    """Lets Python workers started by this session import this package.

    Operators that run Python inside tasks (archive decompression, first-line probes,
    per-series fits) call it; where the package is installed on the executors the
    extra path entry is simply unused.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    current = env.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: list[str] | tuple[str, ...],
    how: str = "left",
    max_broadcast_rows: int | None = 1_000_000,
) -> DataFrame:
    """Joins per-group values back onto rows, NULL keys matching NULL keys.

    The group table's keys are renamed first, so a table aggregated from `rows` itself
    joins without ambiguity. It is broadcast only when proven to hold at most
    `max_broadcast_rows` rows.
    """
    renamed = groups.select(
        *[F.col(k).alias(f"_group_{k}") for k in keys], *[c for c in groups.columns if c not in keys]
    )
    if max_broadcast_rows is not None:
        renamed = broadcast_if_small(renamed, max_broadcast_rows)
    cond = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return rows.join(renamed, cond, how).drop(*[f"_group_{k}" for k in keys])


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (any Hadoop filesystem); [] if absent."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
