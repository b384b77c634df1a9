"""Session-level helpers: the shared work folder and reliable checkpoints.

Jobs that write intermediate or demonstration tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Session settings suggested for cluster-scale runs (the caller owns the session; nothing
# here is applied automatically). Adaptive execution coalesces the generous shuffle
# partition count to the advisory size, splits skewed join and rebalance partitions, and
# re-plans joins from runtime sizes.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up only where none is configured.

    Reads ``spark.checkpoint.dir``; if the SparkContext has no checkpoint folder yet it
    is pointed there. A local-mode session without the setting gets a fresh temporary
    folder; a cluster session without it is an error, since executors need a shared
    location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job.

    The folder around it is made here and removed when the session's JVM ends, so results
    read from it stay valid for the whole session and no copies are left behind.
    """
    parent = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}")
    files = parent.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(parent)
    files.deleteOnExit(parent)
    return f"{parent.toString()}/data"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new work folder and return it as a plain scan.

    For results that several later steps read and that are dear to compute again; the copy
    lies in shared storage, so it survives the loss of executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copy(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a stored table that is removed at the end of the block.

    For rows that are computed from a table which they then replace.
    """
    path = work_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path).getParent()
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def in_small_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as the session sets for shuffles, however few bytes it has.

    For rows that later steps of the same task multiply: adaptive execution sees only their size
    before that, and would put them into few partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with a short plan.

    Keeps long iterative plans small. A reliable checkpoint survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
