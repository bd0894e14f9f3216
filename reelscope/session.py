"""Session settings and the shared work folder.

`build_session` gives the settings the engine is tuned for (AQE with skew-join
splitting, Arrow for the few pandas steps, UTC session clock). `work_dir` returns
the shared folder for lineage cuts and staging tables: the cluster names it in
``spark.checkpoint.dir``; only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archived pages can be large; smaller Arrow batches bound the memory of the HTML readers.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reelscope", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a new folder, which is then set as its checkpoint folder.
    A cluster session without it is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelscope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder for one job's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the work folder and read it from there.

    Frames made from it stay usable as long as this Python process runs; then the folder goes.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    folder, files = _fs_path(spark, path)
    atexit.register(files.delete, folder, True)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there."""
    context, folder = df.sparkSession.sparkContext, work_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists. One of several callers at a time succeeds, as far
    as the file system creates files atomically (HDFS does)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.createNewFile(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job created in this run (never an input path)."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def move_own(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder the calling job created in this run."""
    source, fs = _fs_path(spark, path)
    if not fs.rename(source, _fs_path(spark, to)[0]):
        raise OSError(f"{path} could not be renamed to {to}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` as a folder unless it exists."""
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p)


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_folder) of each entry directly under ``path``; empty when it does not exist."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]
