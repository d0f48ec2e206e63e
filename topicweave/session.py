"""Session-level helpers: where checkpoints live and how tables are located.

The library never builds its own session or fixes a master; every entry point takes the
caller's ``SparkSession``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for large clusters: runtime re-planning with skew splitting, partitions sized for
# executor memory, and a state store that keeps streaming state off the JVM heap. They are
# applied when a session is built by this package's command line, never to a caller's session.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "topicweave", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS`; master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in local
    mode (tests, notebooks) a private folder is created; on a cluster an unset value is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="topicweave-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a named job."""
    return f"{checkpoint_root(spark)}/topicweave/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) pair for a path, through the JVM's Hadoop client."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, used as a commit marker."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, True).close()
