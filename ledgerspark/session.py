"""Spark session settings and the shared working folder.

Jobs that write tables (ingest output, models, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared
by every executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "ledgerspark",
    shuffle_partitions: int = 200,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    UTC session time, adaptive execution with skew-join splitting, and no web
    UI. ``shuffle_partitions`` should be sized so that one shuffle partition
    stays near 128-256 MB at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session's context, set from the configuration.

    ``spark.checkpoint.dir`` names the cluster's shared folder. Only a local
    session without one gets a fresh folder of its own, since every executor
    of a local session shares the machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; it must name a shared folder")
        configured = tempfile.mkdtemp(prefix="ledgerspark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return it as read from there.

    Used for tables that later stages read several times (training text, splits,
    features, fitted models): without it, every reference re-plans and re-runs the
    lineage behind them. Compressed columns take a fraction of the disk that
    checkpointed rows take, and a reader loads only those it needs. Losing an
    executor loses nothing.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "ledgerspark", job, run_id)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jvm_path)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def create_file(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, which must be free."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(jvm_path, False).close()
