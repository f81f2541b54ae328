"""Session helpers: a tuned local/cluster session and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime broadcast
# decisions are size-checked by AQE, skewed join partitions are split), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

SPLIT_CONF = "spark.sql.files.maxPartitionBytes"


def build_session(app_name: str = "crease", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_in_small_splits(spark: SparkSession, size: str = "24m") -> None:
    """Let a task read at most ``size`` of files, unless the session has a size of its own.

    Files of balls hold a row in some 6 bytes that takes 280 in memory. Spark's default of 128 MB gives a task more rows than
    it can hold while it deals them out, so it spills them.
    """
    if spark.conf.get(SPLIT_CONF) in ("128MB", f"{128 << 20}b", str(128 << 20)):
        spark.conf.set(SPLIT_CONF, size)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job-written tables.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the SQL warehouse folder,
    which a cluster also places on shared storage.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder (only when none is set)."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/crease-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and read again if an executor is lost."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
