"""Session settings and the shared work folder.

Jobs that write files put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on a file system every
executor sees (HDFS, an object store); a machine-local folder would lose
output when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on: adaptive execution with partition
# coalescing and skew-join splitting, the latter even where a split partition
# needs an extra shuffle afterwards.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(master: str | None = None, app_name: str = "martlake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the adaptive settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, total_cores: int,
                   target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each,
    so a task's data fits in executor memory without spilling; the shuffle
    partition count is at least twice the cores, and adaptive execution
    coalesces small partitions and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        **ADAPTIVE_SETTINGS,
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def apply_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution for the current session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, where every executor
    thread shares the machine's disk, a new temporary folder is made and set
    as the checkpoint folder.  On a cluster a missing setting is an error: a
    job must not guess a folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        folder = sc.getCheckpointDir() or folder
        if not folder and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-"))
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back.

    Unlike a checkpoint, the files forget how the rows were grouped.  A join
    with them moves both sides anew, and only then does adaptive execution split
    a key that holds very many rows of the other side.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(label: str) -> str:
    """A catalog name no earlier run has used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
