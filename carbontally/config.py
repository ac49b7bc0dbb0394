"""Session settings and the shared work folder.

Jobs that write (sinks, checkpoints, snapshots) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting
is absent on a local master (tests, a laptop) does the library create a
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall-clock time, adaptive execution
# with skew splitting, and Arrow for the few pandas steps.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


MiB = 1 << 20


def cluster_settings(input_bytes: int, executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of stored tables.

    Shuffles that move whole rows (de-duplications, per-event joins) start
    with one partition per 256 MiB of input, at least two per core, so each
    reducer's share fits in executor memory; adaptive execution then merges
    small partitions back toward 256 MiB and splits skewed ones above 1 GiB.
    Scan splits are 256 MiB. Streaming state (the request-id
    de-duplication) lives in RocksDB, off the JVM heap.
    """
    slots = executors * cores_per_executor
    shuffle = max(2 * slots, -(-input_bytes // (256 * MiB)))
    return {
        **RECOMMENDED,
        "spark.sql.shuffle.partitions": str(min(shuffle, 200_000)),
        "spark.sql.files.maxPartitionBytes": str(256 * MiB),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MiB),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * MiB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carbontally") -> SparkSession:
    """A local session for development and tests."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a local master without that setting a fresh folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carbontally-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
