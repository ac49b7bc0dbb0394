"""File sinks with write-once, restart-safe batch outputs.

Every incremental output is a folder of ``batch_id=N`` sub-folders. A batch
is written at most once: each attempt is written under the hidden
``_attempts`` folder (names starting with ``_`` are skipped by every Spark
reader and file stream) and, once Spark has committed it, published by one
directory rename to ``batch_id=N/attempt=<id>``. Later attempts of a
published batch, such as a micro-batch replayed after a crash, write
nothing. Readers take one published attempt per batch, so a reader or a
file stream never sees an attempt that died while committing, and nothing
is ever deleted or counted twice.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MAX_RETRIES = 5


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={int(batch_id)}"


def committed_attempts(spark: SparkSession, base: str, since: int | None = None) -> dict[int, str]:
    """Batch id -> the path of its chosen committed attempt (a metadata
    listing on the driver; no data is read). Batches before ``since`` are not looked into."""
    jvm, p, fs = _fs(spark, base)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("batch_id=")):
            continue
        batch_id = int(name.split("=", 1)[1])
        done = _published(spark, st.getPath()) if since is None or batch_id >= since else None
        if done:
            out[batch_id] = done
    return out


def _published(spark: SparkSession, folder) -> str | None:
    """The first published attempt inside one ``batch_id=N`` folder, if any."""
    jvm, p, fs = _fs(spark, folder) if isinstance(folder, str) else (spark.sparkContext._jvm, folder, None)
    if fs is None:
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = sorted(a.getPath().toString() for a in fs.listStatus(p)
                  if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
    return done[0] if done else None


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet",
                max_records_per_file: int | None = None) -> str:
    """Write batch ``batch_id`` of ``base`` unless a committed attempt exists.

    Returns the path of the batch's committed attempt.
    """
    def save(folder: str) -> None:
        w = df.write.mode("errorifexists").format(fmt)
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", str(max_records_per_file))
        w.save(folder)

    return publish_batch(df.sparkSession, base, batch_id, save)


def publish_batch(spark: SparkSession, base: str, batch_id: int, save: Callable[[str], None]) -> str:
    """Publish what ``save`` writes to the folder it is given, once for each batch.

    ``save`` may write several tables there: one rename makes all of them
    visible, so readers find either the whole batch or nothing of it.
    """
    done = _published(spark, batch_path(base, batch_id))
    if done is not None:
        return done
    attempt = f"attempt={uuid.uuid4().hex[:12]}"
    staging = f"{base}/_attempts/batch_id={int(batch_id)}/{attempt}"
    save(staging)
    final = f"{batch_path(base, batch_id)}/{attempt}"
    jvm, src, fs = _fs(spark, staging)
    fs.create(jvm.org.apache.hadoop.fs.Path(src, "_SUCCESS"), True).close()
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise IOError(f"could not publish {staging} as {final}")
    return final


def read_batches(spark: SparkSession, base: str, schema, fmt: str = "parquet",
                 since: int | None = None, table: str | None = None) -> DataFrame | None:
    """One committed attempt per batch of ``base`` (from batch ``since`` on),
    with a ``batch_id`` column; None when there is none. ``table`` names one of
    several tables that the batches hold, in folders ``table=<name>``."""
    from pyspark.sql import types as T
    paths = [f"{path}/table={table}" if table else path for _, path in sorted(committed_attempts(spark, base, since).items())]
    if not paths:
        return None
    fields = [f for f in schema.fields if f.name not in ("batch_id", "attempt")]
    full = T.StructType(fields + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
                        + [T.StructField("table", T.StringType())] * bool(table))
    return (spark.read.schema(full).format(fmt).option("basePath", base).load(paths).drop("attempt", "table"))


def with_retries(action: Callable[[int], None], retries: int = MAX_RETRIES, pause_s: float = 0.2) -> None:
    """Run ``action(attempt)``; on failure retry up to ``retries`` times.

    Only idempotent actions are retried (batch writes are write-once), so a
    retried write adds its batch once. After the last failed
    retry the error propagates and the streaming query stops; a restart
    resumes from the failed batch because its offsets were never committed.
    """
    for attempt in range(retries + 1):
        try:
            action(attempt)
            return
        except Exception:
            if attempt == retries:
                raise
            log.warning("write attempt %d failed; retrying", attempt + 1, exc_info=True)
            time.sleep(pause_s * (attempt + 1))


def write_partitioned_totals(df: DataFrame, path: str) -> None:
    """Totals with one folder per organization.

    Rows are first hash-distributed by organization, so each organization's
    folder gets one file rather than one per task. The partition count is
    given explicitly (the session's shuffle partitions): left to adaptive
    execution, a small table would be coalesced into a single writer task
    that creates every folder alone.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, "organization_id").write.mode("errorifexists")
     .partitionBy("organization_id").parquet(path))


def write_clustered_totals(df: DataFrame, path: str) -> None:
    """Totals range-partitioned by organization and sorted within files.

    Each file holds a disjoint range of organizations, so Parquet min/max
    statistics skip every file but the one holding a given organization. The
    file count follows the data volume (adaptive execution coalesces small
    ranges), not the number of organizations, which keeps a store with
    millions of organizations to a bounded number of files.
    """
    (df.repartitionByRange("organization_id", "month")
     .sortWithinPartitions("organization_id", "month")
     .write.mode("errorifexists").parquet(path))


def list_batches(spark: SparkSession, base: str, since: int | None = None) -> list[int]:
    """Batch ids of ``base`` (from ``since`` on) with a committed attempt."""
    return sorted(committed_attempts(spark, base, since))


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``."""
    _, p, fs = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix))
