"""Reading the stored tables, in batch or as a stream.

Each table is one Parquet dataset named after the table under a tables
folder. Reads always pass the explicit schema, so nothing is inferred and
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


# Inputs smaller than this are parsed where they are read: spreading them
# would cost more than the parsing it shares out.
SPREAD_MIN_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (no data is read)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch read over the cluster before CPU-heavy per-row work.

    A scan yields one task per file split; a table stored in a few large row
    groups can give fewer tasks than there are cores, leaving parsing on one
    core. Only then, and only for inputs of at least a megabyte (by the
    plan's size estimate), are rows redistributed; a large table already
    arrives in many splits and is left untouched, so no shuffle is added at
    scale. Rows are hashed on their own columns, which places a row the same
    way on every retry without the sort a round-robin split needs for that.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size < SPREAD_MIN_BYTES or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *df.columns)


def read_for_parsing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table whose rows are about to be parsed one by one (JSON bodies and
    messages), spread over the cluster first when the scan is too narrow."""
    return spread(read_table(spark, tables_dir, name))


# Bound on the stored bytes of a micro-batch, so that a large backlog is read in
# many batches of one size, however large its files are, and not in one that grows with it.
MAX_BYTES_PER_TRIGGER = 256 << 20


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """A stream over a stored table: the files of its dataset arrive in order.

    A table stored as a single file is picked out of the shared folder with a
    glob filter; a table stored as a folder of files streams those files.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
