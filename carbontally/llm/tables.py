"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carbontally.config import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then restart from the files when an executor is lost, and a
    table used several times is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Texts travel to Python workers in batches of rows. Both sides of each running task hold some of them.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside send Python workers about `BATCH_BYTES` at a time,
    however long the rows are. Spark's own bound is many times that."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_columns_from(docs: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], added: str) -> DataFrame:
    """``docs`` with the columns ``added`` that ``compute`` makes, batch by batch,
    from ``column``. Columns of the same names are replaced."""
    new = StructType.fromDDL(added)
    clash = {x.lower() for x in new.names}
    names, source = docs.columns, [x.lower() for x in docs.columns].index(column.lower())
    inner = docs.toDF(*(f"c{i}" for i in range(len(names))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [*batch.columns, *compute(batch.column(source))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, *(f"n{i}" for i in range(len(new)))])

    schema = StructType([*inner.schema, *(StructField(f"n{i}", x.dataType) for i, x in enumerate(new))])
    out = inner.mapInArrow(run, schema)
    return out.select(*(F.col(f"c{i}").alias(x) for i, x in enumerate(names) if x.lower() not in clash),
                      *(F.col(f"n{i}").alias(x) for i, x in enumerate(new.names)))


#: A table is broadcast only if its rows take no more than this.
BROADCAST_BYTES = 32 << 20


def small(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """``table``, marked for a broadcast join if its rows, at ``row_bytes`` each,
    fit `BROADCAST_BYTES` together. A larger table is joined by a shuffle."""
    size = table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
