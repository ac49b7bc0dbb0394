"""Reading the topic as it is: scan and print jobs.

Every micro-batch is written to its own batch folder (idempotent on replay),
logged as text lines, and counted; the count is also published as an
observed metric in the query's progress reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.sinks import files
from carbontally.streaming import runner

log = logging.getLogger(__name__)

COLUMNS = ("topic_partition", "msg_offset", "value")


def tap(topic: DataFrame, name: str = "topic_tap") -> DataFrame:
    """Pass messages through unchanged while counting them per micro-batch."""
    return topic.observe(name, F.count(F.lit(1)).alias("messages"))


def print_each(rows) -> None:
    """Print every message of a task on its own standard output."""
    for row in rows:
        print(row.value, flush=True)


def reader_batch_writer(target: str, print_lines: bool = False):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COLUMNS).persist()
        try:
            files.write_batch(rows, f"{target}/messages", batch_id)
            # The log: one text line per message, "partition:offset value".
            line = F.concat(F.col("topic_partition").cast("string"), F.lit(":"),
                            F.col("msg_offset").cast("string"), F.lit(" "),
                            F.coalesce(F.col("value"), F.lit("null")))
            files.write_batch(rows.select(line.alias("value")), f"{target}/log", batch_id, fmt="text")
            count = rows.count()
            files.write_batch(rows.sparkSession.createDataFrame([(count,)], "messages bigint"),
                              f"{target}/counts", batch_id)
            log.info("batch %d: %d messages", batch_id, count)
            if print_lines:
                rows.select(line.alias("value")).foreachPartition(print_each)
        finally:
            rows.unpersist()
    return process


def run_reader(spark: SparkSession, topic: DataFrame, target: str, checkpoint: str,
               print_lines: bool = False) -> None:
    runner.run(tap(topic).writeStream.foreachBatch(reader_batch_writer(target, print_lines)), checkpoint)


def read_messages(spark: SparkSession, target: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                           T.StructField("msg_offset", T.LongType()), T.StructField("value", T.StringType())])
    return files.read_batches(spark, f"{target}/messages", schema).select(*COLUMNS)
