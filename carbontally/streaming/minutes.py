"""Per-minute raw event counts, kept current while raw events stream in.

A stateful streaming aggregation holds the running count of every minute in
the checkpointed state store. There is no watermark, so a backdated event
still lands in its minute; each micro-batch emits the minutes it changed
(update mode) into its own batch folder, and the current count of a minute
is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.functions.timefmt import minute_of
from carbontally.sinks import files
from carbontally.streaming import runner


def run_minute_counts(spark: SparkSession, emission: DataFrame, target: str, checkpoint: str,
                      after_write=None) -> None:
    """Run the per-minute counts; ``after_write(batch_id)`` runs after a
    batch's updates are written, before Spark commits the batch."""
    counts = (emission.select(minute_of(F.col("timestamp")).alias("minute"))
              .groupBy("minute").agg(F.count(F.lit(1)).alias("count")))

    def process(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, target, batch_id)
        if after_write:
            after_write(batch_id)

    runner.run(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint)


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("minute", T.TimestampNTZType()), T.StructField("count", T.LongType())])
    updates = files.read_batches(spark, target, schema)
    return updates.groupBy("minute").agg(F.max_by("count", "batch_id").alias("count"))
