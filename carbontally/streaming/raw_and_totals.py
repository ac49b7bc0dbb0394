"""Raw events and monthly totals from one stream, always in agreement.

Two separate writes can leave an event in one table only. Here each
micro-batch's raw events, their monthly sums and its rejects become visible by
one rename, and the sums are taken from the raw events as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbontally.functions.timefmt import month_of
from carbontally.operators.decode import decode_messages
from carbontally.operators.joins import broadcastable, join_dimension, sampled_hot_keys
from carbontally.operators.totals import KEY, monthly_sums
from carbontally.sinks import files
from carbontally.sinks.totals_store import TotalsStore
from carbontally.sources.tables import spread
from carbontally.streaming import runner
from carbontally.streaming.totals import COMPACT_EVERY, with_position

UNKNOWN_ORGANIZATION = "unknown organization"

MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stored", T.BooleanType()),
])


class EventLedger:
    """The tables under ``path``: raw events, rejected messages and monthly totals."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.batches = spark, f"{path.rstrip('/')}/batches"
        self.monthly = TotalsStore(spark, path, deltas=self.batches, table="totals")

    def write(self, judged: DataFrame, batch_id: int) -> None:
        """Add a batch of judged messages to all tables, once."""
        def save(folder: str) -> None:
            judged.write.partitionBy("stored").parquet(f"{folder}/table=messages")
            events = self.spark.read.schema(MESSAGES).parquet(f"{folder}/table=messages").where("stored")
            monthly_sums(events).write.parquet(f"{folder}/table=totals")

        files.publish_batch(self.spark, self.batches, batch_id, save)

    def _messages(self, stored: bool) -> DataFrame:
        found = files.read_batches(self.spark, self.batches, MESSAGES, table="messages")
        found = self.spark.createDataFrame([], MESSAGES) if found is None else found
        return found.where(F.col("stored") == stored)

    def events(self) -> DataFrame:
        return self._messages(True).select("organization_id", "timestamp", "value")

    def rejects(self) -> DataFrame:
        return self._messages(False).select("topic_partition", "msg_offset", F.col("timestamp").alias("published_at"), "message", "reason")

    def totals(self) -> DataFrame:
        return self.monthly.current()

    def summary(self) -> DataFrame:
        """Each monthly total with the number of raw events behind it."""
        counts = self.events().groupBy("organization_id", month_of(F.col("timestamp")).alias("month")).agg(F.count("*").alias("raw_events"))
        return counts.join(self.totals(), KEY).select(*KEY, "raw_events", "total_emissions")


def judge(messages: DataFrame, organization: DataFrame) -> DataFrame:
    """Decoded messages, ``stored`` if their organization exists, else with text and reason."""
    def decoded(rows: DataFrame) -> DataFrame:
        found = decode_messages(rows.withColumn("message", F.col("value")), keep=("topic_partition", "msg_offset", "published_at", "message"))
        return found.withColumn("organization_id", F.col("organization_id").cast("bigint"))

    known = organization.select(F.col("id").alias("organization_id"), F.lit(True).alias("known"))
    hot = [] if broadcastable(known) else sampled_hot_keys(messages, decoded, "organization_id")
    joined = join_dimension(decoded(messages), known, "organization_id", "left", hot=hot)
    reason = F.coalesce("reason", F.when(F.col("known").isNull(), UNKNOWN_ORGANIZATION))
    return joined.withColumn("why", reason).select(
        "topic_partition", "msg_offset", F.col("published_at").alias("timestamp"), "organization_id", "value",
        F.when(F.col("why").isNotNull(), F.col("message")).alias("message"), F.col("why").alias("reason"), F.col("why").isNull().alias("stored"))


def run_raw_and_totals(topic: DataFrame, organization: DataFrame, target: str, checkpoint: str, every: str | None = None,
                       after_write: Callable[[int], None] | None = None) -> EventLedger:
    """Store ``topic`` as raw events and totals under ``target``.

    Goes on where an earlier run with this ``checkpoint`` stopped. With ``every``
    it takes a micro-batch that often until its query is stopped. ``after_write(batch_id)`` runs between
    a batch's writes and its commit, so that a crash there can be tried out.
    """
    ledger = EventLedger(topic.sparkSession, target)
    ledger.monthly.initialize(None)

    def process(batch: DataFrame, batch_id: int) -> None:
        files.with_retries(lambda _: ledger.write(judge(spread(batch), organization), batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            ledger.monthly.compact()
        if after_write:
            after_write(batch_id)

    runner.run(with_position(topic).writeStream.foreachBatch(process), checkpoint, every, until_stopped=every is not None)
    return ledger
