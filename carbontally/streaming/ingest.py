"""Continuous ingest of submissions.

Repeated request ids are dropped by a streaming de-duplication whose state
(every request id seen) lives in the checkpoint, so a request is handled
once even when its copy arrives much later or after a restart. No watermark
bounds that state: it grows by one key per request. Each micro-batch is
judged against the static organization table and written to all outputs
under its batch id, so a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.operators import ingest as I
from carbontally.plans.ingest import IngestTarget, write_ingest_batch
from carbontally.sinks import files
from carbontally.sources.tables import spread
from carbontally.streaming import runner

# The state store suited to this unbounded key set; set it as the session's
# spark.sql.streaming.stateStore.providerClass before the first start.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_ingest_stream(spark: SparkSession, submissions: DataFrame, organization: DataFrame,
                      target: IngestTarget, checkpoint: str, id_offset: int,
                      processing_time: str | None = None, after_write=None) -> None:
    """Ingest a stream of submissions into ``target``.

    ``after_write(batch_id)`` runs once a batch's outputs are written, before
    Spark commits the batch.
    """
    fresh = submissions.dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        if files.list_batches(batch.sparkSession, target.requests, since=batch_id):
            # A replayed batch isn't written again, but Spark only saves the de-duplication's state of rows that are read.
            batch.write.format("noop").mode("overwrite").save()
        requests = I.ingest_requests(spread(batch), organization, I.hot_organizations(batch, organization))
        write_ingest_batch(batch.sparkSession, requests, target, batch_id, id_offset)
        if after_write:
            after_write(batch_id)

    runner.run(fresh.writeStream.foreachBatch(process), checkpoint, processing_time)
