"""Monthly totals as a service that stays up.

The service takes in messages as they arrive until it is stopped. Started again
with the same folder and totals, it goes on after the last micro-batch that
it committed. A batch that was written but not committed is taken in again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carbontally.sinks.jdbc import JdbcTotals
from carbontally.sinks.totals_store import TotalsStore
from carbontally.streaming import runner
from carbontally.streaming.totals import totals_batch_writer, with_position


class TotalsService:
    """Keeps ``totals``, a store or a database table, up to date with ``topic``.

    ``topic`` is a stream with ``value`` and ``published_at``, such as one from
    a message broker. ``folder`` gets the ``checkpoint`` and the ``rejects``,
    messages that could not be decoded, with the reason. ``stored`` are
    the totals to start from; they are loaded once.
    """

    def __init__(self, topic: DataFrame, totals: TotalsStore | JdbcTotals, folder: str,
                 stored: DataFrame | None = None, every: str = "1 second"):
        self.topic, self.store, self.folder, self.stored, self.every = with_position(topic), totals, folder, stored, every
        self.query: StreamingQuery | None = None

    def start(self) -> TotalsService:
        """Begin to take in messages, in the background."""
        self.store.initialize(self.stored)
        writer = self.topic.writeStream.foreachBatch(totals_batch_writer(self.store, f"{self.folder}/rejects"))
        self.query = runner.start(writer, f"{self.folder}/checkpoint", self.every)
        return self

    def catch_up(self) -> None:
        """Wait until all messages that have arrived are in the totals."""
        self.query.processAllAvailable()

    def wait(self) -> None:
        """Block until someone stops the service; raises what made it fail."""
        self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()

    def totals(self) -> DataFrame:
        """The totals as of now: organization_id, month, total_emissions."""
        return self.store.current()
