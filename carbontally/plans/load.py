"""Load-test jobs: generate and publish synthetic events, report deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.config import run_dir
from carbontally.functions.timefmt import utc_now
from carbontally.operators import load as L
from carbontally.operators.totals import without_values
from carbontally.sources import topic as topic_io
from carbontally.sources.tables import read_table


def synthetic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.synthetic_events(read_table(spark, tables_dir, "load_runs"))


def synthetic_org_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.synthetic_org_summary(L.synthetic_events(read_table(spark, tables_dir, "load_runs")))


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delivery_summary(read_table(spark, tables_dir, "load_runs"),
                              read_table(spark, tables_dir, "delivery_log"))


def delivery_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delivery_errors(read_table(spark, tables_dir, "delivery_log"))


def delivery_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delivery_progress(read_table(spark, tables_dir, "load_runs"),
                               read_table(spark, tables_dir, "delivery_log"))


def load_test_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate every run's events, publish them and log each send.

    The events are written once, stamped with the send time, in files of at
    most one wave (1,000 sends); the topic records and the delivery log are
    then derived from that written table.
    """
    out = run_dir(spark, "load_test_publish")
    events = L.synthetic_events(read_table(spark, tables_dir, "load_runs"))
    sent = L.load_messages(events, utc_now())
    (sent.repartition("run_id", F.floor(F.col("seq") / L.WAVE))
     .sortWithinPartitions("run_id", "seq")
     .write.option("maxRecordsPerFile", str(L.WAVE)).parquet(f"{out}/sent"))
    published = spark.read.parquet(f"{out}/sent")
    topic_io.append_records(published.select(F.col("message").alias("value"), F.col("sent_at").alias("published_at")),
                            f"{out}/topic", 0, max_records_per_file=L.WAVE)
    (published.select("run_id", "seq", "sent_at", F.lit(None).cast("string").alias("error"))
     .write.parquet(f"{out}/delivery_log"))
    return published.select("run_id", "seq", "organization_id", "value", "message")


def totals_without_load_tests(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored totals without what load tests added to them, written as a new table."""
    sent = L.delivered_load(read_table(spark, tables_dir, "load_runs"), read_table(spark, tables_dir, "delivery_log"))
    cleaned = without_values(read_table(spark, tables_dir, "emission_totals"), sent, "sent_at")
    target = target or f"{run_dir(spark, 'totals_without_load_tests')}/totals"
    cleaned.write.parquet(target)
    return spark.read.schema(cleaned.schema).parquet(target)
