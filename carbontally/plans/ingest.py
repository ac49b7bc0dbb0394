"""Ingest jobs: validate submissions, publish and store the accepted ones.

One run of the ingest materializes the per-request result once (a written
table, which also cuts the lineage) and derives the topic lines, the raw
rows and the rejects from it, each written to its own batch folder so that a
re-run replaces rather than repeats its output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbontally.config import run_dir
from carbontally.operators import ingest as I
from carbontally.plans.organizations import seed_organizations
from carbontally.schemas import EMISSION, TOPIC_RECORD
from carbontally.sinks import files
from carbontally.sources import topic as topic_io
from carbontally.sources.tables import read_for_parsing, read_table


@dataclass
class IngestTarget:
    """Output folders of an ingest: per-request results, topic, raw appends, rejects."""
    path: str

    @property
    def requests(self) -> str:
        return f"{self.path}/requests"

    @property
    def topic(self) -> str:
        return f"{self.path}/topic"

    @property
    def raw(self) -> str:
        return f"{self.path}/raw"

    @property
    def rejects(self) -> str:
        return f"{self.path}/rejects"

    @property
    def retries(self) -> str:
        return f"{self.path}/retries"

    @property
    def open_rejects(self) -> str:
        return f"{self.path}/open_rejects"


REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("status", T.IntegerType()),
])


def write_ingest_batch(spark: SparkSession, requests: DataFrame, target: IngestTarget,
                       batch_id: int, id_offset: int) -> None:
    """Write one batch of judged requests to all outputs, each at most once."""
    path = files.write_batch(requests.select(*REQUESTS.names), target.requests, batch_id)
    judged = spark.read.schema(REQUESTS).parquet(path)
    topic_io.append_records(I.topic_records(judged), target.topic, batch_id)
    files.write_batch(I.raw_rows(judged, id_offset), target.raw, batch_id)
    files.write_batch(I.reject_rows(judged), target.rejects, batch_id)


def saved_offset(spark: SparkSession, target: IngestTarget, compute) -> int:
    """The raw-id offset fixed at the target's first run and reused after."""
    path = f"{target.path}/id_offset"
    if not files.list_batches(spark, path):
        files.write_batch(spark.createDataFrame([(int(compute()),)], "id_offset bigint").coalesce(1), path, 0)
    schema = T.StructType([T.StructField("id_offset", T.LongType())])
    return int(files.read_batches(spark, path, schema).first()["id_offset"])


def run_ingest(spark: SparkSession, tables_dir: str, target: IngestTarget | None = None) -> IngestTarget:
    """Batch ingest of every submission that ``target`` doesn't hold yet.

    The first run writes batch 0, each later one the next batch with the
    requests that have come since. A run that stopped half way left its batch in
    some outputs only; the next run completes that batch first.
    """
    target = target or IngestTarget(run_dir(spark, "submission_ingest"))
    submissions = read_for_parsing(spark, tables_dir, "submissions")
    emission = read_table(spark, tables_dir, "emission")
    offset = saved_offset(spark, target, lambda: I.id_offset_for(emission, submissions))
    organization = read_table(spark, tables_dir, "organization")
    hot = I.hot_organizations(read_table(spark, tables_dir, "submissions"), organization)
    held = files.list_batches(spark, target.requests)
    if held:
        before = judged(spark, target)
        write_ingest_batch(spark, before, target, held[-1], offset)
        submissions = submissions.join(before.select("request_id").distinct(), "request_id", "left_anti").select(submissions.columns)
        if not submissions.limit(1).count():
            return target
    requests = I.ingest_requests(submissions, organization, hot)
    write_ingest_batch(spark, requests, target, held[-1] + 1 if held else 0, offset)
    return target


def judged(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """Every judged request written to ``target`` (one committed attempt per batch)."""
    return files.read_batches(spark, target.requests, REQUESTS)


def without_recovered(spark: SparkSession, target: IngestTarget, rejected: DataFrame) -> DataFrame:
    """``rejected`` less the requests that a later retry has accepted."""
    return rejected.join(judged(spark, target).where(F.col("status") == I.OK).select("request_id"), "request_id", "left_anti")


def read_requests(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """Each request with its latest status."""
    requests = judged(spark, target)
    if files.exists(spark, target.retries):
        ok = F.col("status") == I.OK
        requests = requests.where(ok).unionByName(without_recovered(spark, target, requests.where(~ok)))
    return requests.select(
        "request_id", F.col("status").cast("int").alias("status"), "organization_id", "value")


def submission_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, run_ingest(spark, tables_dir))


def publish_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_ingest(spark, tables_dir)
    return I.publish_lines(judged(spark, target))


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after the append: stored rows plus one per accepted request."""
    target = run_ingest(spark, tables_dir)
    appended = files.read_batches(spark, target.raw, EMISSION).select(*EMISSION.names)
    return read_table(spark, tables_dir, "emission").unionByName(appended)


def judged_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    organization = read_table(spark, tables_dir, "organization")
    hot = I.hot_organizations(read_table(spark, tables_dir, "submissions"), organization)
    return I.ingest_requests(read_for_parsing(spark, tables_dir, "submissions"), organization, hot)


def ingest_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.status_counts(judged_requests(spark, tables_dir))


def submission_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.submission_monthly_totals(judged_requests(spark, tables_dir))


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.validate_submissions(read_for_parsing(spark, tables_dir, "submissions"))


def submission_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.submission_scan(read_for_parsing(spark, tables_dir, "submissions"))


RETRIED = T.StructType([f for f in REQUESTS.fields if f.name != "body"])


def retry_rejected(spark: SparkSession, target: IngestTarget, organization: DataFrame) -> DataFrame:
    """Ingest again what ``target`` had rejected for an unknown organization.

    Accepted requests are appended to the topic and the raw table as a batch of their
    own, and what stays rejected is written to ``open_rejects``. A retry that stopped half way
    is completed by the next one; without new organizations a retry adds no rows.
    Returns the retried requests with their new status and their own organization and value.
    """
    offset = saved_offset(spark, target, lambda: 1)
    last = files.list_batches(spark, target.requests)[-1]
    write_ingest_batch(spark, judged(spark, target), target, last, offset)
    batch = max(last, *files.list_batches(spark, target.retries), 0) + 1
    schema = T.StructType([f for f in REQUESTS.fields if f.name in ("request_id", "received_at", "body", "status")])
    rejects = files.read_batches(spark, target.rejects, schema).drop("batch_id")
    unknown = without_recovered(spark, target, rejects.where(F.col("status") == I.UNKNOWN_ORG)).drop("status")
    fields = I.reduce_fields(unknown).withColumns({"org_": F.col("organization_id"), "value_": F.col("value")})
    hot = I.hot_organizations(unknown, organization)
    again = I.with_status(fields, organization, hot).withColumns({"organization_id": F.col("org_"), "value": F.col("value_")})
    retried = spark.read.schema(RETRIED).parquet(files.write_batch(again.select(*RETRIED.names), target.retries, batch))
    recovered = retried.where(F.col("status") == I.OK).withColumn("body", F.lit(None).cast("string"))
    write_ingest_batch(spark, recovered, target, batch, offset)
    files.write_batch(without_recovered(spark, target, rejects), target.open_rejects, batch)
    return retried.select("request_id", "status", "organization_id", "value")


def retry_rejected_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all submissions, seed the requested organizations, then retry what had failed for want of them."""
    target = run_ingest(spark, tables_dir)
    return retry_rejected(spark, target, seed_organizations(spark, tables_dir))


def output_entries(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """What an ingest's outputs hold: how often each status, organization and value is in which ``output``."""
    line = F.from_json("value", "organizationId long, value long")
    outputs = {
        "topic": files.read_batches(spark, target.topic, TOPIC_RECORD).select(
            F.lit(I.OK).alias("status"), line["organizationId"].alias("organization_id"), line["value"].cast("double").alias("value")),
        "emission": files.read_batches(spark, target.raw, EMISSION).select(F.lit(I.OK).alias("status"), "organization_id", "value"),
        "rejects": files.read_batches(spark, target.rejects, T.StructType([REQUESTS["status"]])).select(
            "status", F.lit(None).cast("long").alias("organization_id"), F.lit(None).cast("double").alias("value")),
    }
    entries = [rows.select(F.lit(name).alias("output"), "*") for name, rows in outputs.items()]
    return reduce(DataFrame.unionByName, entries).groupBy("output", "status", "organization_id", "value").agg(F.count("*").alias("entries"))
