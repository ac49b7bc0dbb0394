"""The ingest path: submitted bodies -> validated requests -> statuses.

A request is a distinct ``request_id``; repeated rows of one request are
whole copies, so they are collapsed after the narrow validation step, which
keeps wide bodies out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions import json_fields as J
from carbontally.functions.timefmt import millis, month_of
from carbontally.operators.joins import broadcastable, join_dimension, sampled_hot_keys

OK, INVALID, UNKNOWN_ORG = 200, 400, 500


def submission_scan(submissions: DataFrame) -> DataFrame:
    """Bodies read schema-on-read: the two fields, untyped (as JSON text)."""
    v = J.parse_body(F.col("body"))
    return submissions.select(
        "request_id", "received_at",
        F.to_json(F.try_variant_get(v, "$.organizationId", "variant")).alias("organizationId"),
        F.to_json(F.try_variant_get(v, "$.value", "variant")).alias("value"))


def reduce_fields(submissions: DataFrame, keep_body: bool = False) -> DataFrame:
    """Both fields reduced to 64-bit integers, with the required-field check.

    ``valid`` is true when both reduce to non-zero integers. Narrow: no
    shuffle, no Python.
    """
    v = J.parse_body(F.col("body"))
    cols = ["request_id", "received_at"] + (["body"] if keep_body else [])
    body = F.col("_body")
    reduced = submissions.select(*cols, v.alias("_v"), F.col("body").alias("_body")).select(
        *cols,
        J.int_like_field(F.col("_v"), "organizationId", body).alias("organization_id"),
        J.int_like_field(F.col("_v"), "value", body).alias("value"))
    valid = F.coalesce((F.col("organization_id") != 0) & (F.col("value") != 0), F.lit(False))
    return reduced.withColumn("valid", valid)


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """One row per distinct request with its reduced fields and ``valid``."""
    return (reduce_fields(submissions)
            .select("request_id", "organization_id", "value", "valid")
            .dropDuplicates(["request_id"]))


def with_status(reduced: DataFrame, organization: DataFrame, hot: list | None = None) -> DataFrame:
    """Attach ``status``: 400 invalid, 500 unknown organization, else 200.

    On 400 and 500 rows both reduced fields are null. Requests of the
    organizations in ``hot`` join a broadcast of just those organizations.
    """
    orgs = organization.select(F.col("id").alias("_org_key"), F.lit(True).alias("_known"))
    keyed = reduced.withColumn("_org_key", F.col("organization_id"))
    joined = join_dimension(keyed, orgs, "_org_key", "left", hot=hot or []).drop("_org_key")
    status = (F.when(~F.col("valid"), F.lit(INVALID))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_ORG))
              .otherwise(F.lit(OK)))
    ok = status == OK
    return (joined.withColumn("status", status)
            .withColumn("organization_id", F.when(ok, F.col("organization_id")))
            .withColumn("value", F.when(ok, F.col("value")))
            .drop("_known", "valid"))


def ingest_requests(submissions: DataFrame, organization: DataFrame, hot: list | None = None) -> DataFrame:
    """Per distinct request: received time, status, reduced fields and, for
    rejected requests only, the body (kept for the rejects output)."""
    reduced = reduce_fields(submissions, keep_body=True)
    statused = with_status(reduced, organization, hot)
    return (statused
            .withColumn("body", F.when(F.col("status") != OK, F.col("body")))
            .dropDuplicates(["request_id"]))


def hot_organizations(submissions: DataFrame, organization: DataFrame) -> list:
    """Organizations named by a large share of valid requests, from a sample;
    none when the organization table is small enough to broadcast."""
    if broadcastable(organization):
        return []
    return sampled_hot_keys(submissions, lambda s: reduce_fields(s).filter("valid"), "organization_id")


def topic_line(org, value):
    """``{"organizationId":O,"value":V}`` with plain decimal integers."""
    return F.to_json(F.struct(org.cast("bigint").alias("organizationId"),
                              value.cast("bigint").alias("value")))


def publish_lines(requests: DataFrame) -> DataFrame:
    """The topic line of every accepted request."""
    return (requests.filter(F.col("status") == OK)
            .select("request_id", topic_line(F.col("organization_id"), F.col("value")).alias("message")))


def topic_records(requests: DataFrame) -> DataFrame:
    """Accepted requests as keyless topic records, published at receipt."""
    return (requests.filter(F.col("status") == OK)
            .select(F.lit(None).cast("string").alias("key"),
                    topic_line(F.col("organization_id"), F.col("value")).alias("value"),
                    F.col("received_at").alias("published_at")))


def raw_rows(requests: DataFrame, id_offset) -> DataFrame:
    """Accepted requests as raw-table rows.

    The id is ``request_id + id_offset``: distinct because request ids are,
    above every stored id by the choice of offset, and the same on every
    re-run, so a retried write reproduces it exactly. No global sort or
    single-partition numbering is needed.
    """
    return (requests.filter(F.col("status") == OK)
            .select((F.col("request_id") + F.lit(id_offset)).cast("bigint").alias("id"),
                    F.col("organization_id").cast("bigint").alias("organization_id"),
                    millis(F.col("received_at")).alias("timestamp"),
                    F.col("value").cast("double").alias("value")))


def reject_rows(requests: DataFrame) -> DataFrame:
    return (requests.filter(F.col("status") != OK)
            .select("request_id", "received_at", "status", "body"))


def status_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per status."""
    return requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def submission_monthly_totals(requests: DataFrame) -> DataFrame:
    """Monthly totals of accepted requests by month of receipt.

    Values are 64-bit integers; they are summed as DECIMAL(38,0), which
    cannot overflow where a BIGINT sum would, and shown as a double.
    """
    ok = requests.filter(F.col("status") == OK)
    return (ok.groupBy(F.col("organization_id").cast("bigint").alias("organization_id"),
                       month_of(F.col("received_at")).alias("month"))
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("double").alias("total_emissions"),
                 F.count(F.lit(1)).alias("requests")))


def id_offset_for(emission: DataFrame, submissions: DataFrame) -> int:
    """The raw-id offset ``max(stored id) + 1 - min(smallest request id, 1)``.

    Two scalar aggregates (one value each reaches the driver); with request
    ids from 1 up, new ids start right above the stored maximum.
    """
    top = emission.agg(F.max("id")).first()[0]
    low = submissions.agg(F.min("request_id")).first()[0]
    return int(top or 0) + 1 - min(int(low if low is not None else 1), 1)
