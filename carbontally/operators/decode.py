"""Decoding the message topic and the checks that follow it.

Decoding never stops a job: every message becomes a row with ``accepted``
and, for rejects, a short ``reason``. Everything here is narrow (no
shuffle) except the organization lookups, which run on per-organization
aggregates or as a dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions import json_fields as J
from carbontally.functions import sums
from carbontally.functions.timefmt import minute_of, month_of
from carbontally.operators.joins import join_dimension

DEFAULT_ALLOW_LIST = (1, 2, 3)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Typed ``organization_id`` and ``value`` per message, or a reject reason.

    Columns in ``keep`` are carried through; the payload's own ``timestamp``
    text is kept as ``payload_timestamp`` for event-time backfills.

    The decoding runs as a few small projections, then the decoded fields
    pass through a one-row generator. Without that step the optimizer would
    push a later ``accepted`` filter below the projections and expand it
    back into many copies of the JSON parse.
    """
    df = messages.select(*keep, F.col("value"))
    for stage in J.decode_stages("value"):
        df = df.select("*", *[col.alias(name) for name, col in stage.items()])
    fields = J.decoded_fields()
    decoded = df.select(*keep, *[col.alias(name) for name, col in fields.items()])
    return decoded.select(*keep, F.inline(F.array(F.struct(*fields))))


class RejectedMessage(RuntimeError):
    """Raised by :func:`fail_fast` when a message cannot be decoded."""


def fail_fast(decoded: DataFrame) -> DataFrame:
    """Stop at the first rejected message instead of quarantining it.

    ``raise_error`` fails the task that meets the message, so the job stops
    with the message's reason, as a strict decoder would.
    """
    return decoded.withColumn(
        "accepted",
        F.when(F.col("accepted"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("rejected message: "), F.col("reason")))))


def partition_admission(decoded: DataFrame, allow_list=DEFAULT_ALLOW_LIST) -> DataFrame:
    """Accepted messages flagged ``admitted`` when their organization has a
    totals partition. The allow-list is a literal set, so this is a narrow
    filter with no join."""
    accepted = decoded.filter(F.col("accepted"))
    admitted = F.lit(True) if allow_list is None else F.col("organization_id").isin(*allow_list)
    return accepted.withColumn("admitted", F.coalesce(admitted, F.lit(False)))


def foreign_key_check(decoded: DataFrame, organization: DataFrame, hot: list | None = None) -> DataFrame:
    """Accepted messages flagged ``known`` when their organization exists.

    ``hot`` lists organizations named by a large share of messages (see
    :func:`carbontally.operators.joins.sampled_hot_keys`); their messages
    join a broadcast of just those organizations.
    """
    orgs = organization.select(F.col("id").alias("_org_key"), F.lit(True).alias("_known"))
    accepted = (decoded.filter(F.col("accepted"))
                .withColumn("_org_key", F.col("organization_id").cast("bigint")))
    joined = join_dimension(accepted, orgs, "_org_key", "left", hot=hot or [])
    return joined.withColumn("known", F.coalesce(F.col("_known"), F.lit(False))).drop("_org_key", "_known")


def topic_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages per minute of publication, whatever their content."""
    return (messages.select(minute_of(F.col("published_at")).alias("minute"))
            .groupBy("minute").agg(F.count(F.lit(1)).alias("messages")))


def topic_monthly_quality(messages: DataFrame, organization: DataFrame) -> DataFrame:
    """Per month of publication: messages, accepted, rejected and unknown-organization counts.

    Counts are first reduced per (month, organization), then joined to the
    organization ids, so the join input is tiny and free of skew.
    """
    decoded = decode_messages(messages, keep=("published_at",))
    per = (decoded.groupBy(month_of(F.col("published_at")).alias("month"),
                           F.col("organization_id").cast("bigint").alias("organization_id"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("accepted")).alias("accepted")))
    orgs = organization.select(F.col("id").alias("organization_id"), F.lit(True).alias("_known"))
    judged = per.join(orgs, "organization_id", "left")
    unknown = F.when(F.col("organization_id").isNotNull() & F.col("_known").isNull(),
                     F.col("accepted")).otherwise(F.lit(0))
    return (judged.groupBy("month")
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("accepted").cast("bigint").alias("accepted"),
                 (F.sum("messages") - F.sum("accepted")).cast("bigint").alias("rejected"),
                 F.sum(unknown).cast("bigint").alias("unknown_org")))


def backfill_monthly_totals(messages: DataFrame) -> DataFrame:
    """Monthly totals by each message's payload time, else its publication time."""
    decoded = decode_messages(messages, keep=("published_at",)).filter(F.col("accepted"))
    event_time = F.coalesce(J.payload_time(F.col("payload_timestamp")), F.col("published_at"))
    per = (decoded.select(F.col("organization_id").cast("bigint").alias("organization_id"),
                          month_of(event_time).alias("month"), F.col("value").alias("_v"))
           .groupBy("organization_id", "month").agg(*sums.sum_parts("_v")))
    return per.select("organization_id", "month", sums.parts_to_double().alias("total_emissions"))


def late_messages(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Accepted messages published more than ``hours`` after their payload time.

    Per month of publication and organization: how many, the sum of their values, and
    ``moved_value``, the part of it that belongs to another month by payload time.
    """
    decoded = decode_messages(messages, keep=("published_at",)).filter(F.col("accepted"))
    timed = decoded.select("published_at", F.col("organization_id").cast("bigint").alias("organization_id"), "value",
                           J.payload_time(F.col("payload_timestamp")).alias("event_time"))
    late = timed.where(F.col("published_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("event_time")))
    month = month_of(F.col("published_at"))
    moved = F.when(month != month_of(F.col("event_time")), F.col("value"))
    per = late.groupBy(month.alias("month"), "organization_id").agg(
        F.count("*").alias("late_messages"), *sums.sum_parts("value"), *sums.sum_parts(moved, "moved"))
    return per.select("month", "organization_id", "late_messages", sums.parts_to_double().alias("late_value"),
                      F.coalesce(sums.parts_to_double("moved"), F.lit(0.0)).alias("moved_value"))


def batch_topic_totals(messages: DataFrame, allow_list=None) -> DataFrame:
    """Monthly sum parts of the accepted (and admitted) messages of a batch,
    month taken from ``published_at``. This is the per-micro-batch delta of
    the running-totals stream."""
    decoded = decode_messages(messages, keep=("published_at",)).filter(F.col("accepted"))
    if allow_list is not None:
        decoded = decoded.filter(F.col("organization_id").isin(*allow_list))
    return (decoded.select(F.col("organization_id").cast("bigint").alias("organization_id"),
                           month_of(F.col("published_at")).alias("month"), F.col("value").alias("_v"))
            .groupBy("organization_id", "month").agg(*sums.sum_parts("_v")))


TOPIC_RATE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', published_at) AS minute, count(*) AS messages
FROM topic_messages GROUP BY 1
"""


def topic_reject_reasons(messages: DataFrame) -> DataFrame:
    """Rejected messages per month of publication and reason, for triage."""
    decoded = decode_messages(messages, keep=("published_at",))
    return (decoded.groupBy(month_of(F.col("published_at")).alias("month"), F.col("reason"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .filter(F.col("reason").isNotNull()))
