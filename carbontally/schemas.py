"""Explicit schemas of the stored tables and of the wire formats.

Tables keep a fixed schema; messages are read schema-on-read and only the two
fields the pipeline needs are fetched.
"""

from pyspark.sql import types as T

ORGANIZATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

EMISSION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

EMISSION_TOTALS = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("total_emissions", T.DoubleType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("number_of_messages", T.LongType()),
    T.StructField("organization_ids", T.ArrayType(T.LongType())),
])

DELIVERY_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
])

ORG_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

TABLES = {
    "organization": ORGANIZATION,
    "emission": EMISSION,
    "emission_totals": EMISSION_TOTALS,
    "submissions": SUBMISSIONS,
    "topic_messages": TOPIC_MESSAGES,
    "load_runs": LOAD_RUNS,
    "delivery_log": DELIVERY_LOG,
    "org_requests": ORG_REQUESTS,
}

# Records of the topic folder, laid out like a Kafka record without a key:
# the message text and the time the broker appended it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

# Decoded message; accumulators are exact decimals so that sums do not depend
# on row order or on how the input is split into micro-batches.
SUM_TYPE = T.DecimalType(38, 10)
