"""Streams that go on from an earlier run, and joins that keep frequent keys apart."""

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from carbontally.operators import organizations
from carbontally.operators.joins import join_dimension

TOPIC = "topic_partition int, msg_offset long, published_at timestamp_ntz, value string"


def add_messages(spark, folder, first, n):
    """Made-up messages of value 1 for organization 7."""
    rows = [(0, i, dt.datetime(2024, 1, 1), '{"organizationId":7,"value":1}') for i in range(first, first + n)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def no_broadcast(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_frequent_and_null_keys_are_spread(spark, no_broadcast):
    fact = spark.range(8000).withColumn("k", F.when(F.col("id") % 10 < 5, None).when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")))
    dim = spark.range(1, 8000, 2).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    joined = join_dimension(fact, dim, "k", "left")
    assert joined.count() == 8000 and joined.where("name = 'x'").count() == fact.where("k % 2 = 1").count()
    assert largest_share(joined) < 0.3
    assert largest_share(join_dimension(fact.where("k is null or k <> 1"), dim, "k", "left", hot=[])) < 0.3


def test_renamed_and_chunked_events_of_one_organization_are_spread(spark, no_broadcast):
    events = spark.range(8000).select("id", F.lit(1).cast("long").alias("organization_id"),
                                      F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("timestamp"),
                                      F.lit(1.0).alias("value"))
    decisions = spark.createDataFrame([(1, 1, 9, True)], "request_id long, org_id long, new_id long, applied boolean")
    renamed = organizations.rekey(events, decisions, "organization_id")
    assert renamed.columns == events.columns and renamed.where("organization_id = 9").count() == 8000
    assert largest_share(renamed) < 0.3
    names = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    chunks = organizations.organization_emission_chunks(names, events, 10)
    assert chunks.where("id = 1").count() == 800
    assert [tuple(r) for r in chunks.where("id = 2").collect()] == [(2, "b", None, [])]
    assert largest_share(chunks) < 0.3
