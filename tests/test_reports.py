"""Reports that compare events and totals, against plain versions on made-up rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from carbontally.functions.json_fields import int_like_field, parse_body
from carbontally.operators import integrity, load, trends
from carbontally.operators.decode import decode_messages


def test_ranks_of_a_month_that_lies_in_many_parts(spark, tmp_path):
    """Half of the totals are equal, so they span several parts; all of those share a rank."""
    made = spark.range(4000).select(
        F.col("id").alias("organization_id"), F.lit("2024-01").alias("month"),
        F.when(F.col("id") % 2 == 0, 500.0).otherwise((F.col("id") % 997).cast("double")).alias("total_emissions"))
    made = made.withColumn("_sum_dec", F.col("total_emissions").cast("decimal(38,10)"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trends.dealt_by_rank(made).write.parquet(str(tmp_path / "dealt"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    dealt = spark.read.parquet(str(tmp_path / "dealt"))
    assert dealt.select("part").distinct().count() > 4
    assert max(r["count"] for r in dealt.groupBy("part").count().collect()) < 1500
    found = trends.ranked(dealt).collect()
    count, ranks, above = Counter(r.total_emissions for r in found), {}, 0
    for total in sorted(count, reverse=True):
        ranks[total], above = above + 1, above + count[total]
    assert len(found) == 4000 and all(r["rank"] == ranks[r.total_emissions] for r in found)


def test_dual_write_audit(spark):
    topic = ['{"organizationId":1,"value":2}'] * 3 + [
        '{"organizationId":1,"value":-0.0}', '{"organizationId":2,"value":7,"timestamp":null}', '{"organizationId":2,"value":7,"timestamp":"x"}',
        '{"organizationId":2,"value":0.1,"x":{"timestamp":1}}', "{organizationId:3,value:5}", "not json", None]
    messages = spark.createDataFrame([(v,) for v in topic], "value string")
    emission = spark.createDataFrame([(1, 2.0), (1, 0.0), (2, 0.1), (2, 0.1), (4, float("nan")), (4, float("nan"))], "organization_id long, value double")
    found = integrity.dual_write_audit(messages, emission).collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 2.0, 3, 1)", "(2, 0.1, 1, 2)", "(3, 5.0, 1, 0)", "(4, nan, 0, 2)"]
    assert integrity.dual_write_audit(messages.limit(0), emission.limit(0)).count() == 0


def test_delivered_load_equals_generated_events(spark):
    """Repeated and failed sends, sends beyond the run, and ids that no consumer accepts."""
    at = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([(1, at, 50, [5, None, 2**40]), (2, at, 30, []), (3, at, None, None)],
                                 "run_id long, requested_at timestamp_ntz, number_of_messages long, organization_ids array<long>")
    log = [(run, seq, at, "failed" if seq % 7 == 0 else None) for run in (1, 2, 3, 9) for seq in range(60)]
    sent = load.delivered_load(runs, spark.createDataFrame(log + log[:20], "run_id long, seq long, sent_at timestamp_ntz, error string"))
    events = load.synthetic_events(runs).where("seq < 60 and seq % 7 <> 0 and organization_id < 100")
    assert Counter((r.organization_id, r.value) for r in sent.collect()) == Counter((r.organization_id, r.value) for r in events.collect())
    assert sent.where("organization_id = 5").count() > 5


def test_fractions_close_to_the_next_integer_are_cut(spark):
    numbers = ["1.99999999999999999", "2147483647.9999999999", "-7.99999999999999999", "0.9999999999999999999e0"]
    rows = spark.createDataFrame([('{"organizationId":%s,"value":1}' % x,) for x in numbers], "value string")
    assert [r.organization_id for r in decode_messages(rows, keep=()).collect()] == [1, 2147483647, -7, 0]
    assert [r[0] for r in rows.select(int_like_field(parse_body(F.col("value")), "organizationId", F.col("value"))).collect()] == [1, 2147483647, -7, 0]
