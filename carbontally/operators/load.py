"""Load tests: synthetic events per run and reports over the delivery log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbontally.functions.timefmt import floor_rate, iso_utc_millis

DEFAULT_MESSAGES = 100_000
DEFAULT_ORGANIZATIONS = [1, 2, 3]
WAVE = 1_000
# Sequence numbers are generated in chunks of this many per row before the
# final explode, so one huge run is spread over many tasks.
CHUNK = 100_000


def run_parameters(load_runs: DataFrame) -> DataFrame:
    """Each run's message count and organization list with defaults applied."""
    default_ids = F.array(*[F.lit(i).cast("bigint") for i in DEFAULT_ORGANIZATIONS])
    return load_runs.select(
        "run_id", "requested_at",
        F.coalesce(F.col("number_of_messages"), F.lit(DEFAULT_MESSAGES)).cast("bigint").alias("n"),
        F.coalesce(F.col("organization_ids"), default_ids).alias("ids"))


def _hash(run_id, kind: str, seq):
    """First 8 hex digits of md5('run:kind:seq') as an unsigned integer."""
    text = F.concat_ws(":", run_id.cast("string"), F.lit(kind), seq.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def event_fields(run_id, ids, seq) -> list[Column]:
    """Organization and value of a run's event ``seq``; they depend on nothing else."""
    at = F.pmod(_hash(run_id, "org", seq), F.size(ids)) + 1
    return [F.element_at(ids, at.cast("int")).cast("bigint").alias("organization_id"),
            F.pmod(_hash(run_id, "val", seq), F.lit(1000)).cast("bigint").alias("value")]


def synthetic_events(load_runs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every run's events: ``seq`` 0..N-1 with a seeded organization and value.

    Generation is two explodes: a run becomes one row per chunk of sequence
    numbers, the chunk rows are spread over the cluster, and each chunk is
    then expanded where it lands. Values depend only on (run, seq), never on
    partitioning.
    """
    runs = run_parameters(load_runs).filter((F.col("n") > 0) & (F.size("ids") > 0))
    starts = runs.select(
        "run_id", "n", "ids",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(chunk).cast("bigint"))).alias("start"))
    # With a stated count, adaptive execution doesn't merge the few small rows into one task.
    tasks = int(load_runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = starts.repartition(max(tasks, load_runs.sparkSession.sparkContext.defaultParallelism), "run_id", "start")
    seqs = spread.select(
        "run_id", "ids",
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + chunk, F.col("n")) - 1)).alias("seq"))
    return seqs.select("run_id", "seq", *event_fields(F.col("run_id"), F.col("ids"), F.col("seq")))


def synthetic_org_summary(events: DataFrame) -> DataFrame:
    """Events and value sum per run and organization (nulls form a group)."""
    return (events.groupBy("run_id", "organization_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").cast("bigint").alias("value_sum")))


def load_messages(events: DataFrame, sent_at) -> DataFrame:
    """Events as published load-test lines, stamped with the send time."""
    line = F.to_json(F.struct(F.col("organization_id").alias("organizationId"),
                              F.col("value").alias("value"),
                              iso_utc_millis(sent_at).alias("timestamp")), {"ignoreNullFields": "false"})
    return events.select("run_id", "seq", "organization_id", "value",
                         line.alias("message"), sent_at.alias("sent_at"))


def distinct_sends(delivery_log: DataFrame) -> DataFrame:
    """One row per (run, seq) with its success flag and send time.

    Repeated log rows are whole copies, so the send's facts are the same in
    every copy; reducing them with fixed-width aggregates (max of a flag,
    max of a time) keeps the de-duplication a hash aggregate with map-side
    combine instead of a sort.
    """
    return (delivery_log.groupBy("run_id", "seq")
            .agg(F.max(F.col("error").isNull().cast("int")).alias("ok"),
                 F.max("sent_at").alias("sent_at")))


def delivery_summary(load_runs: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Per run: requested, successful and failed sends, start, end and throughput."""
    per_run = (distinct_sends(delivery_log).groupBy("run_id")
               .agg(F.sum("ok").alias("successful"),
                    F.sum(1 - F.col("ok")).alias("failed"),
                    F.max("sent_at").alias("end_time")))
    runs = run_parameters(load_runs).select("run_id", F.col("n").alias("total"),
                                            F.col("requested_at").alias("start_time"))
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "total",
        F.coalesce(F.col("successful"), F.lit(0)).cast("bigint").alias("successful"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
        "start_time", "end_time",
        floor_rate(F.col("successful"), F.col("start_time"), F.col("end_time")).alias("throughput"))


def delivery_errors(delivery_log: DataFrame) -> DataFrame:
    """Failure messages per run with the number of distinct failed sends."""
    failed = delivery_log.filter(F.col("error").isNotNull()).select("run_id", "error", "seq").distinct()
    return failed.groupBy("run_id", "error").agg(F.count(F.lit(1)).alias("count"))


def delivered_load(load_runs: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """``organization_id``, ``value`` and ``sent_at`` of the load-test events that reached the topic.

    An event follows from its run and number, so the log's rows are enough to
    tell what was sent; no run is generated again. Log rows beyond a run's events
    name none. Events that no consumer accepts, without an organization or with one beyond 32 bits, are left out.
    """
    sent = distinct_sends(delivery_log).where("ok = 1")
    runs = run_parameters(load_runs).where(F.size("ids") > 0).select("run_id", "n", "ids")
    events = sent.join(runs, "run_id").where("seq >= 0 and seq < n").select(
        "sent_at", *event_fields(F.col("run_id"), F.col("ids"), F.col("seq")))
    return events.where(F.col("organization_id").between(-2**31, 2**31 - 1))


# Waves per block of the two-level running sums in delivery_progress.
WAVES_PER_BLOCK = 4096


def delivery_progress(load_runs: DataFrame, delivery_log: DataFrame,
                      waves_per_block: int = WAVES_PER_BLOCK) -> DataFrame:
    """Cumulative progress after every wave of 1,000 sends.

    The log is first reduced to one row per (run, wave). The running sums
    are then computed in two levels, so that no single task holds a whole
    run: within fixed blocks of waves (one window per (run, block)), and
    over the block totals of each run (a table ``waves_per_block`` times
    smaller), whose prefix is added back to every wave of the block.
    """
    waves = (distinct_sends(delivery_log)
             .groupBy("run_id", F.floor(F.col("seq") / WAVE).cast("bigint").alias("wave"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("ok").alias("ok"),
                  F.max("sent_at").alias("last_sent"))
             .withColumn("block", F.floor(F.col("wave") / waves_per_block).cast("bigint")))
    inside = Window.partitionBy("run_id", "block").orderBy("wave").rowsBetween(Window.unboundedPreceding, 0)
    running = waves.select(
        "run_id", "block", "wave",
        F.sum("n").over(inside).alias("n_in"),
        F.sum("ok").over(inside).alias("ok_in"),
        F.max("last_sent").over(inside).alias("last_in"))
    before = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (waves.groupBy("run_id", "block")
              .agg(F.sum("n").alias("bn"), F.sum("ok").alias("bok"), F.max("last_sent").alias("blast"))
              .select("run_id", "block",
                      F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("bok").over(before), F.lit(0)).alias("ok_before"),
                      F.max("blast").over(before).alias("last_before")))
    cum = running.join(blocks, ["run_id", "block"]).select(
        "run_id", "wave",
        (F.col("n_in") + F.col("n_before")).alias("processed"),
        (F.col("ok_in") + F.col("ok_before")).alias("successful"),
        F.greatest("last_in", "last_before").alias("last_sent"))
    runs = run_parameters(load_runs).select("run_id", F.col("n").alias("total"), "requested_at")
    joined = cum.join(runs, "run_id", "left")
    return joined.select(
        "run_id", "wave",
        F.col("processed").cast("bigint").alias("processed"),
        "total",
        F.col("successful").cast("bigint").alias("successful"),
        (F.col("processed") - F.col("successful")).cast("bigint").alias("failed"),
        floor_rate(F.col("successful"), F.col("requested_at"), F.col("last_sent")).alias("throughput"))


TOTALS_WITHOUT_LOAD_TESTS_SQL = """
WITH runs AS (
  SELECT run_id, coalesce(number_of_messages, 100000) AS n, coalesce(organization_ids, [1, 2, 3]) AS ids FROM load_runs),
sent AS (SELECT DISTINCT run_id, seq, sent_at FROM delivery_log WHERE error IS NULL),
ev AS (
  SELECT strftime(sent_at, '%Y-%m') AS month,
    ids[(('0x' || substr(md5(run_id::VARCHAR || ':org:' || seq::VARCHAR), 1, 8))::UBIGINT % len(ids))::BIGINT + 1] AS org,
    (('0x' || substr(md5(run_id::VARCHAR || ':val:' || seq::VARCHAR), 1, 8))::UBIGINT % 1000)::BIGINT AS value
  FROM sent JOIN runs USING (run_id) WHERE seq >= 0 AND seq < n AND len(ids) > 0),
l AS (SELECT org AS organization_id, month, sum(value)::DOUBLE AS s FROM ev WHERE org BETWEEN -2147483648 AND 2147483647 GROUP BY 1, 2)
SELECT organization_id, month, coalesce(s, 0) AS load_test_total, coalesce(total_emissions, 0) - coalesce(s, 0) AS total_emissions
FROM emission_totals FULL JOIN l USING (organization_id, month)
"""

SYNTHETIC_ORG_SUMMARY_SQL = """
WITH runs AS (
  SELECT run_id, coalesce(number_of_messages, 100000) AS n,
         coalesce(organization_ids, [1, 2, 3]) AS ids
  FROM load_runs),
ev AS (
  SELECT run_id, seq, ids,
    ('0x' || substr(md5(run_id::VARCHAR || ':org:' || seq::VARCHAR), 1, 8))::UBIGINT AS h_org,
    ('0x' || substr(md5(run_id::VARCHAR || ':val:' || seq::VARCHAR), 1, 8))::UBIGINT AS h_val
  FROM runs, range(0, n) AS t(seq)
  WHERE n > 0 AND len(ids) > 0)
SELECT run_id, CAST(ids[(h_org % len(ids))::BIGINT + 1] AS BIGINT) AS organization_id,
       count(*) AS events, CAST(sum(h_val % 1000) AS BIGINT) AS value_sum
FROM ev GROUP BY 1, 2
"""

DELIVERY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, sent_at, error FROM delivery_log),
agg AS (
  SELECT run_id, count(*) FILTER (WHERE error IS NULL) AS successful,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed, max(sent_at) AS end_time
  FROM d GROUP BY run_id)
SELECT r.run_id, coalesce(r.number_of_messages, 100000) AS total,
       coalesce(a.successful, 0) AS successful, coalesce(a.failed, 0) AS failed,
       r.requested_at AS start_time, a.end_time,
       CASE WHEN date_diff('millisecond', r.requested_at, a.end_time) > 0
            THEN CAST(floor(a.successful / (date_diff('millisecond', r.requested_at, a.end_time) / 1000.0)) AS BIGINT)
       END AS throughput
FROM load_runs r LEFT JOIN agg a ON a.run_id = r.run_id
"""

DELIVERY_ERRORS_SQL = """
SELECT run_id, error, count(*) AS count
FROM (SELECT DISTINCT run_id, seq, sent_at, error FROM delivery_log)
WHERE error IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, sent_at, error FROM delivery_log),
w AS (
  SELECT run_id, seq // 1000 AS wave, count(*) AS n,
         count(*) FILTER (WHERE error IS NULL) AS ok, max(sent_at) AS last_sent
  FROM d GROUP BY 1, 2),
c AS (
  SELECT run_id, wave,
         sum(n) OVER (PARTITION BY run_id ORDER BY wave) AS processed,
         sum(ok) OVER (PARTITION BY run_id ORDER BY wave) AS successful,
         max(last_sent) OVER (PARTITION BY run_id ORDER BY wave) AS last_sent
  FROM w)
SELECT c.run_id, c.wave, CAST(c.processed AS BIGINT) AS processed,
       coalesce(r.number_of_messages, 100000) AS total,
       CAST(c.successful AS BIGINT) AS successful,
       CAST(c.processed - c.successful AS BIGINT) AS failed,
       CASE WHEN date_diff('millisecond', r.requested_at, c.last_sent) > 0
            THEN CAST(floor(c.successful / (date_diff('millisecond', r.requested_at, c.last_sent) / 1000.0)) AS BIGINT)
       END AS throughput
FROM c LEFT JOIN load_runs r ON r.run_id = c.run_id
"""
