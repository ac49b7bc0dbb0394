"""Raw events that stand out: unusual values, and the ones that broke a monthly limit.

One organization may hold a third of all events, so neither its values nor
its months are ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbontally.config import run_dir
from carbontally.functions import sums
from carbontally.functions.timefmt import minute_of, month_of
from carbontally.operators.joins import join_dimension

MONTHLY_LIMIT = 10_000
SPREADS = 10
FINITE = "value < double('infinity') and value > double('-infinity')"


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of ``value``, weighted by ``n``, for each ``key``.

    Different values are sorted over the whole cluster. The sizes of the sorted
    parts tell which one or two of them hold a key's middle; only these are ranked.
    """
    path = run_dir(values.sparkSession, "sorted_values")
    values.repartitionByRange(key, value).withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = values.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy(key, "part").agg(F.sum("n").alias("size"))
             .withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "all": F.sum("size").over(Window.partitionBy(key))}))
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = parts.where((F.col("before") < high) & (F.col("before") + F.col("size") >= low))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "part").orderBy(value))
    ranked = dealt.join(middle, [key, "part"]).withColumn("upto", upto)
    holds = lambda rank: (F.col("upto") - F.col("n") < rank) & (F.col("upto") >= rank)
    pair = ranked.groupBy(key).agg(*(F.max(F.when(holds(rank), F.col(value))).alias(name) for name, rank in (("a", low), ("b", high))))
    return pair.select(key, F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") / 2 + F.col("b") / 2).alias("median"))


def usual_values(emission: DataFrame) -> DataFrame:
    """Each organization's median value and its median distance from that, NaN and infinite values left out."""
    key = "organization_id"
    counts = emission.where(FINITE).groupBy(key, "value").agg(F.count("*").alias("n"))
    typical = medians(counts, key, "value").withColumnRenamed("median", "typical_value")
    far = join_dimension(counts, typical, key).withColumn("distance", F.abs(F.col("value") - F.col("typical_value")))
    spread = medians(far.groupBy(key, "distance").agg(F.sum("n").alias("n")), key, "distance")
    return typical.join(spread.withColumnRenamed("median", "spread"), key)


def suspicious_values(emission: DataFrame, usual: DataFrame, factor: float = SPREADS) -> DataFrame:
    """Events more than ``factor`` spreads away from what their organization usually reports.

    NaN and infinite values always are.
    """
    judged = join_dimension(emission.select("id", "organization_id", "timestamp", "value"), usual, "organization_id", "left")
    far = F.abs(F.col("value") - F.col("typical_value")) > F.lit(float(factor)) * F.col("spread")
    return judged.where(~F.expr(FINITE) | far).select("id", "organization_id", "timestamp", "value", "typical_value", "spread")


def exceeds(limit: float, dec: Column, rest: Column) -> Column:
    """Whether a sum in two parts is above ``limit``; its decimals are compared exactly."""
    return sums.exact_sum(dec, F.lit(-limit).cast("decimal(37,10)")).cast("double") + F.coalesce(rest, F.lit(0.0)) > 0


def limit_crossings(emission: DataFrame, limit: float = MONTHLY_LIMIT) -> DataFrame:
    """The event by which each organization's running total of a month first exceeded ``limit``.

    Events are first added up by minute. An event can only be the first above the limit
    if no minute before ended above it and its own minute's positive values reach
    it; only the events of such minutes are put in order.
    """
    month = ["organization_id", "month"]
    events = emission.where(FINITE).select("id", "organization_id", "timestamp", "value", minute_of(F.col("timestamp")).alias("minute"))
    minutes = events.groupBy("organization_id", "minute").agg(
        *sums.sum_parts("value"), *sums.sum_parts(F.greatest("value", F.lit(0.0)), "up"))
    minutes = minutes.withColumn("month", month_of(F.col("minute")))
    in_month = Window.partitionBy(*month)
    so_far = in_month.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    running = minutes.withColumns({prefix + part: F.sum(part).over(window) for part in (sums.DEC, sums.DBL)
                                   for prefix, window in (("before", so_far), ("all", in_month))})
    before, rest_before = F.col("before" + sums.DEC), F.coalesce("before" + sums.DBL, F.lit(0.0))
    over = F.max(exceeds(limit, before, rest_before)).over(in_month.orderBy("minute"))
    up = exceeds(limit, sums.exact_sum(before, F.col("up" + sums.DEC)), rest_before + F.coalesce("up" + sums.DBL, F.lit(0.0)))
    reached = (running.withColumns({"over": over, "reaches": up}).where("reaches and not over")
               .select(*month, "minute", *(p + part for p in ("before", "all") for part in (sums.DEC, sums.DBL))))
    in_order = Window.partitionBy("organization_id", "minute").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, 0)
    dec, rest = (F.sum(part).over(in_order) for part in sums.value_parts(F.col("value")))
    totals = events.join(reached, ["organization_id", "minute"]).withColumns({
        "now" + sums.DEC: sums.exact_sum(before, dec), "now" + sums.DBL: rest_before + F.coalesce(rest, F.lit(0.0))})
    first = totals.where(exceeds(limit, F.col("now" + sums.DEC), F.col("now" + sums.DBL))).groupBy(*month).agg(F.min(F.struct(
        "timestamp", "id", sums.parts_to_double("now").alias("running"), sums.parts_to_double("all").alias("total"))).alias("e"))
    return first.select(*month, F.col("e.id").alias("event_id"), F.col("e.timestamp").alias("crossed_at"),
                        F.col("e.running").alias("running_total"), F.col("e.total").alias("month_total"))


LIMIT_CROSSINGS_SQL = """
WITH finite AS (SELECT *, strftime("timestamp", '%Y-%m') AS month FROM emission WHERE isfinite(value)),
running AS (
  SELECT *, sum(CAST(value AS DECIMAL(38,10))) OVER (PARTITION BY organization_id, month ORDER BY "timestamp", id) AS r,
         sum(CAST(value AS DECIMAL(38,10))) OVER (PARTITION BY organization_id, month) AS t FROM finite),
crossed AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id, month ORDER BY "timestamp", id) AS nth FROM running WHERE r > 10000)
SELECT organization_id, month, id AS event_id, "timestamp" AS crossed_at, CAST(r AS DOUBLE) AS running_total, CAST(t AS DOUBLE) AS month_total
FROM crossed WHERE nth = 1
"""

SUSPICIOUS_VALUES_SQL = """
WITH typical AS (SELECT organization_id, median(value) AS t FROM emission WHERE isfinite(value) GROUP BY 1),
spread AS (
  SELECT organization_id, t, median(abs(value - t)) AS s FROM emission JOIN typical USING (organization_id)
  WHERE isfinite(value) GROUP BY 1, 2)
SELECT id, organization_id, "timestamp", value, t AS typical_value, s AS spread
FROM emission LEFT JOIN spread USING (organization_id) WHERE NOT isfinite(value) OR abs(value - t) > 10 * s
"""
