"""How organizations' monthly totals develop and compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbontally.functions import sums
from carbontally.functions.timefmt import month_of
from carbontally.operators.totals import KEY


def month_number(month) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, so that neighbours differ by one."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_label(number) -> Column:
    year, month = F.floor(number / 12).cast("string"), (number % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def with_history(parts: DataFrame) -> DataFrame:
    """Monthly sum parts with the month before and the year so far.

    Windows are per organization, so each holds one row for each of its months.
    """
    by_month = Window.partitionBy("organization_id").orderBy("month")
    this_year = Window.partitionBy("organization_id", F.substring("month", 1, 4)).orderBy("month")
    so_far = parts.withColumn("total_emissions", sums.parts_to_double()).withColumns({
        "to_" + sums.DEC: F.sum(sums.DEC).over(this_year), "to_" + sums.DBL: F.sum(sums.DBL).over(this_year)})
    follows = month_number(F.col("month")) == F.lag(month_number(F.col("month"))).over(by_month) + 1
    previous = F.when(follows, F.lag("total_emissions").over(by_month))
    return so_far.select(
        *KEY, "total_emissions", sums.DEC, previous.alias("previous_total"), sums.parts_to_double("to_").alias("year_to_date"))


def dealt_by_rank(totals: DataFrame) -> DataFrame:
    """``totals`` sorted over the cluster, largest of each month first, with its ``part``.

    The result must be stored before `ranked` reads it, so that all uses see the same parts.
    """
    order = F.col("month"), F.desc("total_emissions"), F.desc(sums.DEC)
    return totals.repartitionByRange(*order, F.col("organization_id")).withColumn("part", F.spark_partition_id())


def ranked(dealt: DataFrame) -> DataFrame:
    """``rank`` of each total in its month; equal totals share one.

    There are few months, so a window for each would hold all organizations
    in one task. Here each part ranks its own rows, and the sizes of the parts before
    it are added. Equal totals at the edge of a part take the rank they have in the first of their parts.
    """
    value = ("total_emissions", sums.DEC)
    rows = dealt.withColumn("nth", F.rank().over(Window.partitionBy("month", "part").orderBy(*map(F.desc, value))))
    edge = F.struct("nth", *value)
    parts = rows.groupBy("month", "part").agg(F.count("*").alias("n"), F.min(edge).alias("first"), F.max(edge).alias("last"))
    earlier = Window.partitionBy("month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    edges = parts.select("month", "part", "before", F.explode(F.array("first", "last")).alias("e")).select("*", "e.*")
    shared = F.min(F.col("before") + F.col("nth")).over(Window.partitionBy("month", *value))
    firsts = edges.withColumn("first_rank", shared).where("nth = 1").groupBy("month", "part", "before").agg(F.min("first_rank").alias("first_rank"))
    rank = F.when(F.col("nth") == 1, F.col("first_rank")).otherwise(F.col("before") + F.col("nth"))
    return rows.join(firsts, ["month", "part"]).withColumn("rank", rank.cast("int"))


def trend_columns(ranks: DataFrame) -> DataFrame:
    return ranks.select(*KEY, "total_emissions", "previous_total", (F.col("total_emissions") - F.col("previous_total")).alias("change"),
                        "year_to_date", "rank")


def month_gaps(emission: DataFrame) -> DataFrame:
    """Months between an organization's first and last raw event in which it has none.

    Events are first reduced to each organization's months; every stretch
    without events then yields one row for each month.
    """
    months = emission.select("organization_id", month_number(month_of(F.col("timestamp"))).alias("m")).distinct()
    following = F.lead("m").over(Window.partitionBy("organization_id").orderBy("m"))
    gaps = months.withColumn("next", following).where(F.col("next") > F.col("m") + 1)
    missing = gaps.select("organization_id", F.explode(F.sequence(F.col("m") + 1, F.col("next") - 1)).alias("m"))
    return missing.select("organization_id", month_label(F.col("m")).alias("month"))


MONTHLY_TREND_REPORT_SQL = """
WITH t AS (
  SELECT organization_id, date_trunc('month', "timestamp") AS m, sum(CAST(value AS DECIMAL(38,10))) AS s
  FROM emission GROUP BY 1, 2)
SELECT t.organization_id, strftime(t.m, '%Y-%m') AS month, CAST(t.s AS DOUBLE) AS total_emissions,
       CAST(p.s AS DOUBLE) AS previous_total, CAST(t.s AS DOUBLE) - CAST(p.s AS DOUBLE) AS change,
       CAST(sum(t.s) OVER (PARTITION BY t.organization_id, year(t.m) ORDER BY t.m) AS DOUBLE) AS year_to_date,
       CAST(rank() OVER (PARTITION BY t.m ORDER BY t.s DESC) AS INTEGER) AS rank
FROM t LEFT JOIN t p ON p.organization_id = t.organization_id AND p.m = t.m - INTERVAL 1 MONTH
"""

ORGANIZATION_MONTH_GAPS_SQL = """
WITH have AS (SELECT DISTINCT organization_id, date_trunc('month', "timestamp") AS m FROM emission),
span AS (SELECT organization_id, min(m) AS a, max(m) AS b FROM have GROUP BY 1),
every AS (SELECT organization_id, unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM span)
SELECT organization_id, strftime(m, '%Y-%m') AS month FROM every
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.organization_id = every.organization_id AND h.m = every.m)
"""
