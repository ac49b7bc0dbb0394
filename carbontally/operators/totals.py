"""Monthly totals: the per-organization, per-month sum, and the additive merge.

Totals are kept in two parts so that adding batches is exact: ``base_total``,
the stored double a table already held, and the exact sum parts of every
value added since (see :mod:`carbontally.functions.sums`). The double
``total_emissions`` is derived only when a result is shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.functions import sums
from carbontally.functions.timefmt import month_of

KEY = ["organization_id", "month"]


def monthly_sums(events: DataFrame, org: str = "organization_id", clock: str = "timestamp",
                 value: str = "value") -> DataFrame:
    """Sum parts per (organization, month of ``clock``).

    Every input row counts, repeated rows included. The aggregate is a
    partial (map-side) plus final hash aggregate, so a hot organization costs
    one partial row per task, not a skewed shuffle.
    """
    return (events
            .select(F.col(org).cast("bigint").alias("organization_id"),
                    month_of(F.col(clock)).alias("month"),
                    F.col(value).alias("_v"))
            .groupBy(*KEY)
            .agg(*sums.sum_parts("_v")))


def with_total(parts: DataFrame) -> DataFrame:
    """Attach ``total_emissions`` = base total + exact delta, as a double."""
    base = F.col("base_total") if "base_total" in parts.columns else F.lit(None).cast("double")
    delta = sums.parts_to_double()
    return parts.withColumn(
        "total_emissions",
        F.coalesce(base, F.lit(0.0)) + F.coalesce(delta, F.lit(0.0)))


def monthly_totals(emission: DataFrame) -> DataFrame:
    """Sum of value per organization and calendar month, newest month first.

    A group whose values cancel keeps its zero row. The result is sorted by
    month descending, then organization ascending.
    """
    return (with_total(monthly_sums(emission))
            .select(*KEY, "total_emissions")
            .orderBy(F.desc("month"), F.asc("organization_id")))


def stored_as_parts(stored: DataFrame) -> DataFrame:
    """Stored totals as the snapshot layout: the double kept as the base."""
    return stored.select(
        F.col("organization_id").cast("bigint").alias("organization_id"),
        F.col("month"),
        F.col("total_emissions").alias("base_total"),
        F.lit(None).cast("decimal(38,10)").alias(sums.DEC),
        F.lit(None).cast("double").alias(sums.DBL))


def delta_as_parts(delta: DataFrame) -> DataFrame:
    """Monthly sum parts as the snapshot layout, with no base total."""
    return delta.select(*KEY, F.lit(None).cast("double").alias("base_total"), sums.DEC, sums.DBL)


def merge_parts(*frames: DataFrame) -> DataFrame:
    """Fold snapshots and deltas: one row per key, bases and parts added.

    A union followed by one aggregate (with map-side combine) computes the
    same as a full outer join with ``coalesce(old, 0) + coalesce(new, 0)``,
    but shuffles each side once and never joins on a skewed key.
    """
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy(*KEY).agg(
        F.sum("base_total").alias("base_total"), *sums.add_parts())


def additive_merge(stored: DataFrame, delta_events: DataFrame) -> DataFrame:
    """Stored totals plus the monthly sums of ``delta_events``.

    Keys only in stored keep their total, keys only in the delta take the
    delta, keys in both get the sum.
    """
    merged = merge_parts(stored_as_parts(stored), delta_as_parts(monthly_sums(delta_events)))
    return with_total(merged).select(*KEY, "total_emissions")


def totals_view(parts: DataFrame) -> DataFrame:
    """The three public columns of a snapshot-layout frame."""
    return with_total(parts).select(*KEY, "total_emissions")


def by_month_desc(totals: DataFrame, then_org: bool = True) -> DataFrame:
    cols: list[Column] = [F.desc("month")]
    if then_org:
        cols.append(F.asc("organization_id"))
    return totals.orderBy(*cols)


def totals_for_org_since(totals: DataFrame, org_id: int = 1, first_month: str = "2024-01") -> DataFrame:
    """One organization's totals from ``first_month`` on, inclusive.

    On a table partitioned by organization the equality becomes a partition
    filter and the month bound a pushed Parquet filter.
    """
    return totals.filter((F.col("organization_id") == F.lit(org_id))
                         & (F.col("month") >= F.lit(first_month)))


def totals_difference(stored: DataFrame, emission: DataFrame) -> DataFrame:
    """Stored totals next to the raw table's monthly sums, with the gap."""
    raw = (monthly_sums(emission)
           .select(*KEY, F.lit(None).cast("double").alias("stored_total"), sums.DEC, sums.DBL))
    st = stored.select(F.col("organization_id").cast("bigint").alias("organization_id"), "month",
                       F.col("total_emissions").alias("stored_total"),
                       F.lit(None).cast("decimal(38,10)").alias(sums.DEC),
                       F.lit(None).cast("double").alias(sums.DBL))
    merged = raw.unionByName(st).groupBy(*KEY).agg(
        F.sum("stored_total").alias("stored_total"), *sums.add_parts())
    raw_total = sums.parts_to_double()
    return merged.select(
        *KEY,
        raw_total.alias("raw_total"),
        F.col("stored_total"),
        (F.coalesce(F.col("stored_total"), F.lit(0.0)) - F.coalesce(raw_total, F.lit(0.0))).alias("difference"))


def without_values(stored: DataFrame, values: DataFrame, clock: str) -> DataFrame:
    """Stored totals less the monthly sums of ``values``, which are shown as ``load_test_total``."""
    merged = merge_parts(stored_as_parts(stored), delta_as_parts(monthly_sums(values, clock=clock)))
    taken = F.coalesce(sums.parts_to_double(), F.lit(0.0))
    return merged.select(*KEY, taken.alias("load_test_total"), (F.coalesce("base_total", F.lit(0.0)) - taken).alias("total_emissions"))


MONTHLY_TOTALS_SQL = """
SELECT organization_id,
       strftime("timestamp", '%Y-%m') AS month,
       CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS total_emissions
FROM emission
GROUP BY 1, 2
ORDER BY month DESC, organization_id
"""

ADDITIVE_MERGE_SQL = """
WITH delta AS (
  SELECT organization_id, strftime("timestamp", '%Y-%m') AS month,
         sum(CAST(value AS DECIMAL(38,10))) AS d
  FROM emission GROUP BY 1, 2)
SELECT coalesce(s.organization_id, d.organization_id) AS organization_id,
       coalesce(s.month, d.month) AS month,
       coalesce(s.total_emissions, 0) + coalesce(CAST(d.d AS DOUBLE), 0) AS total_emissions
FROM emission_totals s FULL OUTER JOIN delta d
  ON s.organization_id = d.organization_id AND s.month = d.month
"""

RAW_TOTALS_RECONCILIATION_SQL = """
WITH raw AS (
  SELECT organization_id, strftime("timestamp", '%Y-%m') AS month,
         CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS raw_total
  FROM emission GROUP BY 1, 2)
SELECT coalesce(s.organization_id, r.organization_id) AS organization_id,
       coalesce(s.month, r.month) AS month,
       r.raw_total,
       s.total_emissions AS stored_total,
       coalesce(s.total_emissions, 0) - coalesce(r.raw_total, 0) AS difference
FROM emission_totals s FULL OUTER JOIN raw r
  ON s.organization_id = r.organization_id AND s.month = r.month
"""
