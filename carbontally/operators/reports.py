"""Reporting queries over the raw event table and the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions.timefmt import minute_of, month_of


def latest_events(emission: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest raw events; among equal times the larger id first.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those reach the final merge.
    """
    return (emission.select("id", "organization_id", "timestamp", "value")
            .orderBy(F.desc("timestamp"), F.desc("id")).limit(n))


def events_per_minute(emission: DataFrame) -> DataFrame:
    """Raw events per clock minute; minutes without rows have no row."""
    return (emission.select(minute_of(F.col("timestamp")).alias("minute"))
            .groupBy("minute").agg(F.count(F.lit(1)).alias("count")))


def latest_minutes(emission: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent minutes that hold raw events, newest first."""
    return events_per_minute(emission).orderBy(F.desc("minute")).limit(n)


def month_stamp(emission: DataFrame) -> DataFrame:
    """Each raw event's id with its calendar month as ``yyyy-MM`` text."""
    return emission.select("id", month_of(F.col("timestamp")).alias("month"))


def table_scan(emission: DataFrame) -> DataFrame:
    """Every row and column of the raw table, as stored."""
    return emission.select("id", "organization_id", "timestamp", "value")


LATEST_EVENTS_SQL = """
SELECT id, organization_id, "timestamp", value FROM emission
ORDER BY "timestamp" DESC, id DESC LIMIT 5
"""

EVENTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS count
FROM emission GROUP BY 1
"""

LATEST_MINUTES_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS count
FROM emission GROUP BY 1 ORDER BY minute DESC LIMIT 5
"""

MONTH_STAMP_SQL = """
SELECT id, strftime("timestamp", '%Y-%m') AS month FROM emission
"""

TABLE_SCAN_SQL = """
SELECT id, organization_id, "timestamp", value FROM emission
"""

TOTALS_BY_MONTH_SQL = """
SELECT organization_id, month, total_emissions FROM emission_totals ORDER BY month DESC
"""

TOTALS_REPORT_SQL = """
SELECT organization_id, month, total_emissions FROM emission_totals
ORDER BY month DESC, organization_id
"""

TOTALS_FOR_ORG_SINCE_SQL = """
SELECT organization_id, month, total_emissions FROM emission_totals
WHERE organization_id = 1 AND month >= '2024-01'
"""


def duplicate_raw_events(emission: DataFrame) -> DataFrame:
    """Raw events that repeat an earlier event's organization, time and value
    under a new id, as a client retry against a non-idempotent endpoint
    leaves them: one row per repeat, with the id of the first occurrence.

    Grouping by the full (organization, time, value) key spreads even a hot
    organization over many groups; each group is small, so the per-group
    minimum id is a plain aggregate, then a join on the same key.
    """
    key = ["organization_id", "timestamp", "value"]
    first = (emission.groupBy(*key)
             .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1).drop("n"))
    return (emission.join(first, key, "inner")
            .filter(F.col("id") != F.col("first_id"))
            .select("id", "first_id", "organization_id", "timestamp", "value"))


DUPLICATE_RAW_EVENTS_SQL = """
SELECT e.id, f.first_id, e.organization_id, e."timestamp", e.value
FROM emission e JOIN (
  SELECT organization_id, "timestamp", value, min(id) AS first_id FROM emission
  GROUP BY 1, 2, 3 HAVING count(*) > 1) f
  ON e.organization_id = f.organization_id AND e."timestamp" = f."timestamp" AND e.value = f.value
WHERE e.id <> f.first_id
"""
