"""Constraint checks the stored tables declare but files cannot enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions.json_fields import has_field
from carbontally.operators.decode import decode_messages

# The declared constraints: not-null columns, primary keys and the one
# foreign key (raw events -> organizations). Totals have no foreign key.
NOT_NULL = {
    "organization": ["id", "name", "created_at"],
    "emission": ["id", "organization_id", "timestamp", "value"],
    "emission_totals": ["organization_id", "month", "total_emissions"],
}
PRIMARY_KEY = {
    "organization": ["id"],
    "emission": ["id"],
    "emission_totals": ["organization_id", "month"],
}


def _null_counts(name: str, df: DataFrame) -> DataFrame:
    """One row per column with its null count, from a single scan."""
    cols = NOT_NULL[name]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, count)").select(
        F.lit(name).alias("table_name"), "column_name",
        F.lit("null").alias("violation"), F.col("count").cast("bigint"))


def _duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    """Distinct key values that occur more than once."""
    key = PRIMARY_KEY[name]
    dup = (df.groupBy(*key).count().filter(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("count")))
    return dup.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
                      F.lit("duplicate_key").alias("violation"), F.col("count").cast("bigint"))


def _orphans(emission: DataFrame, organization: DataFrame) -> DataFrame:
    """Raw rows whose organization does not exist.

    Rows are first counted per organization id (map-side combine), so the
    anti-join sees one row per id instead of one per event; a hot
    organization never becomes a skewed join partition.
    """
    per_org = emission.groupBy("organization_id").agg(F.count(F.lit(1)).alias("n"))
    # A left join plus a null test, not an anti-join: the optimizer would
    # push an anti-join below the aggregate and join every raw row.
    known = organization.select(F.col("id").alias("organization_id"), F.lit(True).alias("_known"))
    orphan = per_org.join(known, "organization_id", "left").filter(F.col("_known").isNull())
    return orphan.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count")).select(
        F.lit("emission").alias("table_name"), F.lit("organization_id").alias("column_name"),
        F.lit("orphan").alias("violation"), "count")


def constraint_check(organization: DataFrame, emission: DataFrame, totals: DataFrame) -> DataFrame:
    """Violation counts for the fixed list of 14 declared constraints."""
    tables = {"organization": organization, "emission": emission, "emission_totals": totals}
    parts = []
    for name, df in tables.items():
        parts.append(_null_counts(name, df))
        parts.append(_duplicate_keys(name, df))
    parts.append(_orphans(emission, organization))
    return reduce(DataFrame.unionByName, parts)


def orphan_totals(totals: DataFrame, organization: DataFrame) -> DataFrame:
    """Stored totals whose organization does not exist."""
    return totals.join(organization.select(F.col("id").alias("organization_id")),
                       "organization_id", "left_anti")


CONSTRAINT_CHECK_SQL = """
SELECT 'organization' AS table_name, 'id' AS column_name, 'null' AS violation, count(*) FILTER (WHERE id IS NULL) AS count FROM organization
UNION ALL SELECT 'organization', 'name', 'null', count(*) FILTER (WHERE name IS NULL) FROM organization
UNION ALL SELECT 'organization', 'created_at', 'null', count(*) FILTER (WHERE created_at IS NULL) FROM organization
UNION ALL SELECT 'emission', 'id', 'null', count(*) FILTER (WHERE id IS NULL) FROM emission
UNION ALL SELECT 'emission', 'organization_id', 'null', count(*) FILTER (WHERE organization_id IS NULL) FROM emission
UNION ALL SELECT 'emission', 'timestamp', 'null', count(*) FILTER (WHERE "timestamp" IS NULL) FROM emission
UNION ALL SELECT 'emission', 'value', 'null', count(*) FILTER (WHERE value IS NULL) FROM emission
UNION ALL SELECT 'emission_totals', 'organization_id', 'null', count(*) FILTER (WHERE organization_id IS NULL) FROM emission_totals
UNION ALL SELECT 'emission_totals', 'month', 'null', count(*) FILTER (WHERE month IS NULL) FROM emission_totals
UNION ALL SELECT 'emission_totals', 'total_emissions', 'null', count(*) FILTER (WHERE total_emissions IS NULL) FROM emission_totals
UNION ALL SELECT 'organization', 'id', 'duplicate_key', (SELECT count(*) FROM (SELECT id FROM organization GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'emission', 'id', 'duplicate_key', (SELECT count(*) FROM (SELECT id FROM emission GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'emission_totals', 'organization_id,month', 'duplicate_key', (SELECT count(*) FROM (SELECT organization_id, month FROM emission_totals GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'emission', 'organization_id', 'orphan', (SELECT count(*) FROM emission e WHERE NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = e.organization_id))
"""

ORPHAN_TOTALS_SQL = """
SELECT t.organization_id, t.month, t.total_emissions FROM emission_totals t
WHERE NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = t.organization_id)
"""


def dual_write_audit(messages: DataFrame, emission: DataFrame) -> DataFrame:
    """(organization, value) pairs that the topic and the raw table hold unequally often.

    Ingest writes each event to both without a common id or clock, so events
    are compared as multisets. Messages with a ``timestamp`` field, even a null
    one, come from load tests, which skip the raw table. Both sides are counted in one aggregate, which
    combines in each task first; grouping treats -0 as 0 and NaN as equal to itself.
    """
    decoded = decode_messages(messages.withColumn("message", F.col("value")), keep=("message",))
    published = decoded.where(F.col("accepted") & F.col("payload_timestamp").isNull() & ~has_field("message", "timestamp"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = published.select(F.col("organization_id").cast("bigint").alias("organization_id"), "value", one.alias("p"), none.alias("s")).unionByName(
        emission.select("organization_id", "value", none.alias("p"), one.alias("s")))
    return both.groupBy("organization_id", "value").agg(F.sum("p").alias("published"), F.sum("s").alias("stored")).where("published <> stored")
