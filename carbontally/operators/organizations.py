"""Organization upkeep and the joins between organizations and raw events.

The organization table is a dimension; joins against it are left to Spark's
size-based choice (broadcast below ``spark.sql.autoBroadcastJoinThreshold``,
re-planned at run time by adaptive execution, sort-merge with skew splitting
above it). Where only per-organization facts are needed, raw events are
aggregated per organization before the join, so a hot organization never
forms a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.operators.joins import broadcastable, hot_keys, join_dimension


def action_is(action: str) -> Column:
    """Request action matches ``action`` after trimming white space, any case."""
    cleaned = F.lower(F.regexp_replace(F.col("action"), r"^\s+|\s+$", ""))
    return cleaned == F.lit(action)


def _event_org_ids(emission: DataFrame) -> DataFrame:
    """Distinct organization ids of raw events (partial aggregate, small)."""
    return emission.select(F.col("organization_id").alias("id")).distinct()


def seed_organizations(organization: DataFrame, requests: DataFrame) -> DataFrame:
    """Organization table after applying seed requests.

    Existing organizations are left unchanged. Each absent id gets the name
    and time of its earliest seed request (by time, then request id); seeds
    without a usable name are ignored. Applying the same seeds again changes
    nothing.
    """
    seeds = requests.filter(action_is("seed") & F.col("name").isNotNull()
                            & (F.regexp_replace(F.col("name"), r"^\s+|\s+$", "") != ""))
    first = (seeds.groupBy(F.col("org_id").alias("id"))
             .agg(F.min(F.struct("requested_at", "request_id", "name")).alias("s"))
             .select("id", F.col("s.name").alias("name"), F.col("s.requested_at").alias("created_at")))
    new = first.join(organization.select("id"), "id", "left_anti")
    return organization.select("id", "name", "created_at").unionByName(new)


def delete_outcomes(organization: DataFrame, requests: DataFrame, emission: DataFrame) -> DataFrame:
    """Outcome per requested id: ``absent``, ``blocked`` (events refer to it) or ``deleted``."""
    ids = requests.filter(action_is("delete")).select(F.col("org_id").alias("id")).distinct()
    exists = organization.select("id", F.lit(True).alias("_exists"))
    used = _event_org_ids(emission).withColumn("_used", F.lit(True))
    judged = ids.join(exists, "id", "left").join(used, "id", "left")
    outcome = (F.when(F.col("_exists").isNull(), F.lit("absent"))
               .when(F.col("_used").isNotNull(), F.lit("blocked"))
               .otherwise(F.lit("deleted")))
    return judged.select(F.col("id").alias("org_id"), outcome.alias("outcome"))


def apply_deletes(organization: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Organization table without the ids whose outcome is ``deleted``."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select(F.col("org_id").alias("id"))
    return organization.join(gone, "id", "left_anti")


def rekey_decisions(organization: DataFrame, requests: DataFrame) -> DataFrame:
    """Each rekey request with ``applied`` true or false.

    A request applies when its organization exists, its target id is set and
    free, and neither id is named by any other rekey request in either role.
    """
    rekeys = requests.filter(action_is("rekey")).select("request_id", "org_id", "new_id")
    mentions = (rekeys.select("request_id", F.explode(F.array("org_id", "new_id")).alias("any_id"))
                .filter(F.col("any_id").isNotNull()).distinct()
                .groupBy("any_id").agg(F.count(F.lit(1)).alias("requests")))
    org_ids = organization.select("id")
    src = org_ids.select(F.col("id").alias("org_id"), F.lit(True).alias("_src_exists"))
    dst = org_ids.select(F.col("id").alias("new_id"), F.lit(True).alias("_dst_taken"))
    m_org = mentions.select(F.col("any_id").alias("org_id"), F.col("requests").alias("_n_org"))
    m_new = mentions.select(F.col("any_id").alias("new_id"), F.col("requests").alias("_n_new"))
    judged = (rekeys.join(src, "org_id", "left").join(dst, "new_id", "left")
              .join(m_org, "org_id", "left").join(m_new, "new_id", "left"))
    applied = (F.col("_src_exists").isNotNull() & F.col("new_id").isNotNull()
               & F.col("_dst_taken").isNull()
               & (F.coalesce(F.col("_n_org"), F.lit(0)) <= 1)
               & (F.coalesce(F.col("_n_new"), F.lit(0)) <= 1))
    return judged.select("request_id", "org_id", "new_id", applied.alias("applied"))


def rekey(df: DataFrame, decisions: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by the new id wherever an applied request names it.

    Applied requests name disjoint ids, so each old id maps to one new id. An
    organization with a large share of the rows stays out of the shuffle.
    """
    mapping = decisions.filter("applied").select(F.col("org_id").alias(column), F.col("new_id").alias("_new"))
    joined = join_dimension(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).select(df.columns)


def organization_emissions(emission: DataFrame, organization: DataFrame) -> DataFrame:
    """Each raw event with its organization's name (inner join).

    Organizations holding a large share of events join through a bounded
    broadcast of their own rows (see :func:`join_dimension`).
    """
    orgs = organization.select(F.col("id").alias("organization_id"), "name")
    return join_dimension(emission, orgs, "organization_id", "inner").select(
        "id", "organization_id", "name", "timestamp", "value")


def organization_emission_lists(organization: DataFrame, emission: DataFrame) -> DataFrame:
    """Each organization with its raw events nested as a list in id order.

    Events are gathered per organization first and joined after, so an
    organization without events gets an empty list, not a list holding one
    struct of nulls.
    """
    lists = (emission.groupBy(F.col("organization_id").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("id", "timestamp", "value"))).alias("emissions")))
    empty = F.array().cast("array<struct<id:bigint,timestamp:timestamp_ntz,value:double>>")
    return (organization.select("id", "name").join(lists, "id", "left")
            .select("id", "name", F.coalesce(F.col("emissions"), empty).alias("emissions")))


def organizations_without_events(organization: DataFrame, emission: DataFrame) -> DataFrame:
    """Organizations that no raw event refers to."""
    return organization.select("id", "name").join(_event_org_ids(emission), "id", "left_anti")


def organization_activity(organization: DataFrame, emission: DataFrame) -> DataFrame:
    """Per organization: event count, value sum, first and last event time."""
    from carbontally.functions import sums
    per_org = (emission.groupBy(F.col("organization_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("event_count"), *sums.sum_parts("value"),
                    F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event")))
    joined = organization.select("id", "name").join(per_org, "id", "left")
    return joined.select(
        "id", "name",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        F.coalesce(sums.parts_to_double(), F.lit(0.0)).alias("total_value"),
        "first_event", "last_event")


def organization_totals_report(totals: DataFrame, organization: DataFrame) -> DataFrame:
    """Stored totals with the organization's name, newest month first."""
    orgs = organization.select(F.col("id").alias("organization_id"), "name")
    return (totals.join(orgs, "organization_id", "left")
            .select("organization_id", "name", "month", "total_emissions")
            .orderBy(F.desc("month"), F.asc("organization_id")))


ORGANIZATION_EMISSIONS_SQL = """
SELECT e.id, e.organization_id, o.name, e."timestamp", e.value
FROM emission e JOIN organization o ON o.id = e.organization_id
"""

ORGANIZATIONS_WITHOUT_EVENTS_SQL = """
SELECT o.id, o.name FROM organization o
WHERE NOT EXISTS (SELECT 1 FROM emission e WHERE e.organization_id = o.id)
"""

ORGANIZATION_ACTIVITY_SQL = """
SELECT o.id, o.name, coalesce(a.n, 0) AS event_count, coalesce(a.s, 0) AS total_value,
       a.first_event, a.last_event
FROM organization o LEFT JOIN (
  SELECT organization_id, count(*) AS n, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS s,
         min("timestamp") AS first_event, max("timestamp") AS last_event
  FROM emission GROUP BY 1) a ON a.organization_id = o.id
"""

ORGANIZATION_TOTALS_REPORT_SQL = """
SELECT t.organization_id, o.name, t.month, t.total_emissions
FROM emission_totals t LEFT JOIN organization o ON o.id = t.organization_id
ORDER BY t.month DESC, t.organization_id
"""

SEED_ORGANIZATIONS_SQL = """
WITH seeds AS (
  SELECT org_id, name, requested_at,
         row_number() OVER (PARTITION BY org_id ORDER BY requested_at, request_id) AS rn
  FROM org_requests
  WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'seed'
    AND name IS NOT NULL AND regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> '')
SELECT id, name, created_at FROM organization
UNION ALL
SELECT s.org_id, s.name, s.requested_at FROM seeds s
WHERE s.rn = 1 AND NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = s.org_id)
"""

ORGANIZATION_DELETE_SQL = """
SELECT DISTINCT r.org_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = r.org_id) THEN 'absent'
            WHEN EXISTS (SELECT 1 FROM emission e WHERE e.organization_id = r.org_id) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM org_requests r
WHERE lower(regexp_replace(r.action, '^\\s+|\\s+$', '', 'g')) = 'delete'
"""

ORGANIZATION_REKEY_SQL = """
WITH rk AS (
  SELECT request_id, org_id, new_id FROM org_requests
  WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'rekey'),
mention AS (
  SELECT any_id, count(DISTINCT request_id) AS n FROM (
    SELECT request_id, org_id AS any_id FROM rk UNION ALL
    SELECT request_id, new_id FROM rk WHERE new_id IS NOT NULL) GROUP BY any_id),
applied AS (
  SELECT rk.org_id, rk.new_id FROM rk
  WHERE EXISTS (SELECT 1 FROM organization o WHERE o.id = rk.org_id)
    AND rk.new_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = rk.new_id)
    AND (SELECT n FROM mention WHERE any_id = rk.org_id) <= 1
    AND (SELECT n FROM mention WHERE any_id = rk.new_id) <= 1)
SELECT e.id, coalesce(a.new_id, e.organization_id) AS organization_id
FROM emission e LEFT JOIN applied a ON a.org_id = e.organization_id
"""


EVENTS_PER_CHUNK = 100_000


def organization_emission_chunks(organization: DataFrame, emission: DataFrame,
                                 ids_per_chunk: int = EVENTS_PER_CHUNK) -> DataFrame:
    """Each organization's raw events nested in bounded chunks.

    Events are grouped by (organization, id range of ``ids_per_chunk``): ids
    are unique, so no chunk holds more than that many events, however many
    an organization has, and a hot organization is spread over many groups
    and tasks. The names join the chunks, not the other way round, so that the
    chunks of a hot organization stay apart. Chunks list events in id order; an
    organization without events gets one row with chunk null and an empty list.
    """
    chunks = (emission.groupBy(F.col("organization_id").alias("id"),
                               F.floor(F.col("id") / ids_per_chunk).cast("bigint").alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("id", "timestamp", "value"))).alias("emissions")))
    empty = F.array().cast("array<struct<id:bigint,timestamp:timestamp_ntz,value:double>>")
    names = organization.select("id", "name")
    hot = [] if broadcastable(names) else hot_keys(emission, "organization_id")
    named = join_dimension(chunks, names, "id", "inner", hot=hot).select("id", "name", "chunk", "emissions")
    return named.unionByName(organizations_without_events(organization, emission).select(
        "id", "name", F.lit(None).cast("bigint").alias("chunk"), empty.alias("emissions")))
