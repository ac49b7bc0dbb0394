"""Dimension upkeep jobs: seed, delete and rekey organizations.

Each writes the changed tables as new tables under its own run folder and
never over its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.config import run_dir
from carbontally.operators import organizations as O
from carbontally.operators.organization_merge import added_totals, merged_organizations, merges
from carbontally.operators.request_replay import OUTCOME, events_after, organizations_after, replay_requests
from carbontally.schemas import EMISSION, EMISSION_TOTALS, ORGANIZATION
from carbontally.sources.tables import read_table


def seed_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeded = O.seed_organizations(read_table(spark, tables_dir, "organization"),
                                  read_table(spark, tables_dir, "org_requests"))
    target = f"{run_dir(spark, 'seed_organizations')}/organization"
    seeded.write.parquet(target)
    return spark.read.schema(ORGANIZATION).parquet(target)


def organization_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    organization = read_table(spark, tables_dir, "organization")
    outcomes = O.delete_outcomes(organization, read_table(spark, tables_dir, "org_requests"),
                                 read_table(spark, tables_dir, "emission"))
    out = run_dir(spark, "organization_delete")
    outcomes.write.parquet(f"{out}/outcomes")
    judged = spark.read.parquet(f"{out}/outcomes")
    O.apply_deletes(organization, judged).write.parquet(f"{out}/organization")
    return judged


def organization_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply rekey requests to organizations and raw events; totals keep old ids."""
    organization = read_table(spark, tables_dir, "organization")
    decisions = O.rekey_decisions(organization, read_table(spark, tables_dir, "org_requests"))
    out = run_dir(spark, "organization_rekey")
    decisions.write.parquet(f"{out}/decisions")
    judged = spark.read.parquet(f"{out}/decisions")
    O.rekey(organization, judged, "id").write.parquet(f"{out}/organization")
    O.rekey(read_table(spark, tables_dir, "emission"), judged, "organization_id").write.parquet(f"{out}/emission")
    return spark.read.schema(EMISSION).parquet(f"{out}/emission").select("id", "organization_id")


def organization_requests_in_order(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply all admin requests one after another; returns which ones applied.

    Writes ``organization`` and ``emission`` as they stand afterwards under
    ``target``. Stored totals keep their ids, as they refer to no organization.
    """
    requests, organization, emission = (read_table(spark, tables_dir, t) for t in ("org_requests", "organization", "emission"))
    out = target or run_dir(spark, "organization_requests")
    replay_requests(requests, organization, emission).write.parquet(f"{out}/outcome")
    outcome = spark.read.schema(OUTCOME).parquet(f"{out}/outcome")
    organizations_after(organization, requests, outcome).write.parquet(f"{out}/organization")
    events_after(emission, outcome).write.parquet(f"{out}/emission")
    return outcome.where("kind = 'request'").select(F.col("key").alias("request_id"), "applied")


def organization_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge organizations of one name into the oldest id, with their raw events and totals.

    Writes ``merged`` (which id went into which), ``organization``, ``emission`` and
    ``emission_totals`` under ``target`` and reports from them.
    """
    organization, emission, totals = (read_table(spark, tables_dir, t) for t in ("organization", "emission", "emission_totals"))
    out = target or run_dir(spark, "organization_merge")
    merges(organization).write.parquet(f"{out}/merged")
    merged = spark.read.schema("org_id long, new_id long").parquet(f"{out}/merged")
    moves = merged.withColumn("applied", F.lit(True))
    organization.join(merged, F.col("id") == F.col("org_id"), "left_anti").write.parquet(f"{out}/organization")
    O.rekey(emission, moves, "organization_id").write.parquet(f"{out}/emission")
    added_totals(O.rekey(totals, moves, "organization_id")).write.parquet(f"{out}/emission_totals")
    return merged_organizations(spark.read.schema(ORGANIZATION).parquet(f"{out}/organization"), merged,
                                spark.read.schema(EMISSION).parquet(f"{out}/emission"),
                                spark.read.schema(EMISSION_TOTALS).parquet(f"{out}/emission_totals"))
