"""Reporting and integrity jobs over the raw table and the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.config import run_dir
from carbontally.operators import integrity, organizations, outliers, reports, totals, trends
from carbontally.sinks import files
from carbontally.sources.tables import read_for_parsing, read_table


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: sum of raw values per organization and month, newest first."""
    return totals.monthly_totals(read_table(spark, tables_dir, "emission"))


def latest_events(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.latest_events(read_table(spark, tables_dir, "emission"), n)


def totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.by_month_desc(read_table(spark, tables_dir, "emission_totals"), then_org=False)


def totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.by_month_desc(read_table(spark, tables_dir, "emission_totals"))


def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.events_per_minute(read_table(spark, tables_dir, "emission"))


def latest_minutes(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.latest_minutes(read_table(spark, tables_dir, "emission"), n)


def month_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_stamp(read_table(spark, tables_dir, "emission"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.table_scan(read_table(spark, tables_dir, "emission"))


def totals_partitioned_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the totals with one folder per organization; read the table back."""
    target = target or f"{run_dir(spark, 'totals_partitioned')}/totals"
    files.write_partitioned_totals(read_table(spark, tables_dir, "emission_totals"), target)
    return read_partitioned_totals(spark, target)


def read_partitioned_totals(spark: SparkSession, path: str) -> DataFrame:
    from carbontally.schemas import EMISSION_TOTALS
    return spark.read.schema(EMISSION_TOTALS).parquet(path).select(
        "organization_id", "month", "total_emissions")


def totals_for_org_since(spark: SparkSession, totals_path: str, org_id: int = 1,
                         first_month: str = "2024-01") -> DataFrame:
    """One organization's totals from a month on, from a totals table stored
    with one folder per organization.

    Only the organization's own folder is listed and read (the table root is
    the base path, so ``organization_id`` still comes from the folder name);
    the month bound is pushed into the Parquet scan. An organization without
    a folder has no totals.
    """
    from carbontally.schemas import EMISSION_TOTALS
    folder = f"{totals_path.rstrip('/')}/organization_id={int(org_id)}"
    if not files.exists(spark, folder):
        return spark.createDataFrame([], EMISSION_TOTALS)
    table = (spark.read.schema(EMISSION_TOTALS).option("basePath", totals_path).parquet(folder)
             .select("organization_id", "month", "total_emissions"))
    return totals.totals_for_org_since(table, org_id, first_month)


def additive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the raw table's monthly sums into the stored totals as a new snapshot."""
    merged = totals.additive_merge(read_table(spark, tables_dir, "emission_totals"),
                                   read_table(spark, tables_dir, "emission"))
    target = f"{run_dir(spark, 'additive_merge')}/totals"
    merged.write.mode("errorifexists").parquet(target)
    return read_partitioned_totals(spark, target)


def raw_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.totals_difference(read_table(spark, tables_dir, "emission_totals"),
                                    read_table(spark, tables_dir, "emission"))


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.constraint_check(read_table(spark, tables_dir, "organization"),
                                      read_table(spark, tables_dir, "emission"),
                                      read_table(spark, tables_dir, "emission_totals"))


def orphan_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.orphan_totals(read_table(spark, tables_dir, "emission_totals"),
                                   read_table(spark, tables_dir, "organization"))


def organization_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organization_totals_report(read_table(spark, tables_dir, "emission_totals"),
                                                    read_table(spark, tables_dir, "organization"))


def organization_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organization_emissions(read_table(spark, tables_dir, "emission"),
                                                read_table(spark, tables_dir, "organization"))


def organization_emission_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organization_emission_lists(read_table(spark, tables_dir, "organization"),
                                                     read_table(spark, tables_dir, "emission"))


def organizations_without_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organizations_without_events(read_table(spark, tables_dir, "organization"),
                                                      read_table(spark, tables_dir, "emission"))


def organization_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organization_activity(read_table(spark, tables_dir, "organization"),
                                               read_table(spark, tables_dir, "emission"))


def duplicate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_raw_events(read_table(spark, tables_dir, "emission"))


def organization_emission_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organizations.organization_emission_chunks(read_table(spark, tables_dir, "organization"),
                                                      read_table(spark, tables_dir, "emission"))


def monthly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organization's monthly total, change from the month before, year to date, and rank in the month."""
    parts = totals.monthly_sums(read_table(spark, tables_dir, "emission"))
    path = run_dir(spark, "monthly_trend_report")
    trends.dealt_by_rank(trends.with_history(parts)).write.parquet(path)
    return trends.trend_columns(trends.ranked(spark.read.parquet(path)))


def organization_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an organization's raw events break off, to spot ingest outages."""
    return trends.month_gaps(read_table(spark, tables_dir, "emission"))


def dual_write_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that are more often in the topic than in the raw table, or the other way round."""
    return integrity.dual_write_audit(read_for_parsing(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "emission"))


def limit_crossings(spark: SparkSession, tables_dir: str, limit: float = outliers.MONTHLY_LIMIT) -> DataFrame:
    """When, and by which event, an organization's emissions of a month first exceeded a limit."""
    return outliers.limit_crossings(read_table(spark, tables_dir, "emission"), limit)


def suspicious_values(spark: SparkSession, tables_dir: str, factor: float = outliers.SPREADS) -> DataFrame:
    """Events far from what their organization usually reports, as typing and unit errors are."""
    emission = read_table(spark, tables_dir, "emission")
    path = run_dir(spark, "usual_values")
    outliers.usual_values(emission).write.parquet(path)
    return outliers.suspicious_values(emission, spark.read.parquet(path), factor)
