"""Physical plans and row order: the properties the jobs are built for."""

import pytest
from carbontally.plans import reports as report_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sorted_reports_come_back_in_order(spark, tables):
    rows = report_jobs.monthly_totals(spark, tables).collect()
    keys = [(r.month, -r.organization_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    rows = report_jobs.totals_report(spark, tables).collect()
    keys = [(r.month, -r.organization_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    months = [r.month for r in report_jobs.totals_by_month(spark, tables).collect()]
    assert months == sorted(months, reverse=True)
    rows = report_jobs.organization_totals_report(spark, tables).collect()
    keys = [(r.month, -r.organization_id) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_top_n_reports(spark, tables):
    df = report_jobs.latest_events(spark, tables)
    assert "TakeOrderedAndProject" in plan_of(df)
    rows = df.collect()
    keys = [(r.timestamp, r.id) for r in rows]
    assert len(rows) == 5 and keys == sorted(keys, reverse=True)
    df = report_jobs.latest_minutes(spark, tables)
    assert "TakeOrderedAndProject" in plan_of(df)
    minutes = [r.minute for r in df.collect()]
    assert len(minutes) == 5 and minutes == sorted(minutes, reverse=True)


def test_totals_aggregate_partially_before_the_shuffle(spark, tables):
    plan = plan_of(report_jobs.monthly_totals(spark, tables))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(report_jobs.events_per_minute(spark, tables))
    assert "ReadSchema: struct<timestamp:timestamp_ntz>" in plan
