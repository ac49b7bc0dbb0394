"""Each job that has an SQL statement of its result equals that SQL run by DuckDB on the same tables."""

import pytest

from carbontally.operators import decode, load, organizations, reports, totals
from carbontally.plans import reports as report_jobs
from tests.oracle import compare, duckdb_rows


def test_org_lookup_reads_one_partition(spark, tables):
    path = f"{tables_tmp(spark)}/totals"
    report_jobs.totals_partitioned_write(spark, tables, target=path)
    df = report_jobs.totals_for_org_since(spark, path, 1, "2024-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "organization_id=1]" in plan or "organization_id=1," in plan
    assert "organization_id=2" not in plan
    assert "PushedFilters: [IsNotNull(month), GreaterThanOrEqual(month,2024-01)]" in plan
    assert report_jobs.totals_for_org_since(spark, path, 4, "2024-01").count() == 0
    _, want = duckdb_rows(tables, reports.TOTALS_FOR_ORG_SINCE_SQL)
    assert compare([tuple(r) for r in df.collect()], want) == []


def tables_tmp(spark):
    from carbontally.config import run_dir
    return run_dir(spark, "test_lookup")


def test_hot_keys_join_equals_plain_join(spark):
    from carbontally.operators.joins import hot_keys, join_dimension
    # Made-up events: key 1 holds 60% of the rows, key None a few, key 9 has no dimension row.
    fact = spark.createDataFrame([(i, 1 if i % 5 < 3 else (None if i % 50 == 3 else i % 11)) for i in range(2000)],
                                 "id bigint, k bigint")
    dim = spark.createDataFrame([(k, f"name {k}") for k in range(9)], "k bigint, name string")
    hot = hot_keys(fact, "k", 0.05)
    assert hot[0] == 1
    for how in ("inner", "left"):
        got = sorted(map(tuple, join_dimension(fact, dim, "k", how, hot=hot).collect()), key=repr)
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        assert got == want, how


def test_split_engages_only_for_large_dimensions(spark, tables):
    from carbontally.operators.joins import broadcastable
    from carbontally.sources.tables import read_table
    assert broadcastable(read_table(spark, tables, "organization"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert not broadcastable(read_table(spark, tables, "organization"))
        got = [tuple(r) for r in report_jobs.organization_emissions(spark, tables).collect()]
        plan = report_jobs.organization_emissions(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    _, want = duckdb_rows(tables, organizations.ORGANIZATION_EMISSIONS_SQL)
    assert compare(got, want) == []
    assert "element_at" in plan


def test_sampled_hot_keys_find_the_big_keys(spark):
    from carbontally.operators.joins import sampled_hot_keys
    # Made-up rows for the test: key 1 holds half of them.
    raw = spark.range(200_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 1 ELSE id END AS k")
    assert sampled_hot_keys(raw, lambda df: df, "k", 0.01) == [1]
