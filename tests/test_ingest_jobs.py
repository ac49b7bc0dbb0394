"""Ingest jobs against plain-Python statements of their results."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

from carbontally.config import run_dir
from carbontally.operators.ingest import ingest_requests
from carbontally.plans import ingest as ingest_jobs
from carbontally.plans.organizations import seed_organizations
from carbontally.sinks import files
from carbontally.sources.tables import read_table
from tests import plain_decoders as ref
from tests.oracle import compare


def _expected_requests(spark, tables):
    orgs = {r.id for r in read_table(spark, tables, "organization").select("id").collect()}
    out = {}
    for r in read_table(spark, tables, "submissions").collect():
        org, val, valid = ref.validate(r.body)
        status = 400 if not valid else (500 if org not in orgs else 200)
        out[r.request_id] = (status, org if status == 200 else None, val if status == 200 else None, r.received_at)
    return out


def test_submission_ingest_brute_force(spark, tables):
    want = _expected_requests(spark, tables)
    got = {r.request_id: (r.status, r.organization_id, r.value)
           for r in ingest_jobs.submission_ingest(spark, tables).collect()}
    assert got == {k: v[:3] for k, v in want.items()}


def test_submission_monthly_totals_brute_force(spark, tables):
    sums, counts = defaultdict(int), defaultdict(int)
    for status, org, val, received in _expected_requests(spark, tables).values():
        if status == 200:
            key = (org, received.strftime("%Y-%m"))
            sums[key] += val
            counts[key] += 1
    got = [tuple(r) for r in ingest_jobs.submission_monthly_totals(spark, tables).collect()]
    assert compare(got, [(k[0], k[1], float(v), counts[k]) for k, v in sums.items()]) == []


def test_raw_append_law(spark, tables):
    stored = read_table(spark, tables, "emission")
    top = stored.agg({"id": "max"}).first()[0]
    after = ingest_jobs.raw_append(spark, tables)
    added = after.filter(f"id > {top}")
    ok = sum(1 for v in _expected_requests(spark, tables).values() if v[0] == 200)
    assert after.count() == stored.count() + ok
    assert added.count() == ok and added.select("id").distinct().count() == ok
    assert after.exceptAll(added).exceptAll(stored).count() == 0


def test_publish_json_round_trip(spark, tables):
    want = {k: v for k, v in _expected_requests(spark, tables).items() if v[0] == 200}
    lines = {r.request_id: r.message for r in ingest_jobs.publish_json(spark, tables).collect()}
    assert set(lines) == set(want)
    for rid, line in lines.items():
        assert line == '{"organizationId":%d,"value":%d}' % (want[rid][1], want[rid][2])
        assert ref.decode(line) == (want[rid][1], float(want[rid][2]))


def test_submission_scan_round_trip(spark, tables):
    got = {r.request_id: (r.organizationId, r.value) for r in ingest_jobs.submission_scan(spark, tables).collect()}
    for r in read_table(spark, tables, "submissions").collect():
        obj = ref.strict_object(r.body)
        org_text, val_text = got[r.request_id]
        if obj is None:
            assert (org_text, val_text) == (None, None)
            continue
        for text, key in ((org_text, "organizationId"), (val_text, "value")):
            if key not in obj:
                assert text is None
            else:
                assert json.loads(text, parse_float=Decimal) == obj[key]


def test_retry_after_seeding(spark, data_root):
    """First ingest, seeding and retry together equal one ingest after the seeding."""
    tables = f"{data_root}/sf0.001"
    target = ingest_jobs.run_ingest(spark, tables)
    first = {r.request_id: r.status for r in ingest_jobs.read_requests(spark, target).collect()}
    seeded = seed_organizations(spark, tables)
    known = {r.id for r in seeded.collect()}
    bodies = {r.request_id: ref.validate(r.body)[:2] for r in read_table(spark, tables, "submissions").collect()}
    retried = {r.request_id: tuple(r)[1:] for r in ingest_jobs.retry_rejected(spark, target, seeded).collect()}
    assert retried == {i: (200 if bodies[i][0] in known else 500, *bodies[i]) for i, status in first.items() if status == 500}
    assert {r[0] for r in retried.values()} == {200, 500}
    held = Counter(map(tuple, ingest_jobs.output_entries(spark, target).where("output <> 'rejects'").collect()))
    late = ingest_jobs.IngestTarget(run_dir(spark, "test_late"))
    requests = ingest_requests(read_table(spark, tables, "submissions"), seeded)
    ingest_jobs.write_ingest_batch(spark, requests, late, 0, 10**9)
    assert held == Counter(map(tuple, ingest_jobs.output_entries(spark, late).where("output <> 'rejects'").collect()))
    latest = {r.request_id: r.status for r in ingest_jobs.read_requests(spark, target).collect()}
    assert latest == {r.request_id: r.status for r in ingest_jobs.read_requests(spark, late).collect()}
    left = spark.read.parquet(list(files.committed_attempts(spark, target.open_rejects).values())[-1])
    assert sorted(r.request_id for r in left.collect()) == sorted(i for i, status in latest.items() if status != 200)
    again = ingest_jobs.retry_rejected(spark, target, seeded)
    assert {r.status for r in again.collect()} == {500}
    assert held == Counter(map(tuple, ingest_jobs.output_entries(spark, target).where("output <> 'rejects'").collect()))
