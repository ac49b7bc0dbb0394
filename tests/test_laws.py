"""Laws and golden cases stated without SQL: checked against brute force or
small hand-made inputs."""

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from carbontally.operators import decode as D
from carbontally.operators import ingest as I
from carbontally.operators import load as L
from carbontally.operators import totals as T
from carbontally.plans import load as load_jobs
from carbontally.sources.tables import read_table
from tests.oracle import compare

TOPIC_SCHEMA = "topic_partition int, msg_offset bigint, published_at timestamp_ntz, value string"


def test_synthetic_events_law(spark):
    runs = spark.createDataFrame([(42, dt.datetime(2024, 1, 1), 100_000, None)],
                                 "run_id bigint, requested_at timestamp_ntz, number_of_messages bigint, "
                                 "organization_ids array<bigint>")
    got = {r.organization_id: (r.events, r.value_sum)
           for r in L.synthetic_org_summary(L.synthetic_events(runs, chunk=7_000)).collect()}
    assert got == {1: (33458, 16790429), 2: (33222, 16585699), 3: (33320, 16573361)}


def test_synthetic_events_brute_force(spark, data_root):
    runs = read_table(spark, f"{data_root}/sf0.001", "load_runs")
    got = {(r.run_id, r.seq): (r.organization_id, r.value) for r in L.synthetic_events(runs, chunk=333).collect()}
    want = {}
    for r in runs.collect():
        n = 100_000 if r.number_of_messages is None else r.number_of_messages
        ids = [1, 2, 3] if r.organization_ids is None else r.organization_ids
        if n <= 0 or not ids:
            continue
        for seq in range(n):
            h = [int(hashlib.md5(f"{r.run_id}:{k}:{seq}".encode()).hexdigest()[:8], 16) for k in ("org", "val")]
            want[(r.run_id, seq)] = (ids[h[0] % len(ids)], h[1] % 1000)
    assert got == want


def test_load_test_publish_lines(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = load_jobs.load_test_publish(spark, tables).collect()
    events = {(r.run_id, r.seq): (r.organization_id, r.value)
              for r in L.synthetic_events(read_table(spark, tables, "load_runs")).collect()}
    assert len(got) == len(events)
    for r in got:
        assert (r.organization_id, r.value) == events[(r.run_id, r.seq)]
        assert r.message.startswith('{"organizationId":%d,"value":%d,"timestamp":"' % (r.organization_id, r.value))
        assert r.message.endswith('Z"}') and len(r.message.split('"timestamp":"')[1]) == len("2024-01-01T00:00:00.000Z") + 2


def test_month_boundary_golden_case(spark):
    # Made-up messages for the test, published either side of a month end.
    msgs = [
        (0, 0, dt.datetime(2024, 1, 31, 23, 59, 58), '{"organizationId":1,"value":50}'),
        (0, 1, dt.datetime(2024, 1, 31, 23, 59, 58), '{"organizationId":1,"value":50}'),
        (0, 2, dt.datetime(2024, 1, 31, 23, 59, 58), '{"organizationId":2,"value":7}'),
        (0, 3, dt.datetime(2024, 1, 31, 23, 59, 59), '{"organizationId":1,"value":-20}'),
        (0, 4, dt.datetime(2024, 1, 31, 23, 59, 59), '{"organizationId":2,"value":-7}'),
        (0, 5, dt.datetime(2024, 1, 31, 23, 59, 59), '{"organizationId":3,"value":0}'),
        (0, 6, dt.datetime(2024, 2, 1, 0, 0, 0),
         '{"organizationId":1,"value":5,"timestamp":"2024-01-15T00:00:00.000Z"}'),
    ]
    topic = spark.createDataFrame(msgs, TOPIC_SCHEMA)
    got = T.by_month_desc(T.totals_view(T.delta_as_parts(D.batch_topic_totals(topic)))).collect()
    assert [tuple(r) for r in got] == [(1, "2024-02", 5.0), (1, "2024-01", 80.0), (2, "2024-01", 0.0),
                                       (3, "2024-01", 0.0)]


def test_fanout_golden_cases(spark):
    # Made-up requests for the test.
    bodies = ['{"organizationId":1,"value":100}', '{"organizationId":"2","value":-5,"x":1}',
              '{"organizationId":0,"value":5}', '{"organizationId":1}', '{"organizationId":4,"value":5}']
    subs = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                 "request_id bigint, received_at timestamp_ntz, body string")
    orgs = spark.createDataFrame([(1, "Acme Corp", dt.datetime(2024, 1, 1)), (2, "EcoTech Solutions", dt.datetime(2024, 1, 1)),
                                  (3, "Green Energy Ltd", dt.datetime(2024, 1, 1))],
                                 "id bigint, name string, created_at timestamp_ntz")
    req = I.ingest_requests(subs, orgs)
    got = {r.request_id: (r.status, r.organization_id, r.value) for r in req.collect()}
    assert got == {0: (200, 1, 100), 1: (200, 2, -5), 2: (400, None, None), 3: (400, None, None),
                   4: (500, None, None)}
    lines = {r.request_id: r.message for r in I.publish_lines(req).collect()}
    assert lines == {0: '{"organizationId":1,"value":100}', 1: '{"organizationId":2,"value":-5}'}
    decoded = D.decode_messages(spark.createDataFrame(
        [(0, k, None, v) for k, v in lines.items()], TOPIC_SCHEMA)).collect()
    assert {(r.organization_id, r.value) for r in decoded} == {(1, 100.0), (2, -5.0)}


def test_status_counts_sum_to_distinct_requests(spark, tables):
    subs = read_table(spark, tables, "submissions")
    counts = I.status_counts(I.ingest_requests(subs, read_table(spark, tables, "organization")))
    assert counts.agg(F.sum("requests")).first()[0] == subs.select("request_id").distinct().count()


def test_merge_laws(spark, tables):
    """Merging A then B equals merging A+B once; an empty delta changes nothing."""
    emission = read_table(spark, tables, "emission")
    stored = read_table(spark, tables, "emission_totals")
    a, b = emission.filter("id % 2 = 0"), emission.filter("id % 2 = 1")
    once = T.additive_merge(stored, emission)
    step = T.additive_merge(T.additive_merge(stored, a), b)
    assert compare([tuple(r) for r in step.collect()], [tuple(r) for r in once.collect()]) == []
    empty = T.additive_merge(stored, emission.limit(0))
    assert compare([tuple(r) for r in empty.collect()], [tuple(r) for r in stored.collect()]) == []


def test_duplicates_counted(spark, tables):
    emission = read_table(spark, tables, "emission")
    got = {(r.organization_id, r.month): r.total_emissions for r in T.monthly_totals(emission).collect()}
    want = Counter()
    for r in emission.collect():
        want[(r.organization_id, r.timestamp.strftime("%Y-%m"))] += Decimal(repr(r.value))
    assert got == {k: float(v) for k, v in want.items()}


def test_time_labels_ignore_session_zone(spark):
    from carbontally.functions.timefmt import iso_utc_millis, millis, minute_of, month_of
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 15, 123456),), (dt.datetime(2024, 11, 3, 1, 30, 59, 999999),),
            (dt.datetime(2024, 1, 31, 23, 59, 59, 999000),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    cols = [month_of(F.col("ts")), minute_of(F.col("ts")), millis(F.col("ts")), iso_utc_millis(F.col("ts"))]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(*cols).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == ("2024-03", dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30, 15, 123000),
                             "2024-03-10T02:30:15.123Z")


def test_emission_chunks_hold_every_event_once(spark, tables):
    from carbontally.operators.organizations import organization_emission_chunks, organization_emission_lists
    orgs, emission = read_table(spark, tables, "organization"), read_table(spark, tables, "emission")
    chunks = organization_emission_chunks(orgs, emission, ids_per_chunk=500)
    flat = chunks.select("id", F.explode("emissions").alias("e")).select("id", "e.id")
    assert flat.count() == emission.count() == flat.distinct().count()
    assert chunks.select(F.max(F.size("emissions"))).first()[0] <= 500
    lists = {r.id: [e.id for e in r.emissions] for r in organization_emission_lists(orgs, emission).collect()}
    joined = {}
    for r in chunks.orderBy("id", "chunk").collect():
        joined.setdefault(r.id, []).extend(e.id for e in r.emissions)
    assert joined == lists


def test_dimension_upkeep_golden_case(spark):
    from carbontally.operators import organizations as O
    # Made-up tables for the test: one organization, one raw event, requests.
    t0 = dt.datetime(2024, 1, 1)
    orgs = spark.createDataFrame([(1, "Renamed", t0)], "id bigint, name string, created_at timestamp_ntz")
    emission = spark.createDataFrame([(100, 1, t0, 5.0)],
                                     "id bigint, organization_id bigint, timestamp timestamp_ntz, value double")
    req_schema = ("request_id bigint, requested_at timestamp_ntz, action string, org_id bigint, "
                  "new_id bigint, name string")
    seeds = spark.createDataFrame([(1, t0, "seed", 1, None, "Acme Corp"), (2, t0, " SEED ", 2, None, "EcoTech Solutions"),
                                   (3, t0, "seed", 3, None, "Green Energy Ltd")], req_schema)
    seeded = O.seed_organizations(orgs, seeds)
    assert sorted(map(tuple, seeded.select("id", "name").collect())) == [
        (1, "Renamed"), (2, "EcoTech Solutions"), (3, "Green Energy Ltd")]
    again = O.seed_organizations(seeded, seeds)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, seeded.collect()))
    deletes = spark.createDataFrame([(4, t0, "delete", 1, None, None), (5, t0, "Delete", 3, None, None)], req_schema)
    outcomes = dict(map(tuple, O.delete_outcomes(seeded, deletes, emission).collect()))
    assert outcomes == {1: "blocked", 3: "deleted"}
    rekeys = spark.createDataFrame([(6, t0, "rekey", 1, 10, None)], req_schema)
    decisions = O.rekey_decisions(seeded, rekeys)
    assert [tuple(r) for r in O.rekey(emission, decisions, "organization_id").select("id", "organization_id").collect()] == [(100, 10)]
    assert sorted(r.id for r in O.rekey(seeded, decisions, "id").collect()) == [2, 3, 10]


def test_progress_blocks_do_not_change_results(spark, tables):
    from tests.oracle import duckdb_rows
    runs, log = read_table(spark, tables, "load_runs"), read_table(spark, tables, "delivery_log")
    _, want = duckdb_rows(tables, L.DELIVERY_PROGRESS_SQL)
    for block in (1, 2, 3, 4096):
        got = [tuple(r) for r in L.delivery_progress(runs, log, waves_per_block=block).collect()]
        assert compare(got, want) == [], block
