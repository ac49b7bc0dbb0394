"""Events that stand out, late messages and merged organizations, against plain versions on made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import median

from carbontally.config import run_dir
from carbontally.operators import outliers
from carbontally.operators.decode import late_messages
from carbontally.plans.organizations import organization_merge
from carbontally.schemas import EMISSION, EMISSION_TOTALS, ORGANIZATION

START = dt.datetime(2024, 1, 30)


def made_up_events(seed, n):
    """Half of all events are of organization 1; times repeat and some values aren't finite."""
    pick = random.Random(seed)
    for i in range(n):
        value = pick.choice([pick.randrange(-40, 90), pick.random() * 10, 0.1, -0.0, 25.0, pick.choice([math.nan, math.inf, -math.inf, 1e18, 5.0])])
        yield i, pick.choice([1, pick.randrange(2, 30)]), START + dt.timedelta(seconds=20 * pick.randrange(n)), float(value)


def test_limit_crossings(spark):
    events = [e for e in made_up_events(1, 6000) if abs(e[3]) != 1e18] + [(9000, 50, START, 100.0), (9001, 51, START, 100.0), (9002, 51, START, 1e-10), (9003, 52, START, math.nan)]
    months = defaultdict(list)
    for i, org, at, value in events:
        if math.isfinite(value):
            months[org, at.strftime("%Y-%m")].append((at, i, Fraction(str(value)) if abs(value) > 1e-4 else Fraction(value)))
    want = {}
    for key, rows in months.items():
        total = 0
        for at, i, value in sorted(rows):
            total += value
            if total > 100:
                want[key] = (i, at, float(total), float(sum(v for _, _, v in rows)))
                break
    found = {(r.organization_id, r.month): tuple(r)[2:] for r in outliers.limit_crossings(spark.createDataFrame(events, EMISSION), 100).collect()}
    assert found.keys() == want.keys() and (51, "2024-01") in found and (50, "2024-01") not in found
    for key, row in want.items():
        assert found[key][:2] == row[:2] and all(map(lambda a, b: math.isclose(a, b, abs_tol=1e-9), found[key][2:], row[2:]))


def test_suspicious_values(spark):
    events = [*made_up_events(2, 6000), (9000, 70, START, math.nan), (9001, 71, START, 3.0), (9002, 72, START, 1.0), (9003, 72, START, 1.0), (9004, 72, START, 2.0)]
    values = defaultdict(list)
    for _, org, _, value in events:
        values[org] += [value] * math.isfinite(value)
    typical = {org: median(v) for org, v in values.items() if v}
    spread = {org: median(abs(x - typical[org]) for x in v) for org, v in values.items() if v}
    want = {(i, typical.get(org), spread.get(org)) for i, org, _, value in events
            if not math.isfinite(value) or abs(value - typical[org]) > 3 * spread[org]}
    emission = spark.createDataFrame(events, EMISSION)
    found = outliers.suspicious_values(emission, outliers.usual_values(emission), 3).collect()
    assert {(r.id, r.typical_value, r.spread) for r in found} == want and len(found) == len(want)
    assert {9000, 9004} <= {r.id for r in found}
    assert outliers.suspicious_values(emission.limit(0), outliers.usual_values(emission.limit(0))).count() == 0


def test_late_messages(spark):
    line = '{"organizationId":%s,"value":%s,"timestamp":%s}'
    rows = [(line % (1, 5, '"2024-01-31T10:00:00.000Z"'), dt.datetime(2024, 2, 1, 10)),  # exactly a day: in time
            (line % (1, 5, '"2024-01-31T10:00:00.000Z"'), dt.datetime(2024, 2, 1, 10, 0, 0, 1)),
            (line % (1, 7, '"2024-02-01T00:00:00Z"'), dt.datetime(2024, 2, 9)),
            (line % (1, 9, '"2024-02-30T00:00:00Z"'), dt.datetime(2024, 3, 9)),  # no such day
            (line % (2, 3, '"2024-02-01T00:00:00Z","timestamp":"2023-01-01T00:00:00Z"'), dt.datetime(2024, 2, 1)),
            (line % (3, 3, '"2023-01-01T00:00:00Z","timestamp":"2024-02-01T00:00:00Z"'), dt.datetime(2024, 2, 1)),
            (line % (4, 3, '"2024-02-02T00:00:00Z"'), dt.datetime(2024, 2, 9)),
            (line % (4, 3, "17"), dt.datetime(2024, 2, 9)), ("no json", dt.datetime(2024, 2, 9)), (None, dt.datetime(2024, 2, 9))]
    messages = spark.createDataFrame(rows, "value string, published_at timestamp_ntz")
    assert sorted(map(tuple, late_messages(messages).collect())) == [
        ("2024-02", 1, 2, 12.0, 5.0), ("2024-02", 2, 1, 3.0, 3.0), ("2024-02", 4, 1, 3.0, 0.0)]


def test_organization_merge(spark):
    names = {3: "Öl  AG", 5: " öl\tag ", 1: "ÖL AG\n", 2: "Other", 7: "", 8: " ", 9: "Oil AG", 10: "other"}
    organization = [(i, name, START) for i, name in names.items()]
    events = [(i, [3, 5, 1, 2, 7, 10][i % 6], START, 1.0) for i in range(60)]
    totals = [(1, "2024-01", 0.1), (3, "2024-01", 0.2), (5, "2024-02", 4.0), (44, "2024-01", 9.0), (7, "2024-01", -1.0)]
    tables = run_dir(spark, "test_merge")
    for name, rows, schema in (("organization", organization, ORGANIZATION), ("emission", events, EMISSION),
                               ("emission_totals", [dict(zip(("organization_id", "month", "total_emissions"), t)) for t in totals], EMISSION_TOTALS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{name}.parquet")
    once, again = run_dir(spark, "test_merge"), run_dir(spark, "test_merge")
    want = [(1, "ÖL AG\n", 2, 30, 2, 4.3), (2, "Other", 1, 20, 0, 0.0), (7, "", 0, 10, 1, -1.0), (8, " ", 0, 0, 0, 0.0), (9, "Oil AG", 0, 0, 0, 0.0)]
    assert sorted(map(tuple, organization_merge(spark, tables, once).collect())) == want
    assert (44, "2024-01", 9.0) in {(r.organization_id, r.month, r.total_emissions) for r in spark.read.parquet(f"{once}/emission_totals").collect()}
    for name in ("organization", "emission", "emission_totals"):
        spark.read.parquet(f"{once}/{name}").write.parquet(f"{again}/{name}.parquet")
    assert sorted((r.id, r.merged, r.raw_events) for r in organization_merge(spark, again).collect()) == [(w[0], 0, w[3]) for w in want]
