"""Admin requests applied in order, against a plain replay over whole tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from carbontally.config import run_dir
from carbontally.operators.graph import connected_components
from carbontally.plans.organizations import organization_requests_in_order
from carbontally.schemas import EMISSION, ORG_REQUESTS, ORGANIZATION

START = dt.datetime(2024, 1, 1)


def made_up_requests(seed, n, ids):
    pick = random.Random(seed)
    for i in range(n):
        action = pick.choice(["seed", " Seed\t", "delete", "DELETE", "rekey", "rekey ", "rekey", "merge"])
        new = pick.choice([*range(ids), None]) if action.strip() == "rekey" else None
        yield (i, START + dt.timedelta(seconds=pick.randrange(n // 2)), action, pick.randrange(ids), new, pick.choice(["x", "y", " \t", None]))


def replayed(requests, organizations, events):
    """One request after another, each over all rows."""
    organizations, events, applied = {i: (name, at) for i, name, at in organizations}, [list(e) for e in events], {}
    for request, at, action, org, new, name in sorted(requests, key=lambda r: (r[1], r[0])):
        action, done = action.strip().lower(), False
        if action == "seed" and name and name.strip() and org not in organizations:
            organizations[org], done = (name, at), True
        elif action == "delete" and org in organizations and all(e[1] != org for e in events):
            done = bool(organizations.pop(org))
        elif action == "rekey" and org in organizations and new is not None and new not in organizations:
            organizations[new], done = organizations.pop(org), True
            for e in events:
                e[1] = new if e[1] == org else e[1]
        applied[request] = done
    return applied, {(i, *x) for i, x in organizations.items()}, Counter(map(tuple, events))


@pytest.mark.parametrize("n, ids", [(400, 300), (600, 40), (0, 5)])
def test_requests_in_order(spark, tmp_path, n, ids):
    """Few and many requests for each id; some events belong to no organization."""
    pick = random.Random(n)
    organizations = [(i, f"org {i}", START) for i in range(ids) if pick.random() < 0.6]
    events = [(k, pick.randrange(ids // 2), START, 1.0) for k in range(ids)]
    requests = list(made_up_requests(n, n, ids))
    for name, rows, schema in (("organization", organizations, ORGANIZATION), ("emission", events, EMISSION), ("org_requests", requests, ORG_REQUESTS)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    target = run_dir(spark, "test-requests")
    found = organization_requests_in_order(spark, str(tmp_path), target)
    applied, after, moved = replayed(requests, organizations, events)
    assert {r.request_id: r.applied for r in found.collect()} == applied
    assert Counter(map(tuple, spark.read.parquet(f"{target}/organization").collect())) == Counter(after)
    assert Counter(map(tuple, spark.read.parquet(f"{target}/emission").collect())) == moved
    assert n == 0 or 0 < sum(applied.values()) < n


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (5, 5)]
    want = [(i, 1) for i in range(1, 41)] + [(50, 50), (60, 50), (70, 50)]
    assert sorted(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect())) == want
