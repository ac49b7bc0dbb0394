"""Organization admin requests applied one after another.

A request sees what all earlier ones changed, but only on the ids that it names.
Only rekeys tie ids together, so requests fall into groups that share no id.
Each group is replayed in order as a stream of sorted rows, and groups run side by side.
A task keeps the state of one group at a time: which of its ids are taken, by whom, and whose events they carry.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.operators.graph import connected_components
from carbontally.operators.joins import join_dimension
from carbontally.operators.organizations import action_is

STATE, SEED, DELETE, REKEY, OTHER = range(5)

#: What a replay returns: for each request whether it ``applied``; for ids that
#: were named, where the organization (``organization``, ``seeded`` for one that a request made) and the events ended, null if nowhere.
OUTCOME = "kind string, key long, id long, applied boolean"


class Group:
    """The ids of one group: who holds them and whose events they carry."""

    def __init__(self):
        self.holder: dict[int, tuple[str, int]] = {}
        self.events: dict[int, list[int]] = {}
        self.gone: list[tuple[str, int]] = []

    def start(self, id_: int, exists: bool, has_events: bool) -> None:
        if exists:
            self.holder[id_] = ("organization", id_)
        if has_events:
            self.events[id_] = [id_]

    def apply(self, request: int, action: int, id_: int, new_id: int | None) -> bool:
        if action == SEED and id_ not in self.holder:
            self.holder[id_] = ("seeded", request)
        elif action == DELETE and id_ in self.holder and id_ not in self.events:
            self.gone.append(self.holder.pop(id_))
        elif action == REKEY and id_ in self.holder and new_id is not None and new_id not in self.holder:
            self.holder[new_id] = self.holder.pop(id_)
            if id_ in self.events:
                self.events.setdefault(new_id, []).extend(self.events.pop(id_))
        else:
            return False
        return True

    def ends(self) -> Iterator[tuple[str, int, int | None, None]]:
        """Where organizations and events are that didn't stay where they were."""
        yield from ((kind, key, None, None) for kind, key in self.gone)
        yield from ((kind, key, id_, None) for id_, (kind, key) in self.holder.items() if kind == "seeded" or key != id_)
        yield from (("events", key, id_, None) for id_, keys in self.events.items() for key in keys if key != id_)


def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replays groups that arrive one after the other, each with its ids' state first."""
    current, group = None, Group()
    for batch in batches:
        out = []
        for number, request, action, id_, new_id, exists, has_events in zip(
                batch["component"], batch["request_id"], batch["action"], batch["org_id"], batch["new_id"], batch["exists"], batch["has_events"]):
            if number != current:
                out += group.ends()
                current, group = number, Group()
            if action == STATE:
                group.start(id_, exists, has_events)
            else:
                out.append(("request", request, None, group.apply(request, action, id_, None if pd.isna(new_id) else new_id)))
        yield outcomes(out)
    yield outcomes(list(group.ends()))


def outcomes(rows: list[tuple]) -> pd.DataFrame:
    columns = zip(*rows) if rows else ((),) * 4
    return pd.DataFrame({k: pd.array(v, kind) for (k, kind), v in zip(
        {"kind": "string", "key": "Int64", "id": "Int64", "applied": "boolean"}.items(), map(list, columns))})


def replay_requests(requests: DataFrame, organization: DataFrame, emission: DataFrame) -> DataFrame:
    """The outcome (see ``OUTCOME``) of all requests, by time, then request id.

    A seed applies if it has a name and its id is free; a delete if the
    organization exists and no event carries its id; a rekey if the
    organization exists and the new id is set and free. All else changes nothing.
    """
    named = F.coalesce(F.regexp_replace("name", r"^\s+|\s+$", "") != "", F.lit(False))
    action = (F.when(action_is("seed") & named, SEED).when(action_is("delete"), DELETE).when(action_is("rekey"), REKEY).otherwise(OTHER))
    asked = requests.select("request_id", "requested_at", action.alias("action"), "org_id", "new_id")
    asked = asked.withColumn("new_id", F.when(F.col("action") == REKEY, F.col("new_id")))
    groups = connected_components(asked.where("new_id is not null").select(F.col("org_id").alias("a"), F.col("new_id").alias("b")))
    groups = groups.withColumnRenamed("node", "org_id")
    ids = asked.select(F.explode(F.array("org_id", "new_id")).alias("org_id")).where("org_id is not null").distinct()
    state = (ids.join(organization.select(F.col("id").alias("org_id"), F.lit(True).alias("exists")), "org_id", "left")
             .join(emission.select(F.col("organization_id").alias("org_id")).distinct().withColumn("has_events", F.lit(True)), "org_id", "left")
             .select("org_id", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("exists", "has_events")), F.lit(STATE).alias("action")))
    rows = asked.unionByName(state, allowMissingColumns=True).join(groups, "org_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "org_id", F.lit(0)))
    in_order = rows.repartition("component").sortWithinPartitions("component", F.col("action") != STATE, "requested_at", "request_id")
    return in_order.drop("requested_at").mapInPandas(replay, OUTCOME)


def organizations_after(organization: DataFrame, requests: DataFrame, outcome: DataFrame) -> DataFrame:
    """The organization table after the replay."""
    moved = outcome.where("kind = 'organization'").select(F.col("key").alias("id"), F.col("id").alias("new"), F.lit(True).alias("moved"))
    kept = organization.join(moved, "id", "left").where("moved is null or new is not null").select(
        F.coalesce("new", "id").alias("id"), "name", "created_at")
    seeded = outcome.where("kind = 'seeded' and id is not null").select(F.col("key").alias("request_id"), "id")
    return kept.unionByName(requests.join(seeded, "request_id").select("id", "name", F.col("requested_at").alias("created_at")))


def events_after(emission: DataFrame, outcome: DataFrame) -> DataFrame:
    """The raw events with the ids that their organizations ended with."""
    moved = outcome.where("kind = 'events'").select(F.col("key").alias("organization_id"), F.col("id").alias("new"))
    joined = join_dimension(emission, moved, "organization_id", "left")
    return joined.withColumn("organization_id", F.coalesce("new", "organization_id")).select(emission.columns)
