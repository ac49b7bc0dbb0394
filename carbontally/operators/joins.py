"""Joining a large fact table to a dimension when some keys are hot.

One organization may hold a third of all raw events; in a shuffle join all
of its rows meet in one task. Here the hot keys (each holding at least
``fraction`` of the rows, so at most ``1 / fraction`` of them) are found
with one aggregate over the key column, or over a sample of the raw rows
when the key comes out of parsing. Their dimension rows (one per key, so at
most that many) are collected and turned into literal lookup maps; in the
shuffle join the hot rows carry a null key and a random salt, so they are
spread over all partitions and match nothing, while every other row joins
as usual. The fact side is read once, and no partition holds a hot key.
Null keys, which match nothing, are spread in the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.01
SALTS = 1024


def hot_keys(df: DataFrame, key: str, fraction: float = HOT_FRACTION) -> list:
    """Keys holding at least ``fraction`` of the rows (at most 1/fraction)."""
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, math.ceil(total * fraction))
    limit = int(math.floor(1 / fraction)) + 1
    rows = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter((F.col("_n") >= threshold) & F.col(key).isNotNull())
            .select(key).limit(limit).collect())
    return [r[0] for r in rows]


def sampled_hot_keys(raw: DataFrame, derive, key: str, fraction: float = HOT_FRACTION,
                     sample: float = 0.01, seed: int = 17) -> list:
    """Hot keys estimated from a sample of the raw rows.

    ``derive`` turns raw rows into rows carrying ``key`` (for instance by
    parsing them); it runs on the sample only. A key the sample misses still
    joins correctly through the ordinary path; only its skew relief is lost.
    """
    return hot_keys(derive(raw.sample(fraction=sample, seed=seed)), key, fraction)


def broadcastable(dim: DataFrame) -> bool:
    """Whether Spark will broadcast ``dim`` on its own: its estimated size
    is within ``spark.sql.autoBroadcastJoinThreshold``. A broadcast join has
    no shuffle, so hot keys cannot skew it."""
    conf = dim.sparkSession._jsparkSession.sessionState().conf()
    threshold = int(str(conf.autoBroadcastJoinThreshold()))
    size = int(str(dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return 0 <= size <= threshold


def _lookup(entries: dict, key: Column) -> Column:
    if not entries:
        return F.lit(None)
    pairs = [x for k, v in entries.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), key)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   fraction: float = HOT_FRACTION, hot: list | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` (``how`` inner or left) for a dimension
    unique on ``key``, with hot keys (found here, or given as ``hot``)
    answered from literal lookups instead of the shuffle. Without hot keys, a
    dimension that Spark broadcasts anyway gets the plain join."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = [] if broadcastable(dim) else hot_keys(fact, key, fraction)
    if not hot and broadcastable(dim):
        return fact.join(dim, key, how)
    attrs = [c for c in dim.columns if c != key]
    hot_rows = {r[key]: r for r in dim.filter(F.col(key).isin(hot)).collect()} if hot else {}
    is_hot = F.col(key).isNull() | F.col(key).isin(hot) if hot else F.col(key).isNull()
    salted = (fact.withColumn("_hot", is_hot)
              .withColumn("_jk", F.when(F.col("_hot"), F.lit(None)).otherwise(F.col(key)))
              .withColumn("_js", F.when(F.col("_hot"), F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)))
                          .otherwise(F.lit(0)).cast("bigint")))
    # Always 0, but not a constant: the optimizer would drop a constant from the join keys.
    no_salt = F.pmod(F.xxhash64(key), F.lit(1))
    right = dim.select(F.col(key).alias("_jk"), no_salt.cast("bigint").alias("_js"),
                       F.lit(True).alias("_hit"), *[F.col(c).alias(f"_d_{c}") for c in attrs])
    joined = salted.join(right, ["_jk", "_js"], "left")
    filled = [F.when(F.col("_hot"), _lookup({k: r[c] for k, r in hot_rows.items()}, F.col(key)))
              .otherwise(F.col(f"_d_{c}")).alias(c) for c in attrs]
    found = F.coalesce(F.col(key).isin(list(hot_rows)), F.lit(False)) if hot_rows else F.lit(False)
    present = F.when(F.col("_hot"), found) \
        .otherwise(F.coalesce(F.col("_hit"), F.lit(False)))
    # Same column order as ``fact.join(dim, key)``: key, fact columns, dimension columns.
    out = joined.select(F.col(key), *[F.col(c) for c in fact.columns if c != key], *filled,
                        present.alias("_present"))
    if how == "inner":
        out = out.filter(F.col("_present"))
    return out.drop("_present")
