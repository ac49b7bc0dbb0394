"""Groups of near-duplicate texts by the Jaccard similarity of their shingles.

Sets of shingles are kept in one global order, that of their hashes. Two sets
with a similarity of 3/4 differ in few places, so between those places they
agree on runs of neighbours. The index therefore lists sets by three
neighbouring shingles: unrelated texts that share a passage hardly ever have
such a triple in common, because the order scatters the passage among their
other shingles.

Sets that meet in a list, directly or through others, form a candidate group.
Inside a group the join is exact. It skips by set relations:

* Sets lie in order of size, so those that can be similar to a given one are
  one block of positions; the rest is skipped.
* Once a set's similarities are computed, those of a close relative are bounded
  by the triangle inequality; only sets within the bound are compared again.

Texts with equal sets are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read, small, small_batches, stored
from carbontally.llm.words import LOWER_CODES, NOT_SPACE, deal, gathered, mix, pieces, running, span_hash
from carbontally.operators.graph import connected_components

SHINGLE = 5
#: Similar sets: 100 * common >= PERCENT * all.
PERCENT = 75
#: Triples listed for a set: those with the smallest hashes. Sets of up to 58
#: shingles list all, and two similar ones always share one. Of larger similar
#: sets about a third of all triples are common, so that fewer than one pair in
#: 10**9 at the very limit shares none of these.
TRIPLES = 56
#: Sets of up to so many shingles may be similar without a common triple; they list each shingle.
TINY = 11
BUCKET_BYTES = 8 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for piece in pieces(texts):
        words = piece.words(NOT_SPACE)
        sums = running(span_hash(running(LOWER_CODES[piece.data]), words.starts, words.ends))
        windows = words.windows(SHINGLE)
        hashes = span_hash(sums, windows, windows + SHINGLE)
        cuts = np.searchsorted(windows, words.bounds)
        short = span_hash(sums, words.bounds[:-1], words.bounds[1:])
        for i, (a, b, n) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), np.diff(words.bounds).tolist())):
            yield np.unique(hashes[a:b]) if b > a else short[i:i + 1] if n else hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """An id for the set: equal sets have equal ids."""
    return int((mix(shingles + np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


def list_keys(shingles: np.ndarray) -> np.ndarray:
    """The index lists in which a set stands."""
    a, b, c = shingles[:-2], shingles[1:-1], shingles[2:]
    triples = mix(a * np.uint64(3) + mix(b * np.uint64(5) + mix(c))) if len(shingles) > 2 else shingles[:0]
    if len(triples) > TRIPLES:
        triples = np.partition(triples, TRIPLES)[:TRIPLES]
    return np.concatenate((triples, shingles)) if len(shingles) <= TINY else triples


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(set_id(s), len(s)) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array([s for s, _ in sets], pa.int64()),
                                          pa.array([n for _, n in sets], pa.int64())], ["row", "doc_id", "set_id", "n_shingles"])


def index_lists(buckets: int):
    """Entries (list, set) of the index, dealt out by list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("list", pa.binary()), ("set", pa.binary())])
        for batch in batches:
            entries = {set_id(s): list_keys(s) for s in shingle_sets(batch.column("text")) if len(s)}
            if entries:
                lists = np.concatenate(list(entries.values()))
                sets = np.repeat(np.array(list(entries), np.int64), [len(x) for x in entries.values()])
                dealt = deal((lists % np.uint64(buckets)).astype(np.int64), {"list": lists, "set": sets})
                yield pa.RecordBatch.from_pylist([{"bucket": b} | x for b, x in dealt.items()], schema)
    return run


def meetings(table: pa.Table) -> pa.Table:
    """Ties each set of a list to the list's smallest one."""
    lists, sets = gathered(table["list"], np.uint64), gathered(table["set"], np.int64)
    order = np.argsort(lists)
    lists, sets = lists[order], sets[order]
    cuts = np.flatnonzero(np.append(True, np.diff(lists) != 0))
    least = np.repeat(np.minimum.reduceat(sets, cuts), np.diff(np.append(cuts, len(sets))))
    pairs = np.unique(np.stack((sets, least), 1)[sets != least], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def components_of(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers the connected components of an exact similarity join of ``sets``."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    inside = np.zeros(int(numbers.max()) + 1, bool)
    component = np.full(len(sets), -1)
    left = np.arange(len(sets))  # sets without a component yet, by size
    while len(left):
        component[left[0]] = number = component.max() + 1
        left, todo = left[1:], [(int(left[0]), None, 0.0)]
        while todo and len(left):
            i, known, apart = todo.pop()
            n = sizes[i]
            block = slice(*np.searchsorted(sizes[left], (-(-n * PERCENT // 100), n * 100 // PERCENT + 1)))
            near = left[block]
            if known is not None:  # distances from a relative, which is ``apart`` from this set
                near = near[known[near] <= 1 - PERCENT / 100 + apart + 1e-9]
            if not len(near):
                continue
            own = numbers[cuts[i]:cuts[i + 1]]
            inside[own] = True
            width = sizes[near]
            at = np.repeat(cuts[near] - np.cumsum(width) + width, width) + np.arange(width.sum())
            common = np.add.reduceat(inside[numbers[at]].astype(np.int64), np.cumsum(width) - width)
            inside[own] = False
            every = n + width - common
            distance = np.zeros(len(sets))  # 0 bounds nothing: sets that weren't compared stay open
            distance[near] = 1 - common / every
            similar = near[100 * common >= PERCENT * every]
            component[similar] = number
            left = left[component[left] < 0]
            todo += [(int(j), distance, float(distance[j])) for j in similar]
    out = np.empty(len(sets), int)
    out[order] = component
    return out


def join_groups(table: pa.Table) -> pa.Table:
    """Joins each candidate group of a bucket; names components by their smallest document."""
    sets = {}
    for group, doc, member in zip(*(table[c].to_pylist() for c in ("component", "first", "set_id"))):
        sets.setdefault(group, {})[member] = doc
    shingles = {}
    for column in table["text"].chunks:
        for s in shingle_sets(column):
            shingles[set_id(s)] = s
    found = []
    for members in sets.values():
        members = [(i, doc) for i, doc in members.items() if i in shingles]
        number = components_of([shingles[i] for i, _ in members]) if members else []
        least = {}
        for k, (_, doc) in zip(number, members):
            least[k] = min((x for x in (least.get(k), doc) if x is not None), default=None)
        found += [(i, least[k]) for k, (i, _) in zip(number, members)]
    return pa.table({"set_id": pa.array([i for i, _ in found], pa.int64()), "least": pa.array([x for _, x in found], pa.int64())})


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A text's set holds its distinct shingles of five words, A-Z in lower case;
    with fewer words, all of them as one. Rows link when their sets have a
    Jaccard similarity of 0.75 or more. ``component_id`` is the smallest
    ``doc_id`` that links reach. Null texts and texts without words link with
    nothing. A null ``doc_id`` takes part but names no component, unless alone.
    """
    return grouped_rows(docs).drop("row")


def grouped_rows(docs: DataFrame) -> DataFrame:
    """The result of `near_duplicates` with ``row``, each row's `row_key`."""
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = -(-size // BUCKET_BYTES) or 1
    rows = stored(docs.withColumn("row", row_key()).mapInArrow(describe, "row long, doc_id long, set_id long, n_shingles long"), "sets")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"))
    lists = docs.mapInArrow(index_lists(buckets), "bucket int, list binary, set binary")
    groups = connected_components(lists.groupBy("bucket").applyInArrow(meetings, "a long, b long"))
    members = groups.withColumnRenamed("node", "set_id").join(sets, "set_id")
    members = small(stored(members, "members"), 48)
    texts = docs.withColumn("row", row_key()).join(members, "row").select(
        F.pmod(F.xxhash64("component"), F.lit(buckets)).alias("bucket"), "component", "first", "set_id", "text")
    joined = texts.groupBy("bucket").applyInArrow(join_groups, "set_id long, least long")
    named = sets.join(joined, "set_id", "left").select("set_id", F.coalesce("least", "first").alias("least"))
    return rows.join(named, "set_id", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` less near duplicates: of each group, the row with the
    smallest ``doc_id`` stays. Of rows equal in id and text one stays. Rows
    without an id stay, as do texts without words."""
    with small_batches(docs.sparkSession):
        found = grouped_rows(docs).where("component_id <> doc_id").select(F.col("row").alias("row_")).distinct()
        gone = small(stored(found, "copies"), 20)
    kept = docs.withColumn("row_", row_key()).join(gone, "row_", "left_anti")
    # Only rows that are repeated travel to be compared, not all texts.
    repeated = small(stored(kept.groupBy("row_").count().where("count > 1").select("row_"), "repeated"), 20)
    once = kept.join(repeated, "row_", "left_anti")
    return once.unionByName(kept.join(repeated, "row_", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
