"""Removing long strings of bytes that occur more than once.

Every byte covered by a string of ``window`` bytes that starts at a second
place, in any document, goes. The steps:

1. Each window is filed under the smallest hash of the short strings in it, its
   anchor. Neighbouring windows with one anchor form a run. Runs that are equal
   as a whole are settled at once, so large groups of copies travel no further.
2. Other runs whose anchor recurs fetch their bytes, one run for each content.
3. Their suffixes, as sequences of blocks cut in step with the anchor, are put
   in order by linear grouping. Equal windows share several whole blocks, so
   runs without such a neighbour in the order are out. The windows of
   the remaining runs are compared byte by byte offset.
4. Anchors with very many different runs, such as those at the edges of a common
   passage, take another way: only hashes of their windows travel, dealt out by
   hash, and each shard of documents sends a hash once.
5. Documents drop what the settled and the compared runs found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.suffix_order import suffix_order
from carbontally.llm.tables import read, stored
from carbontally.llm.words import BYTE_CODES, Piece, deal, gathered, mix, pieces, running, span_hash, windows_minimum

WINDOW, ANCHOR = 400, 32
BUCKET_BYTES = 6 << 20
#: An anchor with more different runs is crowded: their bytes don't meet in one task.
CROWD = 4096

#: Columns of runs and their types; ``offset`` is the anchor's place in the run.
RUN = {"anchor": np.uint64, "row": np.int64, "place": np.int64, "size": np.uint16, "offset": np.uint16}
FOUND = {k: RUN[k] for k in ("row", "place", "size")}


def columns(key: str, kinds: dict[str, type]) -> str:
    return ", ".join([f"{key} int", *(f"{k} binary" for k in kinds)])


def table_of(key: str, kinds: dict[str, type], dealt: list[dict[int, dict[str, bytes]]], **more) -> pa.Table:
    schema = pa.schema([(key, pa.int32()), *((k, pa.binary()) for k in kinds), *((k, pa.bool_()) for k in more)])
    return pa.Table.from_pylist([{key: k} | row | more for part in dealt for k, row in part.items()], schema)


def rows_of(table: pa.Table) -> np.ndarray:
    """The documents' keys, hashes of id and text."""
    return table["row"].combine_chunks().to_numpy()


def file_runs(window: int, buckets: int):
    kinds = RUN | {"whole": np.uint64}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = batch.column("row").to_numpy(), []
            for piece in pieces(batch.column("text")):
                n = len(piece.data)
                starts = np.flatnonzero(np.arange(n) + window <= np.repeat(piece.offsets[1:], np.diff(piece.offsets)))
                if not len(starts):
                    continue
                sums = running(BYTE_CODES[piece.data])
                short = np.arange(n - ANCHOR + 1)
                hashes = span_hash(sums, short, short + ANCHOR)
                at = windows_minimum(hashes, starts, window - ANCHOR + 1)
                head = np.flatnonzero(np.append(True, np.diff(at) != 0))
                size, begin, anchor = np.diff(np.append(head, len(at))), starts[head], hashes[at[head]]
                offset = at[head] - begin
                row = np.searchsorted(piece.offsets, begin, "right") - 1
                parts.append({
                    "anchor": anchor, "row": rows[piece.rows][row], "place": begin - piece.offsets[row],
                    "size": size.astype(np.uint16), "offset": offset.astype(np.uint16),
                    "whole": mix(span_hash(sums, begin, begin + size - 1 + window) + offset.astype(np.uint64))})
            if parts:
                runs = {k: np.concatenate([p[k] for p in parts]) for k in kinds}
                yield from table_of("bucket", kinds, [deal((runs["anchor"] % np.uint64(buckets)).astype(np.int64), runs)]).to_batches()
    return run, columns("bucket", kinds)


def settle(shards: int, crowd: int):
    """Of one bucket's runs: those that occur as a whole elsewhere (``settled``),
    and one of each content where an anchor has several (``crowded`` if over ``crowd``)."""
    def run(table: pa.Table) -> pa.Table:
        runs = {k: gathered(table[k], kind) for k, kind in (RUN | {"whole": np.uint64}).items()}
        _, first, which, copies = np.unique(runs["whole"], return_index=True, return_inverse=True, return_counts=True)
        anchor = np.unique(runs["anchor"], return_inverse=True)[1]
        contents = np.bincount(anchor[first])[anchor[first]]
        mixed, crowded = first[(contents > 1) & (contents <= crowd)], first[contents > max(crowd, 1)]
        whole = np.flatnonzero(copies[which] > 1)
        shard = runs["row"] % shards
        parts = []
        for rows, settled, many in ((whole, True, False), (mixed, False, False), (crowded, False, True)):
            kept = {k: runs[k][rows] for k in (FOUND if settled else RUN)}
            dealt = deal(shard[rows], kept)
            parts.append(table_of("shard", RUN, [dealt], settled=settled, crowded=many))
        return pa.concat_tables(parts)
    return run, columns("shard", RUN) + ", settled boolean, crowded boolean"


def fetch(window: int, buckets: int):
    """Adds their bytes to a shard's runs and deals them out by anchor again."""
    kinds = RUN | {"text": np.uint8}

    def run(docs: pa.Table, runs: pa.Table) -> pa.Table:
        texts_at, keys = {}, rows_of(docs)
        for piece in pieces(docs["text"].combine_chunks()):
            data = piece.data.tobytes()
            texts_at.update((row, (data, start)) for row, start in zip(keys[piece.rows].tolist(), piece.offsets.tolist()))
        found = {k: gathered(runs[k], kind) for k, kind in RUN.items()}
        bucket = (found["anchor"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        texts: dict[int, list[bytes]] = {}
        for b, row, place, size in zip(bucket[order].tolist(), *(found[k][order].tolist() for k in FOUND)):
            data, start = texts_at[row]
            texts.setdefault(b, []).append(data[start + place:start + place + size - 1 + window])
        dealt = deal(bucket, found)
        return table_of("bucket", kinds, [{b: x | {"text": b"".join(texts[b])} for b, x in dealt.items()}])
    return run, columns("bucket", kinds)


def related(sums: np.ndarray, begin: np.ndarray, length: np.ndarray, offset: np.ndarray, window: int) -> np.ndarray:
    """Which runs share as many whole blocks in a row as equal windows do at least."""
    block = max(1, window // 4)
    needed = (window - block + 1) // block
    lead = offset % block
    n = (length - lead) // block
    run_of = np.repeat(np.arange(len(n)), n + 1)
    k = np.arange(len(run_of)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)
    inside = k < n[run_of]
    at = (begin + lead)[run_of] + k * block
    symbols = np.zeros(len(run_of), np.uint64)  # 0 ends a run
    symbols[inside] = span_hash(sums, at[inside], at[inside] + block) | np.uint64(1)
    order = suffix_order(symbols)
    padded = np.append(symbols, np.zeros(needed, np.uint64))
    same = np.ones(max(len(order) - 1, 0), bool)
    for i in range(needed):
        same &= (padded[order[1:] + i] == padded[order[:-1] + i]) & (padded[order[1:] + i] != 0)
    out = np.zeros(len(n), bool)
    out[run_of[order[1:][same]]] = out[run_of[order[:-1][same]]] = True
    return out


def windows_found(runs: dict[str, np.ndarray], run_of: np.ndarray, k: np.ndarray, shards: int) -> pa.Table:
    """Windows ``k`` of the runs ``run_of``, neighbours together, dealt out by document."""
    head = np.flatnonzero(np.append(True, (np.diff(run_of) != 0) | (np.diff(k) != 1))) if len(k) else k
    which = run_of[head]
    return table_of("shard", FOUND, [deal(runs["row"][which] % shards, {
        "row": runs["row"][which], "place": runs["place"][which] + k[head],
        "size": np.diff(np.append(head, len(k))).astype(np.uint16)})])


def numbered(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of runs of these sizes, its run and its number in it."""
    run_of = np.repeat(np.arange(len(size)), size)
    return run_of, np.arange(len(run_of)) - np.repeat(np.cumsum(size) - size, size)


def compare(window: int, shards: int):
    """Finds the windows that recur among one bucket's runs."""
    def run(table: pa.Table) -> pa.Table:
        runs, text = {k: gathered(table[k], kind) for k, kind in RUN.items()}, gathered(table["text"], np.uint8)
        size = runs["size"].astype(np.int64)
        length = size - 1 + window
        begin, sums = np.cumsum(length) - length, running(BYTE_CODES[text])
        rows = np.flatnonzero(related(sums, begin, length, runs["offset"].astype(np.int64), window))
        run_of = np.repeat(rows, size[rows])
        k = np.arange(len(run_of)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])
        at = begin[run_of] + k
        hashes = span_hash(sums, at, at + window)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        return windows_found(runs, run_of[again], k[again], shards)
    return run, columns("shard", FOUND)


def hash_windows(window: int):
    """The hashes of all windows of a shard's crowded runs."""
    kinds = FOUND | {"hash": np.uint64}

    def run(docs: pa.Table, runs: pa.Table) -> pa.Table:
        if not len(runs):
            return table_of("shard", kinds, [])
        found, keys = {k: gathered(runs[k], kind) for k, kind in FOUND.items()}, rows_of(docs)
        wanted: dict[int, list[int]] = {}
        for i, key in enumerate(found["row"].tolist()):
            wanted.setdefault(key, []).append(i)
        order, hashes = [], []
        for piece in pieces(docs["text"].combine_chunks()):
            sums = running(BYTE_CODES[piece.data])
            rows = [(i, a) for key, a in zip(keys[piece.rows].tolist(), piece.offsets.tolist()) for i in wanted.pop(key, ())]
            if rows:
                which, start = np.array(rows).T
                run_of, k = numbered(found["size"][which].astype(np.int64))
                at = (start + found["place"][which])[run_of] + k
                order.append(which)
                hashes.append(span_hash(sums, at, at + window))
        order = np.concatenate(order)
        row = {k: found[k][order].tobytes() for k in FOUND} | {"hash": np.concatenate(hashes).tobytes()}
        return table_of("shard", kinds, [{runs["shard"][0].as_py(): row}])
    return run, columns("shard", kinds)


def ask(buckets: int):
    """Deals out a shard's different hashes, with how often it has each: once or more."""
    kinds = {"hash": np.uint64, "more": np.bool_}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("hash")):
                hashes, n = np.unique(np.frombuffer(data.as_py(), np.uint64), return_counts=True)
                dealt = deal((hashes % np.uint64(buckets)).astype(np.int64), {"hash": hashes, "more": n > 1})
                schema = pa.schema([("bucket", pa.int32()), ("hash", pa.binary()), ("more", pa.binary()), ("shard", pa.int32())])
                yield from pa.Table.from_pylist([{"bucket": b, "shard": shard} | x for b, x in dealt.items()], schema).to_batches()
    return run, columns("bucket", kinds) + ", shard int"


def answer(table: pa.Table) -> pa.Table:
    """Tells each shard which of its hashes occur twice or more, anywhere."""
    hashes, more = gathered(table["hash"], np.uint64), gathered(table["more"], np.bool_)
    shard = np.repeat(table["shard"].to_numpy(), [len(x.as_py()) for x in table["more"]])
    _, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
    again = (n + np.bincount(which, more, len(n)) > 1)[which]
    return table_of("shard", {"hash": np.uint64}, [deal(shard[again], {"hash": hashes[again]})])


def pick(shards: int):
    """The windows of a shard's crowded runs whose hashes recur."""
    def run(table: pa.Table, recurring: pa.Table) -> pa.Table:
        runs = {k: gathered(table[k], kind) for k, kind in FOUND.items()}
        run_of, k = numbered(runs["size"].astype(np.int64))
        again = np.isin(gathered(table["hash"], np.uint64), gathered(recurring["hash"], np.uint64))
        return windows_found(runs, run_of[again], k[again], shards)
    return run, columns("shard", FOUND)


def cut(window: int):
    """Removes the windows found from a shard's documents."""
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        runs = {k: gathered(found[k], kind) for k, kind in FOUND.items()}
        order = np.argsort(runs["row"])
        row, place, size = (runs[k][order].astype(np.int64) for k in FOUND)
        cuts = np.append(np.flatnonzero(np.append(True, row[1:] != row[:-1])), len(row)) if len(row) else []
        spans = {int(row[a]): (place[a:b], size[a:b]) for a, b in zip(cuts[:-1], cuts[1:])}
        keys, out = rows_of(docs), []
        for piece in pieces(docs["text"].combine_chunks()):
            for i, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist())):
                text = piece.data[a:b]
                place, size = spans.get(int(keys[piece.first + i]), (None, None))
                if place is None:
                    out.append((b - a, 0, 0, text.tobytes()))
                    continue
                steps = np.bincount(place, minlength=b - a + 1) - np.bincount(place + size - 1 + window, minlength=b - a + 1)
                gone = np.cumsum(steps[:-1]) > 0
                out.append((b - a, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), text[~gone].tobytes()))
        return pa.table({"doc_id": docs["doc_id"]} | {k: pa.array([x[i] for x in out], kind) for i, (k, kind) in enumerate(
            {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}.items())})
    return run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each text, as UTF-8 bytes, without strings of ``window`` bytes that occur twice or more.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (the stretches removed) and ``kept``, which may
    begin or end inside a character where a stretch did. All occurrences go,
    the first as well, and those that overlap; they are judged on the given
    texts. No string crosses from one text to another. Null and empty texts are
    empty. One row for each row of ``docs``; rows with one id are told apart by
    their texts, and equal rows count as repeats. ``window`` is at least 128.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // BUCKET_BYTES) or 1
    dealt = docs.withColumn("shard", F.pmod("row", F.lit(parts)).cast("int")).groupBy("shard")
    filed = docs.mapInArrow(*file_runs(window, parts)).groupBy("bucket")
    settled = stored(filed.applyInArrow(*settle(parts, CROWD)), "runs")
    texts = dealt.cogroup(settled.where("not settled and not crowded").groupBy("shard")).applyInArrow(*fetch(window, parts))
    compared = texts.groupBy("bucket").applyInArrow(*compare(window, parts))
    found = settled.where("settled").select(compared.columns).unionByName(compared)
    crowded = settled.where("crowded")
    if not crowded.isEmpty():
        # Hashed twice rather than stored: both uses then share the shuffle of the documents with the steps around them.
        hashed = dealt.cogroup(crowded.groupBy("shard")).applyInArrow(*hash_windows(window))
        recurring = hashed.mapInArrow(*ask(parts)).groupBy("bucket").applyInArrow(answer, columns("shard", {"hash": np.uint64}))
        found = found.unionByName(hashed.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(*pick(parts)))
    return dealt.cogroup(found.groupBy("shard")).applyInArrow(*cut(window))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes, less the strings of 400 bytes that occur elsewhere too."""
    return remove_repeated_bytes(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
