"""Removing passages that an earlier document already has.

A passage counts once ``window`` consecutive words of it stand in a document
with a smaller id. Three steps find them:

1. Every window of words is filed under its rarest-looking phrase, the one with
   the smallest hash, so that equal windows meet. Where a phrase recurs,
   its windows are compared: that confirms the recurring passages.
2. The passages go to the shards of documents that hold them. Each shard
   compiles them, as sequences of words, into one Aho-Corasick automaton.
3. The shard's documents stream through the automaton, which locates every
   occurrence.

Shards are bounded by their text. A passage that very many documents share
costs each shard one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read
from carbontally.llm.words import (
    BYTE_CODES, NOT_SPACE, Piece, deal, gathered, mix, pieces, running, span_hash, windows_minimum)

WINDOW, PHRASE = 13, 5
SHARD_BYTES = 6 << 20
LAST = np.iinfo(np.int64).max

FILED = "bucket int, phrase binary, doc binary, row binary, place binary, size binary, codes binary"
PASSAGES = "shard int, row binary, place binary, size binary, first binary"


def ids_of(column: pa.Array) -> np.ndarray:
    """Document ids; null ids come after all others."""
    return column.cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)


def word_codes(piece: Piece):
    """The piece's words and their hashes."""
    words = piece.words(NOT_SPACE)
    return words, span_hash(running(BYTE_CODES[piece.data]), words.starts, words.ends)


def file_windows(window: int, buckets: int):
    """Files the windows of documents by bucket; runs of windows with one phrase travel together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = ids_of(batch.column("doc_id")), batch.column("row").to_numpy()
            for piece in pieces(batch.column("text")):
                words, hashes = word_codes(piece)
                starts = words.windows(window)
                if not len(starts):
                    continue
                sums, last = running(hashes), len(hashes) - PHRASE + 1
                phrases = span_hash(sums, np.arange(last), np.arange(last) + PHRASE)
                at = windows_minimum(phrases, starts, window - PHRASE + 1)
                head = np.flatnonzero(np.append(True, np.diff(at) != 0))
                size = np.diff(np.append(head, len(at)))
                row = words.row[starts[head]]
                phrase = phrases[at[head]]
                bucket = (phrase % np.uint64(buckets)).astype(np.int64)
                runs = deal(bucket, {
                    "phrase": phrase, "doc": ids[piece.rows][row], "row": rows[piece.rows][row],
                    "place": (starts[head] - words.bounds[row]).astype(np.int32), "size": size.astype(np.uint8)})
                codes = deal(np.repeat(bucket, size), {"codes": span_hash(sums, starts, starts + window).astype(np.uint32)})
                yield pa.RecordBatch.from_pylist([{"bucket": b} | runs[b] | codes[b] for b in runs], pa.schema(
                    [("bucket", pa.int32()), *((k, pa.binary()) for k in ("phrase", "doc", "row", "place", "size", "codes"))]))
    return run


def confirm(shards: int):
    """Of one bucket's windows, those that a smaller id has too, by shard of documents."""
    def run(table: pa.Table) -> pa.Table:
        phrase, doc = gathered(table["phrase"], np.uint64), gathered(table["doc"], np.int64)
        row, place = gathered(table["row"], np.int64), gathered(table["place"], np.int32)
        size, codes = gathered(table["size"], np.uint8).astype(np.int64), gathered(table["codes"], np.uint32)
        # Only phrases that stand in several documents.
        order = np.argsort(phrase)
        cuts = np.flatnonzero(np.append(True, np.diff(phrase[order]) != 0))
        shared = np.minimum.reduceat(doc[order], cuts) < np.maximum.reduceat(doc[order], cuts)
        keep = np.zeros(len(phrase), bool)
        keep[order] = np.repeat(shared, np.diff(np.append(cuts, len(order))))
        codes = codes[np.repeat(keep, size)]
        phrase, doc, row, place, size = (x[keep] for x in (phrase, doc, row, place, size))
        run_of = np.repeat(np.arange(len(size)), size)
        at = place[run_of] + np.arange(len(run_of)) - np.repeat(np.cumsum(size) - size, size)
        key = mix(phrase[run_of] + codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key)
        cuts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(order) else order
        first = np.empty(len(order), np.int64)
        if len(order):
            first[order] = np.repeat(np.minimum.reduceat(doc[run_of][order], cuts), np.diff(np.append(cuts, len(order))))
        later = np.flatnonzero(first < doc[run_of])
        run_of, at, first = run_of[later], at[later], first[later]
        # Neighbouring windows with one first document are one passage.
        head = np.flatnonzero(np.append(True, (np.diff(run_of) != 0) | (np.diff(at) != 1) | (np.diff(first) != 0))) if len(at) else at
        found = deal(row[run_of[head]] % shards, {
            "row": row[run_of[head]], "place": at[head].astype(np.int32),
            "size": np.diff(np.append(head, len(at))).astype(np.uint8), "first": first[head]})
        return pa.Table.from_pylist([{"shard": k} | v for k, v in found.items()], pa.schema(
            [("shard", pa.int32()), *((k, pa.binary()) for k in ("row", "place", "size", "first"))]))
    return run


def passage_automaton(codes: dict[int, list[int]], table: pa.Table, window: int):
    """An automaton over word codes of all passages of a shard; each knows its
    length and the first document that has it."""
    row, place = gathered(table["row"], np.int64), gathered(table["place"], np.int32)
    size, first = gathered(table["size"], np.uint8), gathered(table["first"], np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    order = np.lexsort((place, first, row))
    row, place, size, first = (x[order] for x in (row, place, size, first))
    joined = (row[1:] == row[:-1]) & (np.diff(first) == 0) & (place[:-1] + size[:-1] == place[1:])
    head = np.flatnonzero(np.append(True, ~joined)) if len(row) else np.zeros(0, int)
    end = (place + size)[np.append(head[1:], len(row)) - 1] if len(row) else place
    for r, a, b, f in zip(row[head].tolist(), place[head].tolist(), end.tolist(), first[head].tolist()):
        words = tuple(codes[r][a:b + window - 1])
        automaton.add_word(words, (len(words), f))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def locate(window: int):
    """Streams a shard's documents through the automaton of its passages."""
    def run(docs: pa.Table, passages: pa.Table) -> pa.Table:
        texts, ids = docs["text"].combine_chunks(), ids_of(docs["doc_id"].combine_chunks())
        keys, rows, codes = docs["row"].to_pylist(), [], {}
        for piece in pieces(texts):
            words, hashes = word_codes(piece)
            data, hashes = piece.data.tobytes(), hashes.astype(np.uint32)
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                key = keys[piece.first + i]
                rows.append((key, int(ids[piece.first + i]), data, words.starts[a:b], words.ends[a:b]))
                codes[key] = hashes[a:b].tolist()
        automaton = passage_automaton(codes, passages, window)
        n_words, n_removed, kept = [], [], []
        for key, doc, data, starts, ends in rows:
            steps = np.zeros(len(starts) + 1, int)
            if len(automaton) and len(starts) >= window:
                for last, (length, first) in automaton.iter(tuple(codes[key])):
                    if first < doc:
                        steps[last + 1 - length] += 1
                        steps[last + 1] -= 1
            left = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            n_words.append(len(starts))
            n_removed.append(len(starts) - len(left))
            kept.append(b" ".join([data[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist())]))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's words without those in repeated passages.

    ``docs`` has ``doc_id`` and ``text``; words are runs of anything but ASCII
    white space. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by one space. Repeats are judged on
    the given texts, not on what is left of them. Null and empty texts have no
    words. Rows with one id don't remove each other's words; a null id counts
    as larger than all others. One row for each row of ``docs``.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = -(-size // SHARD_BYTES) or 1
    filed = docs.mapInArrow(file_windows(window, shards), FILED)
    passages = filed.groupBy("bucket").applyInArrow(confirm(shards), PASSAGES)
    dealt = docs.withColumn("shard", F.pmod("row", F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(
        locate(window), "doc_id long, n_words long, n_removed long, kept_text string")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, less the passages of 13 words or more that an earlier one has."""
    return remove_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
