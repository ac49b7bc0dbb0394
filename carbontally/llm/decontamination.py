"""Finding and removing documents that contain benchmark passages.

Each task sorts the suffixes of its documents' word sequences, as far as they
can match at all, and looks up every suffix of every benchmark item in them by
binary search. That yields all places where an item's words occur verbatim and
the longest such match. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read, stored, with_columns_from
from carbontally.llm.words import ALPHANUMERIC, LOWER_CODES, Piece, pieces, running, span_hash

#: Consecutive words that count as a match; an item of fewer words matches whole.
WINDOW = 10
#: Benchmark text held by a task at a time. A larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

ADDED = """n_words long, hit_bits binary, n_hit long, items array<string>, longest_match long, longest_at long,
    longest_item string"""


def word_hashes(piece: Piece):
    words = piece.words(ALPHANUMERIC)
    return words, span_hash(running(LOWER_CODES[piece.data]), words.starts, words.ends)


@dataclass
class Queries:
    """Every suffix of the benchmark items, cut to the window: sorted distinct
    keys, their lengths, and for each key its places in the benchmark and the items that hold it."""

    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    places: np.ndarray
    place_bounds: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def keys(numbers: np.ndarray, at: np.ndarray, length: np.ndarray | int, fill: int) -> np.ndarray:
    """The word numbers from each place on as byte strings that sort like them."""
    reach = np.concatenate((numbers, np.zeros(WINDOW, numbers.dtype)))[at[:, None] + np.arange(WINDOW)]
    reach = np.where(np.arange(WINDOW) < np.reshape(length, (-1, 1)), reach, fill)
    return np.ascontiguousarray(reach.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def index_items(items: list[tuple[str | None, str | None]]) -> Queries:
    hashes, sizes = [], []
    for piece in pieces(pa.array([text for _, text in items], pa.large_string())):
        words, found = word_hashes(piece)
        hashes.append(found)
        sizes.append(np.diff(words.bounds))
    hashes, sizes = np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(sizes or [np.zeros(0, int)])
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(item))
    at = np.flatnonzero((left >= WINDOW) | (left == sizes[item]))
    length = np.minimum(left[at], WINDOW)
    low, high = keys(numbers + 1, at, length, 0), keys(numbers + 1, at, length, 0xFFFFFFFF)
    distinct, first, which = np.unique(low, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack((which, item[at])), axis=1)
    names = np.array([name for name, _ in items], object)
    by_key = np.argsort(which, kind="stable")
    return Queries(vocabulary, distinct, high[first], length[first], (at + item[at])[by_key],
                   np.searchsorted(which[by_key], np.arange(len(distinct) + 1)),
                   np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), names[pairs[1]])


def occurrences(piece: Piece, queries: Queries):
    """Places (word, query) at which a query's words occur, and the piece's words."""
    words, hashes = word_hashes(piece)
    none = np.zeros(0, int)
    if not len(queries.vocabulary) or not len(hashes):
        return words, none, none
    number = np.minimum(np.searchsorted(queries.vocabulary, hashes), len(queries.vocabulary) - 1)
    known = queries.vocabulary[number] == hashes
    number = np.where(known, number + 1, 0)
    # Words up to the next one that no item has, or the document's end.
    ends = np.unique(np.concatenate((np.flatnonzero(~known), words.bounds[1:])))
    i = np.arange(len(hashes))
    reach = np.where(known, ends[np.minimum(np.searchsorted(ends, i, "right"), len(ends) - 1)] - i, 0)
    at = np.flatnonzero(reach >= queries.length.min())
    suffixes = keys(number, at, reach[at], 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    start, end = np.searchsorted(suffixes, queries.low), np.searchsorted(suffixes, queries.high, "right")
    found = np.maximum(end - start, 0)
    query = np.repeat(np.arange(len(found)), found)
    return words, at[order[np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found) + start[query]]], query


def matches(texts: pa.Array, before: list[dict] | None, queries: Queries) -> list[pa.Array]:
    """The columns ``ADDED`` for a column of texts, together with what earlier passes found."""
    rows = []
    for piece in pieces(texts):
        words, at, query = occurrences(piece, queries)
        steps = np.zeros(len(words.starts) + 1, int)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + queries.length[query], -1)
        hit = np.cumsum(steps[:-1]) > 0
        row = np.searchsorted(words.bounds, at, "right") - 1
        by_row = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[by_row], np.arange(len(words.bounds)))
        # Matches on one diagonal of text and benchmark are parts of one longer match.
        n = np.diff(queries.place_bounds)[query]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start, which = np.repeat(at, n), np.repeat(query, n)
        diagonal = start - queries.places[queries.place_bounds[which] + nth]
        order = np.lexsort((start, diagonal))
        start, which, diagonal = start[order], which[order], diagonal[order]
        head = np.flatnonzero(np.append(True, (np.diff(diagonal) != 0) | (np.diff(start) > 1))) if len(start) else start
        tail = np.append(head[1:], len(start)) - 1 if len(start) else start
        length = start[tail] + queries.length[which[tail]] - start[head]
        longest = {}
        for j in np.lexsort((-start[head], length)).tolist():
            i = int(np.searchsorted(words.bounds, start[head[j]], "right")) - 1
            longest[i] = (int(length[j]), int(start[head[j]]), int(which[head[j]]))
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            seen = np.unique(query[by_row[cuts[i]:cuts[i + 1]]])
            items = {x for q in seen.tolist() for x in queries.items[queries.bounds[q]:queries.bounds[q + 1]] if x is not None}
            size, place, q = longest.get(i, (0, None, None))
            name = None if q is None else queries.items[queries.bounds[q]]
            bits = np.packbits(hit[a:b])
            old = before[len(rows)] if before else None
            if old:
                bits |= np.frombuffer(old["hit_bits"], np.uint8)
                items |= set(old["items"])
                if old["longest_match"] >= size:
                    size, place, name = old["longest_match"], old["longest_at"], old["longest_item"]
                    a = 0
            rows.append((b - words.bounds[i], bits.tobytes(), int(np.bitwise_count(bits).sum()), sorted(items), size,
                         None if place is None else place - a, name))
    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string())
    return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]


def indexed_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's suffixes in blocks of bounded size, one after the other."""
    spark = benchmark.sparkSession
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for k in range(blocks):
        rows = benchmark.where(block == k).select(F.col("item_id").cast("string"), "text").distinct().collect()
        yield spark.sparkContext.broadcast(index_items([tuple(r) for r in rows]))


def find_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with what of ``benchmark`` (``item_id``, ``text``) each text holds.

    Words are runs of letters and digits (any character beyond ASCII counts as
    a letter), A-Z in lower case. Adds ``n_words``; ``n_hit``, the words inside
    a match; ``items``, the sorted ids, as strings, of the matching items;
    ``longest_match`` in words, ``longest_at``, its first word's place, and
    ``longest_item``; ``hit_bits``, a bit for each word. Null texts have no
    words; items without words match nothing; matches with an item whose id is
    null count as hits without an id. Columns of these names are replaced.
    """
    out = docs
    for k, queries in enumerate(indexed_blocks(benchmark)):
        if not k:
            out = with_columns_from(out, "text", lambda texts, q=queries: matches(texts, None, q.value), ADDED)
        else:
            names = ADDED.replace(",", " ").split()[::2]
            both = stored(out, "matches").withColumn("pass_", F.struct("text", *names))
            out = with_columns_from(both, "pass_", lambda x, q=queries: matches(
                x.field("text"), x.to_pylist(), q.value), ADDED).drop("pass_")
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a match in ``benchmark``; see `find_matches`."""
    for queries in indexed_blocks(benchmark):
        hits = F.arrow_udf(lambda texts, q=queries: matches(texts, None, q.value)[2], "long")
        docs = docs.where(hits("text") == 0)
    return docs


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it the benchmark's items cover."""
    found = find_matches(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "longest_at", "longest_item")
