"""How quality filters interact: what each removes, alone and after the others.

Every document gets a mask with a bit for each filter that it fails. Four
filters look at the text alone. The fifth, copies of an earlier text, needs all
texts: they are dealt out by adaptive prefixes, which are as long as it takes to
tell neighbouring ranges apart, and each range goes into a compressed trie. A text's terminal there
holds the smallest id that has it. Counts by mask are all that the report over
all orders of the filters needs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.substrings import LAST, ids_of
from carbontally.llm.tables import read, small, stored
from carbontally.llm.words import BYTE_CODES, NOT_SPACE, Piece, pieces, running, span_hash

FILTERS = "ABCDE"
LEAST_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

#: Text for one trie, in bytes.
RANGE_BYTES = 12 << 20
#: Prefixes of a bounded sample cut the texts into ranges: sampled texts for each
#: range, their characters, and the most ranges. Beyond that, checksums split each range further.
SAMPLED, PREFIX, MOST_RANGES = 32, 256, 4096
MAPPED = "range int, doc_id long, part string, mask int, text string"
JUDGED = "doc_id long, part string, mask int"

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(SYMBOLS)] = True


def text_masks(piece: Piece) -> np.ndarray:
    """A bit for each of the first four filters that a text fails."""
    words, rows = piece.words(NOT_SPACE), len(piece.offsets) - 1
    n = np.diff(words.bounds)
    # Hashes with the row's number in the last bits: sorted, they count each row's distinct words.
    bits = np.uint64(max(1, rows.bit_length()))
    hashes = span_hash(running(BYTE_CODES[piece.data]), words.starts, words.ends)
    distinct = np.unique((hashes >> bits << bits) | words.row.astype(np.uint64))
    distinct = np.bincount((distinct & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), minlength=rows)

    def count(which: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(which)))[piece.offsets])

    capitals = count((piece.data >= 0x41) & (piece.data <= 0x5A))
    characters = count((piece.data & 0xC0) != 0x80)
    fails = (n < LEAST_WORDS, 100 * distinct < DISTINCT_PERCENT * n, 100 * capitals > CAPITALS_PERCENT * characters, count(IS_SYMBOL[piece.data]) > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails))


def range_bounds(docs: DataFrame, ranges: int) -> list[bytes]:
    """Prefixes that cut the texts into ranges of about equal size, from a sample.

    Each is just long enough to lie above the text before it in the sample.
    """
    n = docs.count()
    sample = docs.sample(min(1.0, SAMPLED * ranges / max(n, 1)), seed=1).select(
        F.coalesce(F.substring("text", 1, PREFIX), F.lit("")), F.coalesce(F.octet_length("text"), F.lit(0))).collect()
    sample = sorted((text.encode(), size) for text, size in sample)
    share = sum(size for _, size in sample) / ranges
    bounds, filled, before = [], 0, b""
    for text, size in sample:
        if filled > (len(bounds) + 1) * share:
            bounds.append(text if text == before else text[:common_length(text, before) + 1])
        filled, before = filled + size, text
    return bounds


def range_of(text: bytes, bounds: list[bytes], splits: int) -> int:
    """The range of a text. Where one prefix spans several ranges, or ranges are
    split, the whole text's checksum picks one."""
    key = text[:4 * PREFIX].decode("utf-8", "ignore")[:PREFIX].encode()
    low, high, check = bisect_left(bounds, key), bisect_right(bounds, key), crc32(text)
    if high - low > 1:
        high = low + 1 + check % (high - low)
    return high * splits + check // len(bounds or [0]) % splits


def map_texts(bounds: list[bytes], splits: int):
    """Masks of all documents, and the texts that a trie has to judge.

    A text that a task has sent with a smaller id needs no second look: it is a
    copy. Those rows go on without text, spread over all ranges.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            ids, texts = ids_of(batch.column("doc_id")), []
            masks, ranges = [], np.zeros(len(ids), np.int32)
            for piece in pieces(batch.column("text")):
                masks.append(text_masks(piece))
                data = piece.data.tobytes()
                for i, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()), piece.first):
                    text, doc = data[a:b], int(ids[i])
                    key = blake2b(text, digest_size=16).digest()
                    if sent.get(key, LAST + 1) < doc:
                        masks[-1][i - piece.first] |= COPY
                        ranges[i] = doc % ((len(bounds) + 1) * splits)
                        texts.append(None)
                    else:
                        sent[key] = doc
                        ranges[i] = range_of(text, bounds, splits)
                        texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges), pa.array(ids), batch.column("part"), pa.array(np.concatenate(masks or [ranges])), pa.array(texts, pa.binary()).cast(pa.string())],
                ["range", "doc_id", "part", "mask", "text"])
    return run


class TextTrie:
    """A compressed trie of whole texts. Its terminals hold the smallest id of each text."""

    def __init__(self):
        self.root: dict = {}
        self.least: list[int] = []

    def insert(self, text: bytes, doc: int) -> int:
        """Files ``doc`` under ``text``; returns the number of the text's terminal."""
        node, at = self.root, 0
        while True:
            edge = node.get(text[at:at + 1])
            if edge is None:
                node[text[at:at + 1]] = [text[at:], len(self.least)]
                self.least.append(doc)
                return len(self.least) - 1
            label, below = edge
            if text.startswith(label, at) and (isinstance(below, dict) or at + len(label) == len(text)):
                if not isinstance(below, dict):
                    self.least[below] = min(self.least[below], doc)
                    return below
                node, at = below, at + len(label)
                continue
            # The edge is cut where the text leaves it.
            k = common_length(label, text[at:at + len(label)])
            edge[:] = label[:k], {label[k:k + 1]: [label[k:], below]}


def common_length(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the copies among a range's texts once all of them are in its trie."""
    trie, rows = TextTrie(), []
    for batch in batches:
        terminals = [-1 if text is None else trie.insert(text, doc) for text, doc in zip(
            batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").to_pylist())]
        rows.append((np.array(terminals, np.int64), batch.select(["doc_id", "part", "mask"])))
    least = np.array([*trie.least, LAST], np.int64)
    for terminals, batch in rows:
        copy = batch.column("doc_id").to_numpy() > least[terminals]
        mask = batch.column("mask").to_numpy() | np.where(copy, COPY, 0).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(mask)], ["doc_id", "part", "mask"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its ``lang``) and ``mask`` for each row of ``docs``.

    Bit k of ``mask`` is set if the text fails filter k: fewer than 200 words;
    fewer than half of the words distinct; more than 3 % capitals A-Z; one of
    ``#$%&*|``; identical to the text of a smaller ``doc_id``. Null texts are
    empty, so they have no words and are copies of each other. A null ``doc_id``
    counts as larger than all others and is returned as the largest long.
    Rows with one id and text are no copies of each other. A null ``lang`` is an empty part.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("part"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tries = -(-size // RANGE_BYTES) or 1
    bounds = range_bounds(docs, min(tries, MOST_RANGES))
    return docs.mapInArrow(map_texts(bounds, -(-tries // MOST_RANGES)), MAPPED).groupBy("range").applyInArrow(find_copies, JUDGED)


def orders() -> Column:
    """For every order of the filters and step in it: the filter's bit and those before it."""
    rows = [(x, k + 1, 1 << FILTERS.index(x[k]), sum(1 << FILTERS.index(y) for y in x[:k]))
            for x in map("".join, permutations(FILTERS)) for k in range(len(x))]
    return F.from_json(F.lit("[" + ",".join('{"o":"%s","s":%d,"f":%d,"b":%d}' % r for r in rows) + "]"),
                       "array<struct<o: string, s: int, f: int, b: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for each ``lang``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Returns ``part``, ``filter_order``, ``step`` and
    the part's documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter but went earlier), ``unique_fails``
    (they fail only this filter), ``good_lost`` and ``toxic_lost`` (removed here
    with quality 1 or toxic 1) and ``shapley``, the filter's removals summed
    over all 120 orders. Several labels of one document count if one of them is
    1. See `failed_filters` for the filters and null values. Without documents there are no rows.
    """
    judged = failed_filters(docs).groupBy("doc_id", "part", "mask").count()
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic")).where("good or toxic")
    known = small(stored(known, "labels"), 20)
    counts = judged.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("count")).otherwise(0)).alias("toxic"))
    steps = counts.select("*", F.explode(orders()).alias("x")).select("*", "x.*")
    mask, f, before = F.col("mask"), F.col("f"), F.col("b")
    fails, earlier = mask.bitwiseAND(f) != 0, mask.bitwiseAND(before) != 0
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")
    # A filter comes first among the k that a document fails in 1 of k orders.
    share = F.col("n") * F.floor(F.lit(120) / F.bit_count(mask))
    return steps.groupBy("part", F.col("o").alias("filter_order"), F.col("s").alias("step")).agg(
        total(mask.bitwiseAND(before.bitwiseOR(f)) == 0).alias("kept"), total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"), total(mask == f).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"), total(fails & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from all documents, in every order."""
    return audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
