"""Token ids of a corpus in compressed files that can be read at any place.

The ids of all documents, in order of ``doc_id``, form one long sequence. It is
cut into blocks, and each block is compressed by a grammar (Re-Pair): the most
frequent pairs of neighbouring ids are replaced by new symbols, and again pairs
of those, until no pair is frequent. Each rule is stored with the number of ids
that it stands for, so a reader finds the symbols of any stretch by adding up
lengths and expands only those.

A folder holds two Parquet tables:

* ``blocks``: ``part`` and ``block`` (their order is that of the ids), the
  documents' ``doc_ids`` and ``sizes``, and ``segments``, each with ``symbols``,
  ``rules`` (a pair of symbols each; the first rule makes symbol ``first``) and
  the rules' ``lengths``. Symbols take 3 bytes, lengths 4, little-endian.
* ``starts``: for each block the number of ids before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbontally.config import run_dir
from carbontally.llm.tables import read, small
from carbontally.llm.words import BYTE_CODES, NOT_SPACE, Piece, pieces, running, span_hash

TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: Text for one task and for one block, in bytes.
PART_BYTES, BLOCK_BYTES = 16 << 20, 1 << 20
#: Ids compressed by one grammar at most.
SEGMENT_IDS = 1 << 19
#: Pairs that occur less often are not replaced.
LEAST_PAIRS = 8
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 1 << 20
#: Where a byte of PUNCTUATION follows a LETTER, tokenizers start a new token.
LETTER, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
PUNCTUATION[list(b".,;:!?#$%&*")] = True

SEGMENT = pa.struct([("first", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])
BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("sizes", pa.list_(pa.int64())), ("segments", pa.list_(SEGMENT))])
BLOCK_COLUMNS = """part int, block int, n_ids long, doc_ids array<long>, sizes array<long>,
    segments array<struct<first: int, symbols: binary, rules: binary, lengths: binary>>"""


class WordEncoder:
    """Ids of texts, word by word: each distinct word passes the tokenizer once.

    Words are also cut where punctuation follows a letter, which makes fewer
    distinct ones. Words of ASCII letters go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        whole, *parts = (x.ids for x in self.tokenizer.encode_batch_fast(["One two, a.", "One", "two", ",", "a", "."]))
        if whole != sum(parts, []) or self.ids([b"One"])[0] != parts[0]:
            raise ValueError("the tokenizer must ignore case and white space and part words from punctuation")
        self.forget()

    def forget(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes of words, and their places below
        self.flat, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = self.ids(words)
        number = len(self.known) + np.arange(len(words))
        self.flat = np.concatenate((self.flat, np.fromiter(chain.from_iterable(found), np.uint32)))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(list(map(len, found)))))
        at = np.searchsorted(self.known, hashes)
        self.known, self.number = np.insert(self.known, at, hashes), np.insert(self.number, at, number)

    def ids(self, words: list[bytes]) -> list[list[int]]:
        others = iter(self.tokenizer.encode_batch_fast([w.decode() for w in words if not w.isalpha()], add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w.lower().decode())] if w.isalpha() else next(others).ids for w in words]

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """The piece's ids end to end, and how many each row has."""
        words = piece.words(NOT_SPACE)
        data = piece.data[NOT_SPACE[piece.data]]
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = True
        cut[1:-1] |= PUNCTUATION[data[1:]] & LETTER[data[:-1]]
        offsets = np.flatnonzero(cut)
        hashes, example, which = np.unique(
            span_hash(running(BYTE_CODES[data]), offsets[:-1], offsets[1:]), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > KNOWN_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            text = data.tobytes()
            self.learn(hashes[new], [text[a:b] for a, b in zip(offsets[example[new]].tolist(), offsets[example[new] + 1].tolist())])
        which = self.number[np.searchsorted(self.known, hashes)][which]
        n = self.bounds[which + 1] - self.bounds[which]
        before = np.concatenate(([0], np.cumsum(n)))
        ids = self.flat[np.arange(before[-1]) + np.repeat(self.bounds[which] - before[:-1], n)]
        return ids, np.diff(before[np.searchsorted(offsets, ends[words.bounds])])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)


def parts_of(piece: Piece) -> Iterator[Piece]:
    """A text longer than a block in parts that end at white space; other pieces as they are."""
    if len(piece.data) <= BLOCK_BYTES or len(piece.offsets) > 2:
        yield piece
        return
    spaces, start = np.flatnonzero(~NOT_SPACE[piece.data]), 0
    while start < len(piece.data):
        k = np.searchsorted(spaces, start + BLOCK_BYTES)
        end = int(spaces[k]) + 1 if k < len(spaces) else len(piece.data)
        yield Piece(piece.data[start:end], np.array([0, end - start]), piece.first)
        start = end


def chosen_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs of ``ids`` and the places where they are replaced.

    Places don't overlap: of two that would, the more frequent pair's one stays.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:]
    ordered = np.sort(pairs)
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    count = np.diff(np.append(heads, len(ordered)))
    often = np.flatnonzero(count >= max(LEAST_PAIRS, count.max() // 64))
    if not len(often):
        return none
    keys, count = ordered[heads[often]], count[often]
    spread = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
    # Equally frequent pairs come in order of a hash, or a repeated passage would give up only one pair at a time.
    rank = np.empty(len(keys), np.int64)
    rank[np.lexsort((spread(keys), -count))] = np.arange(len(keys))
    # A small table of hashes rules out most places before the exact search.
    table = np.zeros(1 << 18, bool)
    table[spread(keys)] = True
    at = np.flatnonzero(table[spread(pairs)])
    found = np.minimum(np.searchsorted(keys, pairs[at]), len(keys) - 1)
    same = keys[found] == pairs[at]
    at, found = at[same], found[same]
    # Runs of one id, as in "a a a", take every other place.
    follows = np.append(False, (np.diff(at) == 1) & (np.diff(found) == 0))
    nth = np.arange(len(at)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
    order = rank[found] * 2 + nth % 2
    touching = np.diff(at) == 1
    stays = np.append(True, ~touching | (order[1:] < order[:-1])) & np.append(~touching | (order[:-1] < order[1:]), True)
    uses = np.bincount(found[stays], minlength=len(keys))
    stays &= uses[found] >= 3
    return keys, np.stack((at[stays], found[stays]))


def compress(ids: np.ndarray) -> dict:
    """A segment of the file: ``ids`` as a sequence of symbols and the rules that made them."""
    first = int(ids.max(initial=0)) + 1
    symbols, rules, lengths = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], np.ones(first, np.uint32)
    while len(symbols) > 1:
        keys, places = chosen_pairs(symbols)
        if places.size <= len(symbols) // 25:
            break
        used, which = np.unique(places[1], return_inverse=True)
        made = np.stack((keys[used] >> np.uint64(32), keys[used] & np.uint64(0xFFFFFFFF)), 1).astype(np.uint32)
        left = np.ones(len(symbols), bool)
        left[places[0] + 1] = False
        symbols[places[0]] = len(lengths) + which
        symbols = symbols[left]
        rules.append(made)
        lengths = np.append(lengths, lengths[made].sum(1, dtype=np.uint32))
    if len(lengths) > 1 << 24:
        raise ValueError("token ids must be below 2**23")
    return {"first": first, "symbols": packed(symbols), "rules": packed(np.concatenate(rules).ravel()),
            "lengths": lengths[first:].astype("<u4").tobytes()}


def packed(symbols: np.ndarray) -> bytes:
    return symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel()


def expand(segment: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a segment; only the symbols over them are expanded."""
    first, symbols = segment["first"], unpacked(segment["symbols"])
    rules, lengths = unpacked(segment["rules"]).reshape(-1, 2), np.frombuffer(segment["lengths"], "<u4")
    skipped = 0
    if start or stop is not None:
        size = np.where(symbols < first, 1, np.append(lengths, 1)[np.maximum(symbols, first) - first])
        ends = np.cumsum(size)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, ends[-1] if stop is None else stop) + 1 if len(ends) else 0
        skipped, symbols = (int(ends[low - 1]) if low else 0), symbols[low:high]
    while len(made := np.flatnonzero(symbols >= first)):
        pair, n = rules[symbols[made] - first], np.ones(len(symbols), np.int64)
        n[made] = 2
        at = made + np.arange(len(made))
        symbols = np.repeat(symbols, n)
        symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
    return symbols[start - skipped:None if stop is None else stop - skipped]


def write_blocks(tokenizer, end_id: int):
    """Encodes and compresses a task's documents, which come in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, words = TaskContext.get().partitionId(), 0, encoder(tokenizer.value)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for piece in pieces(batch.column("text"), BLOCK_BYTES):
                found = [words.encode(p) for p in parts_of(piece)]
                ids = np.concatenate([i for i, _ in found])
                sizes = sum(n for _, n in found) if len(found) > 1 else found[0][1]
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                segments = [compress(ids[i:i + SEGMENT_IDS]) for i in range(0, len(ids), SEGMENT_IDS)]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "n_ids": len(ids), "doc_ids": doc_ids[piece.rows], "sizes": (sizes + 1).tolist(),
                    "segments": segments}], BLOCK)
                block += 1
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the token ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    ``tokenizer`` is the file of a tokenizer that drops white space. Each
    document ends with ``end_id``; null and empty texts have no other id. Null
    ids come last; documents with one id lie next to each other, in the order
    of their texts' hashes. The file is read on the driver, so executors need no copy.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    with open(tokenizer, encoding="utf-8") as f:
        sent = spark.sparkContext.broadcast(f.read())
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    dealt = docs.repartitionByRange(-(-size // PART_BYTES) or 1, *order).sortWithinPartitions(*order)
    dealt.mapInArrow(write_blocks(sent, end_id), BLOCK_COLUMNS).write.parquet(f"{path}/blocks")
    # Running sums inside each part, then over the parts, of which there are few.
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("start"))
    inside = blocks.withColumn("inside", before(Window.partitionBy("part").orderBy("block")))
    inside.join(parts, "part").select("part", "block", (F.col("start") + F.col("inside")).alias("start"), "n_ids").write.parquet(f"{path}/starts")


def describe_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decodes blocks and gives each document's place in its block, size and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([expand(x) for x in row["segments"]]).astype("<u4")
            ends = np.cumsum(row["sizes"])
            sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), row["sizes"])]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(sums), pa.int32()), "block": pa.array([row["block"]] * len(sums), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "inside": pa.array(ends - row["sizes"], pa.int64()),
                "n_tokens": pa.array(row["sizes"], pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})


def documents_in(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32`` of each
    document, from its decoded ids in the files under ``path``."""
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks")
    found = blocks.mapInArrow(describe_documents, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    starts = small(spark.read.parquet(f"{path}/starts").drop("n_ids"), 16)
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def ids_between(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The corpus's ids ``start`` to ``stop``. Reads only the blocks that hold them."""
    wanted = spark.read.parquet(f"{path}/starts").where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks").join(F.broadcast(wanted.drop("n_ids")), ["part", "block"])
    out = [np.zeros(0, np.uint32)]
    for row in blocks.select("start", "segments", "n_ids").orderBy("start").toLocalIterator():
        for k, segment in enumerate(row["segments"]):
            begin = row["start"] + k * SEGMENT_IDS
            size = min(SEGMENT_IDS, row["start"] + row["n_ids"] - begin)
            a, b = max(start - begin, 0), min(stop - begin, size)
            if a < b:
                out.append(expand(segment.asDict(), a, b))
    return np.concatenate(out)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token ids and describes each one as read back from the files."""
    path = run_dir(spark, "tokens")
    write_token_files(read(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return documents_in(spark, path)
