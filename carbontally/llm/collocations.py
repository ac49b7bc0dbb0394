"""Phrases whose words stand together more often than apart.

Counts of all phrases of up to four words are the sizes of subtrees in the
suffix tree of the corpus's words, cut off at that depth. The tree is never
built as a whole. Scans over the texts count ever longer prefixes and leave
those that are too rare to start a result. The remaining prefixes are put in
groups that fit a memory budget; a group's suffixes are sorted into its own
subtrees, and each phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.llm.tables import read, small, small_batches, stored
from carbontally.llm.words import LOWER_CODES, Piece, deal, gathered, mix, pieces, running, span_hash

#: Words of the longest phrase, occurrences that a phrase needs, and phrases returned for a language.
DEPTH, LEAST, MOST = 4, 30, 2000
#: A phrase goes if a longer one that holds it occurs this often, in percent.
INSIDE_PERCENT = 80
SCALE = 2_000_000
#: Suffixes for one group of subtrees, and hash slots by which prefixes are weighed.
GROUP_SUFFIXES, SLOTS = 1 << 20, 1 << 14
#: Pieces of text whose counts a task adds up before it sends them.
PORTION = 32
#: Bits of the largest table of frequent words or pairs that tasks get: 32 MiB.
MOST_BITS = 28

SEPARATES = np.zeros(256, bool)
SEPARATES[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~SEPARATES
IN_WORD[[0x20, 0x09]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

SUFFIX = {**{f"w{k}": np.uint64 for k in range(1, DEPTH + 1)}, "n": np.int64}


class Text:
    """A piece's words: ``ids`` (of the word in its language) and ``left``, the
    words from each on to the next separator or the text's end."""

    def __init__(self, piece: Piece, languages: np.ndarray):
        self.piece, self.words = piece, piece.words(IN_WORD)
        row = self.words.row
        starts, ends = self.words.starts, self.words.ends
        self.row = row + piece.first
        self.ids = mix(span_hash(running(LOWER_CODES[piece.data]), starts, ends) ^ languages[self.row]) | np.uint64(1)
        stretch = np.cumsum(SEPARATES[piece.data])[starts]
        last = np.flatnonzero(np.append((np.diff(stretch) != 0) | (np.diff(row) != 0), True)[:len(row)])
        i = np.arange(len(row))
        self.left = last[np.searchsorted(last, i)] + 1 - i if len(i) else i

    def spelled(self, which: np.ndarray) -> pa.Array:
        bounds = np.stack((self.words.starts, self.words.ends), 1).ravel()
        both = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[self.piece.data])])
        return both.take(pa.array(which * 2)).cast(pa.string())


def texts_of(batch: pa.RecordBatch) -> Iterator[Text]:
    names = batch.column("lang").dictionary_encode()
    codes = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names.dictionary.to_pylist()]
    languages = np.array(codes, np.uint64)[names.indices.to_numpy()]
    for piece in pieces(batch.column("text")):
        yield Text(piece, languages)


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, a place of each, and the sums of their ``n`` (1 where not given)."""
    order = np.argsort(keys)
    ordered = keys[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    sums = np.diff(np.append(heads, len(keys))) if n is None else np.add.reduceat(n[order], heads) if len(heads) else n
    return ordered[heads], order[heads], sums


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(batch: pa.RecordBatch, text: Text):
        ids, at, n = summed(text.ids)
        return ids, n, batch.column("lang").take(pa.array(text.row[at])), text.spelled(at)

    for found in batched((counted(batch, text) for batch in batches for text in texts_of(batch)), PORTION):
        ids, at, n = summed(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
        names, words = (pa.chunked_array([f[k] for f in found]).combine_chunks().take(pa.array(at)) for k in (2, 3))
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), names, words, pa.array(n)], ["id", "lang", "word", "n"])


def slot(ids: np.ndarray, bits: int) -> np.ndarray:
    return (ids >> np.uint64(64 - bits)).astype(np.int64)


def bit_table(ids: DataFrame) -> np.ndarray:
    """A table with the bit of each id set, by its first bits. Tasks look ids up
    in it: what isn't there is no such id. Some others pass, which costs time but changes no result."""
    bits = int(min(MOST_BITS, max(16, ids.count().bit_length() + 4)))
    slots = ids.select(F.shiftrightunsigned("id", 64 - bits).alias("slot"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("slot", F.lit(64)).cast("int"))
    rows = slots.groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros((1 << bits) // 64, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def known(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return table[slot(ids, len(table).bit_length() - 1)]


def pair_ids(text: Text, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of frequent words start, and the pairs' ids."""
    often = known(words, text.ids)
    at = np.flatnonzero((text.left[:-1] > 1) & often[:-1] & often[1:]) if len(often) else np.zeros(0, np.int64)
    return at, mix(text.ids[at] * np.uint64(3) + mix(text.ids[at + 1]))


def packed_rows(key: str, kinds: dict[str, type], dealt: dict[int, dict[str, bytes]]) -> pa.RecordBatch:
    schema = pa.schema([(key, pa.int32()), *((k, pa.binary()) for k in kinds)])
    return pa.RecordBatch.from_pylist([{key: k} | row for k, row in dealt.items()], schema)


def count_pairs(words, buckets: int):
    """Pairs of frequent words in each portion, dealt out to be added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batched((summed(pair_ids(text, words.value)[1]) for batch in batches for text in texts_of(batch)), PORTION):
            ids, _, n = summed(np.concatenate([f[0] for f in found]), np.concatenate([f[2] for f in found]))
            yield packed_rows("bucket", {"id": 0, "n": 0}, deal((ids % np.uint64(buckets)).astype(np.int64), {"id": ids, "n": n.astype(np.uint32)}))
    return run


def add_pairs(least: int):
    def run(table: pa.Table) -> pa.Table:
        ids, _, n = summed(gathered(table["id"], np.uint64), gathered(table["n"], np.uint32).astype(np.int64))
        return pa.table({"id": ids[n >= least].view(np.int64), "n": n[n >= least]})
    return run


def group_prefixes(pairs: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The first group of each slot of prefixes, and over how many groups it is
    spread. Small slots share a group; those beyond the budget are told apart by their later words."""
    weights = np.zeros(SLOTS, np.int64)
    at = F.shiftrightunsigned("id", 64 - (SLOTS.bit_length() - 1))
    for slot_, n in pairs.groupBy(at).agg(F.sum("n")).collect():
        weights[slot_] = n
    spread = np.maximum(-(-weights // budget), 1)
    first, group, filled = np.zeros(SLOTS, np.int64), 0, 0
    for k, (n, over) in enumerate(zip(weights.tolist(), spread.tolist())):
        if filled and filled + n > budget:
            group, filled = group + 1, 0
        first[k], filled = group, filled + n
        if over > 1:
            group, filled = group + over, 0
    return first, spread


def file_suffixes(words, pairs, groups):
    """Suffixes that start with frequent pairs, as far as their pairs are frequent, by group."""
    def suffixes(text: Text):
        at, ids = pair_ids(text, words.value)
        often = known(pairs.value, ids)
        at, ids = at[often], ids[often]
        goes_on = np.zeros(len(text.ids) + DEPTH, bool)
        goes_on[at] = True
        padded = np.append(text.ids, np.zeros(DEPTH, np.uint64))
        columns, reaches, rest = [padded[at], padded[at + 1]], np.ones(len(at), bool), np.zeros(len(at), np.uint64)
        for k in range(2, DEPTH):
            reaches = reaches & goes_on[at + k - 1]
            columns.append(np.where(reaches, padded[at + k], np.uint64(0)))
            rest = mix(rest + columns[-1])
        keys, which, n = summed(mix(ids + rest))
        return *(c[which] for c in columns), ids[which], rest[which], keys, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, spread = groups.value
        for found in batched((suffixes(text) for batch in batches for text in texts_of(batch)), PORTION):
            *columns, ids, rest, keys, n = map(np.concatenate, zip(*found))
            _, which, n = summed(keys, n)
            place = slot(ids[which], SLOTS.bit_length() - 1)
            group = first[place] + (rest[which] % spread[place].astype(np.uint64)).astype(np.int64)
            yield packed_rows("group", SUFFIX, deal(group, {f"w{k + 1}": c[which] for k, c in enumerate(columns)} | {"n": n}))
    return run


def grow_subtrees(groups, least: int):
    """Sorts a group's suffixes; every change at some depth is a node, and the leaves up to the next one add up to its count.

    Nodes below ``least`` stay out, as their group has all their leaves. Only
    shorter phrases of a prefix that is spread over several groups have leaves elsewhere too.
    """
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first, spread = groups.value
        divided = spread[np.searchsorted(first, key[0].as_py(), "right") - 1] > 1
        columns = [gathered(table[k], kind) for k, kind in SUFFIX.items()]
        order = np.lexsort(columns[-2::-1])
        for k, column in enumerate(columns):
            columns[k] = column[order]
        *words, n = columns
        total, phrases, counts = np.append(0, np.cumsum(n)), [], []
        changed = np.append(True, words[0][1:] != words[0][:-1])[:len(n)]
        for depth in range(2, DEPTH + 1):
            changed = changed | np.append(True, words[depth - 1][1:] != words[depth - 1][:-1])[:len(n)]
            heads = np.flatnonzero(changed)
            sums = np.diff(np.append(total[heads], total[-1]))
            kept = (words[depth - 1][heads] != 0) & (sums >= (1 if divided and depth < DEPTH else least))
            phrases.append(np.stack([w[heads[kept]] if k < depth else np.zeros(kept.sum(), np.uint64) for k, w in enumerate(words)], 1))
            counts.append(sums[kept])
        rows = np.concatenate(phrases).view(np.int64)
        return pa.table({**{f"w{k + 1}": rows[:, k] for k in range(DEPTH)}, "n": np.concatenate(counts)})
    return run


def phrase_counts(docs: DataFrame, pairs: DataFrame, words, least: int) -> DataFrame:
    """``words`` (ids) and ``n`` of each phrase of two words or more that occurs at least ``least`` times."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(bit_table(pairs))
    groups = spark.sparkContext.broadcast(group_prefixes(pairs, GROUP_SUFFIXES))
    columns = [f"w{k}" for k in range(1, DEPTH + 1)]
    filed = docs.mapInArrow(file_suffixes(words, frequent, groups), ", ".join(["group int", *(f"{k} binary" for k in SUFFIX)]))
    nodes = filed.groupBy("group").applyInArrow(grow_subtrees(groups, least), ", ".join(f"{k} long" for k in SUFFIX))
    # Nodes of a prefix that is spread over several groups are added up.
    counted = nodes.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counted.select(F.array_remove(F.array(*columns), 0).alias("words"), "n")


def exact(n: Column | int) -> Column:
    return (F.lit(n) if isinstance(n, int) else n).cast("decimal(19,0)")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the score of their weakest cut: how often the phrase occurs, against its two parts."""
    size = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    part = lambda side, n: small(counts, 80).select(F.col("words").alias(side), F.col("n").alias(n))
    both = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    score = F.call_function("div", exact(SCALE) * exact(F.col("a")), exact(F.col("l")) + exact(F.col("r")))
    return both.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "words", "a", "cut.l", "cut.r", "cut.score")


def without_parts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` less those that mostly occur inside one longer phrase."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    longer = counts.where(size > 2).select("n", F.explode(inner).alias("words")).groupBy("words").agg(F.max("n").alias("longer"))
    covered = exact(F.col("longer")) * 100 >= exact(F.col("a")) * INSIDE_PERCENT
    return phrases.join(longer, "words", "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    ``docs`` has ``text`` and ``lang``. Words are in lower case (A-Z), between
    spaces and tabs; phrases don't cross punctuation (``.,;:!?``) or line ends.
    ``a`` counts a phrase, overlaps included, and must reach ``least``. Of all
    ways to cut it in two parts, occurring ``l`` and ``r`` times, the one with the lowest
    ``score``, 2,000,000 a / (l + r), counts; of equal ones the shortest first part.
    Phrases go if a longer phrase around them occurs at least 80 % as often.
    ``n`` counts the language's words. Ranks go by score, then ``a``, then the
    phrase's bytes. A null ``lang`` counts as ``und``; null and empty texts have
    no words. A language without such phrases has no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    with small_batches(spark):
        words = stored(docs.mapInArrow(count_words, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(
            F.sum("n").alias("n")), "words")
        frequent = words.where(F.col("n") >= least)
        table = spark.sparkContext.broadcast(bit_table(frequent))
        buckets = -(-size // (8 << 20)) or 1
        pairs = stored(docs.mapInArrow(count_pairs(table, buckets), "bucket int, id binary, n binary").groupBy("bucket").applyInArrow(
            add_pairs(least), "id long, n long"), "pairs")
        phrases = stored(phrase_counts(docs, pairs, table, least), "phrases")
    counts = stored(phrases.unionByName(frequent.select(F.array("id").alias("words"), "n")), "counts")
    names = small(frequent.select("id", "lang", "word"), 40 + F.octet_length("word"))
    found = without_parts(scored(phrases, counts), phrases).withColumn("id", F.get("words", F.lit(0))).join(names.drop("word"), "id").drop("id")
    # Ties at the end stay until the phrases are spelled out.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = stored(found.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= most), "ranked")
    spelled = found.select("words", F.posexplode("words").alias("at", "id")).join(names.drop("lang"), "id").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts")).select("words", F.array_join("parts.word", " ").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = found.join(spelled, "words").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read(spark, tables_dir, "documents"))
