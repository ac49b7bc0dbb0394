"""Removing lines that repeat an earlier line, exactly or nearly.

Lines are compared as sets of words by an exact set-similarity join. The words
of a line are ordered from rare to common. Two lines with a Jaccard similarity
of 0.9 or more differ in few words. One that only this line has parts at most
two pairs of neighbours in its order, one that only the other has at most one.
So two similar lines share a pair of neighbours among the first few, which is
rare in other lines. Lines
that meet in such a pair are candidates if their lengths, the pair's places and
a bitmap of their words allow the similarity. Each line is compared in full
with its closest candidate, and with all others only if that one fails.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.llm.tables import read, small, stored

#: Similar lines: 10 * common words >= TENTHS * all words.
TENTHS = 9
#: Words are counted in so many groups, by hash: enough to tell rare from common.
GROUPS = 1 << 16
#: Different sets with fewer words can't be similar enough.
LEAST_SIMILAR = 9


def word_array(text: Column) -> Column:
    """The parts of a text between spaces, tabs and line ends; empty parts included."""
    spaced = text
    for space in ("\t", "\r", "\n"):
        # Most lines have none, and looking for one takes less time than replacing it.
        spaced = F.when(F.contains(text, F.lit(space)), F.replace(spaced, F.lit(space), F.lit(" "))).otherwise(spaced)
    return F.split(spaced, " ")


def neighbours(size: Column) -> Column:
    """How many pairs of neighbours a line of so many different words lists.

    With ``a`` words of its own and ``b`` of the other line's, 10a + 9b <= size
    where the lines are similar, and 2a + b pairs at most are parted.
    """
    parted = 2 * F.floor(size / 10) + F.when(size % 10 == 9, 1).otherwise(0)
    return F.when(size >= LEAST_SIMILAR, parted + 1).otherwise(0).cast("int")


def parity_bits(words: Column) -> Column:
    """64 bits, each the parity of the words that fall on it: the sets of two
    lines differ in at least as many words as their bitmaps do in bits."""
    ones = F.array(*(F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(ones[w.bitwiseAND(F.lit(63))]))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def word_rarity(docs: DataFrame) -> Column:
    """An array over the word groups: how common each is, on a log scale, in the top bits of a long.

    It has ``GROUPS`` numbers at any input size and becomes a constant of the plan.
    A column or subquery would be copied for every line.
    """
    spark = docs.sparkSession
    counts = (docs.select(F.explode(word_array(F.col("text"))).alias("word"))
              .groupBy(F.xxhash64("word").bitwiseAND(F.lit(GROUPS - 1)).alias("id")).count())
    scaled = F.least(F.floor(F.log2(F.coalesce("count", F.lit(1))) * 1000), F.lit(65_535)).cast("long")
    scaled = F.shiftleft(scaled, 47)
    groups = spark.range(GROUPS).join(counts, "id", "left").select(F.struct("id", scaled.alias("r")).alias("g"))
    levels = groups.agg(F.transform(F.array_sort(F.collect_list("g")), lambda g: g["r"])).first()[0]
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def meetings(sets: DataFrame) -> DataFrame:
    """Where sets meet: a row for each set and listed pair that another set lists
    too, with ``head``, the earliest set of that list, and ``before``, the set's
    previous pair if that is shared as well."""
    listed = sets.select("set_id", F.posexplode("pairs").alias("at", "pair"))
    same = Window.partitionBy("pair")
    # Most pairs stand in one line only. They travel with its id alone; the others then get the line's description.
    shared = listed.withColumn("n", F.count("*").over(same)).where("n > 1").drop("n")
    own = F.struct("last", "doc_id", "line", "set_id", "size", "bits", "at").alias("own")
    shared = shared.join(sets.select("set_id", "first.last", "first.doc_id", "first.line", "size", "bits"), "set_id").select("pair", own)
    by_place = Window.partitionBy("own.set_id").orderBy("own.at")
    follows = F.lag("own.at").over(by_place) + 1 == F.col("own.at")
    return shared.withColumn("before", F.when(follows, F.lag("pair").over(by_place))).withColumn("head", F.min("own").over(same))


def bits_apart(x: Column, y: Column) -> Column:
    return F.bit_count(x["bits"].bitwiseXOR(y["bits"]))


def may_be_similar(x: Column, y: Column) -> Column:
    """Whether ``x`` is earlier and the lengths, the places of the shared pair and the bitmaps allow the similarity."""
    both = x["size"] + y["size"]
    most = F.least(x["size"] - x["at"], y["size"] - y["at"]) + F.least(x["at"], y["at"])
    lengths = (x["size"] * 10 >= y["size"] * TENTHS) & (y["size"] * 10 >= x["size"] * TENTHS)
    return ((x < y) & (x["set_id"] != y["set_id"]) & lengths & (most * (10 + TENTHS) >= both * TENTHS)
            & (bits_apart(x, y) * (10 + TENTHS) <= both * (10 - TENTHS)))


def closest(met: DataFrame) -> DataFrame:
    """For each ``y`` that may be similar to an ``x`` it meets, the one with the nearest bitmap."""
    x, y = F.col("x"), F.col("y")
    return met.where(may_be_similar(x, y)).groupBy(y["set_id"].alias("y")).agg(
        F.min_by(x["set_id"], bits_apart(x, y)).alias("x"))


def meeting_all(some: DataFrame, every: DataFrame) -> DataFrame:
    """Each ``y`` of ``some`` with each ``x`` that may be similar. Lines that share a
    run of neighbours meet once, where it starts, not in every pair of it."""
    starts = F.coalesce(F.col("x_before") != F.col("y_before"), F.lit(True))
    return some.join(every, "pair").where(starts & may_be_similar(F.col("x"), F.col("y")))


def similar_later(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set_id`` of each ``y`` that is similar to an ``x`` of ``pairs``, by their full texts."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("set_id")).distinct()
    places = stored(firsts.join(wanted, "set_id").select(
        "set_id", F.col("first.row").alias("row"), F.col("first.line").alias("line")), "places")
    words = F.array_remove(F.array_distinct(word_array(F.get(F.split("text", "\n"), F.col("line")))), "")
    texts = stored(docs.withColumn("row", row_key()).join(small(places, 40), "row")
                   .select("set_id", words.alias("words")).dropDuplicates(["set_id"]), "texts")
    both = pairs.join(texts.toDF("x", "x_words"), "x").join(texts.toDF("y", "y_words"), "y")
    common = F.size(F.array_intersect("x_words", "y_words"))
    every = F.size("x_words") + F.size("y_words") - common
    return both.where(common * 10 >= every * TENTHS).select(F.col("y").alias("set_id")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` (a key of ``doc_id`` and ``text``) and ``gone``, the numbers, from 0,
    of its lines that repeat an earlier one."""
    docs = docs.select("doc_id", "text")
    rarity = word_rarity(docs)
    split = docs.select("doc_id", row_key().alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    hashes = F.array_remove(F.transform(word_array(F.col("text")), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))
    rare_first = F.sort_array(F.transform(F.array_distinct("hashes"), lambda w: rarity[
        w.bitwiseAND(F.lit(GROUPS - 1))].bitwiseOR(F.shiftrightunsigned(w, 17))))
    listed = neighbours(F.size("words"))
    lines = stored(split.withColumn("hashes", hashes).select(
        "doc_id", "row", "line", rare_first.alias("words")).select(
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line", "row").alias("place"),
        F.xxhash64("words").alias("set_id"), F.size("words").alias("size"), parity_bits(F.col("words")).alias("bits"),
        F.zip_with(F.slice("words", 1, listed), F.slice("words", 2, listed), lambda a, b: F.xxhash64(a, b)).alias("pairs")),
        "lines").where("size > 0")
    firsts = lines.groupBy("set_id").agg(F.min("place").alias("first"))
    firsts = stored(firsts, "firsts")
    met = stored(meetings(lines.where(F.size("pairs") > 0).groupBy("set_id").agg(
        F.min("place").alias("first"), *(F.first(c).alias(c) for c in ("size", "bits", "pairs")))), "met")
    # Most repeats are close to the earliest line of a list. Only the others meet the whole list.
    every = met.select("pair", F.col("own").alias("x"), F.col("before").alias("x_before"))
    rest = met.where("own <> head").select("pair", F.col("own").alias("y"), F.col("before").alias("y_before"))
    near = stored(closest(met.select(F.col("head").alias("x"), F.col("own").alias("y"))), "near")
    lonely = rest.join(near.select(F.col("y").alias("set_id")), F.col("y.set_id") == F.col("set_id"), "left_anti")
    far = closest(meeting_all(lonely, every))
    likely = stored(near.unionByName(far), "likely")
    later = stored(similar_later(docs, firsts, likely), "later")
    doubtful = likely.join(later, likely["y"] == later["set_id"], "left_anti").select(F.col("y").alias("set_id"))
    pairs = meeting_all(rest.join(doubtful, F.col("y.set_id") == F.col("set_id"), "left_semi"), every).select(
        F.col("x.set_id").alias("x"), F.col("y.set_id").alias("y"))
    later = later.unionByName(similar_later(docs, firsts, pairs)).withColumn("later", F.lit(True))
    # A first line goes if a similar one is earlier; all others repeat a first line.
    judged = firsts.join(later, "set_id", "left")
    gone = lines.select("set_id", "place").join(judged, "set_id").where("later or place <> first")
    return gone.groupBy(F.col("place.row").alias("row")).agg(F.collect_set("place.line").alias("gone"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier line of any document.

    Lines end at a line feed, words at white space. Lines are compared as sets of words, with a Jaccard
    similarity of 0.9 or more. Earlier means a smaller ``doc_id`` (null last),
    then a smaller line number; what counts is the given text, not what is left
    of it. Lines without a word stay. Documents that lose all their lines go;
    null texts and texts that lose nothing stay as they are. Rows equal in id
    and text are one document and fare alike. ``n_chars``, where there is such a
    column, follows the new text.
    """
    found = stored(repeated_lines(docs), "repeats").withColumnsRenamed({"row": "row_", "gone": "gone_"})
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone_", i))
    joined = docs.withColumn("key_", row_key()).join(small(found, 100 + 8 * F.size("gone_")), F.col("key_") == F.col("row_"), "left")
    out = joined.withColumn("text", F.when(F.col("gone_").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    out = out.where("gone_ is null or text <> ''")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("gone_").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less the lines that an earlier one has."""
    return remove_repeated_lines(read(spark, tables_dir, "documents"))
