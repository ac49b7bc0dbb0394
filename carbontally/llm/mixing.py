"""Mixing sources to target weights.

Documents get hash-random keys. Within each source they are ordered by key,
running sums of their sizes place each one on the source's line of words, and
the line is cut exactly at the source's budget. A budget above the source's
size repeats the whole source before the cut.

The running sums need no task that holds a source: keys are uniform, so a
source is split into ranges of keys of about equal size, summed apart, and
the sums of earlier ranges are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbontally.llm.tables import read, small, stored

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
RANGE_ROWS = 50_000
SEED = 17


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """Budgets per source that add up to all words.

    ``sources`` has ``source`` and ``source_size``. Sources in order of code
    points, null last, weigh ``weights``, repeating, and share the total by
    weight. None gets more than ``limit`` times its size; what is over goes to
    the others by weight until none is above. Adds ``target``.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = stored(sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double")), "weights")
    # A source is at its limit once the words per unit of weight pass this level.
    level, full = F.col("source_size") * limit / F.col("weight"), -1.0
    while True:
        capped = F.when(level <= full, F.col("source_size") * limit)
        total, spent, weight = ranked.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(capped), F.lit(0.0)),
            F.coalesce(F.sum(F.when(capped.isNull(), F.col("weight"))), F.lit(0.0))).first()
        share = (total - spent) / weight if weight else 0.0
        if not weight or share <= full or not ranked.where((level > full) & (level <= share)).limit(1).count():
            return ranked.select("source", "source_size", F.coalesce(capped, F.col("weight") * share).alias("target"))
        full = share


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """Words to take from each document: ``doc_id``, ``key``, ``size``, ``source``,
    ``source_size``, ``target``, ``taken``.

    ``size`` counts words; ``taken`` counts repeats. Whole passes over a source
    take all its documents; in the last pass the document at the cut gives
    only the words up to it, so a source's ``taken`` add up to its budget,
    rounded down. Null texts and texts without words have size 0 and give
    nothing. A null source is a source. Equal rows have equal keys and any
    order among them gives the same rows. No documents give no rows.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("key")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    plan = source_targets(sources, weights, limit).join(
        sources.select(F.col("source").alias("same"), "n"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    plan = stored(plan.select(F.struct("source").alias("s"), "source_size", "target", "n"), "plan")
    # The key's top bits choose its range; ranges grow in number with the source.
    part = F.floor((F.shiftrightunsigned(F.col("key"), 32) / F.lit(2.0**32)) * F.ceil(F.col("n") / RANGE_ROWS))
    placed = sizes.withColumn("s", F.struct("source")).join(plan, "s").withColumn("part", part)
    ranges = placed.groupBy("s", "part").agg(F.sum("size").alias("range_size"))
    before = F.sum("range_size").over(Window.partitionBy("s").orderBy("part")) - F.col("range_size")
    order = (Window.partitionBy("s", "part").orderBy(F.shiftrightunsigned(F.col("key"), 1), "key", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.sum("size").over(order) - F.col("size") + F.col("before")
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    cut = F.least(F.greatest(budget - passes * F.col("source_size") - start, F.lit(0)), F.col("size"))
    return (placed.join(ranges.select("s", "part", before.alias("before")), ["s", "part"])
            .select("doc_id", "key", "size", "source", "source_size", "target",
                    (passes * F.col("size") + cut).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as they are taken.

    A document at a source's cut appears with its text up to the cut and its
    ``n_chars``, where there is such a column, to match. Documents that give
    no words are left out. ``copy`` numbers a document's copies from 0; it
    replaces a column of that name.
    """
    # A source is cut at one key: documents before it are taken once more than
    # those after it. So the texts need only each source's cut, and don't travel.
    passes = F.floor(F.floor("target") / F.greatest("source_size", F.lit(1)))
    place = F.col("key").bitwiseXOR(F.lit(-1 << 63))  # keys are ordered without a sign
    taken = mix_sources(docs, weights, limit).where("size > 0").withColumns({"passes": passes, "place": place})
    short = F.col("taken") < (F.col("passes") + 1) * F.col("size")
    cuts = stored(taken.groupBy("source").agg(F.first("passes").alias("passes"), F.min(F.when(short, place)).alias("cut")), "cuts")
    at_cut = taken.join(small(cuts.select(F.col("source").alias("s"), "cut"), 60), F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("cut")))
    # Equal rows have one key: at the cut they share what is left.
    shares = at_cut.groupBy("source").agg(F.round(F.avg("taken")).cast("long").alias("share"))
    plan = stored(cuts.join(shares.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("source_"), "passes", "cut", "share"), "cut-plan")
    rows = docs.select(F.struct(*docs.columns).alias("doc"),
                       F.xxhash64(F.lit(SEED), "doc_id", "text").bitwiseXOR(F.lit(-1 << 63)).alias("place"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).where("size > 0")
    words = (F.when(F.col("place") == F.col("cut"), F.col("share"))
             .when(F.col("cut").isNull() | (F.col("place") < F.col("cut")), (F.col("passes") + 1) * F.col("size"))
             .otherwise(F.col("passes") * F.col("size")))
    joined = rows.join(small(plan, 80), F.col("doc.source").eqNullSafe(F.col("source_"))).withColumn("words", words).where("words > 0")
    out = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("words") / F.col("size")) - 1).cast("int"))))
    left = F.col("words") - F.col("copy") * F.col("size")
    text = F.when(left < F.col("size"), F.array_join(
        F.slice(F.split("doc.text", WORD_END), 1, left.cast("int")), "")).otherwise(F.col("doc.text"))
    columns = {c: F.col("doc")[c] for c in docs.columns if c.lower() != "copy"} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.withColumn("text", text).select(*(c.alias(name) for name, c in columns.items()), "copy")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each one."""
    return mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
