"""Mix sources to target weights that change over the course of training.

A source's weight is a line through its values at equal steps of training time.
The area under the line is the source's share of all words.  Its documents lie
one behind the other in a fixed random order, again from the start when all are
used; the word count before a document is the demand at which its turn comes,
and the time at which the area has grown to that demand is its place in the
training order.

Everything is a DataFrame expression.  Word counts before a document are added
up over ranges of the random order first, so a large source spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.llm.quality_rules import WORD_BREAK
from martlake.session import fresh_dir
from martlake.sources.extracts import read_extract

PASSES = 3
# Ranges of the random order in each source, as a power of two.
RANGE_BITS = 10


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words; a NULL text has none."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_BREAK), "")
    return docs.select("doc_id", "source", F.size(words).cast("long").alias("size"))


def source_targets(sources: DataFrame, passes: int = PASSES) -> DataFrame:
    """Add ``area``, that under the weights, and ``target``: words to take from each source, in all as many as there are.

    ``sources`` has one row per source with ``source_size`` and ``weights``.
    Sources share by the area under their weights.  None goes beyond ``passes``
    times its size; what is left over goes to the others by weight.  If only
    sources without weight are left, the rest isn't taken.
    """
    rows = sources.withColumns({"area": _area(), "most": passes * F.col("source_size")})
    # The lower this level, the earlier a source is used up; the others share the rest at one level.
    rows = rows.withColumn("full", F.try_divide("most", "area"))
    order = Window.orderBy(F.col("full").asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rows = rows.withColumn("level", F.try_divide(rest, F.sum("area").over(after)))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(every)["level"]
    target = F.when(F.col("area") > 0, F.least(F.col("most").cast("double"), level * F.col("area"))).otherwise(0.0)
    return rows.withColumn("target", target).drop("most", "full", "level")


def _area() -> Column:
    """The area under ``weights`` over the whole training time."""
    ends = F.element_at("weights", 1) + F.element_at("weights", -1)
    return (F.aggregate("weights", F.lit(0.0), lambda a, w: a + w) - ends / 2) / (F.size("weights") - 1)


def _pieces() -> Column:
    """The line through ``weights`` piece by piece: ``time`` and ``area`` where it begins, ``low`` and ``rise``."""
    steps = F.size("weights") - 1
    first = F.element_at("weights", 1)
    sums = lambda i: F.aggregate(F.slice("weights", 1, i + 1), F.lit(0.0), lambda a, w: a + w)
    return F.transform(F.slice("weights", 1, steps), lambda w, i: F.struct(
        (i / steps).alias("time"), ((sums(i) - (first + w) / 2) / steps).alias("area"), w.alias("low"),
        ((F.get("weights", i + 1) - w) * steps).alias("rise")))


def _time_of(area: Column) -> Column:
    """The time at which the area under the line of ``pieces`` has grown to ``area``."""
    piece = F.try_element_at(F.filter("pieces", lambda p: p["area"] <= area), F.lit(-1))
    left = area - piece["area"]
    # Within a piece the area is low * t + rise * t**2 / 2.
    root = F.sqrt(F.greatest(piece["low"] * piece["low"] + 2 * piece["rise"] * left, F.lit(0.0)))
    return piece["time"] + F.coalesce(F.try_divide(2 * left, piece["low"] + root), F.lit(0.0))


def mix_sources(sizes: DataFrame, schedule: DataFrame, passes: int = PASSES, seed: int = 13) -> DataFrame:
    """When and how much of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (see ``sized``) and is
    read more than once.  ``schedule`` has one row per ``source`` with
    ``weights``, two or more numbers from 0 up; a source without a row gets no
    weight.  Adds ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``turns``: for each pass over the document its ``time`` and
    ``words``.  Only the document at which a source's target ends is taken in
    part.  NULL is a source like any other.  The result doesn't depend on the
    order of rows; repeated rows count as documents of their own.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = sizes.select("doc_id", "source", "size", order.alias("order"), F.shiftright(order, 64 - RANGE_BITS).alias("range"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = sources.join(schedule.select(F.col("source").alias("_named"), "weights"),
                            F.col("source").eqNullSafe(F.col("_named")), "left")
    weighted = source_targets(weighted.select("source", "source_size", F.coalesce(
        "weights", F.array(F.lit(0.0), F.lit(0.0))).alias("weights")), passes).withColumn("pieces", _pieces())

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    ranges = ranges.alias("r").join(weighted.alias("w"), F.col("r.source").eqNullSafe(F.col("w.source"))).select(
        "r.*", "source_size", "target", "area", "pieces")
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("before", F.sum("size").over(inside) - F.col("size"))
    rows = rows.alias("d").join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                                & (F.col("d.range") == F.col("r.range"))).select(
        "d.doc_id", "d.source", "size", (F.col("start") + F.col("before")).alias("before"), "source_size", "target",
        "area", "pieces")

    wanted = F.round("target").cast("long")
    demand = lambda turn: F.col("before") + turn * F.col("source_size")
    words = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda turn: F.struct(
        demand(turn).alias("before"), F.greatest(F.lit(0), F.least("size", wanted - demand(turn))).alias("words")))
    rows = rows.withColumn("turns", F.transform(F.filter(words, lambda t: t["words"] > 0), lambda t: F.struct(
        _time_of(t["before"] / wanted * F.col("area")).alias("time"), t["words"].alias("words"))))
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["words"])
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "turns")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each turn of a document, sorted by its time: ``doc_id``, ``source``, ``words`` and ``time``."""
    turns = mixed.select("doc_id", "source", F.explode("turns").alias("turn"))
    return turns.select("doc_id", "source", "turn.words", "turn.time").orderBy("time", "doc_id", "words")


def default_schedule(sources: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 by turns over the sorted sources, NULL last.

    The heavy sources grow from half to one and a half times their weight over
    the training, the light ones shrink likewise.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    weights = [[2.5, 7.5], [2.0, 2.0], [1.5, 0.5]]
    return sources.select("source").distinct().select("source", F.get(
        F.array(*[F.array(*map(F.lit, w)) for w in weights]), place).alias("weights"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the folder, in the order of its first use."""
    place = fresh_dir(spark, "document-sizes")
    sized(read_extract(spark, folder, "documents")).write.parquet(place)
    sizes = spark.read.parquet(place)
    mixed = mix_sources(sizes, default_schedule(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("turns", F.lit(0))["time"].alias("time")
                        ).orderBy(F.col("time").asc_nulls_last(), "doc_id")
