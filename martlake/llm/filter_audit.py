"""How document filters interact: what each removes, alone and behind the others.

Every document gets one bit for each filter that it fails.  The bits come from
separate lists of failing ids: four filters look at the text, the fifth finds
texts that an earlier document has too, by an existential join of the table
with itself.  Counts of the bit combinations then answer every order in which
the filters could run, without reading a document again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.quality_rules import WORD_BREAK
from martlake.operators.joins import broadcast_join
from martlake.sources.extracts import read_extract

FILTERS = "ABCDE"
COPY = FILTERS.index("E")


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``bits`` of the filters that look at one text.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 %
    capitals A-Z.  D: holds one of ``# $ % & * |``.  NULL texts are empty.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"))
    rows = rows.select("doc_id", "part", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"),
                       F.length("text").alias("chars"),
                       F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
                       F.col("text").rlike("[#$%&*|]").alias("marked"))
    fails = [F.col("n") < 200, 100 * F.col("distinct") < 50 * F.col("n"),
             100 * F.col("capitals").cast("long") > 2 * F.col("chars").cast("long"), F.col("marked")]
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", bits.alias("bits"))


def earlier_copies(docs: DataFrame, share: float = 0.005, rows_per_task: int = 50_000) -> DataFrame:
    """``doc_id`` of each row whose text also belongs to a smaller ``doc_id``.

    Texts move only if their hash occurs twice.  The join needs one row per
    distinct text, that of its smallest id.  A text with more than ``share`` of
    all rows (fewer than ``1 / share`` texts) is dealt to several tasks.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.xxhash64("text").alias("hash"))
    counts = texts.groupBy("hash").agg(F.count("*").alias("n"))
    repeated = counts.where("n > 1").checkpoint()
    least = share * texts.count()
    hot = {r["hash"]: r["n"] for r in repeated.where(F.col("n") > least).collect()}
    tasks: Column = F.lit(1)
    for value, n in hot.items():
        tasks = F.when(F.col("hash") == value, -(-n // rows_per_task)).otherwise(tasks)

    texts = broadcast_join(texts, repeated.select("hash"), "hash", "left_semi")
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"))
    first = first.withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1))).alias("first")
    later = texts.withColumn("task", F.pmod(F.xxhash64("doc_id"), tasks).cast("int")).alias("later")
    return later.join(first, (F.col("later.hash") == F.col("first.hash")) & (F.col("later.task") == F.col("first.task"))
                      & (F.col("later.text") == F.col("first.text")) & (F.col("first.first") < F.col("later.doc_id")),
                      "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``bits``, ``n``, ``good`` and ``toxic`` documents for each combination of failures.

    Rows that repeat a ``doc_id`` are one document: it lies in the least of
    their parts and fails what any of them fails.  A row without ``doc_id`` is
    a document of its own, without labels or copies.
    """
    def rows(frame: DataFrame, **given: Column) -> DataFrame:
        columns = {"part": F.lit(None).cast("string"), "bits": F.lit(0), "good": F.lit(0), "toxic": F.lit(0)} | given
        return frame.select("doc_id", *[c.alias(name) for name, c in columns.items()])

    judged = text_failures(docs)
    named = (rows(judged.where("doc_id is not null"), part=F.col("part"), bits=F.col("bits"))
             .union(rows(earlier_copies(docs), bits=F.lit(1 << COPY)))
             .union(rows(labels.where("doc_id is not null"), good=F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)),
                         toxic=F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)))))
    whole = named.groupBy("doc_id").agg(F.min("part").alias("part"), F.bit_or("bits").alias("bits"),
                                        F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    unnamed = rows(judged.where("doc_id is null"), part=F.col("part"), bits=F.col("bits"))
    return (whole.where("part is not null").union(unnamed).groupBy("part", "bits")
            .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step.

    ``kept`` documents are left after the step, ``removed`` go in it,
    ``redundant`` fail it but are gone already, ``unique_fails`` fail nothing
    else; ``good_lost`` and ``toxic_lost`` are labelled documents among the
    removed.  ``shapley`` is what the filter removes in all orders together: a
    document that fails k filters falls to each of them in one of k orders.
    NULL sources form the part ``""``.  No documents give no rows.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        steps += [(name, at + 1, 1 << i, sum(1 << j for j in order[:at])) for at, i in enumerate(order)]
    step = F.array(*[F.struct(F.lit(name).alias("filter_order"), F.lit(at).alias("step"), F.lit(bit).alias("bit"),
                              F.lit(before).alias("before")) for name, at, bit, before in steps])
    parts = failure_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("bits", "n", "good", "toxic")).alias("counts"))
    rows = parts.select("part", "counts", F.explode(step).alias("at")).select("part", "counts", "at.*")

    def total(value: str, holds) -> Column:
        return F.aggregate(F.filter("counts", lambda c: holds(c["bits"])), F.lit(0).cast("long"), lambda a, c: a + c[value])

    bit, before = F.col("bit"), F.col("before")
    removed = lambda bits: (bits.bitwiseAND(before) == 0) & (bits.bitwiseAND(bit) != 0)
    shares = F.aggregate(F.filter("counts", lambda c: c["bits"].bitwiseAND(bit) != 0), F.lit(0).cast("long"),
                         lambda a, c: a + (c["n"] * (len(steps) // len(FILTERS)) / F.bit_count(c["bits"])).cast("long"))
    return rows.select(
        "part", "filter_order", "step", total("n", lambda b: b.bitwiseAND(before.bitwiseOR(bit)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda b: (b.bitwiseAND(before) != 0) & (b.bitwiseAND(bit) != 0)).alias("redundant"),
        total("n", lambda b: b == bit).alias("unique_fails"), total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"), shares.alias("shapley"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Filter counts for every source of the folder's documents and every order of the filters."""
    return audit_filters(read_extract(spark, folder, "documents"), read_extract(spark, folder, "labels"))
