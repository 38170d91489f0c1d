"""Quality filter: a decision list learnt from labelled documents.

Every document gets plain statistics of its words and lines.  Sequential
covering learns ordered rules from the statistics of labelled documents: it
grows a conjunction of thresholds that picks out low quality, prunes it on
rows that it has not seen, sets aside what it covers and goes on with the
rest.  The list becomes one Spark conditional expression.

Statistics and verdicts are DataFrame expressions; only the bounded sample of
labelled statistics comes to the driver, where the rules are learnt.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.extracts import read_extract

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 8
FEATURES = ("n_words", "word_length", "symbol_rate", "mark_rate", "capital_rate",
            "repeat_share", "line_share", "echo_share")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text in one struct column ``stats``.

    ``n_words``, ``word_chars``, ``n_symbols`` (``# * $ % & | < >``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside 8-word windows that occur twice or more),
    and the rates in ``FEATURES``.  NULL and empty texts have zeros.  Other
    columns stay as they are, whatever their names.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    rows = rows.select("row", "text", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select(
        "row", F.size("words").alias("n"), F.length(F.array_join("words", "")).alias("chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup_lines"),
        *[(F.length("text") - F.length(F.regexp_replace("text", chars, ""))).alias(name)
          for name, chars in (("symbols", "[#*$%&|<>]+"), ("marks", "[!?]+"), ("capitals", "[A-Z]+"))])
    # Joining neighbours three times hashes runs of 2, 4 and 8 words.
    def joined(name: str, step: int) -> Column:
        return F.transform(name, lambda h, i: F.xxhash64(h, F.get(name, i + step)))

    rows = rows.withColumn("fours", joined("hashes", 1)).withColumn("fours", joined("fours", 2))
    rows = rows.withColumns({
        # A text without an equal run of 4 words has none of 8.
        "windows": F.when((F.col("n") >= WINDOW) & (F.size(F.array_distinct("fours")) < F.size("fours")),
                          F.slice(joined("fours", 4), F.lit(1), F.col("n") - (WINDOW - 1))),
        "echoes": F.size(F.filter("hashes", lambda h, i: (i > 0) & (h == F.get("hashes", i - 1))))})
    # Sorting brings equal windows together; most texts repeat none and skip it.
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("places", F.sort_array(F.transform(F.filter(
        "sorted", lambda x, j: (x["h"] == F.get("sorted", j + 1)["h"]) | (j > 0) & (x["h"] == F.get("sorted", j - 1)["h"])),
        lambda x: x["i"])))
    repeats = F.coalesce(F.aggregate(
        F.transform("places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("places", j + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b), F.lit(0))
    rows = rows.withColumn("repeats", repeats)
    per = lambda name, whole: F.col(name) / F.greatest(F.col(whole), F.lit(1))
    stats = F.struct(
        *[F.col(a).cast("long").alias(b) for a, b in (
            ("n", "n_words"), ("chars", "word_chars"), ("symbols", "n_symbols"),
            ("dup_lines", "n_dup_lines"), ("repeats", "n_repeat_words"))],
        per("chars", "n").alias("word_length"), per("symbols", "n").alias("symbol_rate"),
        per("marks", "n").alias("mark_rate"), per("capitals", "chars").alias("capital_rate"),
        per("repeats", "n").alias("repeat_share"), per("dup_lines", "n_lines").alias("line_share"),
        per("echoes", "n").alias("echo_share"))
    return rows.select("row", stats.alias("stats"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.threshold if self.above else table[self.feature] <= self.threshold

    def column(self, stats: Column) -> Column:
        value = stats[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the highest information gain until no good row is left."""
    inside, rule = np.ones(len(bad), bool), ()
    while len(rule) < longest and (inside & ~bad).any():
        p, n, best = (inside & bad).sum(), (inside & ~bad).sum(), (0.0, None)
        for name in FEATURES:
            values = np.unique(table[name][inside])
            if len(values) > 65:
                values = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
            for cut in (values[1:] + values[:-1]) / 2:
                for above in (True, False):
                    held = inside & Condition(name, above, cut).holds(table)
                    if p1 := (held & bad).sum():
                        gain = p1 * (np.log2(p1 / (p1 + (held & ~bad).sum())) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = gain, Condition(name, above, float(cut))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                least: int = 3, longest: int = 4) -> list[Rule]:
    """Sequential covering of the ``bad`` rows.

    Two rows of three grow a rule, the third prunes it.  A rule stays if it
    covers ``least`` bad rows and is right about ``precision`` of all the rows
    that it covers; the first rule that fails ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    pick = lambda rows: {k: v[rows] for k, v in table.items()}
    while (left & bad & ~prune).any():
        rule = _grow(pick(left & ~prune), bad[left & ~prune], longest)
        if not rule:
            break
        unseen, unseen_bad = pick(left & prune), bad[left & prune]

        def worth(r: Rule) -> float:
            held = covers(r, unseen)
            return ((held & unseen_bad).sum() - (held & ~unseen_bad).sum()) / max(1, held.sum())

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        held = left & covers(rule, table)
        if (held & bad).sum() < max(least, precision * held.sum()):
            break
        rules.append(rule)
        left &= ~held
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: false where a rule rejects."""
    out = None
    for rule in rules:
        held = rule[0].column(stats)
        for condition in rule[1:]:
            held = held & condition.column(stats)
        out = F.when(held, F.lit(False)) if out is None else out.when(held, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> list[Rule]:
    """Learn from the statistics of at most ``sample`` labelled documents.

    The sample is the labels with the smallest hash of their ``doc_id``, so it
    does not depend on the order of rows.  ``quality`` 0 marks a bad document.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (with_statistics(rows).select("row.doc_id", "row.quality", *[f"stats.{f}" for f in FEATURES])
            .collect())
    rows.sort()
    table = {f: np.array([r[f] for r in rows], float) for f in FEATURES}
    return learn_rules(table, np.array([r["quality"] == 0 for r in rows], bool))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row``, ``stats``, ``base_failed`` and ``kept`` for every document.

    Documents under 20 words, or with over 30 % of their words in repeated
    windows, fail whatever the rules say.
    """
    judged = with_statistics(docs)
    stats = F.col("stats")
    failed = (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules, stats))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the learnt rules keep, with their own columns."""
    judged = judge_quality(docs, fit_rules(docs, labels))
    # A filter on "kept" alone would move below the statistics, with their
    # expressions written out in it many times over.  It can't pass row numbers.
    return judged.withColumn("at", F.monotonically_increasing_id()).where("kept and at >= 0").select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of the folder."""
    docs = read_extract(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, fit_rules(docs, read_extract(spark, folder, "labels")))
    return judged.select("row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "base_failed", "kept")
