"""Language identification with a character model per language.

Interpolated Kneser-Ney models give each character a probability from the
characters before it.  Their n-grams lie in sorted arrays of hashes, one row
of log-probabilities for all languages, so one binary search scores a
character for every language.  A text gets the language with the lowest
cross-entropy per character; a text that its own language's model finds
stranger than nearly all known texts of that language is marked unreliable.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.llm.words import slices
from martlake.sources.extracts import read_extract

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C13)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space for whatever lies between,
    and the first position of each text.  Every text starts with a space."""
    lowered = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[first[:-1]] = True
    # A text that begins with other signs has its leading space already.
    lead = np.cumsum(letter) - np.repeat(np.concatenate([[0], np.cumsum(letter)])[first[:-1]], np.diff(first))
    keep &= letter | (lead > 0)
    keep[first[:-1]] = True
    return np.where(letter, codes, 32)[keep].astype(np.uint64), np.concatenate([[0], np.cumsum(keep)])[first]


def hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that end at each position from ``size - 1`` on."""
    n = len(codes) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for j in range(size):
        out = (out + codes[j: j + n] + np.uint64(1)) * _STEP
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Table:
    """Rows of per-language values behind sorted hashes."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


@dataclass
class LanguageModel:
    """``grams[k]`` has log-probabilities of k-grams seen in any language;
    ``weights[k]`` the log-weight that a context leaves to shorter ones."""

    languages: list[str]
    grams: dict[int, Table]
    weights: dict[int, Table]
    rare: float
    limits: dict[str, float] = field(default_factory=dict)

    def log_probability(self, codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of the character at each end, given the ``order - 1`` before it."""
        if order == 0:
            return np.full((len(ends), len(self.languages)), self.rare, np.float32)
        at, found = self.grams[order].find(hashes(codes, order)[ends - order + 1] if len(ends) * 4 > len(codes)
                                           else hash_at(codes, ends, order))
        out = self.grams[order].values[at]
        if not found.all():
            lost = np.flatnonzero(~found)
            lower = self.log_probability(codes, ends[lost], order - 1)
            if order > 1:
                at, known = self.weights[order].find(hash_at(codes, ends[lost] - 1, order - 1))
                lower = lower + np.where(known[:, None], self.weights[order].values[at], 0)
            out[lost] = lower
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character (text by language) and the number of characters scored."""
        codes, first = characters(texts)
        sizes = np.diff(first)
        text = np.repeat(np.arange(len(texts)), sizes)
        depth = np.minimum(np.arange(len(codes)) - first[:-1][text] + 1, ORDER)
        totals = np.zeros((len(texts), len(self.languages)))
        for order in range(2, ORDER + 1):
            ends = np.flatnonzero(depth == order)
            if len(ends):
                scores = self.log_probability(codes, ends, order)
                for k in range(len(self.languages)):
                    totals[:, k] -= np.bincount(text[ends], scores[:, k], len(texts))
        return totals / np.maximum(sizes - 1, 1)[:, None], sizes - 1


def hash_at(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(ends), np.uint64)
    for j in range(size):
        out = (out + codes[ends - size + 1 + j] + np.uint64(1)) * _STEP
        out ^= out >> np.uint64(29)
    return out


def fit_model(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from the counts of ``ORDER``-grams per language.

    Shorter n-grams count the different characters seen before them.
    """
    languages = sorted(counts)
    seen: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
    for language in languages:
        grams = np.array([[ord(c) for c in g] for g in counts[language]], np.uint64).reshape(-1, ORDER)
        number = np.fromiter(counts[language].values(), float)
        seen[language] = {ORDER: (grams, number)}
        for k in range(ORDER - 1, 0, -1):
            grams, number = np.unique(grams[:, 1:], axis=0, return_counts=True)
            seen[language][k] = grams, number.astype(float)
    letters = len(np.unique(np.concatenate([seen[x][1][0].ravel() for x in languages])))
    model = LanguageModel(languages, {}, {}, float(np.log(1 / (letters + 1))))
    row = lambda grams: _hash_rows(grams)
    for k in range(1, ORDER + 1):
        union = np.unique(np.concatenate([seen[x][k][0] for x in languages]), axis=0)
        keys, contexts = row(union), row(union[:, :-1])
        if k > 1:
            at, _ = model.grams[k - 1].find(row(union[:, 1:]))
            lower = np.exp(model.grams[k - 1].values[at].astype(float))
        else:
            lower = np.full((len(union), len(languages)), np.exp(model.rare))
        values = np.zeros((len(union), len(languages)))
        context_keys, where = np.unique(contexts, return_inverse=True)
        left = np.zeros((len(context_keys), len(languages)))
        for j, language in enumerate(languages):
            grams, number = seen[language][k]
            own = np.zeros(len(union))
            order = np.argsort(keys)
            own[order[np.searchsorted(keys[order], row(grams))]] = number
            total = np.bincount(where, own, len(context_keys))
            kinds = np.bincount(where, own > 0, len(context_keys))
            share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            left[:, j] = np.log(share)
            values[:, j] = np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[where] + share[where] * lower[:, j]
        order = np.argsort(keys)
        model.grams[k] = Table(keys[order], np.log(values[order]).astype(np.float32))
        model.weights[k] = Table(context_keys, left.astype(np.float32))
    return model


def _hash_rows(grams: np.ndarray) -> np.ndarray:
    out = np.zeros(len(grams), np.uint64)
    for j in range(grams.shape[1]):
        out = (out + grams[:, j] + np.uint64(1)) * _STEP
        out ^= out >> np.uint64(29)
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in slices(batches, "text"):
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            codes, _ = characters([text])
            line = "".join(map(chr, codes.tolist()))
            counts.setdefault(language, Counter()).update(zip(*[line[j:] for j in range(ORDER)]))
    rows = [(language, "".join(g), n) for language, c in counts.items() for g, n in c.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "gram", "n"])


def predictor(model: LanguageModel):
    """A function for ``mapInArrow`` that appends prediction columns to batches with a ``text``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            entropy, size = model.entropies(texts)
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            # The posterior over at most 50 characters, so that long texts don't all score 1.
            share = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, 50)[:, None]).sum(axis=1)
            some = size > 0
            names = np.array(model.languages, object)[best]
            limits = np.array([model.limits.get(x, np.inf) for x in model.languages])[best]
            keep = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in keep], pa.array(np.where(some, names, UNKNOWN), pa.string()),
                 pa.array(np.where(some, share, 0.0)), pa.array(np.where(some, lowest, 0.0)), pa.array(some & (lowest <= limits))],
                [*keep, "lang_pred", "score", "entropy", "reliable"])

    return predict


def train(docs: DataFrame, per_language: int = 1500) -> LanguageModel | None:
    """Learn from at most ``per_language`` labelled documents of each language.

    Those with the smallest hash of ``doc_id`` are taken, with their whole
    texts.  A tenth of them sets the limits of reliable texts instead: the
    cross-entropy that 99.5 % of a language's own texts stay under, and a tenth
    more.  None if no document has a language and a letter.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # First the best of each of many parts of a language, then the best of these.
    chosen = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(256)).alias("part"))
    for part in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language)
    chosen = chosen.drop("part")
    sample = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learn = sample.where("place % 10 <> 0").select("lang", "text")
    grams = (learn.mapInArrow(_count_grams, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect())
    counts: dict[str, dict[str, int]] = {}
    for lang, gram, n in sorted(grams):
        counts.setdefault(lang, {})[gram] = n
    if not counts:
        return None
    model = fit_model(counts)
    scored = sample.where("place % 10 = 0").select("lang", "text").mapInArrow(
        predictor(model), "lang string, lang_pred string, score double, entropy double, reliable boolean")
    limits = (scored.where("lang = lang_pred").groupBy("lang")
              .agg(F.percentile_approx("entropy", 0.995, 1000).alias("limit")).collect())
    model.limits = {r["lang"]: 1.1 * r["limit"] for r in limits}
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1), ``entropy`` and ``reliable`` for every ``doc_id``.

    A text without letters, or NULL, is ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("entropy"), F.lit(False).alias("reliable"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predictor(model), f"doc_id {kind}, lang_pred string, score double, entropy double, reliable boolean")


def held_out(doc_id: Column) -> Column:
    """Documents that the models never learn from, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, learnt from three quarters of them."""
    docs = read_extract(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")
