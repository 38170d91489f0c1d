"""Repeated passages: remove every run of words that an earlier document, or an
earlier place of the same one, already has.

A window of ``WINDOW`` words is repeated if the same words also start earlier;
all words in repeated windows go.  Comparing every window with every other
would move a hash for each word of the corpus.  Instead each window is filed
under its anchor, the least hash among its shorter word runs.  Equal windows
have equal anchors, and neighbouring windows mostly share one, so anchors are
few; only windows whose anchor occurs twice are compared.  Copies of whole
texts are settled first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import slices, words_of
from martlake.sources.extracts import read_extract

WINDOW = 20
ANCHOR = 6


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all windows: hash, document and index of the anchor's first word."""
    span = WINDOW - ANCHOR + 1
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        at, runs = words.windows(ANCHOR)
        starts, _ = words.windows(WINDOW)
        if not len(starts):
            continue
        every = np.full(len(words.hashes) + span, np.iinfo(np.uint64).max, np.uint64)
        every[at] = runs
        place = starts + np.lib.stride_tricks.sliding_window_view(every, span)[starts].argmin(axis=1)
        place = np.unique(place)
        text = np.searchsorted(words.first, place, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(every[place].view(np.int64)), batch.column("doc_id").take(pa.array(text)),
             pa.array((place - words.first[text]).astype(np.int32))], ["anchor", "doc_id", "place"])


def _spread(words_first: np.ndarray, total: int, places: pa.Array, before: int, after: int) -> np.ndarray:
    """Marks the words from ``before`` ahead of each place to ``after`` behind it, within each text."""
    lists = pc.list_value_length(places).fill_null(0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lists)), lists)
    place = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    low, high = words_first[:-1][text], words_first[1:][text]
    step = np.zeros(total + 1, np.int64)
    np.add.at(step, np.clip(low + place - before, low, high), 1)
    np.add.at(step, np.clip(low + place + after, low, high), -1)
    return np.cumsum(step[:-1]) > 0


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and first word of each window around the anchors in ``places``."""
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        starts, hashes = words.windows(WINDOW)
        near = _spread(words.first, len(words.hashes), batch.column("places"), WINDOW - ANCHOR, 1)[starts]
        starts, hashes = starts[near], hashes[near]
        text = np.searchsorted(words.first, starts, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
             pa.array((starts - words.first[text]).astype(np.int32))], ["window", "doc_id", "place"])


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept words of each text, joined by spaces; repeated windows start at ``places``."""
    for batch in slices(batches, "text"):
        counts, kept = [], []
        rows = zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places"), batch.column("copy").to_pylist())
        for text, places, copy in rows:
            words = (text or b"").split()
            n = len(words)
            if copy and n >= WINDOW:
                words = []
            elif places.is_valid and len(places):
                step = np.zeros(n + WINDOW + 1, np.int64)
                at = np.minimum(places.values.to_numpy(), n)
                np.add.at(step, at, 1)
                np.add.at(step, at + WINDOW, -1)
                words = list(compress(words, (np.cumsum(step)[:n] == 0).tolist()))
            counts.append((n, n - len(words)))
            kept.append(b" ".join(words))
        n, removed = zip(*counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def repeated_places(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``places``: first words of the windows that start earlier elsewhere."""
    found = texts.mapInArrow(anchors, "anchor long, doc_id long, place int")
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    near = found.join(twice, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    near = texts.join(near, "doc_id").mapInArrow(windows, "window long, doc_id long, place int")
    first = near.groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    later = near.join(first, "window").where(F.struct("doc_id", "place") > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (text) for every row.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    word.  Rows that repeat a ``doc_id`` count as one document; a NULL
    ``doc_id`` keeps all its words.  NULL has no words.  Further columns are
    left out.
    """
    # The same filter everywhere lets Spark move the texts once for all joins.
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    keys = texts.select("doc_id", F.md5("text").alias("key")).where("key is not null")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = keys.join(first, "key").where("doc_id > first").select("doc_id").distinct().checkpoint()
    places = repeated_places(texts.join(copies, "doc_id", "left_anti"))
    marks = places.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<int>").alias("places"), F.lit(True).alias("copy")))
    unnamed = docs.select("doc_id", "text", F.lit(None).cast("array<int>").alias("places"), F.lit(False).alias("copy"))
    return texts.join(marks, "doc_id", "left").union(unnamed.where("doc_id is null")).mapInArrow(
        without_repeats, "doc_id long, n_words long, n_removed long, kept string")


def run_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document of the folder, and a digest of what is kept."""
    found = remove_repeated_spans(read_extract(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
