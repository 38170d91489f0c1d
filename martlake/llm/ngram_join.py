"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

MinHash signatures are cut into bands; documents that share a band meet as
candidates.  Candidates are compared on their full sets of n-grams, so every
link is exact; only a pair that shares no band is missed, and the number of
bands keeps that below ``1 - recall`` at the threshold.

Copies of one text count as one candidate, and candidates form groups by
stars around a leader, never by listing pairs.  A large group is dealt out in
tiles of bounded size; each tile returns a row per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.words import mix, slices, words_of
from martlake.sources.extracts import read_extract

# A tile compares two blocks of about so many texts or n-grams.
BLOCK_TEXTS = 256
BLOCK_GRAMS = 1_000_000


def banding(threshold: float, recall: float, most: int = 64) -> tuple[int, int]:
    """Bands and rows per band: the most rows for which ``most`` hashes still
    find a pair at the threshold with probability ``recall``."""
    for rows in range(most, 0, -1):
        bands = 1 if threshold == 1 else int(np.ceil(np.log(1 - recall) / np.log1p(-threshold**rows)))
        if bands * rows <= most:
            return bands, rows
    raise ValueError(f"{most} hashes can't reach a recall of {recall} at {threshold}")


def _signer(n: int, bands: int, rows: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            grams = words.grams(n)
            some = np.array([i for i, g in enumerate(grams) if len(g)], np.int64)
            sizes = np.array([len(grams[i]) for i in some], np.int64)
            keys = np.zeros((len(some), bands), np.uint64)
            if len(some):
                every = np.concatenate([grams[i] for i in some])
                starts = np.cumsum(sizes) - sizes
                for band in range(bands):
                    key = np.full(len(some), band, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        key = mix(key ^ np.minimum.reduceat(every * factors[k] + shifts[k], starts))
                    keys[:, band] = key
            ids = batch.select(["doc_id", "key"]).take(pa.array(some))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands),
                                             pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(sizes), lists], ["doc_id", "key", "n_grams", "bands"])

    return sign


def tile_links(grams: list[np.ndarray], blocks: np.ndarray, copies: np.ndarray, threshold: float,
               across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a tile: the documents that it is linked to, and the
    first text of its linked group.  ``across`` compares only texts of
    different blocks."""
    m, sizes = len(grams), np.array([len(g) for g in grams])
    _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(m), sizes)
    shared = count[column] > 1
    text, column = text[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((m, m), np.float32)
    width = max(1, 4_000_000 // m)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((m, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[text[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= threshold * union - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        linked &= blocks[:, None] != blocks[None, :]
    label = np.arange(m)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], m).min(axis=1))
        if (lower == label).all():
            return (linked * copies[None, :]).sum(axis=1), label
        label = lower


def _linker(n: int, threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; one tile is held at a time."""
        tile, held = None, []

        def done() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                nodes, blocks, copies, grams = zip(*held)
                links, first = tile_links(list(grams), np.array(blocks), np.array(copies), threshold,
                                          across=tile[1] != tile[2])
                some = np.flatnonzero(links)
                nodes = np.array(nodes)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[first[some]]), pa.array(links[some])],
                                                 ["a", "b", "links"])
            held.clear()

        for batch in slices(batches, "text"):
            grams = words_of(batch.column("text")).grams(n)
            rows = zip(*[batch.column(c).to_pylist() for c in ("group", "low", "high", "node", "block", "copies")], grams)
            for group, low, high, *row in rows:
                if (group, low, high) != tile:
                    yield from done()
                    tile = group, low, high
                if not held or held[-1][0] != row[0]:  # a repeated row counts once
                    held.append(row)
        yield from done()

    return link


def ngram_jaccard_join(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id``, ``copy_of`` and ``n_links`` for every row.

    ``class_id`` is the least ``doc_id`` among all documents tied to this one
    by links, ``copy_of`` the least with the same text, and ``n_links`` the
    number of other documents whose n-grams have a Jaccard similarity of
    ``threshold`` or more with this one's.  A text under ``n`` words has one
    n-gram, all its words.  NULL and texts without words have no links and are
    classes of their own.  Rows that repeat a ``doc_id`` count as one document.
    Further columns are left out.
    """
    texts = docs.select("doc_id", "text")
    signed = (texts.select("doc_id", F.md5("text").alias("key"), "text")
              .mapInArrow(_signer(n, *banding(threshold, recall)), "doc_id long, key string, n_grams long, bands array<long>")
              .checkpoint())
    keys = signed.select("doc_id", "key").distinct()
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    distinct = signed.join(firsts.select(F.col("node").alias("doc_id"), F.col("key"), "copies"), ["doc_id", "key"]).dropDuplicates(["key"])
    banded = distinct.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(leaders, "band").select("a", "b"))

    members = groups.join(distinct.select(F.col("doc_id").alias("node"), "copies", "n_grams"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tiles = placed.select(F.col("component").alias("group"), "node", "block", "copies",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = tiles.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "node", "block", "copies")
    links = (texts.join(tiles, texts["doc_id"] == tiles["node"]).drop("doc_id")
             .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "node")
             .mapInArrow(_linker(n, threshold), "a long, b long, links long").checkpoint())

    classes = connected_components(links.select("a", "b"))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")).join(classes, "node", "left")
    found = keys.join(firsts.join(linked, "node", "left"), "key").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "node")).alias("class_id"), F.min("node").alias("copy_of"),
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, with the least ``doc_id``; rows without a ``doc_id`` stay."""
    later = ngram_jaccard_join(docs).where("doc_id <> class_id").select("doc_id")
    # The whole row in one column can't clash with the names used here.
    rows = docs.where("doc_id is not null").select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    kept = rows.join(later, "doc_id", "left_anti").withColumn("place", place).where("place = 1").select("row.*")
    return kept.union(docs.where("doc_id is null"))


def run_ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document of the folder."""
    return ngram_jaccard_join(read_extract(spark, folder, "documents"))
