"""Benchmark decontamination: find documents that hold test items.

Test items go into a BM25 index whose impacts are divided by the score that an
item gives itself, so a passage scores 1 if it has all of an item's terms.
Every document is cut into overlapping passages, and each passage is a query.
Block-max WAND skips passages, items and blocks of items that can't reach the
threshold.  A hit
counts once the passage shares enough word runs with both parts of the item,
its question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.words import Words, slices, spaced, stretches, words_of
from martlake.session import stored
from martlake.sources.extracts import read_extract

LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
RUN = 3
BLOCK = 4
# Characters of test items searched at once; more items take further passes.
INDEX_CHARS = 16_000_000


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut at the last end of a sentence that leaves five words on either side,
    else in the middle."""
    words = spaced(text).split()
    ends = [i for i in range(5, len(words) - 4) if words[i - 1][-1] in ".?!"]
    cut = ends[-1] if ends else len(words) // 2
    return " ".join(words[:cut]), " ".join(words[cut:])


class ItemIndex:
    """Inverted index of test items with up to ``longest`` words.

    ``terms`` and ``counts`` say in how many of all ``whole`` test items each
    word is, also those of other indexes, so an item scores alike in any index.
    The postings of term ``t`` are ``items[start[t]:start[t + 1]]`` with their
    ``impacts``.  ``best`` has the highest impact of each term, and
    ``blocks[t]`` to ``blocks[t + 1]`` its highest impact in each block of
    ``BLOCK`` items that has the term.
    """

    def __init__(self, ids: list[int], texts: list[str], longest: int, terms: np.ndarray, counts: np.ndarray, whole: int,
                 k1: float = 1.2, b: float = 0.75):
        words = words_of(pa.array(texts, pa.string()), fold=True)
        sizes = np.diff(words.first)
        n = len(ids)
        self.ids = ids
        self.longest = longest
        self.hashes, term = np.unique(words.hashes, return_inverse=True)
        pairs, often = np.unique(term * n + np.repeat(np.arange(n), sizes), return_counts=True)
        term, item = np.divmod(pairs, n)
        df = np.bincount(term)
        among = counts[np.searchsorted(terms, self.hashes)]
        rarity = np.log1p((whole - among + 0.5) / (among + 0.5))
        impacts = rarity[term] * often * (k1 + 1) / (often + k1 * (1 - b + b * (sizes / longest)[item]))
        impacts /= np.bincount(item, impacts, n)[item]
        self.keys, self.items, self.impacts = pairs, item, impacts
        self.start = np.concatenate([[0], np.cumsum(df)])
        self.best = np.maximum.reduceat(impacts, self.start[:-1])
        self.n_blocks = -(-n // BLOCK)
        blocks, first = np.unique(term * self.n_blocks + item // BLOCK, return_index=True)
        self.block_best = np.maximum.reduceat(impacts, first)
        self.blocks = np.searchsorted(blocks, np.arange(len(df) + 1) * self.n_blocks)
        self.block = blocks % self.n_blocks
        halves = [question_and_answer(t) for t in texts]
        self.parts = [words_of(pa.array(side, pa.string()), fold=True).grams(RUN) for side in zip(*halves)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and their terms."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        return known, at[known]

    def search(self, passage: np.ndarray, term: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """All ``(passage, item, score)`` with a score of ``least`` or more, by block-max WAND.

        Takes the different terms of many passages, sorted by passage.  Passages
        whose terms can't reach ``least`` with their best impacts are skipped,
        then all blocks of items that can't reach it with the best impacts
        inside the block.  Only items of the blocks that are left get a score.
        """
        hits = []
        least -= 1e-9
        held = (np.bincount(passage, self.best[term]) >= least)[passage] if len(term) else np.zeros(0, bool)
        passage, term = passage[held], term[held]
        names, own = np.unique(passage, return_inverse=True)
        room = max(1, 4_000_000 // self.n_blocks)
        for low in range(0, len(names), room):
            a, b = np.searchsorted(own, [low, low + room])
            part, count = term[a:b], min(room, len(names) - low)
            many = self.blocks[part + 1] - self.blocks[part]
            posting = np.arange(many.sum()) + np.repeat(self.blocks[part] - np.cumsum(many) + many, many)
            bounds = np.bincount(np.repeat(own[a:b] - low, many) * self.n_blocks + self.block[posting],
                                 self.block_best[posting], count * self.n_blocks)
            for p, block in zip(*(x.tolist() for x in np.divmod(np.flatnonzero(bounds >= least), self.n_blocks))):
                c, d = np.searchsorted(own, [low + p, low + p + 1])
                items = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
                wanted = term[c:d, None] * len(self.ids) + items
                place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                scores = np.where(self.keys[place] == wanted, self.impacts[place], 0).sum(axis=0)
                hits += [(int(names[low + p]), int(items[i]), float(scores[i])) for i in np.flatnonzero(scores >= least)]
        return hits


class ShortItems:
    """Test items that are found by their exact sequence of words: for each
    number of words, the items of each hash."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = words_of(pa.array(texts, pa.string()), fold=True)
        hashes = stretches(words.hashes, words.first[:-1], words.first[1:])
        self.items: dict[int, dict[int, list[int]]] = {}
        for item, size, key in zip(ids, np.diff(words.first).tolist(), hashes.tolist()):
            if size:
                self.items.setdefault(size, {}).setdefault(key, []).append(item)

    def search(self, words: Words) -> Iterator[tuple[int, int]]:
        """Each text and item that it holds."""
        for size, items in self.items.items():
            at, hashes = words.windows(size)
            held = np.isin(hashes, np.array(list(items), np.uint64))
            text = np.searchsorted(words.first, at[held], "right") - 1
            for i, key in set(zip(text.tolist(), hashes[held].tolist())):
                yield from ((i, item) for item in items[key])


def are_short(texts: list[str]) -> np.ndarray:
    """Whether the question or the answer of each item has no whole run of words."""
    sides = zip(*map(question_and_answer, texts))
    return np.min([np.diff(words_of(pa.array(side, pa.string()), fold=True).first) for side in sides], axis=0) < RUN


MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _matcher(indexes: list[ItemIndex], least: float, overlap: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), fold=True)
            for index in indexes:
                yield from one(batch, words, index)

    def one(batch: pa.RecordBatch, words: Words, index: ItemIndex) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(words.first)
        # Passages of twice the longest item of the index start at every such length.
        count = np.maximum(-(-sizes // index.longest), 1)
        first = np.cumsum(count) - count
        known, term = index.find(words.hashes)
        text = np.repeat(np.arange(len(sizes)), sizes)[known]
        step = (known - words.first[text]) // index.longest
        passage, also, terms = first[text] + step, step > 0, len(index.best)
        pairs = np.unique(np.concatenate([passage * terms + term, (passage[also] - 1) * terms + term[also]]))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p, item, score in index.search(*np.divmod(pairs, terms), least):
            i = int(np.searchsorted(first, p, "right")) - 1
            start = words.first[i] + (p - first[i]) * index.longest
            runs = words.runs(start, min(start + 2 * index.longest, words.first[i + 1]), RUN)
            shares = [float(np.isin(part[item], runs).mean()) if len(part[item]) else 0.0 for part in index.parts]
            if min(shares) >= overlap:
                best[i, item] = max(best.get((i, item), (0.0, 0.0, 0.0)), (score, *shares))
        if best:
            where, values = zip(*best.items())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([i for i, _ in where])), pa.array([index.ids[k] for _, k in where], pa.int64()),
                 *[pa.array(v) for v in zip(*values)]],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return match


def _short_matcher(short: ShortItems):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if found := list(short.search(words_of(batch.column("text"), fold=True))):
                where, items = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(where)), pa.array(items, pa.int64()), *[pa.array(np.ones(len(found)))] * 3],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return match


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of each test item, with the item's shard."""
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), fold=True)
        item = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        item, term = np.unique(np.stack([item, words.hashes.view(np.int64)]), axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("shard").take(pa.array(item)), pa.array(term)], ["shard", "term"])


def _matches(texts: DataFrame, rows: list, terms: pa.Table, whole: int, least: float, overlap: float) -> list[DataFrame]:
    """The matches of the items in ``rows``, short ones apart."""
    found = []
    if short := [r for r in rows if r["short"]]:
        found.append(texts.mapInArrow(_short_matcher(ShortItems([r["id"] for r in short], [r["text"] for r in short])), MATCHES))
    keys, counts = terms["term"].to_numpy().view(np.uint64), terms["n"].to_numpy()
    order = np.argsort(keys)
    classes: dict[int, list] = {}
    for r in rows:
        if not r["short"]:
            # Items of similar length share an index, and its passages fit them.
            classes.setdefault(max(32, 1 << (r["size"] - 1).bit_length()), []).append(r)
    if classes:
        indexes = [ItemIndex([r["id"] for r in some], [r["text"] for r in some], longest, keys[order], counts[order], whole)
                   for longest, some in sorted(classes.items())]
        found.append(texts.mapInArrow(_matcher(indexes, least, overlap), MATCHES))
    return found


def find_test_items(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP,
                    least_words: int = 1, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``
    for every document and every test item that it holds.

    Case and punctuation don't count.  Items with under
    ``RUN`` words in a half are found by their exact sequence of words, even a
    single one; those with under ``least_words`` words aren't searched.  NULL
    texts and texts without words are in no document.  Repeated items count
    once; repeated documents each give their rows.

    Test items with at most ``index_chars`` characters in all go to every task
    at once; a larger benchmark takes several passes over the documents.  How
    rare a word is counts over all items, so the passes don't change a score.
    """
    texts = docs.select("doc_id", "text")
    usable = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    whole, chars = usable.agg(F.count("*"), F.sum(F.length("text"))).first()
    shards = -(-(chars or 0) // index_chars)
    usable = usable.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, shards))).cast("int"))
    terms = usable.mapInArrow(_item_terms, "shard int, term long").groupBy("term").agg(
        F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
    out = None
    for shard in range(shards):
        rows = sorted(usable.where(F.col("shard") == shard).select("item_id", "text").collect())
        sizes = np.diff(words_of(pa.array([r["text"] for r in rows], pa.string()), fold=True).first).tolist()
        short = are_short([r["text"] for r in rows]) if rows else []
        rows = [{"id": r["item_id"], "text": r["text"], "size": n, "short": is_short}
                for r, n, is_short in zip(rows, sizes, short) if n >= max(1, least_words)]
        own = terms.where(F.array_contains("shards", shard)).select("term", "n").toArrow()
        for found in _matches(texts, rows, own, whole, least, overlap):
            if shards > 1:  # so that only one pass's index is held at a time
                found = stored(found, "test-items")
            out = found if out is None else out.union(found)
    return docs.sparkSession.createDataFrame([], MATCHES) if out is None else out


def drop_contaminated(docs: DataFrame, items: DataFrame, least_words: int = 5) -> DataFrame:
    """The documents that hold no test item of ``least_words`` words or more.

    Shorter items, such as a single name, are in many clean documents;
    ``find_test_items`` lists these.
    """
    held = find_test_items(docs, items, least_words=least_words).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Test items of the benchmark in the documents of the folder."""
    return find_test_items(read_extract(spark, folder, "documents"), read_extract(spark, folder, "benchmark"))
