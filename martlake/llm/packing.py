"""Packing: cut tokenised documents into sequences of a fixed length with little padding.

Full windows are cut off each document; what is left over is packed by its
histogram of lengths.  Shallow combinations of lengths that fill a window are
listed, non-negative least squares finds how often to repeat each, and what
rounding leaves is packed greedily, again by length and not by document.  The
plan is a small table; documents take their places in it by their rank among
the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.llm.words import slices
from martlake.sources.extracts import read_extract

LENGTH = 2048
END = 1
# Lengths are planned in steps of so many tokens, which bounds the plan.
STEP = 8
VOCABULARY = "word_bpe_49k.json"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers.

    The tokenizer never joins characters across a space, folds case, and
    splits letters from the signs behind them, so a word's ids follow from the
    lower-case word and its closing signs.  Two kinds of words go to it whole:
    those with a special token, whose case counts, and those whose last letter
    gets a mark in lower case, which joins the sign behind it.  Holds ``most``
    words.
    """

    SIGNS = ".,!?;:#*$%&|"

    def __init__(self, file: str, most: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(file), most
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = "<|" not in word
        core = word.rstrip(self.SIGNS)
        if plain and core and core != word and core[-1].lower()[-1].isalpha():
            ids = self[core] + self[word[len(core):]]
        elif plain and word.isascii() and word.lower() != word:
            ids = self[word.lower()]
        else:
            if word.isascii() and word.isalpha():  # one piece, which needs no preparation
                found = [token.id for token in self.model.tokenize(word)]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = pack_numbers(f"<{len(found)}I", *found)
        if len(self) < self.most:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    """The words of a vocabulary file, which the tasks of one Python worker share."""
    return WordIds(file)


def _cutter(file: str | None, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = np.array([END], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.of(text or "") + end
                total = len(ids) // 4
                rows += [(doc_id, at, min(length, total - at), zlib.crc32(ids[4 * at: 4 * (at + length)]), total)
                         for at in range(0, total, length)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def combinations(units: int) -> np.ndarray:
    """A row for every one, two or three lengths that fill ``units``: how often it has each length."""
    rows = [(units,)]
    rows += [(a, units - a) for a in range(1, units // 2 + 1)]
    rows += [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    out = np.zeros((len(rows), units + 1))
    for i, row in enumerate(rows):
        for part in row:
            out[i, part] += 1
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 600) -> np.ndarray:
    """``x >= 0`` that brings ``a @ x`` close to ``b``: grow the set of used
    columns by the steepest one, and drop those that would turn negative."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[used] = 0
        if slope.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                x = best
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[u]`` pieces of each length ``u`` (in steps).

    Rows are length, first and last rank, first sequence and slot: the piece of
    rank ``first + i`` goes to sequence ``sequence + i``.
    """
    units = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    slots: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def place(parts: list[int], times: int) -> None:
        nonlocal sequence
        for slot, part in enumerate(parts):
            slots.append((part, int(taken[part]), int(taken[part]) + times - 1, sequence, slot))
            taken[part] += times
            left[part] -= times
        sequence += times

    if left[units]:
        place([units], int(left[units]))
    if left.any():
        fills = combinations(units)
        fills = fills[(fills[:, left == 0] == 0).all(axis=1)]
        if len(fills):
            times = non_negative_least_squares(fills.T, left.astype(float))
            for i in np.argsort(-times, kind="stable"):
                parts = np.repeat(np.arange(units + 1), fills[i].astype(int))[::-1].tolist()
                whole = min(int(times[i]), *(int(left[p] // fills[i, p]) for p in parts))
                if whole > 0:
                    place(parts, whole)
    while left.any():  # each pass uses up one length at least
        parts, room, spare = [], units, left.copy()
        while len(fit := np.flatnonzero(spare[: room + 1])):
            part = int(fit[-1])
            many = int(min(spare[part], room // part))
            parts += [part] * many
            spare[part] -= many
            room -= part * many
        kinds, number = np.unique(parts, return_counts=True)
        place(parts, int((left[kinds] // number).min()))
    return slots


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """A row for every piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is the vocabulary file, which every executor must see; by
    default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Every document ends with the id 1, so NULL and empty texts have one token.
    Repeated rows are packed as often as they come.  Further columns are left out.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, length), PIECES)
    pieces = pieces.withColumns({
        "unit": F.ceil(F.col("length") / STEP).cast("int"),
        "lot": F.pmod(F.xxhash64("doc_id", "start"), F.lit(1024)).cast("int")}).checkpoint()
    counts = pieces.groupBy("unit", "lot").agg(F.count("*").alias("n"))
    histogram = np.zeros(-(-length // STEP) + 1, np.int64)
    for unit, n in counts.groupBy("unit").agg(F.sum("n")).collect():
        histogram[unit] = n
    spark = docs.sparkSession
    slots = spark.createDataFrame(plan(histogram) or [(0, 0, 0, 0, 0)],
                                  "unit int, first long, last long, sequence long, slot int")
    # The rank within a length is the rank within a lot plus the sizes of the lots before.
    before = Window.partitionBy("unit").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = counts.select("unit", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("unit", "lot").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("own", own).join(lots, ["unit", "lot"]).withColumn("rank", F.col("own") + F.col("before"))
    placed = ranked.join(F.broadcast(slots), "unit").where("rank between first and last")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of the folder."""
    return pack(read_extract(spark, folder, "documents"))
