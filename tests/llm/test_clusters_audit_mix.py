"""Vector clusters, filter interactions and source mixing against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from martlake.llm import centroid_clusters, filter_audit, source_mix
from tests.llm.conftest import ODD


# ---------------------------------------------------------------- clusters

def plain_clusters(rows, k, rounds):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    ranked = sorted(vectors, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((gap(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in vectors:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centroids)]
    return Counter((i, *reversed(nearest(v))) for i, v in vectors), centroids


@pytest.mark.parametrize("dimensions", [5, 8])
def test_clusters_match_plain_version(spark, dimensions):
    rng = random.Random(dimensions)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(dimensions)]) for i in range(150)]
    rows += [rows[7]] * 40 + [(1000 + i, rows[9][1]) for i in range(60)] + [(None, rows[1][1]), (2000, [-1e5] * dimensions)]
    odd = [(3000, None), (3001, []), (3002, [0.5] * (dimensions + 1)), (3003, [None] + [0.5] * (dimensions - 1)),
           (3004, [math.nan] + [0.5] * (dimensions - 1)), (3005, [math.inf] * dimensions), (3006, [1e300] * dimensions)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    members, clusters = centroid_clusters.cluster_vectors(table, dimensions=dimensions, clusters=7)
    wanted, centroids = plain_clusters(rows, 7, 3)
    assert Counter(tuple(r) for r in members.collect()) == wanted
    found = {r["cluster"]: r for r in clusters.collect()}
    assert [found[c]["centroid"] for c in range(7)] == centroids
    for c in range(7):
        own = [(d, n) for (_, cluster, d), n in wanted.items() if cluster == c]
        assert (found[c]["size"], found[c]["inertia"]) == (sum(n for _, n in own), sum(d * n for d, n in own))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.1, 0.2])], "vec_id long, embedding array<float>")
    members, clusters = centroid_clusters.cluster_vectors(table, dimensions=2)
    assert {r["distance"] for r in members.collect()} == {0} and clusters.count() == 2
    members, clusters = centroid_clusters.cluster_vectors(table.where("vec_id > 5"), dimensions=2)
    assert members.count() == clusters.count() == 0


# ---------------------------------------------------------------- filter interactions

def plain_audit(docs, labels):
    first, failing = {}, []
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 2 * len(text),
                 "D": any(c in text for c in "#$%&*|"), "E": i is not None and first[text] < i}
        failing.append((source or "", {f for f, held in fails.items() if held}, *labels.get(i, (0, 0))))
    rows, removed_by = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in map("".join, permutations("ABCDE")):
            for at, name in enumerate(order):
                fail = [f for f in failing if f[0] == part and name in f[1]]
                gone = [f for f in fail if not f[1] & set(order[:at])]
                kept = sum(f[0] == part and not f[1] & set(order[: at + 1]) for f in failing)
                removed_by[part, name] += len(gone)
                rows[part, order, at + 1] = [kept, len(gone), len(fail) - len(gone), sum(f[1] == {name} for f in fail),
                                             sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_filter_audit_matches_plain_version(spark):
    rng = random.Random(3)
    good = [" ".join(f"w{rng.randrange(900)}" for _ in range(220)) for _ in range(12)]
    texts = good + [good[0]] * 90 + [good[1]] * 3 + [g.upper() for g in good[:3]] + [g + " 5%" for g in good[2:5]]
    texts += ["again and again " * 100, "Short TEXT #1", "\n".join(good[6].split()), good[7] + "\t\n", *ODD, None, ""]
    docs = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)] + [(None, good[0], "a"), (None, good[5], "b")]
    rng.shuffle(docs)
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, bits int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(table, marks).collect()}
    assert found == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.where("false"), marks).isEmpty()


def test_copies_of_a_common_text_go_to_several_tasks(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "same text").otherwise(
        F.concat(F.lit("text "), F.col("id").cast("string"))).alias("text"))
    copies = filter_audit.earlier_copies(docs, rows_per_task=100)
    assert {r[0] for r in copies.collect()} == {i for i in range(2, 2000) if i % 4}


# ---------------------------------------------------------------- source mixing

def plain_targets(sizes, weights, passes=3):
    total, full = sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: full.get(s, rest * weights[s] / open_weight if open_weight else 0) for s in sizes}
        over = {s: passes * sizes[s] for s in sizes if s not in full and target[s] > passes * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(5)
    sources = {"a": 5, "b": 900, "c": 60, "d": 1, "é": 40, None: 30}
    rows = [(s, rng.choice([0, 1, 7, 50, rng.randrange(400)])) for s, n in sources.items() for _ in range(n)]
    table = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(rows)], "doc_id long, source string, size long")
    return table, source_mix.mix_sources(table, source_mix.default_schedule(table)).cache()


def test_sources_reach_their_targets(mixed):
    table, out = mixed
    sizes = Counter()
    for r in table.collect():
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    wanted = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken, rows = Counter(), out.collect()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(wanted[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(t["words"] for t in r["turns"])
    assert len(rows) == table.count() and all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert any(taken[s] == 3 * sizes[s] > 0 for s in sizes)


def test_words_follow_the_schedule_over_time(mixed):
    """Up to any time, a source has given the share of its target that its weights' area has reached."""
    order = [tuple(r) for r in source_mix.training_order(mixed[1]).where("source = 'b'").collect()]
    assert [r[3] for r in order] == sorted(r[3] for r in order) and 0 == order[0][3] < order[-1][3] < 1
    whole, given = sum(r[2] for r in order), 0
    for _, _, words, time in order:
        assert given / whole == pytest.approx(time, abs=1e-4)  # second source: constant weights
        given += words
    grown = [tuple(r) for r in source_mix.training_order(mixed[1]).where("source = 'd' or source = 'a'").collect()]
    assert grown and all(0 <= r[3] < 1 for r in grown)


def test_growing_weights_come_late(spark):
    """With weights from 1 to 3, the area up to time t is (t + t * t) / 2 of the whole."""
    sizes = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).cast("long").alias("size"))
    for weights, area in (([1.0, 3.0], lambda t: (t + t * t) / 2), ([0.0, 2.0, 0.0], lambda t: 2 * t * t if t < 0.5 else 1 - 2 * (1 - t) ** 2)):
        schedule = spark.createDataFrame([("s", weights)], "source string, weights array<double>")
        order = source_mix.training_order(source_mix.mix_sources(sizes, schedule)).collect()
        assert len(order) == 500
        for i, r in enumerate(order):
            assert area(r["time"]) == pytest.approx(i / 500, abs=1e-9)


def test_mix_does_not_depend_on_the_order_of_rows(spark, mixed):
    table, out = mixed
    again = source_mix.mix_sources(table.repartition(7).orderBy(F.rand(1)), source_mix.default_schedule(table))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out.collect()))


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)] * 2, "doc_id long, text string, source string, size int")
    sizes = source_mix.sized(docs)
    assert [r["size"] for r in sizes.where("doc_id < 5").orderBy("doc_id").collect()][::2] == [0, 0, 0, 1, 4]
    out = source_mix.mix_sources(sizes, source_mix.default_schedule(sizes))
    assert out.agg(F.sum("taken")).first()[0] == sizes.agg(F.sum("size")).first()[0]
    empty = sizes.where("size = 0")
    assert source_mix.mix_sources(empty, source_mix.default_schedule(empty)).agg(F.sum("taken")).first()[0] == 0
    none = sizes.where("false")
    assert source_mix.mix_sources(none, source_mix.default_schedule(none)).isEmpty()
    unnamed = source_mix.mix_sources(sizes, source_mix.default_schedule(none))
    assert unnamed.agg(F.sum("taken")).first()[0] == 0
