"""Weighted MinHash against exact similarities of all pairs."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsense.llm import near_duplicates as nd
from shelfsense.llm.components import connected_components


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def classes_by_brute_force(texts, similarity=0.8):
    """Smallest index of each text's class, from all pairs."""
    bags = []
    for t in texts:
        words = [w for w in nd_words(t) if w]
        grams = [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        bags.append(Counter(grams))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if texts[i] is None or texts[j] is None:
            continue
        if texts[i] == texts[j] or (bags[i] and bags[j] and jaccard(bags[i], bags[j]) >= similarity):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(texts))]


def nd_words(text):
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def test_registers_agree_as_often_as_the_multisets_overlap():
    random_words = np.random.default_rng(1).integers(1, 2 ** 62, 600)
    changed = random_words.copy()
    changed[::40] += 1
    repeated = np.concatenate([np.tile(random_words[:50], 9), random_words[50:100]])
    fewer = np.concatenate([np.tile(random_words[:50], 6), random_words[50:100]])
    docs = [random_words, changed, repeated, fewer]
    signs, sets = nd.signatures(docs), [set(x.tolist()) for x in nd.multiset(docs)]
    for i, j in ((0, 1), (2, 3)):
        true = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        assert abs((signs[i] == signs[j]).mean() - true) < 0.13
    assert np.isfinite(signs).all()
    # a signature does not depend on the batch
    assert (nd.signatures([fewer, changed])[1] == signs[1]).all()


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(150)]
    texts = [None, None, "", "", "?!", "two words", "Two words.", " ".join(base)]
    for changes in [1, 2, 3, 4, 5, 6, 8, 12] * 6:  # copies of one text, made up with more and more changes
        copy = base[:]
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=60)) for _ in range(20)] + [texts[-1]] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in out} == dict(enumerate(classes_by_brute_force(texts)))


def test_table_classes_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).orderBy("doc_id")
    rows = docs.select("doc_id", "text").collect()
    want = [rows[i]["doc_id"] for i in classes_by_brute_force([r["text"] for r in rows])]
    got = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(docs).collect()}
    assert [got[r["doc_id"]] for r in rows] == want


def test_rare_pairs_leave_no_similar_pair_out(spark):
    rng = random.Random(8)
    sets = []
    for _ in range(25):  # sets with a common core, some nearly equal
        core = rng.sample(range(40), rng.choice([5, 10, 15, 25]))
        sets += [sorted({*core, *rng.sample(range(90), rng.randrange(4))}) for _ in range(4)]
    items = spark.createDataFrame(list(enumerate(sets)), "node long, items array<long>")
    nodes = spark.createDataFrame([(i, i % 7) for i in range(len(sets))], "node long, component long")
    found = {(r["a"], r["b"]) for r in nd._rare_pairs(nodes, items, 0.8).collect()}
    want = {(j, i) for i, j in itertools.combinations(range(len(sets)), 2)
            if i % 7 != j % 7 and len({*sets[i]} & {*sets[j]}) >= 0.8 * len({*sets[i]} | {*sets[j]})}
    assert len(want) > 20 and want <= found
    assert all(a % 7 != b % 7 for a, b in found)


def test_sets_just_too_different_are_not_tried(spark):
    # forty elements each, 35 of them common to all: no pair reaches 0.8, and none may be proposed
    items = spark.range(3000).select(F.col("id").alias("node"), F.concat(
        F.sequence(F.lit(-35), F.lit(-1)), F.sequence(F.col("id") * 5, F.col("id") * 5 + 4)).alias("items"))
    nodes = items.select("node", F.col("node").alias("component"))
    assert nd._rare_pairs(nodes, items, 0.8).isEmpty()


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("edges", [[(1, 2), (2, 3), (3, 4), (9, 8), (7, 8), (5, 5)], [(i, i + 1) for i in range(9)]])
def test_components(spark, edges):
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).distinct().collect()
    want = {n: min(m for m in range(50) if m == n or joined(edges, n, m)) for e in edges for n in e if e[0] != e[1]}
    assert {r["node"]: r["component"] for r in out} == want and len(out) == len(want)


def joined(edges, a, b):
    seen, todo = {a}, [a]
    while todo:
        n = todo.pop()
        for x, y in edges:
            for p, q in ((x, y), (y, x)):
                if p == n and q not in seen:
                    seen.add(q)
                    todo.append(q)
    return b in seen
