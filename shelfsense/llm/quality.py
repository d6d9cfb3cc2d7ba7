"""Document quality from labelled examples.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of these over its neighbours in all
documents.  A document is the mean of its words.  A small two-layer network,
trained on a bounded sample of labelled documents, turns that into a
probability, which a temperature calibrates on examples not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.near_duplicates import in_chunks, mix
from shelfsense.llm.storage import prepare_python

#: Words share this many vectors by hash, so the table has a fixed size (4 MB).
BUCKETS, WIDTH = 1 << 14, 64
NONZERO, REACH = 4, 2
_APART = r"\s+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\s])|(?<=[^\p{L}\p{N}\s])(?=[\p{L}\p{N}])"


def word_buckets(text: Column) -> Column:
    """The vector number of each word or run of punctuation; case matters."""
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), _APART), lambda w: w != "")
    return F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def index_vectors() -> np.ndarray:
    """The fixed random vector of each bucket: a few entries of plus or minus one."""
    seeds = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64))
    out = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    np.add.at(out, (np.repeat(np.arange(BUCKETS), NONZERO), (seeds % np.uint64(WIDTH)).astype(int)),
              np.where(seeds >> np.uint64(63), 1.0, -1.0))
    return out


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summed index vectors of the neighbours of each bucket, for one partition."""
    index = index_vectors()
    entries = [(np.flatnonzero(row), row[np.flatnonzero(row)]) for row in index]
    most = max(len(place) for place, _ in entries)
    places, signs = np.zeros((BUCKETS, most), dtype=np.int64), np.zeros((BUCKETS, most))
    for i, (place, sign) in enumerate(entries):
        places[i, :len(place)], signs[i, :len(place)] = place, sign
    total = np.zeros(BUCKETS * WIDTH)
    for pdf in batches:
        for docs in in_chunks(pdf["words"].tolist()):
            flat, sizes = np.concatenate(docs), [len(d) for d in docs]
            owner = np.repeat(np.arange(len(docs)), sizes)
            for step in range(1, REACH + 1):
                near = np.flatnonzero(owner[step:] == owner[:-step])
                left, right = flat[near], flat[near + step]
                for word, other in ((left, right), (right, left)):
                    for i in range(most):
                        total += np.bincount(word.astype(np.int64) * WIDTH + places[other, i], signs[other, i], len(total))
    rows = total.reshape(BUCKETS, WIDTH)
    used = np.flatnonzero(np.abs(rows).sum(axis=1))
    if len(used):
        yield pd.DataFrame({"bucket": used, "vector": list(rows[used])})


@dataclass
class QualityModel:
    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: list[np.ndarray]
    temperature: float

    def features(self, words: list[np.ndarray]) -> np.ndarray:
        return pooled(self.vectors, words)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def pooled(vectors: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The mean word vector of each document, and the logarithm of its length."""
    out = np.zeros((len(words), WIDTH + 1))
    for i, own in enumerate(words):
        if len(own):
            out[i, :WIDTH] = np.bincount(own, minlength=BUCKETS) @ vectors / len(own) if len(own) > BUCKETS \
                else vectors[own].mean(axis=0)
            out[i, WIDTH] = np.log1p(len(own))
    return out


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, turns: int = 1500, decay: float = 1e-4) -> list[np.ndarray]:
    """Full-batch Adam on the cross-entropy."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for t in range(1, turns + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3][0], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        for i, g in enumerate([x.T @ back, back.sum(axis=0), inner.T @ error, np.array([error.sum()])]):
            g = g + decay * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9 ** t)) / (np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)
    return layers


def examples(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled rows at most, chosen by a hash of ``doc_id`` and ``text``; copies count like other rows."""
    known = labelled.where(F.col("label").isNotNull())
    share = min(1.0, most / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) <= int(share * 1_000_003))


def fit(docs: DataFrame, labelled: DataFrame, max_examples: int = 8_000) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1).

    About ``max_examples`` labelled rows at most are used, chosen by a hash of id and text; rows without
    a label are left out.  With labels of one kind only, every score is near that label.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    parts = docs.select(word_buckets(F.col("text")).alias("words")).mapInPandas(_neighbours, "bucket int, vector array<double>")
    sums = parts.groupBy("bucket").agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(WIDTH)]).alias("vector")).toPandas()
    vectors = np.zeros((BUCKETS, WIDTH))
    if len(sums):
        vectors[sums["bucket"]] = np.stack(sums["vector"].to_numpy())
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    some = examples(labelled, max_examples)
    model = QualityModel(vectors, (np.zeros(WIDTH + 1), np.ones(WIDTH + 1)), [], 1.0)
    rows = some.select("label", _features(F.col("text"), vectors, some).alias("x")).toPandas()
    if rows.empty:
        model.layers = [np.zeros((WIDTH + 1, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return model
    x, y = np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(np.float64)
    order = np.lexsort([*x.T[:4], y])  # the same model whatever order the rows arrive in
    x, y = x[order], y[order]
    model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    scaled = (x - model.scale[0]) / model.scale[1]
    held = np.arange(len(y)) % 5 == 4
    if held.any() and 0 < y[held].mean() < 1:
        model.layers = _train(scaled[~held], y[~held])
        logits = model.logits(x[held])
        model.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: np.logaddexp(
            0, np.where(y[held] > 0, -logits, logits) / t).mean())
    model.layers = _train(scaled, y)
    return model


def _features(text: Column, vectors: np.ndarray, frame: DataFrame) -> Column:
    shared = frame.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def features(words: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(shared.value, words.tolist())))

    return features(word_buckets(text))


def score(text: Column, model: QualityModel, frame: DataFrame) -> Column:
    """The probability of label 1 for each whole text of ``frame``; null texts score like empty ones."""
    prepare_python(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(words: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(known.probability(known.features(words.tolist())))

    return probability(word_buckets(text))
