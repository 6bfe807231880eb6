"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and skip-grams (two words with one left out
between them). Each coordinate has its own learning rate, and the L1 term keeps
the weights of uninformative features at exactly zero, so the model that is sent
to the tasks is a small sparse table. A text's features weigh its square-rooted
length: a few insults count less in a long text, yet do not vanish.

Training reads at most ``EXAMPLES`` texts of each label, chosen by a hash of their
id. They are dealt over one task per ``LESSON`` of them, whose weights are
averaged. Scoring reads every whole text. NULL, empty and wordless texts get the score of the bare
intercept; rows with a NULL label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.words import grams, row_counts, slices, words

FEATURES = 1 << 20
EXAMPLES = 4000
LESSON = 2000
UPDATES = 6000
RATE, SMOOTHING, L1, L2 = 4.0, 1.0, 6.0, 0.05
THRESHOLD = 0.7


class Model(NamedTuple):
    """Sorted feature numbers with their weights; feature 0 is the intercept."""

    feature: np.ndarray
    weight: np.ndarray


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and feature number of every word, pair and skip-gram; and the value of each row's features."""
    found = words(column)
    kinds = [grams(found, 1), grams(found, 2), grams(found, 2, step=2)]
    row = np.concatenate([found.row[at] for _, at in kinds])
    number = np.concatenate([(key % np.uint64(FEATURES - 1)).astype(np.int64) + 1 for key, _ in kinds])
    return row, number, 1 / np.sqrt(np.maximum(row_counts(found.row, len(column)), 1) / 100)


def once(row: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of row and feature, by row."""
    pair = np.unique(row * FEATURES + number)
    return pair // FEATURES, pair % FEATURES


def train(texts: pa.Array, label: np.ndarray) -> np.ndarray:
    """Weights of all features after passes over the examples that make about ``UPDATES`` updates."""
    row, number, value = features(texts)
    row, number = once(row, number)
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    share = np.bincount(label, minlength=2) / len(label)

    def weights(at):
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0, shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    order = np.random.default_rng(0)
    for _ in range(-(-UPDATES // len(texts))):
        for i in order.permutation(len(texts)):
            at = np.append(number[ends[i]:ends[i + 1]], 0)
            x = np.full(len(at), value[i])
            x[-1] = 1
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label[i]) * x / (2 * share[label[i]])
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * w
            n[at] += slope**2
    return weights(slice(None))


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of the positive label for each text."""
    row, number, value = features(texts)
    weight = np.zeros(FEATURES)
    weight[model.feature] = model.weight
    used = np.flatnonzero(weight[number])
    row, number = once(row[used], number[used])
    total = np.bincount(row, weight[number], minlength=len(texts)) * value + weight[0]
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id") -> Model:
    """Learn ``label`` (1 or 0) of the rows of ``labels`` from the texts of ``docs``."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for k in (0, 1)]
    sample = picked[0].unionByName(picked[1])
    learners = max(1, sample.count() // LESSON)
    examples = docs.select(F.col(doc_id).alias("id"), "text").join(F.broadcast(sample), "id").select(
        "text", "label", F.pmod(F.xxhash64("id", F.lit("learner")), F.lit(learners)).alias("learner"))

    def learn(table: pa.Table) -> pa.Table:
        weight = train(table.column("text").combine_chunks(), table.column("label").to_numpy())
        used = np.flatnonzero(weight)
        return pa.table({"feature": used, "weight": weight[used]})

    learned = examples.groupBy("learner").applyInArrow(learn, "feature long, weight double")
    rows = learned.groupBy("feature").agg(F.sum("weight") / learners).toPandas().sort_values("feature")
    return Model(rows.iloc[:, 0].to_numpy(np.int64), rows.iloc[:, 1].to_numpy(np.float64))


def with_scores(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` added that holds the score of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = pa.array(score(part.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    return docs.mapInArrow(add, docs.withColumn(name, F.lit(0.0)).schema)
