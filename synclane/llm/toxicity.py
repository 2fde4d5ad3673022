"""Toxic texts by a linear classifier over character n-grams.

A feature is whether an n-gram occurs, scaled by its naive Bayes log-count
ratio: how much likelier toxic texts hold it than others. A logistic model is
then fitted to the scaled features, so that a few telling n-grams decide and
the length of a text doesn't.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.llm.text import filter_slices, gram_slots, joined_bytes, map_slices, slices
from synclane.sources.sinks import stage

GRAM_BYTES = (4, 5, 6)
SLOT_BITS = 20
# Labelled rows that the classifier is fitted on at most, picked by a hash of their id.
SAMPLE_ROWS = 10_000
# Features kept: those whose occurrence says most about the label.
FEATURES = 4_000


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # by slot, 0 for most
    bias: float


def features(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, slot) pairs of a batch's texts, sorted by row; of the ``wanted`` slots only."""
    data, starts = joined_bytes(batch)
    found = []
    for size in GRAM_BYTES:
        slots = gram_slots(data, size, SLOT_BITS)
        at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
        rows = np.searchsorted(starts, at, "right") - 1
        inside = rows < batch.num_rows
        inside[inside] = at[inside] + size <= starts[rows[inside] + 1] + 1
        found.append(rows[inside] << SLOT_BITS | slots[at[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> SLOT_BITS, pairs & (1 << SLOT_BITS) - 1


def fit(rows: np.ndarray, columns: np.ndarray, ratio: np.ndarray, toxic: np.ndarray,
        steps: int = 300, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weight of each column and bias of a logistic model.

    Each (row, column) pair is a feature that occurs, with the column's
    ``ratio`` as its value; ``toxic`` is the label of each row.
    """
    n, value = len(toxic), ratio[columns]
    w, b, speed = np.zeros(len(ratio)), np.log(toxic.mean() / (1 - toxic.mean())), np.zeros(len(ratio) + 1)
    step = 4 / max(1.0, np.bincount(rows, value**2, n).max())
    for _ in range(steps):
        ahead = w + 0.9 * speed[:-1]
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(rows, value * ahead[columns], n), -30, 30)))
        miss = p - toxic
        pull = np.bincount(columns, value * miss[rows], len(ratio)) / n + ridge * ahead
        speed = 0.9 * speed - step * np.append(pull * np.sqrt(n), miss.mean())
        w, b = w + speed[:-1], b + speed[-1]
    return w, float(b)


def telling_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """(slots, log-count ratios, (toxic, other) texts) of the n-grams that say most about the label.

    Counted where the texts are read; only the ``FEATURES`` best leave Spark.
    """
    def count(batches):
        held = np.zeros((2, (1 << SLOT_BITS) + 1), np.int64)  # the last slot counts the texts
        for batch in slices(batches):
            rows, slots = features(batch)
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            for label in (0, 1):
                held[label, :-1] += np.bincount(slots[toxic[rows] == label], minlength=1 << SLOT_BITS)
                held[label, -1] += (toxic == label).sum()
        slot = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), *[pa.array(h[slot]) for h in held]], ["slot", "other", "toxic"])

    held = stage(labelled.mapInArrow(count, "slot bigint, other bigint, toxic bigint").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    texts = held.where(F.col("slot") == 1 << SLOT_BITS).first()
    if texts is None or not texts.toxic or not texts.other:
        return np.zeros(0, np.int64), np.zeros(0), (texts.toxic, texts.other) if texts else (0, 0)
    share, base = [(F.col(c) + 0.5) / (texts[c] + 1) for c in ("toxic", "other")]
    # How far the shares differ, in units of chance.
    telling = F.abs(share - base) / F.sqrt(share / texts.toxic + base / texts.other)
    best = (
        held.where((F.col("slot") < 1 << SLOT_BITS) & (F.col("toxic") + F.col("other") >= 3) & (telling > 3))
        .orderBy(telling.desc(), "slot").limit(FEATURES).select("slot", F.log(share / base).alias("ratio")).toArrow())
    return best["slot"].to_numpy(), best["ratio"].to_numpy(), (texts.toxic, texts.other)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents.

    ``labels`` holds (doc_id, toxic); rows without a label teach nothing. With
    one kind of label only, every text gets the share of that kind. The sample
    is bounded, so its ids are sent to all tasks.
    """
    sample = stage(
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    chosen, ratio, (n_toxic, n_other) = telling_features(labelled)
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    if not len(chosen):
        return Model(weights, math.log((n_toxic + 0.5) / (n_other + 0.5)))
    column = np.full(1 << SLOT_BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, slots = features(batch, column >= 0)
        cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        packed = [column[slots[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(packed, pa.binary())], ["toxic", "columns"])

    got = map_slices(labelled, extract, "toxic int, columns binary").toArrow()
    parts = [np.frombuffer(x.as_buffer(), np.int32) for x in got["columns"]]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    found, bias = fit(rows, np.concatenate(parts), ratio, got["toxic"].to_numpy().astype(float))
    weights[chosen] = found * ratio
    return Model(weights, bias)


def probabilities(batch: pa.RecordBatch, model: Model) -> np.ndarray:
    """How likely each text of a batch is toxic."""
    rows, slots = features(batch, model.weights != 0)
    total = model.bias + np.bincount(rows, model.weights[slots], batch.num_rows)
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row: the probability that its text is toxic.

    Reads the whole text and nothing else; null and empty texts get the score
    of a text without any known n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probabilities(batch, shared.value))], ["doc_id", "score"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), work, "doc_id bigint, score double")


def clean(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_slices(docs, lambda batch: probabilities(batch, shared.value) < limit)
