"""Text quality by supervised subword embeddings.

A document is the mean of learnt vectors of its hashed words and character n-grams, and a
softmax layer on it gives the class. Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import SPACED, find_words, hash_words, mix, slices, text_bytes

#: Rows of the embedding table, as a power of two.
TABLE_BITS = 17
DIMENSIONS = 16
#: Lengths in bytes of the character n-grams; white space around a word counts as its edge.
GRAMS = (2, 3, 4)
#: Labelled documents of each class to learn from.
SAMPLE = 3000
#: Documents shown in training, over and over where there are fewer.
STEPS = 24_000
RATE = 0.5


class Model(NamedTuple):
    """``weights`` per hashed feature and ``bias``: the difference of the two classes' logits."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, and the text of each.

    Features are words, a mark for each word that repeats the one before, and n-grams that
    do not reach over white space. Every text has one feature at least, even an empty one.
    """
    words = find_words(texts, SPACED)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    values = hash_words(words)
    same = np.flatnonzero((values[1:] == values[:-1]) & (owner[1:] == owner[:-1]))
    found = [np.full(len(texts), 1, np.uint64), values, np.full(len(same), 2, np.uint64)]
    owners = [np.arange(len(texts)), owner, owner[same]]
    space = ~SPACED[words.data]
    data = np.where(space, 0x20, words.data).astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(text_bytes(texts)[1]))
    for n in GRAMS:
        count = len(data) - n + 1
        if count <= 0:
            continue
        gram = np.full(count, n, np.uint64)
        inner = np.zeros(count, bool)
        for i in range(n):
            gram = (gram << np.uint64(8)) | data[i : i + count]
            if 0 < i < n - 1:
                inner |= space[i : i + count]
        ok = np.flatnonzero(~inner & (text_of[:count] == text_of[n - 1 :]))
        found.append(mix(gram[ok]))
        owners.append(text_of[ok])
    return (np.concatenate(found) >> np.uint64(64 - TABLE_BITS)).astype(np.int32), np.concatenate(owners)


def _distinct_features(texts: pd.Series) -> pd.DataFrame:
    """Features of each text once, with their shares in it."""
    ids, shares = [], []
    for text in texts:
        found, _ = features(pa.array([text], pa.string()))
        distinct, counts = np.unique(found, return_counts=True)
        ids.append(distinct)
        shares.append((counts / len(found)).astype(np.float32))
    return pd.DataFrame({"ids": ids, "shares": shares})


def train(documents: DataFrame) -> Model:
    """Learn from ``text`` and ``label`` (0 or 1) of a bounded set of documents.

    Without documents of both classes the score is the same for every text.
    """

    def featured(texts: pd.Series) -> pd.DataFrame:
        return _distinct_features(texts)

    found = F.pandas_udf(featured, "ids array<int>, shares array<float>")
    rows = documents.select("doc_id", "label", found("text").alias("f")).select("doc_id", "label", "f.*").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    labels = rows["label"].to_numpy()
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0)
    ids = [rows["ids"][i].values.to_numpy() for i in range(len(labels))]
    shares = [rows["shares"][i].values.to_numpy() for i in range(len(labels))]
    epochs, done = -(-STEPS // len(labels)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            rate = RATE * (1 - done / (epochs * len(labels)))
            hidden = shares[i] @ vectors[ids[i]]
            logits = output @ hidden + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = output.T @ wrong
            output -= rate * np.outer(wrong, hidden)
            bias -= rate * wrong
            vectors[ids[i]] -= (rate * shares[i] / shares[i].max())[:, None] * back
            done += 1
    return Model((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def score(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the probability of class 1 for the whole ``text``; a null text counts as an empty one.

    The layer after the mean is linear, so a table with one number per feature scores as
    the vectors would. Replaces a column named ``column``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pd.Series) -> pd.Series:
        weights, bias = sent.value
        parts = [np.zeros(0)]
        for _, part in slices(pa.array(texts, pa.string())):
            found, owner = features(part)
            total = np.bincount(owner, weights[found], minlength=len(part))
            parts.append(1 / (1 + np.exp(-(total / np.bincount(owner, minlength=len(part)) + bias))))
        return pd.Series(np.concatenate(parts))

    return documents.withColumn(column, F.pandas_udf(_typed(scored), "double")("text"))


def _typed(run):
    def typed(texts: pd.Series) -> pd.Series:
        return run(texts)

    return typed
