"""Toxic documents by a string-kernel support vector machine.

The kernel of two words counts the character subsequences they share, and subsequences with
gaps count less. So an insult keeps most of its likeness when characters are put in or left
out. Nystrom landmarks turn the kernel into a space of fixed size, where a linear machine is
trained on single words. Only the label of the whole document is known: all words of clean
documents are clean, while in a toxic one the words that the machine finds worst stand for
it, chosen anew in every round. An insult made of several harmless words is not learnt.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import ALPHANUMERIC, LOWER, SPACED, Words, find_words, hash_words, mix, slices, text_bytes

#: Offsets of subsequences of three and four characters that span at most six.
PATTERNS = [(0, *p) for n in (2, 3) for p in combinations(range(1, 6), n)]
#: Factor for every character that a subsequence spans beyond its own.
DECAY = 0.4
#: Rows of the table of subsequence weights, as a power of two.
TABLE_BITS = 22
LANDMARKS = 320
#: Labelled documents of each class to learn from.
SAMPLE = 3000
ROUNDS = 3
#: Worst distinct words that decide on a document.
WORST = 3
#: Words whose subsequences are in memory together.
WORDS_AT_ONCE = 1 << 13
_EDGE = ord(" ")


class Model(NamedTuple):
    """``weights`` of hashed subsequences with ``bias``, and ``scale`` from worst words to a probability."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray


def plain_words(texts: pa.Array) -> Words:
    """Words at white space, in lower case and without punctuation; single letters in a row are one word."""
    data, offsets = text_bytes(texts)
    keep = ALPHANUMERIC[data] | ~SPACED[data]
    shifts = np.concatenate([[0], np.cumsum(keep)])
    data, offsets = LOWER[data[keep]], shifts[offsets]
    words = find_words(_as_texts(data, offsets), SPACED)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    single = words.ends - words.starts == 1
    joined = np.flatnonzero(single[:-1] & single[1:] & (owner[:-1] == owner[1:]))
    if not len(joined):
        return words
    gaps = np.zeros(len(data) + 1, np.int32)
    np.add.at(gaps, words.ends[joined], 1)
    np.add.at(gaps, words.starts[joined + 1], -1)
    keep = np.cumsum(gaps)[:-1] == 0
    shifts = np.concatenate([[0], np.cumsum(keep)])
    return find_words(_as_texts(data[keep], shifts[offsets]), SPACED)


def _as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of words with edges: word, feature and weight, for words of unit length."""
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word)) - np.repeat(first, sizes) + np.repeat(starts - 1, sizes)
    edge = np.zeros(len(word), bool)
    edge[first] = edge[first + sizes - 1] = True
    chars = np.where(edge, _EDGE, data[np.clip(at, 0, max(len(data) - 1, 0))]).astype(np.uint64) if len(data) else np.zeros(0, np.uint64)
    words, features, weights = [], [], []
    for pattern in PATTERNS:
        count = len(chars) - pattern[-1]
        if count <= 0:
            continue
        ok = np.flatnonzero(word[:count] == word[pattern[-1] :])
        value = np.full(len(ok), len(pattern), np.uint64)
        for i in pattern:
            value = (value << np.uint64(8)) | chars[ok + i]
        words.append(word[ok])
        features.append((mix(value) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        weights.append(np.full(len(ok), DECAY ** (pattern[-1] + 1 - len(pattern)), np.float32))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    word, weight = np.concatenate(words), np.concatenate(weights)
    norms = np.sqrt(np.bincount(word, weight**2, minlength=len(starts)))
    return word, np.concatenate(features), weight / norms[word]


def score_words(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Margin of each word: above 0 on the toxic side."""
    out = np.full(len(starts), model.bias)
    for begin in range(0, len(starts), WORDS_AT_ONCE):
        part = slice(begin, begin + WORDS_AT_ONCE)
        word, feature, weight = subsequences(data, starts[part], ends[part])
        out[part] += np.bincount(word, weight * model.weights[feature], minlength=len(starts[part]))
    return out


def _machine(words: list[bytes], toxic: np.ndarray, rng: np.random.Generator) -> Model:
    """Fit on single words: Nystrom features from landmarks of both classes, then squared hinge loss."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - np.array([len(w) for w in words])
    word, feature, weight = subsequences(data, starts, ends)
    half = [rng.permutation(np.flatnonzero(toxic == side))[: LANDMARKS // 2] for side in (True, False)]
    marks = np.concatenate(half)
    place = np.full(len(words), -1)
    place[marks] = np.arange(len(marks))
    own = place[word] >= 0
    names, column = np.unique(feature[own], return_inverse=True)
    table = np.zeros((len(names) + 1, len(marks)), np.float32)
    np.add.at(table, (column, place[word[own]]), weight[own])
    where = np.searchsorted(names, feature)
    where[(where == len(names)) | (names[np.minimum(where, len(names) - 1)] != feature)] = len(names)
    used = where < len(names)
    order = np.argsort(word[used], kind="stable")
    rows, columns, values = word[used][order], where[used][order], weight[used][order]
    kernel = np.zeros((len(words), len(marks)), np.float32)
    edges = np.searchsorted(rows, np.arange(0, len(words) + 128, 128))
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        if end > begin:
            heads = np.flatnonzero(np.diff(rows[begin:end], prepend=-1))
            kernel[rows[begin:end][heads]] = np.add.reduceat(table[columns[begin:end]] * values[begin:end, None], heads, axis=0)
    size, axes = np.linalg.eigh(kernel[marks].astype(np.float64))
    root = axes / np.sqrt(np.maximum(size, 1e-3))
    inputs = np.column_stack([kernel @ root, np.ones(len(words))])
    sides = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(words)
    plane = np.zeros(inputs.shape[1])
    for _ in range(12):
        active = sides * (inputs @ plane) < 1
        part = inputs[active] * cost[active, None]
        plane = np.linalg.solve(part.T @ inputs[active] + 0.3 * np.eye(len(plane)), part.T @ sides[active])
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[names] = table[:-1] @ (root @ plane[:-1])
    return Model(weights, float(plane[-1]), np.zeros(WORST + 1))


def _worst(owner: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The ``WORST`` highest scores of each text, given each distinct word once; -2 where there are fewer."""
    order = np.lexsort((-scores, owner))
    owner, scores = owner[order], scores[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    out = np.full((count, WORST), -2.0)
    first = rank < WORST
    out[owner[first], rank[first]] = np.maximum(scores[first], -2)
    return out


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; the last coefficient is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    plane = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ plane, -30, 30)))
        steep = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.5 * np.eye(len(plane))
        plane += np.linalg.solve(steep, inputs.T @ (labels - p) - 0.5 * plane)
    return plane


def train(documents: DataFrame) -> Model:
    """Learn from ``text`` and ``label`` (0 or 1) of a bounded set of documents.

    Without documents of both classes, or words that are typical of toxic ones, the score is
    the same for every text.
    """

    def distinct(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = plain_words(pa.array([text], pa.string()))
            body = words.data.tobytes()
            out.append(sorted({body[a:b] for a, b in zip(words.starts, words.ends, strict=True)}))
        return pd.Series(out)

    words_of = F.pandas_udf(_typed(distinct), "array<binary>")
    rows = documents.select("doc_id", "label", words_of("text").alias("words")).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    labels = rows["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0, np.zeros(WORST + 1))
    lists = rows["words"].combine_chunks()
    owner = np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy())
    coded = lists.flatten().dictionary_encode()
    code, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    del rows, lists, coded
    data = np.frombuffer(b"".join(names), np.uint8)
    ends = np.cumsum([len(n) for n in names])
    starts = ends - np.array([len(n) for n in names])
    rng = np.random.default_rng(5)
    learnt = rng.random(len(labels)) < 0.75
    bad = labels[owner] == 1
    use = learnt[owner]
    in_toxic = np.bincount(code[use & bad], minlength=len(names))
    in_clean = np.bincount(code[use & ~bad], minlength=len(names))
    ratio = max((labels[learnt] == 0).sum(), 1) / max((labels[learnt] == 1).sum(), 1)
    margins = np.log((in_toxic * ratio + 0.5) / (in_clean + 0.5)) * (in_toxic + in_clean > 1)
    model = None
    for _ in range(ROUNDS):
        toxic = _top_words(owner[use & bad], code[use & bad], margins, 2)
        toxic = toxic[(margins[toxic] > 0) & (in_clean[toxic] * 4 < in_toxic[toxic] * ratio)]
        if not len(toxic):
            break
        clean = np.unique(_top_words(owner[use & ~bad], code[use & ~bad], margins, 2))
        others = rng.choice(np.flatnonzero(in_clean), min(3000, int((in_clean > 0).sum())), replace=False)
        clean = np.setdiff1d(np.concatenate([clean, others]), toxic)
        chosen = np.concatenate([np.unique(toxic), clean])
        model = _machine([names[i] for i in chosen], np.isin(chosen, toxic), rng)
        margins = score_words(model, data, starts, ends)
    if model is None:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0, np.zeros(WORST + 1))
    return model._replace(scale=_logistic(_worst(owner, margins[code], len(labels)), labels))


def _top_words(owner: np.ndarray, code: np.ndarray, margins: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` words of highest margin of every document."""
    order = np.lexsort((-margins[code], owner))
    owner = owner[order]
    return code[order][np.arange(len(owner)) - np.searchsorted(owner, owner) < count]


def score(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the probability that the whole ``text`` is toxic; a null text counts as an empty one.

    Replaces a column named ``column``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pd.Series) -> pd.Series:
        model = sent.value
        parts = [np.zeros(0)]
        for _, part in slices(pa.array(texts, pa.string())):
            words = plain_words(part)
            owner = np.repeat(np.arange(len(part)), np.diff(words.bounds))
            _, first, code = np.unique(hash_words(words), return_index=True, return_inverse=True)
            margins = score_words(model, words.data, words.starts[first], words.ends[first])
            near = np.flatnonzero(margins[code] > -2)
            pairs = np.unique(owner[near] * len(first) + code[near])
            worst = _worst(pairs // max(len(first), 1), margins[pairs % max(len(first), 1)], len(part))
            parts.append(1 / (1 + np.exp(-np.clip(worst @ model.scale[:-1] + model.scale[-1], -30, 30))))
        return pd.Series(np.concatenate(parts))

    return documents.withColumn(column, F.pandas_udf(_typed(scored), "double")("text"))


def _typed(run):
    def typed(texts: pd.Series) -> pd.Series:
        return run(texts)

    return typed
