"""Removal of passages that an earlier document also holds.

Every passage of a given length has a seed, a short run of its words that winnowing picks
by its content alone. Documents meet on equal seeds. A seed is extended both ways over
all passages it stands for: where whole surroundings agree, they are repeats at once;
where they differ somewhere, the passages are compared one by one. Overlapping repeats
add up to maximal ones, and these are cut from the later documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import materialise
from pitwall.llm.words import SPACED, Words, find_words, hash_runs, hash_words, mix, powers, slices

_BASE = 0xD1342543DE82EF95
#: Sorts after every other document.
_LAST = (1 << 63) - 1
#: Words of a seed.
SEED_WORDS = 8


class Seeds(NamedTuple):
    """Seeds of several texts, in text order.

    ``text`` is the text's index and ``start`` the first of ``count`` neighbouring
    passages that share the seed; ``seed`` and ``context`` are hashes of the seed's
    words and of all words of those passages.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    seed: np.ndarray
    context: np.ndarray


def winnow(texts: pa.Array, length: int) -> Seeds:
    """Give every passage of ``length`` words its seed: its run of words of the least hash.

    Equal passages have equal seeds at equal places. Neighbouring passages mostly share
    one, so a seed stands for some twenty passages.
    """
    words = find_words(texts, SPACED)
    values = hash_words(words)
    runs = hash_runs(values, SEED_WORDS)
    sizes = np.maximum(np.diff(words.bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    if not len(text):
        empty = np.zeros(0, np.int64)
        return Seeds(empty, empty, empty, empty, empty)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(words.bounds[:-1], sizes)
    width = length - SEED_WORDS + 1
    places = np.arange(len(runs) - width + 1) + np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    places = places[starts]
    fresh = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(fresh, len(text)))
    begin, place = starts[fresh], places[fresh]
    up, down = powers(_BASE, len(values) + 1), powers(pow(_BASE, -1, 1 << 64), len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    context = (sums[begin + count + length - 1] - sums[begin]) * down[begin]
    context = mix(context + mix((count * 256 + place - begin).astype(np.uint64)))
    text = text[fresh]
    return Seeds(text, begin - words.bounds[text], count, runs[place].view(np.int64), context.view(np.int64))



def _seeds(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                found = winnow(texts, length)
                at = pa.array(first + found.text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(at),
                        batch["text_hash"].take(at),
                        pa.array(found.start, pa.int32()),
                        pa.array(found.count, pa.int32()),
                        pa.array(found.seed),
                        pa.array(found.context),
                    ],
                    names=["id", "text_hash", "start", "count", "seed", "context"],
                )

    return run


def _passages(length: int):
    """Hashes of single passages, for the stretches in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words = find_words(texts, SPACED)
                hashes = hash_runs(hash_words(words), length).view(np.int64)
                stretches = batch["open"].slice(first, len(texts))
                owner = np.repeat(np.arange(len(texts)), stretches.value_lengths().to_numpy())
                fields = stretches.flatten()
                begin, count = (fields.field(n).to_numpy() for n in ("start", "count"))
                row = np.repeat(owner, count)
                start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
                passage = hashes[words.bounds[row] + start]
                at = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(at),
                        batch["text_hash"].take(at),
                        pa.array(start, pa.int32()),
                        pa.array(passage),
                    ],
                    names=["id", "text_hash", "start", "passage"],
                )

    return run


def _cut(length: int):
    """Texts without the words of their repeated passages, and word counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words = find_words(texts, SPACED)
                totals = np.diff(words.bounds)
                removed = np.zeros(len(texts), np.int64)
                kept = texts.to_pylist()
                repeats = batch["repeats"].slice(first, len(texts))
                for i in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)):
                    spans = np.array([(r["start"], r["count"]) for r in repeats[i].as_py()])
                    change = np.zeros(totals[i] + 1, np.int64)
                    np.add.at(change, spans[:, 0], 1)
                    np.add.at(change, spans[:, 0] + spans[:, 1] + length - 1, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed[i] = gone.sum()
                    kept[i] = _without(kept[i].encode(), words, int(words.bounds[i]), gone)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(first, len(texts)) for c in batch.schema.names if c not in ("text", "repeats")),
                        pa.array(kept, pa.string()),
                        pa.array(totals.astype(np.int64)),
                        pa.array(removed),
                    ],
                    names=[*(c for c in batch.schema.names if c not in ("text", "repeats")), "text", "n_words", "n_removed"],
                )

    return run


def _without(text: bytes, words: Words, first: int, gone: np.ndarray) -> str:
    """``text`` without its words marked ``gone`` and the white space after each of them."""
    starts = words.starts[first : first + len(gone)] - words.starts[first]
    lead = len(text) - len(text.lstrip(b" \t\n\x0b\x0c\r"))
    edges = np.append(starts + lead, len(text))
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))
    parts = [text[edges[a] : edges[b]] for a, b in zip(turns[::2], turns[1::2], strict=True)]
    return (text[:lead] + b"".join(parts)).decode()


def cut_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut every passage of ``length`` words or more that also stands in an earlier document.

    Earlier means a smaller ``doc_id``; a document without an id comes after all others.
    Whether a passage is a repeat is judged on the texts as given. Returns all columns of
    ``documents`` with the shortened ``text``, and ``n_words`` and ``n_removed`` (words
    before, and words cut), which replace columns of these names. Words end at ASCII white
    space. A null text stays null and has no words.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    keyed = documents.select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
        *([F.struct("doc_id", *others).alias("rest")] if others else []),
    )
    texts = keyed.select("id", "text_hash", "text")
    seeds = texts.mapInArrow(
        _seeds(length), "id long, text_hash long, start int, count int, seed long, context long"
    )
    contexts = seeds.groupBy("seed", "context").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    forks = contexts.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed", F.lit(True).alias("fork"))
    shared = contexts.join(forks, "seed", "left").where("fork or first < last").select("seed", "context", "first", "fork")
    met = materialise(seeds.join(shared, ["seed", "context"]).drop("seed", "context"))
    whole = met.where("id > first").select("id", "text_hash", "start", "count")
    stretch = F.struct("start", "count")
    unsure = met.where("id = first and fork").groupBy("id", "text_hash").agg(F.collect_set(stretch).alias("open"))
    passages = texts.join(unsure, ["id", "text_hash"]).mapInArrow(
        _passages(length), "id long, text_hash long, start int, passage long"
    )
    earliest = passages.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = passages.join(earliest, "passage").where("id > first").select("id", "text_hash", "start", F.lit(1).alias("count"))
    repeats = whole.unionByName(single).groupBy("id", "text_hash").agg(F.collect_set(stretch).alias("repeats"))
    joined = keyed.join(repeats, ["id", "text_hash"], "left").drop("text_hash")
    schema = joined.drop("text", "repeats").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    cut = joined.mapInArrow(_cut(length), schema)
    if others:
        return cut.select("rest.*", "text", "n_words", "n_removed").select(
            *[c for c in documents.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed"
        )
    return cut.select(F.when(F.col("id") < _LAST, F.col("id")).alias("doc_id"), "text", "n_words", "n_removed")
