"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are runs of consecutive words of the benchmark items. A table tells for
each block of two neighbouring words how far the search may move on because no pattern
can end before; where it can't move, the patterns that end in this block are compared
word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import materialise

#: Patterns sent to the executors at a time; larger benchmarks take several passes.
PATTERNS_AT_ONCE = 200_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

Pattern = tuple[str, ...]


def words_of(text: str | None) -> list[str]:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return _WORD.findall(text.translate(_LOWER)) if text else []


class PatternTable:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[Pattern, set[str]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[Pattern, int] = {}
        self.buckets: dict[Pattern, list[tuple[list[str], set[str]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.farthest), length - end)
            self.buckets.setdefault(pattern[-self.block :], []).append((list(pattern), items))

    def search(self, words: list[str]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        length, block, farthest, shift = self.length, self.block, self.farthest, self.shifts.get
        end, count = length, len(words)
        while end <= count:
            suffix = tuple(words[end - block : end])
            step = shift(suffix, farthest)
            if step:
                end += step
                continue
            for pattern, items in self.buckets[suffix]:
                if words[end - length : end] == pattern:
                    yield end - length, items
            end += 1


def _tables(items: Iterable[tuple[str | None, list[str]]], window: int) -> Iterator[tuple[list[PatternTable], bool]]:
    """Tables for all windows of the items, in lots of ``PATTERNS_AT_ONCE``; the last lot is the one not full."""
    lengths: dict[int, dict[Pattern, set[str]]] = {}
    count = 0
    for item, words in items:
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if length else 0):
            named = lengths.setdefault(length, {}).setdefault(tuple(words[first : first + length]), set())
            named.update([] if item is None else [item])
            count += 1
            if count == PATTERNS_AT_ONCE:
                yield [PatternTable(n, patterns) for n, patterns in lengths.items()], True
                lengths, count = {}, 0
    yield [PatternTable(n, patterns) for n, patterns in lengths.items()], False


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, column: str = "benchmark_hits"
) -> DataFrame:
    """Mark the words of ``documents.text`` that lie in passages of ``benchmark.text``.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.
    Adds ``column``, replacing one of that name: a struct of ``n_words``, ``words``
    (positions of hit words, ascending) and ``items`` (distinct ``item_id`` as strings,
    ascending). Null texts have no words; an item without an id still hits words.

    The benchmark is read through the driver in lots of a fixed size. The hits of each full
    lot are written out, by text, before the next one is read, so only one lot is in memory.
    """
    kind = "struct<n_words: bigint, words: array<int>, items: array<string>>"
    context = documents.sparkSession.sparkContext

    def search(tables):
        def run(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
            rows = []
            for text, held in zip(texts, earlier, strict=True):
                words = words_of(text)
                found = [(t.length, *hit) for t in tables.value for hit in t.search(words)]
                hits = set(chain.from_iterable(range(first, first + length) for length, first, _ in found))
                names = set(chain.from_iterable(items for _, _, items in found))
                if held is not None:
                    hits.update(held["words"])
                    names.update(held["items"])
                rows.append((len(words), sorted(hits), sorted(names)))
            return pd.DataFrame(rows, columns=["n_words", "words", "items"])

        return run

    items = ((r.item_id, words_of(r.text)) for r in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator())
    none = F.lit(None).cast(kind)
    texts = documents.select("text").where("text is not null")
    written, last = None, None
    for tables, full in _tables(items, window):
        last = context.broadcast(tables)
        if full:
            hits = texts.select(F.md5("text").alias("_text"), F.pandas_udf(_typed(search(last)), kind)("text", none).alias("_held"))
            hits = materialise(hits.where(F.size("_held.words") > 0).dropDuplicates(["_text"]))
            last.destroy()
            written = hits if written is None else written.unionByName(hits)
    udf = F.pandas_udf(_typed(search(last)), kind)
    if written is None:
        return documents.withColumn(column, udf("text", none))

    def merged(field: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(f"_held.{field}"))).alias(field)

    held = written.groupBy("_text").agg(F.first("_held.n_words").alias("n_words"), merged("words"), merged("items"))
    held = held.select("_text", F.struct("n_words", "words", "items").alias("_held"))
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("words"), F.array().cast("array<string>").alias("items"))
    found = documents.withColumn("_text", F.md5("text")).join(held, "_text", "left")
    return found.withColumn(column, udf("text", F.coalesce("_held", nothing))).drop("_text", "_held")


def _typed(run):
    def typed(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        held = earlier.to_dict("records") if earlier["words"].notna().any() else [None] * len(earlier)
        return run(texts, held)

    return typed
