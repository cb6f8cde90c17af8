"""The grouped prefix join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm.ngram_join import ngram_components

RNG = random.Random(8)


def _edited(words, share):
    return [w if RNG.random() > share else f"x{RNG.randrange(10**6)}" for w in words]


def _rows():
    """Texts made up for the test: copies with few and many edits, shared boilerplate, and odd ones."""
    texts = [None, "", " \n", "one", "One", "two words", "Two  Words", "a b c d", "long " * 50_000, "long " * 40_000]
    common = [f"c{i}" for i in range(300)]
    for base in ([f"b{i}" for i in range(120)], common[:200]):
        texts += [" ".join(_edited(base, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.05) for _ in range(12)]
    texts += [" ".join(common[:k] + [f"y{i}-{j}" for j in range(300 - k)]) for i, k in enumerate(range(180, 300, 2))]
    texts += [" ".join(RNG.sample([f"s{i}" for i in range(12)], 12)) for _ in range(20)]
    for i in range(40):  # one edit in the same place: equal sizes and nearly equal prefixes
        texts.append(" ".join([*common[100:160], f"z{i}", *common[160:]]))
    rows = [(i * 3 % 1009, t, 1, "x") for i, t in enumerate(texts)]
    return rows + [(9, texts[12], 1, "x"), (None, texts[12], 1, "x"), (None, "no id", 1, "x"), (None, None, 1, "x")] + rows[20:22]


def _expected(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= percent * (len(one) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[find(i)] = min(row[0], least.get(find(i), row[0]))
    return sorted(((r[0], len(sets[i]), least.get(find(i)) if sets[i] else r[0]) for i, r in enumerate(rows)), key=str)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60)])
def test_components_equal_those_of_all_pairs(spark, size, percent):
    rows = _rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, node int, shingle string").repartition(5)
    found = ngram_components(documents, size, percent).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, size, percent)


def test_no_documents(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
