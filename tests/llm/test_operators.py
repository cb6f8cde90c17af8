"""Corpus operators on small texts made up for the tests, against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm import decontamination, quality, toxicity
from pitwall.llm.decontamination import find_benchmark, words_of
from pitwall.llm.labels import labelled_sample
from pitwall.llm.license_notices import find_licenses
from pitwall.llm.near_duplicates import drop_copies, near_duplicates
from pitwall.llm.packing import pack
from pitwall.llm.queries import TOXIC
from pitwall.llm.repeated_passages import cut_repeats
from pitwall.llm.sharding import place
from pitwall.llm.top_k import top_products

KIND = "doc_id long, text string, seed long, words string"
RNG = random.Random(4)
BASE = [f"w{RNG.randrange(500)}" for _ in range(300)]


def _near(share: float) -> str:
    return " ".join(w if RNG.random() > share else f"x{RNG.randrange(10**6)}" for w in BASE)


TEXTS = [None, "", "   ", "one", "Ünï  cödé", " ".join(BASE), " ".join(BASE), " ".join(BASE[40:160]) + " end"]
TEXTS += [_near(s) for s in (0.005, 0.01, 0.02, 0.03, 0.05)] + ["long " * 20_000]
ROWS = [(i, t, 1, "other") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], 1, "other"), (None, "two words", 1, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, KIND).repartition(3)


def _spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for i, text, *_ in ROWS:
        words = _spaced((text or "").lower())
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(documents, 2, 80).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert row.n_shingles == len(sets[row.doc_id])
        if row.doc_id is not None:
            assert (row.component_id, row.kept) == (group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_one_row_of_each_group_stays(spark):
    text, near, other = " ".join(BASE), " ".join([*BASE[:-1], "end"]), " ".join(reversed(BASE))
    rows = [(7, text), (7, text), (5, other), (5, near), (None, near), (None, text), (None, "two words"), (None, "two words")]
    rows += [(8, ""), (8, ""), (9, None), (None, " ")]
    kept = drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(5, other), (5, near), (None, "two words"), (8, ""), (9, None), (None, " ")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_near_copies_without_an_id_are_dropped(spark):
    rows = [(3, " ".join(BASE)), (None, " ".join([*BASE[:-1], "end"]))]
    assert [r.doc_id for r in drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [3]


def test_repeats_are_cut_from_later_documents(documents):
    first = {}
    for i, text, *_ in ROWS:
        words = _spaced(text)
        for j in range(len(words) - 49):
            key = tuple(words[j : j + 50])
            first[key] = min(first.get(key, 10**9), 10**9 if i is None else i)
    expected = []
    for i, text, *_ in ROWS:
        words = _spaced(text)
        gone = set()
        for j in range(len(words) - 49):
            if first[tuple(words[j : j + 50])] < (10**9 if i is None else i):
                gone.update(range(j, j + 50))
        expected.append((str(i), len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]))
    cut = cut_repeats(documents)
    assert cut.columns == ["doc_id", "text", "seed", "words", "n_words", "n_removed"]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, _spaced(r.text)) for r in cut.collect()) == sorted(expected)


@pytest.mark.parametrize("lot", [200_000, 5])
def test_benchmark_words_are_found(spark, documents, monkeypatch, lot):
    monkeypatch.setattr(decontamination, "PATTERNS_AT_ONCE", lot)
    items = [(1, " ".join(BASE[50:70])), (2, "One"), (3, None), (4, ""), (None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_benchmark(documents, benchmark)
    assert result._jdf.queryExecution().analyzed().toString().count("typed(") == 1
    rows = result.collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        words, hits, names = words_of(row.text), set(), set()
        for item, text in items:
            wanted = words_of(text)
            size = min(10, len(wanted))
            for j in range(len(wanted) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == wanted[j : j + size]:
                        hits.update(range(at, at + size))
                        names.update([] if item is None else [str(item)])
        found = row.benchmark_hits
        assert (found.n_words, found.words, found.items) == (len(words), sorted(hits), sorted(names))


def test_packing_places_every_token_once(documents):
    rows = pack(documents, context=1024, budget=4096, buckets=4).collect()
    total = sum(len((text or "").encode()) + 1 for _, text, *_ in ROWS)
    assert sum(r.length for r in rows) == total and all(r.length <= r.bucket for r in rows)
    batches = {}
    for r in rows:
        batches.setdefault((r.bucket, r.batch), []).append(r.place)
    assert all(sorted(p) == list(range(len(p))) and len(p) * b <= 4096 for (b, _), p in batches.items())


def test_shards_grow_only_into_the_new_one(spark):
    rows = place(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")), 8).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 400 < len(moved) < 700
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 500 < len(slots) < 750


def test_notices_survive_typing_errors(spark):
    texts = [(1, "Relesed under the MIT Licence."), (2, "MIT\n License"), (3, "released by the mitten"), (4, None)]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [n.label for n in found[1].notices] == ["mit"] and found[1].notices[0].edits == 2
    assert [(p.label, p.word) for p in found[2].phrases] == [("mit", 0)]
    assert not found[3].notices and found[4].n_words == 0


def test_misspelt_license_names_are_found(spark):
    texts = ["Licensed under the MIT Licence", "Apache Lisence", "the Genral Public Licence", "omit license headers", "my license", "mit Lizenz"]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    found = [[(n.label, n.first_word, n.edits) for n in r.licenses.notices] for r in rows]
    assert found == [[("mit", 3, 1)], [("apache", 0, 2)], [("gpl", 1, 2)], [], [], []]


def test_top_products_with_ties_and_odd_rows(spark):
    rows = [(i, [i % 3, 1]) for i in range(40)] + [(90, None), (91, [1, None]), (None, [1, 1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_products(vectors, vectors.where("id in (2, 3, 90)"), 4)
    got = [(r.query_id, r.vec_id, r.score) for r in found.orderBy("query_id", "rank").collect()]
    assert got == [(2, 5, 5), (2, 8, 5), (2, 11, 5), (2, 14, 5), (3, 0, 1), (3, 1, 1), (3, 2, 1), (3, 4, 1)]


def test_classifiers_learn_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(rng.choice(["ta", "ri", "no", "se"]) for _ in range(rng.randint(1, 4))) for _ in range(30)]
        if i % 2:
            words[rng.randrange(30)] = rng.choice(["blockhead", "blockheads", "bl-ockhead", "b.l.o.c.k.h.e.a.d"])
        rows.append((i, " ".join(words), i % 2))
    known = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = labelled_sample(known, known, "label", F.col("doc_id") % 5 != 0, 200)
    for module, limit, least in ((toxicity, TOXIC, 0.95), (quality, 0.5, 0.8)):
        scored = module.score(known.where("doc_id % 5 = 0"), module.train(sample)).collect()
        assert sum((r.score >= limit) == (r.label == 1) for r in scored) >= least * len(scored)


def test_labelled_sample_has_one_row_per_id(spark):
    rows = [(1, f"text {i}", i % 3) for i in range(50)] + [(2, "other", 0), (2, None, 0)]
    known = spark.createDataFrame(rows, "doc_id long, text string, part int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    one, two = (labelled_sample(known.repartition(n), labels, "label", F.lit(True), 10).orderBy("doc_id").collect() for n in (1, 4))
    assert one == two and [(r.doc_id, r.label) for r in one] == [(1, 1), (2, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (near_duplicates(none), cut_repeats(none), pack(none), place(none, 8), find_licenses(none), find_benchmark(none, benchmark)):
        assert result.count() == 0
