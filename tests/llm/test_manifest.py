"""The digest tree against one built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from pitwall.llm import manifest as m
from pitwall.llm import queries

FIELDS = "doc_id long, source string, lang string, n_chars int, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(values):
    """The root over some values, and for each of them its proof."""
    proofs, at = [[] for _ in values], list(range(len(values)))
    while len(values) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i].append(("".join(values[run:place]), "".join(values[place + 1 : run + 16])))
        values, at = [_h(*values[i : i + 16]) for i in range(0, len(values), 16)], [p // 16 for p in at]
    return values[0], proofs


def _expected(rows, shown):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources]
    trees = [_tree([_leaf(r) for r in group]) for group in groups]
    root, tops = _tree([t[0] for t in trees])
    out = []
    for group, (subroot, proofs), top in zip(groups, trees, tops, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            folded = _leaf(shown(row))
            for left, right in proof + top:
                folded = _h(left, folded, right)
            joined = _h(*[x for around in proof + top for x in around])
            out.append((row[0], _leaf(row), subroot, root, joined, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_a_tree_built_level_by_level(spark, height):
    rows = [(i, "big", "en", i * 7, f"Text {i}") for i in range(600)] + [(i, f"ß{i}", None, None, "") for i in range(17)]
    rows += [(5, None, "de", 1, None), (None, None, "de", 1, "x" * 200_000), (3, "big", "en", 21, "Text 3"), (3, "big", "en", 21, "other")]
    documents = spark.createDataFrame(rows, FIELDS).withColumn("tree", F.lit(9)).withColumn("size", F.lit("s")).repartition(5)
    shown = F.when(F.col("doc_id") % 3 == 0, m.leaf_digest(text=m.lower_cased())).otherwise(m.leaf_digest())
    found = [tuple(r) for r in m.manifest(documents, shown, height).collect()]
    assert sorted(found, key=str) == _expected(rows, lambda r: r if (r[0] is None or r[0] % 3) or r[4] is None else (*r[:4], r[4].lower()))


def test_one_row_and_none(spark):
    one = m.manifest(spark.createDataFrame([(7, "a", "en", 1, "x")], FIELDS)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in one] == [(r.leaf, r.leaf, r.leaf, _h(""), True) for r in one]
    assert m.manifest(spark.createDataFrame([], FIELDS)).count() == 0


def test_lower_cased_text_breaks_the_proof(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = queries.document_manifest(spark, f"{data_root}/sf0.001").join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    for r in rows:
        changed = r.text is not None and any("A" <= c <= "Z" for c in r.text)
        assert r.verified == (not changed or zlib.crc32(str(r.doc_id).encode()) % 5 != 0)
