"""Exact similarity join of documents on their word n-grams, by a grouped prefix join.

Shingles have one order for all documents, rare ones first. Two sets that agree to the
wanted share must then have a shingle in common among the first few of each, the prefix.
Documents of one size and one prefix behave alike, so they become one group; only groups are
joined on the shingles of their prefixes and filtered by size and position. What passes is
expanded to the documents in it and verified on full sets.

- Shingles that a single document holds match nothing. A document with more of them than the
  wanted share allows has no partner. That shows already on a fixed part of all shingles,
  so most documents need no further step.
- Only connected groups of documents are wanted. First every document is verified against
  the head of its group and the fullest group on each shingle of its prefix. Later only
  pairs that are not connected yet are expanded, so a large cluster costs no pairs within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import components, materialise
from pitwall.llm.near_duplicates import shingle_sets
from pitwall.llm.words import mix, slices

#: Times the share of shingles that a partner may lack which is looked at to rule documents out.
WATCHED = 5 / 3


def _lists(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))


def _summaries(size: int, below: np.uint64):
    """Per text the number of its shingles, a 128-bit name of the set, and its shingles under a limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                shingles, bounds = shingle_sets(texts, size)
                high, low = np.zeros((2, len(texts)), np.int64)
                if len(full := np.flatnonzero(np.diff(bounds))):
                    high[full] = mix(np.add.reduceat(shingles, bounds[full])).view(np.int64)
                    low[full] = np.add.reduceat(mix(shingles), bounds[full]).view(np.int64)
                watched = shingles <= below
                counts = np.append(0, np.cumsum(watched))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        batch["text_hash"].slice(first, len(texts)),
                        pa.array(np.diff(bounds)),
                        pa.array(high),
                        pa.array(low),
                        _lists(shingles[watched], counts),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "high", "low", "watched"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                sets = _lists(*shingle_sets(texts, size))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(texts)), sets], names=["node", "shingles"])

    return run


def _distinct_sets(documents: DataFrame, summaries: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Distinct sets with the smallest id that has them, and the full sets of those that may have a partner."""
    watched = summaries.where("n_shingles > 0").select("high", F.explode("watched").alias("shingle"))
    holders = watched.groupBy("shingle").agg(F.min("high").alias("high"), F.max("high").alias("other"))
    alone = holders.where("high = other").groupBy("high").agg(F.count("*").alias("alone"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = summaries.where("n_shingles > 0").groupBy("high", "low", "n_shingles").agg(F.min(order).alias("first"))
    nodes = nodes.join(alone, "high", "left").withColumn("node", F.monotonically_increasing_id())
    nodes = materialise(nodes.select("high", "low", "n_shingles", "first.doc_id", "first.text_hash", "node", F.coalesce("alone", F.lit(0)).alias("alone")))
    wanted = nodes.where(F.col("alone") <= _lacking(percent)).select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    texts = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    return nodes, materialise(texts.mapInArrow(_full_sets(size), "node long, shingles array<long>"))


def _lacking(percent: int, size: str = "n_shingles") -> Column:
    """Shingles of a set of some size that a partner may lack at most."""
    return F.expr(f"{size} * {100 - percent} div 100")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """Per set its size ``n`` and the ``shared`` shingles, those that other sets have too, rare ones first.

    Sets that have too few of these are left out.
    """
    single = sets.select("node", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    lists = single.join(common, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    return materialise(lists.select("node", "n", "shared.shingle").withColumnRenamed("shingle", "shared").where(F.col("n") - F.size("shared") <= _lacking(percent, "n")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``-``b`` that agree to ``percent`` on their full sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("shared").alias(f"shared_{side}")), side)
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return pairs.where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _may_agree(left: str, right: str, percent: int) -> Column:
    """Whether two groups can agree if a shingle is the first that their prefixes share: by
    their sizes, and by what is left of both sets from there on."""
    return F.expr(
        f"100 * least({left}.n, {right}.n) >= {percent} * greatest({left}.n, {right}.n)"
        f" AND {100 + percent} * least({left}.rest, {right}.rest) >= {percent} * ({left}.n + {right}.n)"
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the links between distinct sets: ``node`` and ``component``."""
    size = F.size("shared")
    prefix = F.slice("shared", F.lit(1), (_lacking(percent, "n") + 1 - (F.col("n") - size)).cast("int"))
    alike = sets.select("node", "n", size.alias("m"), prefix.alias("prefix"))
    groups = materialise(alike.groupBy("n", "m", "prefix").agg(F.min("node").alias("group"), F.count("*").alias("members")))
    many = groups.where("members > 1").drop("members")
    grouped = materialise(alike.join(many, ["n", "m", "prefix"], "left").select("node", F.coalesce("group", "node").alias("group")))
    entries = groups.select("group", "n", "m", F.posexplode("prefix").alias("place", "shingle"))
    entries = materialise(entries.select("group", "n", "shingle", (F.col("m") - F.col("place")).alias("rest")))

    fullest = entries.groupBy("shingle").agg(F.max(F.struct((F.col("rest") / F.col("n")).alias("share"), "group", "n", "rest")).alias("hub"))
    fullest = fullest.select("shingle", "hub.group", "hub.n", "hub.rest")
    near = entries.alias("l").join(fullest.alias("r"), "shingle").where(F.expr("l.group <> r.group") & _may_agree("l", "r", percent))
    near = near.select(F.col("l.group").alias("group"), F.col("r.group").alias("b")).distinct()
    stars = grouped.join(near, "group").select(F.col("node").alias("a"), "b")
    stars = stars.unionByName(grouped.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b")))
    first = materialise(_verified(stars, sets, percent))

    joined = components(first)
    placed = grouped.join(joined, "node", "left").select("node", "group", F.coalesce("component", "node").alias("component"))
    placed = materialise(placed)
    whole = placed.groupBy("group").agg(F.min("component").alias("component"), F.max("component").alias("other"))
    whole = whole.select("group", F.when(F.col("component") == F.col("other"), F.col("component")).alias("whole"))
    entries = entries.join(whole, "group")
    bulk = entries.where("whole IS NOT NULL").groupBy("shingle", "whole").count().groupBy("shingle").agg(F.max_by("whole", "count").alias("bulk"))
    entries = materialise(entries.join(bulk, "shingle", "left").withColumn("outside", ~F.col("whole").eqNullSafe(F.col("bulk"))).drop("bulk"))
    apart = F.expr("l.group <> r.group AND (l.whole <> r.whole OR l.whole IS NULL OR r.whole IS NULL) AND (l.group < r.group OR NOT r.outside)")
    pairs = entries.where("outside").alias("l").join(entries.alias("r"), "shingle").where(apart & _may_agree("l", "r", percent))
    pairs = pairs.select(F.col("l.group").alias("left"), F.col("r.group").alias("right")).distinct()

    def members(side: str, end: str) -> DataFrame:
        return placed.select(F.col("group").alias(side), F.col("node").alias(end), F.col("component").alias(f"component_{end}"))

    between = pairs.join(members("left", "a"), "left").join(members("right", "b"), "right")
    most = placed.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", "count").alias("most"), F.count("*").alias("parts"))
    loose = placed.join(most.where("parts > 1"), "group").where("component <> most")
    loose = loose.select(F.col("group").alias("left"), F.col("node").alias("a"), F.col("component").alias("component_a"))
    within = loose.join(members("left", "b"), "left")
    rest = between.select("a", "b", "component_a", "component_b").unionByName(within.select("a", "b", "component_a", "component_b"))
    rest = rest.where("component_a <> component_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return components(materialise(first.unionByName(_verified(rest, sets, percent))))


def ngram_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of word n-grams agree to ``percent`` or more (Jaccard); exact.

    Reads ``doc_id`` (64-bit) and ``text``. A-Z is lower-cased and words end at ASCII white
    space. Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set; a text
    of fewer words is one shingle) and ``component_id`` (smallest id that links lead to).

    A document without text or words has no shingles and only itself. Rows that repeat an id
    are documents of that id, and equal sets are linked however many there are. Links lead
    through rows without an id; a component of such rows alone has none. An empty table gives an empty one.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").withColumn("text_hash", F.xxhash64("text"))
    share = min(1.0, WATCHED * (100 - percent) / 100)
    below = np.uint64(min(int(share * 2**64), 2**64 - 1))
    kind = "doc_id long, text_hash long, n_shingles long, high long, low long, watched array<long>"
    summaries = materialise(documents.mapInArrow(_summaries(shingle_words, below), kind))
    nodes, sets = _distinct_sets(documents, summaries, shingle_words, percent)
    joined = _links(_ordered(sets, percent), percent)
    nodes = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(least, "component").select("high", "low", "component_id", F.lit(True).alias("worded"))
    found = summaries.select("doc_id", "n_shingles", "high", "low").join(named, ["high", "low"], "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("worded"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
