"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes a set of word shingles and a signature of ``ORDERS * DEPTH`` one-byte
MinHash values. The signature is read in several orders, each beginning at another
value. In each order, documents that share a prefix form a region; a crowded region is
read deeper until it is small. Neighbours in a region whose signatures agree well enough
join one family, which is wider than the wanted similarity. Inside families, links are
then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import components, group_bounds, map_groups, materialise
from pitwall.llm.words import SPACED, find_words, hash_runs, hash_words, mix, slices

#: Signature orders; with the first depth of 3 values, two documents of similarity 0.8
#: miss each other in all of them with a chance of 1 in 100,000.
ORDERS = 16
#: Values between the beginnings of neighbouring orders.
DEPTH = 6
VALUES = ORDERS * DEPTH
#: Prefix lengths that regions are read to, one after the other.
PREFIXES = (3, 6, 12, 24, 48, VALUES)
#: Documents in a region above which it is read deeper.
CROWDED = 4096
#: Distinct texts of a family that are compared in one block.
BLOCK = 128
#: A family takes pairs whose estimated similarity is this much (about five standard
#: deviations) below the wanted one.
SLACK = 0.2

_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and each text's bounds.

    A-Z is lower-cased. A text of fewer words than ``size`` has all its words as one
    shingle; a text without words has none.
    """
    words = find_words(texts, SPACED, lower=True)
    values, bounds = hash_words(words), words.bounds
    runs = hash_runs(values, size)
    parts = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            part = runs[begin : end - size + 1].copy()
            part.sort()
        else:
            part = hash_runs(values[begin:end], end - begin)[:1] if end > begin else values[:0]
        parts.append(part)
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    joined = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(parts)), sizes)
    fresh = np.ones(len(joined), bool)
    fresh[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(parts)))])


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                shingles, bounds = shingle_sets(texts, size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                high, low = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                signature = np.zeros((len(texts), VALUES), np.uint8)
                if len(full):
                    begins = bounds[:-1][full]
                    high[full] = mix(np.add.reduceat(shingles, begins)).view(np.int64)
                    low[full] = np.add.reduceat(mix(shingles), begins).view(np.int64)
                    for i, factor in enumerate(_FACTORS):
                        signature[full, i] = np.minimum.reduceat(shingles * factor, begins) >> np.uint64(8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        batch["text_hash"].slice(first, len(texts)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(high),
                        pa.array(low),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "high", "low", "signature"],
                )

    return run


def _families(least: float):
    """Hang texts of a region together where signatures agree: edges ``a``-``b``.

    Texts that chains of such pairs join all hang on the smallest node among them.
    """

    def run(table: pa.Table) -> pa.Table:
        bounds = group_bounds(table["region"].to_numpy())
        large = np.flatnonzero(np.diff(bounds) > 1)
        nodes = table["node"].to_numpy()
        found_a, found_b = [], []
        signatures = table["signature"].combine_chunks() if len(large) else None
        for g in large:
            begin, end = int(bounds[g]), int(bounds[g + 1])
            values = np.frombuffer(b"".join(signatures.slice(begin, end - begin).to_pylist()), np.uint8)
            values = values.reshape(end - begin, -1)
            rest, heads = np.argsort(nodes[begin:end]), []
            while len(rest) or heads:
                if not heads:
                    root, heads, rest = rest[0], [rest[0]], rest[1:]
                head = heads.pop()
                near = (values[rest] == values[head]).sum(axis=1) >= least * values.shape[1]
                if near.any():
                    found_a.append(nodes[begin + rest[near]])
                    found_b.append(np.full(int(near.sum()), nodes[begin + root]))
                    heads.extend(rest[near])
                    rest = rest[~near]
                if not len(rest):
                    break
        empty = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([empty, *found_a]), "b": np.concatenate([empty, *found_b])})

    return run


def _regions(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text's region in every order, and edges for texts of one whole signature.

    Regions are numbered by a hash of order and prefix. Crowded ones are read at the
    next prefix length, as far as the whole signature; texts that agree on all of it
    hang on the smallest of them and need no comparing.
    """
    turned = F.concat("signature", "signature")
    orders = nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))

    def at(depth: int, df: DataFrame) -> DataFrame:
        prefix = F.substring(turned, F.col("order") * DEPTH + 1, F.lit(depth))
        return df.withColumn("region", F.xxhash64("order", F.lit(depth), prefix))

    placed, current, star = None, at(PREFIXES[0], orders), None
    for deeper in [*PREFIXES[1:], None]:
        crowded = materialise(current.groupBy("region").agg(F.count("*").alias("n"), F.min("node").alias("least")).where(F.col("n") > CROWDED))
        if crowded.isEmpty():
            break
        calm = current.join(crowded, "region", "left_anti")
        placed = calm if placed is None else placed.unionByName(calm)
        if deeper is None:
            star = current.join(crowded, "region").select(F.col("node").alias("a"), F.col("least").alias("b"))
            return placed, star
        current = at(deeper, current.join(crowded, "region", "left_semi"))
    return (current if placed is None else placed.unionByName(current)), star


def _confirm(size: int, percent: int):
    """Links between texts of a block on their full sets, as edges between their labels.

    Where rows are marked ``probe``, these are compared with all others. Elsewhere all
    are, a text that is already linked needs no second link, and linked texts hang on one
    of them, if possible one marked ``shared``, which other blocks hold too.
    """

    def run(table: pa.Table) -> pa.Table:
        bounds = group_bounds(table["block"].to_numpy())
        all_labels, all_probes = table["label"].to_numpy(), table["probe"].to_numpy()
        all_shared = table["shared"].to_numpy()
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin < 2:
                continue
            labels, probes = all_labels[begin:end], all_probes[begin:end]
            sets, edges = shingle_sets(table["text"].slice(begin, end - begin), size)
            counts = np.diff(edges)
            owner = np.repeat(np.arange(end - begin), counts)
            names, ranks = np.unique(sets, return_inverse=True)
            member = np.zeros(len(names), bool)
            rest, queue = np.ones(end - begin, bool), np.flatnonzero(probes).tolist()
            spanning = not queue
            order = np.lexsort((labels, ~all_shared[begin:end]))
            while queue or (spanning and rest.any()):
                if not queue:
                    root = int(order[np.argmax(rest[order])])
                    queue, rest[root] = [root], False
                head = queue.pop()
                mine = ranks[edges[head] : edges[head + 1]]
                member[mine] = True
                shared = np.bincount(owner[member[ranks]], minlength=end - begin)
                member[mine] = False
                near = np.flatnonzero(rest & (shared > 0) & (100 * shared >= percent * (counts + counts[head] - shared)))
                if spanning:
                    rest[near] = False
                    queue.extend(near.tolist())
                others = np.unique(labels[near])
                one = np.full(len(others), labels[root if spanning else head])
                found_a.append(others if spanning else one)
                found_b.append(one if spanning else others)
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return run


def _links(families: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the confirmed links inside families: ``node``, ``component``.

    A family is dealt into blocks. Each block is compared within itself and with the
    first block, which nearly always joins the family's bulk. What stays outside its
    largest component is then compared with every block, so that no link is lost while
    the work stays near linear in the size of a family that hangs together.
    """

    def confirmed(rows: DataFrame) -> DataFrame:
        return materialise(map_groups(rows.join(texts, "node"), "block", _confirm(size, percent), "a long, b long"))

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def part_of(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    families = families.withColumnRenamed("component", "family")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    families = materialise(families.join(blocks, "family").withColumn("part", part_of("blocks")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = F.when(F.col("part") == 0, everywhere).otherwise(F.array("part"))
    near = families.select("family", "node", F.expr("part = 0").alias("shared"), F.explode(dealt).alias("part"))
    near = near.select("node", F.xxhash64("family", "part").alias("block"), F.col("node").alias("label"), F.lit(False).alias("probe"), "shared")
    placed = families.join(components(confirmed(near)), "node", "left")
    placed = materialise(placed.withColumn("label", F.coalesce("component", "node")).drop("component"))
    wide = placed.where("blocks > 1")
    bulk = wide.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", "count").alias("bulk"))
    outside = materialise(wide.join(bulk, "family").where("label <> bulk").drop("bulk", "part"))
    if outside.isEmpty():
        return placed.select("node", F.col("label").alias("component"))
    lots = outside.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("lots"))
    probes = outside.join(lots, "family").withColumn("lot", part_of("lots")).withColumn("part", numbers("blocks"))
    others = wide.join(lots, "family").withColumn("lot", numbers("lots"))
    rows = probes.withColumn("probe", F.lit(True)).unionByName(others.withColumn("probe", F.lit(False)))
    rows = rows.select("node", F.xxhash64("family", "lot", "part").alias("block"), "label", "probe", F.lit(False).alias("shared"))
    joined = components(confirmed(rows)).select(F.col("node").alias("label"), "component")
    return placed.join(joined, "label", "left").select("node", F.coalesce("component", "label").alias("component"))


def _grouped(documents: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sketches of all rows, and for each distinct set (``high``, ``low``) the ``first`` document of its group.

    First is the smallest id, then ids that are null, then the smallest hash of the text.
    """
    documents = documents.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    sketches = materialise(
        documents.mapInArrow(
            _sketches(shingle_words),
            "doc_id long, text_hash long, n_shingles long, high long, low long, signature binary",
        )
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = materialise(
        sketches.where("n_shingles > 0")
        .groupBy("high", "low", "signature")
        .agg(F.min(order).alias("first"))
        .select("high", "low", "signature", "first.doc_id", "first.text_hash", F.monotonically_increasing_id().alias("node"))
    )
    regions, alike = _regions(nodes.select("node", "signature"))
    near = map_groups(regions, "region", _families(percent / 100 - SLACK), "a long, b long")
    families = components(materialise(near if alike is None else near.unionByName(alike)))
    wanted = nodes.select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).join(families.select("node"), "node")
    texts = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = materialise(texts.select("node", "text").dropDuplicates(["node"]))
    groups = _links(families, texts, shingle_words, percent)
    groups = nodes.select("high", "low", "doc_id", "text_hash", "node").join(groups, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min(order).alias("first"))
    return sketches, groups.join(least, "component").select("high", "low", "first")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles agree to ``percent`` or more (Jaccard).

    Reads ``doc_id`` (64-bit) and ``text``; returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest id that links lead to)
    and ``kept`` (the document is the one its group keeps).

    A document without text or words is in no group but its own. Rows that repeat an id
    count as documents of that id, so equal ones are kept or dropped together. A
    document without an id is kept only if its group has no document with an id.
    Copies with equal sets are one text from the start, however many there are.
    To filter a table, use ``drop_copies``, which decides by row.
    """
    sketches, groups = _grouped(documents, shingle_words, percent)
    groups = groups.select("high", "low", F.col("first.doc_id").alias("component_id"))
    result = sketches.drop("signature", "text_hash").join(groups, ["high", "low"], "left")
    result = result.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of ``near_duplicates``, with all columns of ``documents``.

    It is the one of smallest id; ids may repeat or be null, and null ones come last. Rows of
    one id and text count as one, whatever their other columns hold. Texts without words
    copy nothing, so of these only rows that are equal in every column become one.
    """
    columns = documents.columns
    worded = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))

    def named(doc_id: str) -> Column:
        return F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("_id")

    _, groups = _grouped(documents, shingle_words, percent)
    first = groups.select(named("first.doc_id"), F.col("first.text_hash").alias("_hash")).distinct()
    rows = documents.where(worded).groupBy(named("doc_id"), F.xxhash64("text").alias("_hash"))
    rows = rows.agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("_row"))
    return rows.join(first, ["_id", "_hash"]).select("_row.*").unionByName(documents.where(~worded).distinct())
