"""A Merkle manifest of a table, built and proved by time-forward processing.

Every node of the tree has a label: its level, then its place in the level. Children have
smaller labels than their parents, so a sweep in label order finds a node's inputs ready: a
priority queue, ordered by the label of the receiver, holds the digests that children have
sent. A second sweep in reverse order hands every node the part of the proof that lies above
it, down to the leaves.

The queue is external. A task sweeps one block, a subtree of ``LEVELS`` levels, with a small
queue in memory. What blocks send to each other is written as a table; Spark deals and sorts
it by receiver for the next sweep. Each sweep divides the nodes by ``FANOUT ** LEVELS``, so
even a tree of a trillion leaves needs four, and no task holds more than a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.groups import map_groups, materialise

#: Neighbouring nodes that become one.
FANOUT = 16
#: Levels that one task climbs in a block.
LEVELS = 3

#: Columns of ``documents`` that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def number_in_order(df: DataFrame, group: str, order: list[str], slot: str, size: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order``, and add the group's ``size``.

    Rows are sorted over all tasks and numbered from the counts of each sorted part, so a
    group may be larger than a task. Null is a group of its own. The result is a written table.
    """
    placed = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(F.asc_nulls_first(group), *order, "_tie")
    placed = materialise(placed.drop("_tie").withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    parts = placed.groupBy(F.col(group).alias("_group"), part).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first"))
    parts = parts.withColumn(size, F.sum("_rows").over(Window.partitionBy("_group"))).drop("_rows", "_first")
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_at", 33) == F.col("_part"))
    numbered = placed.join(parts, same).withColumn(slot, F.col("_at") + F.col("_before"))
    return materialise(numbered.drop("_at", "_before", "_part", "_group"))


def levels_above(nodes: int) -> int:
    """Levels from ``nodes`` neighbours up to the single node that stands for them."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """Digests of every level of a block, in label order, from the given ones to its top."""
    found: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [((0, i), 0, value) for i, value in enumerate(digests)]
    while queue:
        label, _, value = heapq.heappop(queue)
        sent = [value]
        while queue and queue[0][0] == label:
            sent.append(heapq.heappop(queue)[2])
        level, place = label
        value = digest(*sent) if level else value
        found[level].append(value)
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FANOUT), place, value))
    return found


def sweep_down(found: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each lowest node of a block its proof: the digests left and right of it, level by level.

    ``above`` is the proof of the block's top. Nodes are visited from the largest label to
    the smallest, and each sends its children what they need from above.
    """
    proofs: list[list[tuple[str, str]]] = [[] for _ in found[0]]
    queue = [((1 - len(found), 0), above)]
    while queue:
        (level, place), proof = heapq.heappop(queue)
        level, place = -level, -place
        if level == 0:
            proofs[place] = proof
            continue
        first = place * FANOUT
        run = found[level - 1][first : first + FANOUT]
        for i in range(len(run)):
            around = ("".join(run[:i]), "".join(run[i + 1 :]))
            heapq.heappush(queue, ((1 - level, -first - i), [around, *proof]))
    return proofs


def fold(value: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in proof:
        value = digest(left, value, right)
    return value


def _blocks(table: pa.Table, height: int) -> Iterator[tuple[int, int, pa.Table]]:
    """Blocks of whole trees' parts: number in the tree, levels to climb, and rows by slot."""
    table = table.sort_by([("tree", "ascending"), ("slot", "ascending")])
    tree, block = table["tree"].to_numpy(), table["slot"].to_numpy() // FANOUT**height
    cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(tree)], strict=True):
        yield int(block[begin]), min(height, levels_above(table["size"][begin].as_py())), table.slice(begin, end - begin)


def _tops(height: int):
    def run(table: pa.Table) -> pa.Table:
        rows = []
        for block, levels, part in _blocks(table, height):
            top = sweep_up(part["digest"].to_pylist(), levels)[-1][0]
            rows.append((part["tree"][0].as_py(), block, -(-part["size"][0].as_py() // FANOUT**height), top))
        names = ["tree", "slot", "size", "digest"]
        return pa.table({n: pa.array(c, pa.string() if n == "digest" else pa.int64()) for n, c in zip(names, zip(*rows), strict=True)})

    return run


def _by_block(df: DataFrame, height: int) -> DataFrame:
    return df.withColumn("_block", F.xxhash64("tree", F.expr(f"slot div {FANOUT**height}")))


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Tables of ``tree``, ``slot``, ``size`` and ``digest``: the given nodes, then the tops of
    blocks of the table before, until every tree has come down to one node."""
    sweeps = [nodes]
    while not (rest := sweeps[-1].where("size > 1")).isEmpty():
        rows = _by_block(rest.select("tree", "slot", "size", "digest"), height)
        tops = map_groups(rows, "_block", _tops(height), "tree long, slot long, size long, digest string")
        sweeps.append(materialise(tops))
    return sweeps


def roots(sweeps: list[DataFrame]) -> DataFrame:
    """The last digest of every tree: ``tree`` and ``digest``."""
    out = sweeps[0].where("size = 1").select("tree", "digest")
    for nodes in sweeps[1:]:
        out = out.unionByName(nodes.where("size = 1").select("tree", "digest"))
    return out


def _prove(height: int, keep: list[str], finish):
    """Hand every node of a block its proof; ``finish`` makes the output columns of it.

    A block comes with one more row, of no slot in the tree, that carries what lies above it.
    """

    def run(table: pa.Table) -> pa.Table:
        above = {}
        carried = table.filter(pc.is_valid(table["proof"]))
        for row in carried.select(["tree", "slot", "proof"]).to_pylist():
            above[row["tree"], row["slot"] // FANOUT**height] = [(p["left"], p["right"]) for p in row["proof"]]
        parts = []
        for block, levels, part in _blocks(table.filter(pc.is_null(table["proof"])), height):
            proofs = sweep_down(sweep_up(part["digest"].to_pylist(), levels), above[part["tree"][0].as_py(), block])
            made = finish(part, proofs)
            parts.append(pa.table({**{name: part[name] for name in keep}, **made}))
        return pa.concat_tables(parts)

    return run


_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _paths(part: pa.Table, proofs: list) -> dict[str, pa.Array]:
    return {"proof": pa.array([[{"left": a, "right": b} for a, b in proof] for proof in proofs], _PROOF_TYPE)}


def _verdicts(part: pa.Table, proofs: list) -> dict[str, pa.Array]:
    folded = [fold(value, proof) for value, proof in zip(part["shown"].to_pylist(), proofs, strict=True)]
    return {
        "proof_sha256": pa.array([digest(*[x for around in proof for x in around]) for proof in proofs]),
        "folded_root": pa.array(folded),
    }


def descend(sweeps: list[DataFrame], above: DataFrame, height: int, keep: str = "", finish=_paths, made: str = f"proof {_PATH}") -> DataFrame:
    """Proofs of the nodes that the climb began with.

    ``above`` has the ``proof`` of every ``tree``'s last node. Returns ``tree``, ``slot``,
    the columns in ``keep`` (as a schema) and those that ``finish`` makes.
    """
    proofs = None
    for number in reversed(range(len(sweeps))):
        nodes, last = sweeps[number], number == 0
        carried = nodes.where("size = 1").select("tree", "slot").join(above, "tree")
        if proofs is not None:
            carried = carried.unionByName(proofs.withColumn("slot", F.col("slot") * FANOUT**height))
        rows = _by_block(nodes.unionByName(carried, allowMissingColumns=True), height)
        schema = ", ".join(x for x in ("tree long, slot long", keep if last else "", made if last else f"proof {_PATH}") if x)
        names = ["tree", "slot", *[x.split()[0] for x in keep.split(", ") if x and last]]
        proofs = map_groups(rows, "_block", _prove(height, names, finish if last else _paths), schema)
        if not last:
            proofs = materialise(proofs)
    return proofs


def manifest(documents: DataFrame, shown: Column | None = None, height: int = LEVELS) -> DataFrame:
    """Digest tree over ``documents``, with a proof for every row and whether it holds.

    Rows of one ``source`` make one tree, in order of ``doc_id``: runs of ``FANOUT``
    neighbours become one node until one is left, the ``subroot``. Subroots, ordered by
    source with null first, become the ``root`` in the same way. ``shown`` is the digest of the row as
    a reader presents it (by default the row as it is); ``folded_root`` follows from it and
    the proof, and ``verified`` says whether it is the ``root``. One task takes ``height`` levels at
    a time; the result does not depend on it.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``
    and ``verified`` for every row. Null fields have a digest of their own, unlike that of
    an empty text. Rows that repeat an id are ordered by their digest; a null id comes
    first. An empty table has no rows and no root.
    """
    rows = documents.select("doc_id", "source", leaf_digest().alias("digest"), (leaf_digest() if shown is None else shown).alias("shown"))
    leaves = number_in_order(materialise(rows), "source", ["doc_id", "digest"], "slot", "size")
    sources = leaves.where("slot = 0").select("source", F.lit(0).alias("tree"))
    sources = number_in_order(sources, "tree", [F.asc_nulls_first("source")], "place", "sources")
    named = sources.select(F.col("source").alias("_source"), F.col("place").alias("tree"))
    leaves = materialise(leaves.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source"))
    sweeps = climb(leaves, height)
    subroots = materialise(roots(sweeps))
    size = sources.select("place", "sources").withColumnRenamed("sources", "size")
    tops = subroots.join(size, F.col("tree") == F.col("place"))
    tops = tops.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("slot"), "size", "digest")
    top = climb(materialise(tops), height)
    root = roots(top).first()
    none = F.array().cast(_PATH).alias("proof")
    above = materialise(descend(top, roots(top).select("tree", none), height).select(F.col("slot").alias("tree"), "proof"))
    made = "proof_sha256 string, folded_root string"
    proved = descend(sweeps, above, height, "doc_id long, digest string", _verdicts, made)
    proved = proved.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    return proved.withColumn("root", F.lit(root and root.digest).cast("string")).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def lower_cased(text: str = "text") -> Column:
    """Text with A-Z in lower case, as a careless copy may hold it."""
    return F.translate(text, _LETTERS, _LETTERS.lower())
