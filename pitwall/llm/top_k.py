"""Exact nearest vectors by inner product, scored term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.groups import materialise

#: Queries sent to the executors at a time.
QUERIES_AT_ONCE = 2048
#: Candidates scored together.
CANDIDATES_AT_ONCE = 4096


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to smaller ids."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > least)
        level = np.flatnonzero(scores == least)
        if len(level) > count - len(above):
            level = level[np.argpartition(ids[level], count - len(above) - 1)[: count - len(above)]]
        return np.concatenate([above, level])
    return np.arange(len(scores))


def _search(queries, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = queries.value
        top_ids = [np.zeros(0, np.int64) for _ in query_ids]
        top_scores = [np.zeros(0, np.int64) for _ in query_ids]
        for batch in batches:
            for first in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
                part = batch.slice(first, CANDIDATES_AT_ONCE)
                ids = part["id"].to_numpy()
                vectors = part["vector"]
                owner = np.repeat(np.arange(len(ids)), vectors.value_lengths().to_numpy())
                weights = vectors.flatten().to_numpy()
                term = np.arange(len(owner)) - np.searchsorted(owner, owner)
                order = np.lexsort((owner, term))
                rows, weights, edges = owner[order], weights[order], np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))
                for q, (own, vector) in enumerate(zip(query_ids, query_vectors, strict=True)):
                    scores = np.zeros(len(ids), np.int64)
                    for t in np.flatnonzero(vector[: len(edges) - 1]):
                        at = slice(edges[t], edges[t + 1])
                        if at.stop - at.start == len(ids):
                            scores += vector[t] * weights[at]
                        else:
                            scores[rows[at]] += vector[t] * weights[at]
                    others = np.flatnonzero(ids != own)
                    all_ids = np.concatenate([top_ids[q], ids[others]])
                    all_scores = np.concatenate([top_scores[q], scores[others]])
                    best = _best(all_scores, all_ids, count)
                    top_ids[q], top_scores[q] = all_ids[best], all_scores[best]
        sizes = [len(ids) for ids in top_ids]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_ids, sizes)),
                    pa.array(np.concatenate(top_ids)),
                    pa.array(np.concatenate(top_scores)),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return run


def top_products(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` vectors of highest inner product for every query, over all vectors.

    Both have ``id`` (64-bit) and ``vector`` (array of 64-bit integers). A query's own id
    is no candidate; ties go to smaller ids. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Rows without an id or a vector, and vectors that hold a null,
    take no part; where vectors differ in length, missing components count as 0. Queries
    that repeat an id and vector are one query.

    Queries travel to the vectors in lots of a fixed size. Each task keeps the best of its
    vectors, and the tasks' results are merged in two steps.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = ~F.exists("vector", lambda x: x.isNull())
        return df.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull() & whole)

    def lots() -> Iterator[list]:
        lot = []
        for row in usable(queries).distinct().toLocalIterator():
            lot.append(row)
            if len(lot) == QUERIES_AT_ONCE:
                yield lot
                lot = []
        yield lot

    found = None
    for lot in lots():
        ids = np.array([r.id for r in lot], np.int64)
        sent = spark.sparkContext.broadcast((ids, [np.array(r.vector, np.int64) for r in lot]))
        part = usable(vectors).mapInArrow(_search(sent, count), "query_id long, vec_id long, score long")
        if len(lot) == QUERIES_AT_ONCE:
            part = materialise(part)
            sent.destroy()
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.asc("vec_id")]
    found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(32)))
    for by in (["query_id", "part"], ["query_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        found = found.where(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
