"""Batches of training sequences with little padding, from optimal length buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import number_rows


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets that cost the least padding.

    ``lengths`` ascends and ``counts`` says how many sequences have each length. Dynamic
    programming: the best split of the first lengths into b buckets extends a best split
    of fewer lengths into b - 1.
    """
    total = np.concatenate([[0], np.cumsum(counts)])
    filled = np.concatenate([[0], np.cumsum(counts * lengths)])
    padding = lengths[None, :] * (total[None, 1:] - total[:-1, None]) - (filled[None, 1:] - filled[:-1, None])
    padding = np.where(np.tri(len(lengths), k=-1, dtype=bool), np.inf, padding)
    best, splits = padding[0], []
    for _ in range(1, min(buckets, len(lengths))):
        costs = np.concatenate([[np.inf], best[:-1]])[:, None] + padding
        splits.append(costs.argmin(axis=0))
        best = costs.min(axis=0)
    ends, end = [], len(lengths) - 1
    for split in reversed(splits):
        ends.append(end)
        end = int(split[end]) - 1
    return [int(lengths[e]) for e in sorted([*ends, end])]


def pack(
    documents: DataFrame, context: int = 8192, budget: int = 1 << 18, buckets: int = 16, multiple: int = 8
) -> DataFrame:
    """Place every document in batches of at most ``budget`` tokens, padding included.

    Tokens are those of byte-level models: the UTF-8 bytes of a text and an end mark. A
    document longer than ``context`` becomes several sequences, so nothing is cut off.
    Lengths count in steps of ``multiple``, which bounds the histogram that chooses the
    buckets to ``context / multiple`` rows. Returns a row per sequence: ``doc_id``,
    ``part`` (from 0), ``start`` (first token in the document), ``length``, ``bucket``
    (padded length), ``batch`` (number in the bucket) and ``place`` (row in the batch). A
    null or empty text is one end mark. Repeated rows are placed each.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    parts = documents.select("doc_id", size.alias("size")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / context)))
    )
    start = F.col("part") * context
    parts = parts.withColumn("start", start).withColumn("length", F.least(F.lit(context), F.col("size") - start))
    step = (F.ceil(F.col("length") / multiple) * multiple).cast("long")
    histogram = parts.groupBy(step.alias("step")).count().orderBy("step").collect()
    widths = [context]
    if histogram:
        widths = bucket_lengths(*np.array(histogram, dtype=np.int64).T, buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, widths)), lambda w: w >= step), 1).cast("long")
    rows = parts.select(bucket.alias("bucket"), "doc_id", "part", "start", "length")
    placed = number_rows(rows, "bucket", ["doc_id", "part", "start", "length"], "slot")
    in_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket")))
    return placed.select(
        "doc_id", "part", "start", "length", "bucket",
        F.floor(F.col("slot") / in_batch).alias("batch"), (F.col("slot") % in_batch).alias("place"),
    )
