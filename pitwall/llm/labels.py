"""Labelled documents for training, as a sample of fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents of each class: ``doc_id``, ``text`` and ``label`` (0 or 1).

    ``usable`` says by ``doc_id`` which documents may be learnt from. The choice is by a hash
    of the id, so it is the same in every run. Labels that are null or contradict each
    other are left out. The chosen ids are few by construction and are sent to the texts.
    Where rows repeat an id, the text of the smallest hash stands for it.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most")
        .select("doc_id", "label")
    )
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order).limit(limit)
    chosen = chosen.unionByName(known.where("label = 1").orderBy(order).limit(limit))
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.min("label").alias("label"))
