"""Stable shards by jump consistent hashing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import number_rows


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards - 1``.

    A key starts in shard 0 and jumps forward to the next shard count at which it would
    move; the last jump inside ``shards`` is its place. Each jump is a pseudo-random draw
    from the key and the number of the jump, so nothing but the key and the count decide,
    and one more shard takes only the keys that jump into it. A null is a key like others.
    """

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(2.0**53)
        after = F.least(F.floor((state["next"] + 1) / draw), F.lit(1 << 31).cast("long"))
        moved = F.struct(state["next"].alias("shard"), after.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def place(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document its shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard`` (the shard
    if there were one more). A null text has no bytes. Texts are not moved for this.
    """
    rows = documents.select(
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = number_rows(rows, "shard", ["doc_id", "size", "text_crc32"], "slot")
    return placed.withColumn("grown_shard", jump_shard(F.col("doc_id"), shards + 1))


def write_shards(documents: DataFrame, path: str, shards: int, files: int = 16) -> None:
    """Write documents below ``path``, a folder per shard with up to ``files`` files each.

    Replaces a column ``shard``. Rows of one shard are spread over its files by all their
    columns, so a frequent key does not end in one file.
    """
    placed = documents.withColumn("shard", jump_shard(F.col("doc_id"), shards))
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files))
    placed.repartition(shards * files, "shard", spread).write.partitionBy("shard").parquet(path)
