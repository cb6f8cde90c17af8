"""Helpers shared by the corpus operators: streaming groups, components, row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import run_folder


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame below the shared folder and go on from there.

    A written table is computed once, where a checkpoint runs its last stage twice, and its
    size is known when later joins are planned.
    """
    path = run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_groups(df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``func`` to runs of whole groups of a 64-bit ``key``, in key order.

    One call gets many small groups at once, so groups of one row cost next to
    nothing. Memory holds one Arrow batch and the largest group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch[key].to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut > 0 or held[-1][key][-1].as_py() != int(keys[0])):
                yield from func(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held = []
            elif cut > 0:
                yield from func(pa.Table.from_batches([batch.slice(0, cut)])).to_batches()
            held.append(batch.slice(cut))
        if held:
            yield from func(pa.Table.from_batches(held)).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group of sorted keys begins, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges ``a``-``b`` (64-bit): ``node``, ``component``.

    A component is named by one of its nodes; nodes without an edge are absent. Edges
    that already hang every ``a`` on one node ``b`` are taken as they are. Others go
    through alternating large-star and small-star steps, which hang every node on the
    smallest one near it, so the number of steps grows with the logarithm of a
    component's size and no step gathers a component. Each step is written out;
    ``edges`` are read several times and should be a written table too.
    """
    edges = edges.where("a <> b").select("a", "b")
    while True:
        hung = edges.selectExpr("inline(array(struct(a AS node, b AS root), struct(b AS node, b AS root)))")
        hung = hung.groupBy("node").agg(F.min("root").alias("component"), F.max("root").alias("other"))
        if hung.agg(F.count_if(F.col("component") != F.col("other"))).first()[0] == 0:
            return hung.select("node", "component")
        both = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialise(near.unionByName(least.withColumnRenamed("low", "b")).distinct())


def number_rows(df: DataFrame, group: str, order: list[str], slot: str, bins: int = 1024) -> DataFrame:
    """Give rows a number ``slot`` within ``group``, from 0 without gaps.

    Rows are spread over ``bins`` by a hash of their values, numbered in each bin and
    moved on by the rows of the bins before it, so a group of any size is numbered by
    many tasks. Rows that repeat exactly are counted first and laid out again after
    numbering. ``df`` must consist of ``group`` and ``order`` columns only.
    """
    columns = [group, *[c for c in order if c != group]]
    counted = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    counted = materialise(counted.withColumn("_bin", F.pmod(F.xxhash64(*columns), F.lit(bins)).cast("int")))
    sizes = counted.groupBy(group, "_bin").agg(F.sum("_copies").alias("_size"))
    before = sizes.select(
        group, "_bin", (_running("_size", [group], ["_bin"]) - F.col("_size")).alias("_before")
    )
    numbered = counted.withColumn("_first", _running("_copies", [group, "_bin"], columns) - F.col("_copies"))
    numbered = numbered.join(before, [group, "_bin"])
    first = F.col("_before") + F.col("_first")
    return numbered.withColumn(slot, F.explode(F.sequence(first, first + F.col("_copies") - 1))).select(*columns, slot)


def _running(value: str, by: list[str], order: list[str]) -> Column:
    from pyspark.sql import Window

    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(window)
