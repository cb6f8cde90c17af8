"""Helpers that turn per-driver rows into teammate pairs and back.

They take column names, so they work on any peer-comparison table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import PAIRING


def pair_within_group(
    df: DataFrame,
    group_keys: Sequence[str],
    side_columns: Sequence[str],
    order_column: str = "driver_id",
) -> DataFrame:
    """Every two distinct rows of a group form one pair, side 1 holding the smaller
    ``order_column``. A lone row forms none; three rows form three pairs.

    The result has the group keys plus ``d1`` and ``d2`` structs of ``side_columns``. Rows
    with a NULL key belong to no group.

    Groups are teams in a weekend, so a few rows: each becomes one short list and is paired
    inside it. That reads the rows once, and needs no shuffle where a weekend's rows already
    lie together, as they do after its response was picked.
    """
    peers = df.dropna(subset=list(group_keys)).groupBy(*group_keys).agg(F.collect_list(F.struct(*side_columns)).alias("_peers"))

    def pairs_of(one: Column) -> Column:
        behind = F.filter("_peers", lambda other: one[order_column] < other[order_column])
        return F.transform(behind, lambda other: F.struct(one.alias("d1"), other.alias("d2")))

    return peers.select(*group_keys, F.inline(F.flatten(F.transform("_peers", pairs_of))))


def decide(
    better_1: Column,
    better_2: Column,
    code_1: Column,
    code_2: Column,
    tie: str = "TIE",
) -> Column:
    """Side 1's code when ``better_1`` holds, side 2's when ``better_2`` holds, else
    the tie token."""
    return F.when(better_1, code_1).when(better_2, code_2).otherwise(F.lit(tie))


def winning_side(finish_1: Column, finish_2: Column, laps_1: Column, laps_2: Column) -> Column:
    """1 or 2 for the side that finished ahead, or else completed more laps; 0 for a tie."""
    by_laps = F.when(laps_1 > laps_2, 1).when(laps_2 > laps_1, 2).otherwise(0)
    return F.when(finish_1 < finish_2, 1).when(finish_2 < finish_1, 2).otherwise(by_laps)


def long_form(df: DataFrame, keep: Sequence[str], sides: Sequence[Mapping[str, Column]]) -> DataFrame:
    """One row per side of each pair row, in a single pass (``inline`` of an array of
    structs) instead of one scan per side."""
    structs = [F.struct(*[col.alias(name) for name, col in side.items()]) for side in sides]
    return df.select(*keep, F.inline(F.array(*structs)))


def select_pairing(df: DataFrame, sel: Mapping[str, object] | Sequence[object] | None) -> DataFrame:
    """Keep one pairing's rows when a selector is given, else all rows.

    ``sel`` gives all five pairing values, as a mapping or in key order. Values are
    compared with ``=``, so a NULL code never matches; each equality is pushed to the
    scan when the input is stored.
    """
    if sel is None:
        return df
    values = dict(sel) if isinstance(sel, Mapping) else dict(zip(PAIRING, sel, strict=True))
    missing = [k for k in PAIRING if k not in values]
    if missing:
        raise ValueError(f"pairing selector needs values for {missing}")
    cond = F.lit(True)
    for key in PAIRING:
        cond = cond & (F.col(key) == F.lit(values[key]))
    return df.where(cond)
