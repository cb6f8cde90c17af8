"""Paged lap timings: merge every landed page of a race into one timing per driver
per lap.

Races landed twice, repeated pages and late pages all land as rows of the same
``(weekend, driver, lap)``; the row with the latest ``fetched_at`` wins (rows tied
there are identical copies). Laps are dealt out once, by weekend, never by circuit, so a
circuit holding a large share of all laps does not funnel into one task. Every later step
on a weekend or a driver finds its laps together and in order, without another
shuffle. Neighbouring laps share most of their values, so they also compress well. The size of
shuffled laps therefore says little about the memory they need, and their number decides how
many tasks they are dealt out to.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import WEEKEND

LAP_KEY = WEEKEND + ["driver_id", "lap_number"]
LAPS_PER_TASK = 500_000  # few enough to be sorted in memory
_TIMING = ["fetched_at", "circuit_id", "position", "time"]


def _tasks(lap_timings: DataFrame) -> int:
    """How many tasks the laps are dealt out to: enough that each can sort its own in memory."""
    usual = int(lap_timings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, math.ceil(lap_timings.count() / LAPS_PER_TASK))


def flatten_lap_pages(lap_timings: DataFrame) -> DataFrame:
    dealt = lap_timings.select(*LAP_KEY, *_TIMING).repartition(_tasks(lap_timings), *WEEKEND)
    latest = dealt.groupBy(*LAP_KEY).agg(F.max(F.struct(*_TIMING)).alias("t"))
    return latest.select(
        *WEEKEND,
        F.col("t.circuit_id").alias("circuit_id"),
        "lap_number",
        "driver_id",
        F.col("t.position").alias("position"),
        F.col("t.time").alias("time"),
        F.col("t.fetched_at").alias("fetched_at"),
    )
