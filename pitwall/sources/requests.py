"""Load requests: which rounds to (re)load.

A request names either a season and an inclusive round range, or only an as-of
date (load the current round of that date's season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import WEEKEND

# A weekend counts as started this many days before its race date (its Friday).
START_OFFSET_DAYS = 2


def current_round(requests: DataFrame, schedule: DataFrame, offset_days: int = START_OFFSET_DAYS) -> DataFrame:
    """Per as-of request: the series' latest round whose race date minus
    ``offset_days`` is on or before the as-of date, in the as-of date's season.

    An equi-join on (series_id, season) with a date residual, then ``max`` per
    request; requests before the first weekend or without a calendar give no row.
    """
    req = requests.where(F.col("as_of").isNotNull()).select(
        "request_id", "series_id", F.year("as_of").alias("season"), "as_of"
    )
    cal = schedule.where(F.col("race_date").isNotNull() & F.col("round").isNotNull()).select(
        "series_id", "season", "round", "race_date"
    )
    started = req.join(cal, ["series_id", "season"], "inner").where(
        F.date_sub("race_date", offset_days) <= F.col("as_of")
    )
    return started.groupBy("request_id", "series_id", "season").agg(F.max("round").cast("int").alias("round"))


def backfill_rounds(requests: DataFrame, loaded_weekends: DataFrame) -> DataFrame:
    """Expand each ranged request into its rounds and flag rounds already loaded.

    ``loaded_weekends`` holds distinct (series_id, season, round) with a usable race
    result. A reversed range expands to nothing.
    """
    ranged = requests.where(
        F.col("season").isNotNull() & F.col("round_from").isNotNull() & F.col("round_to").isNotNull()
    )
    rounds = F.when(
        F.col("round_from") <= F.col("round_to"), F.sequence(F.col("round_from"), F.col("round_to"))
    ).otherwise(F.array().cast("array<int>"))
    expanded = ranged.select("request_id", "series_id", "season", "force", F.explode(rounds).alias("round"))
    flags = loaded_weekends.select(*WEEKEND).distinct().withColumn("loaded", F.lit(True))
    return expanded.join(flags, WEEKEND, "left").select(
        "request_id",
        "series_id",
        "season",
        F.col("round").cast("int"),
        "force",
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
    )
