"""Season reviews: driver ratings across teams, what non-finishes cost, how pace fades in a
stint, whether published points add up, and which weekends must be loaded again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.rounding import mean_rounded
from pitwall.schemas import SEASON, WEEKEND
from pitwall.sources.feeds import FEEDS

LAP_PAGE = 100  # timings on one page of lap responses


def dnf_points_cost(classified_results: DataFrame, merged_laps: DataFrame) -> DataFrame:
    """Per non-finish: the points that the driver's last running position was worth.

    ``season_points_lost`` adds up a driver's losses of the season so far, over all teams.
    """
    running = merged_laps.where(F.col("position").isNotNull()).groupBy(*WEEKEND, "driver_id")
    running = running.agg(F.max_by("position", "lap_number").alias("running_position"))
    worth = classified_results.groupBy(*WEEKEND, F.col("finish_position").alias("running_position"))
    worth = worth.agg(F.max("points").alias("projected_points"))
    stopped = classified_results.where("dnf_category <> 'finished'").join(running, [*WEEKEND, "driver_id"], "left")
    stopped = stopped.join(worth, [*WEEKEND, "running_position"], "left")
    stopped = stopped.withColumn("points_lost", F.col("projected_points") - F.col("points"))
    so_far = Window.partitionBy(*SEASON, "driver_id").orderBy("round").rangeBetween(Window.unboundedPreceding, 0)
    return stopped.select(
        *WEEKEND,
        "driver_id",
        "driver_code",
        "constructor_id",
        "dnf_category",
        "running_position",
        "points",
        "projected_points",
        "points_lost",
        F.sum(F.coalesce("points_lost", F.lit(0.0))).over(so_far).alias("season_points_lost"),
    )


def stint_pace(lap_pace: DataFrame, stg_pit_stops: DataFrame) -> DataFrame:
    """Mean lap and pace fade (least-squares slope, above 0 when getting slower) per stint.

    Laps into and out of the pits and the opening lap are left out.
    """
    stops = stg_pit_stops.groupBy(*WEEKEND, "driver_id").agg(F.collect_set("lap_number").alias("stops"))
    laps = lap_pace.join(stops, [*WEEKEND, "driver_id"], "left")
    laps = laps.withColumn("stops", F.coalesce("stops", F.array().cast("array<int>")))
    lap = F.col("lap_number")
    laps = laps.where((lap != 1) & ~F.array_contains("stops", lap) & ~F.array_contains("stops", lap - 1))
    laps = laps.select(
        *WEEKEND,
        "driver_id",
        "driver_code",
        "constructor_id",
        (F.size(F.filter("stops", lambda stop: stop < F.col("lap_number"))) + 1).alias("stint_number"),
        lap.cast("bigint").alias("x"),
        F.round(F.col("lap_time_s") * 1000).cast("bigint").alias("ms"),
    )
    sums = laps.groupBy(*WEEKEND, "driver_id", "driver_code", "constructor_id", "stint_number").agg(
        F.count(F.lit(1)).alias("lap_count"),
        F.min("x").cast("int").alias("first_lap"),
        F.max("x").cast("int").alias("last_lap"),
        F.sum("x").alias("sx"),
        F.sum("ms").alias("sy"),
        F.sum(F.expr("x * x")).alias("sxx"),
        F.sum(F.expr("x * ms")).alias("sxy"),
    )
    slope = mean_rounded(F.expr("lap_count * sxy - sx * sy"), F.expr("lap_count * sxx - sx * sx"), 6, 1000)
    return sums.withColumns({"mean_lap_s": F.expr("sy / (lap_count * 1000)"), "fade_s_per_lap": slope}).drop("sx", "sy", "sxx", "sxy")


def points_reconciliation(standings: DataFrame, results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Standings whose published points are missing or differ from the results up to that round."""
    earned = results.select(*WEEKEND, "driver_id", "points").unionByName(sprints.select(*WEEKEND, "driver_id", "points"))
    earned = earned.where(F.col("driver_id").isNotNull())
    published = standings.select(*WEEKEND, "driver_id", F.col("cumulative_points").alias("published_points"), F.lit(True).alias("listed"))
    so_far = Window.partitionBy(*SEASON, "driver_id").orderBy("round").rangeBetween(Window.unboundedPreceding, 0)
    rows = published.unionByName(earned, allowMissingColumns=True)
    rows = rows.withColumn("summed_points", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far)).where("listed")
    difference = F.col("published_points") - F.col("summed_points")
    rows = rows.select(*WEEKEND, "driver_id", "published_points", "summed_points", difference.alias("difference"))
    return rows.where("published_points IS NULL OR abs(difference) >= 0.001")


def _landed_feed(landed: DataFrame, name: str) -> DataFrame:
    """Weekends with a usable response of a feed, and whether the latest lacks records."""
    total = F.get_json_object("body", "$.MRData.total").try_cast("int")
    n_records = F.json_array_length(F.get_json_object("body", FEEDS[name].records_path))
    found = landed.select(*WEEKEND, "fetched_at", n_records.alias("n_records"), total.alias("total")).where("n_records > 0")
    latest = found.groupBy(*WEEKEND).agg(F.max(F.struct("fetched_at", "n_records", "total")).alias("r"))
    short = F.coalesce(F.col("r.total") > F.col("r.n_records"), F.lit(False))
    return latest.select(*WEEKEND, F.lit(name).alias("feed"), short.alias("short"))


def plan_reloads(schedule: DataFrame, landed: Mapping[str, DataFrame], lap_timings: DataFrame, as_of: dt.date) -> DataFrame:
    """Feeds of past weekends that were never landed in usable form, or only in part.

    ``landed`` holds the landed responses by feed name.
    """
    pages = lap_timings.select(*WEEKEND, "page_offset").distinct().groupBy(*WEEKEND)
    pages = pages.agg(F.count_if(F.expr(f"page_offset % {LAP_PAGE} = 0")).alias("n"), F.max("page_offset").alias("last"))
    found = pages.select(*WEEKEND, F.lit("laps").alias("feed"), F.expr(f"n < last div {LAP_PAGE} + 1").alias("short"))
    for name, responses in landed.items():
        found = found.unionByName(_landed_feed(responses, name))
    always = [F.lit(name) for name in (*landed, "laps") if name != "sprint"]
    needed = F.when(F.col("is_sprint_round"), F.array(*always, F.lit("sprint"))).otherwise(F.array(*always))
    due = schedule.where(F.col("race_date") < F.lit(as_of)).select(*WEEKEND, "race_date", F.explode(needed).alias("feed"))
    gap = F.when(F.col("short").isNull(), "missing").when(F.col("short"), "partial")
    return due.join(found, [*WEEKEND, "feed"], "left").select(*WEEKEND, "race_date", "feed", gap.alias("gap")).where("gap IS NOT NULL")


def _rate_series(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one series from ``n`` comparisons and ``total`` gap per pair of drivers."""
    names, ids = np.unique(np.concatenate([pairs["driver_1_id"], pairs["driver_2_id"]]).astype(str), return_inverse=True)
    one, two = ids[: len(pairs)], ids[len(pairs) :]
    group, before = np.arange(len(names)), None
    while before is None or (group != before).any():
        before = group.copy()
        least = np.minimum(group[one], group[two])
        np.minimum.at(group, one, least)
        np.minimum.at(group, two, least)
    system, gaps = np.zeros((len(names), len(names))), np.zeros(len(names))
    for i, j, sign in ((one, one, 1), (two, two, 1), (one, two, -1), (two, one, -1)):
        np.add.at(system, (i, j), sign * pairs["n"].to_numpy())
    np.add.at(gaps, one, pairs["total"].to_numpy())
    np.add.at(gaps, two, -pairs["total"].to_numpy())
    comparisons = np.diag(system).astype(np.int64)
    # Gaps fix ratings up to a constant per group; this term makes each group's mean 0.
    ratings = np.linalg.solve(system + (group[:, None] == group), gaps)
    series = pairs["series_id"].iloc[0]
    return pd.DataFrame(
        {"series_id": series, "driver_id": names, "group_driver_id": names[group], "comparisons": comparisons, "rating_ms": ratings}
    )


def driver_ratings(qualifying_h2h: DataFrame) -> DataFrame:
    """One qualifying pace rating per driver, in ms; lower is faster.

    Ratings are the least-squares fit to all gaps between teammates who both set a time,
    with mean 0 over each group of drivers that chains of teammates link. Gaps are summed
    per pair of drivers first, so a task holds the pairs of one series, not its races.
    """
    pairs = qualifying_h2h.where("both_set_time").groupBy("series_id", "driver_1_id", "driver_2_id")
    pairs = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("gap_ms").alias("total"))
    schema = "series_id string, driver_id string, group_driver_id string, comparisons bigint, rating_ms double"
    return pairs.groupBy("series_id").applyInPandas(_rate_series, schema)
