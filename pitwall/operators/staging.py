"""Staging: flatten each weekend's current record array into typed rows.

Each function takes the raw rows of one feed (one current response per weekend, as
landed by ``pitwall.sources.feeds.current_responses``) and returns one typed row per
record. Repeated records inside one response are resolved inside the array, before
the explode, so deduplication needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.durations import lap_time_ms, ms_to_seconds, pit_duration_ms
from pitwall.schemas import (
    CALENDAR_RECORD,
    PIT_STOP_RECORD,
    QUALIFYING_RECORD,
    RESULT_RECORD,
    STANDINGS_RECORD,
    WEEKEND,
)


def parsed_records(raw: DataFrame, schema: T.StructType, key: Callable[[Column], Column]) -> DataFrame:
    """Parse each response's record array once, drop repeated records (first listed
    wins) and explode to one row per record."""
    parsed = raw.select(
        *WEEKEND,
        F.col("fetched_at").alias("_ingested_at"),
        F.from_json("records", T.ArrayType(schema)).alias("_recs"),
    )
    keyed = parsed.select(
        *WEEKEND, "_ingested_at", "_recs", F.transform("_recs", key).alias("_keys")
    )
    first = F.filter(
        F.col("_recs"),
        lambda r, i: key(r).isNull() | (F.array_position(F.col("_keys"), key(r)) == i + 1),
    )
    return keyed.select(*WEEKEND, "_ingested_at", F.explode(first).alias("r"))


def _driver_columns() -> list[Column]:
    return [
        F.col("r.Driver.driverId").alias("driver_id"),
        F.col("r.Driver.code").alias("driver_code"),
        F.concat(F.col("r.Driver.givenName"), F.lit(" "), F.col("r.Driver.familyName")).alias("driver_name"),
    ]


def _int(c: str) -> Column:
    return F.col(c).try_cast("int")


def stg_qualifying(raw: DataFrame) -> DataFrame:
    rows = parsed_records(raw, QUALIFYING_RECORD, lambda r: r["Driver"]["driverId"])
    return rows.select(
        *WEEKEND,
        *_driver_columns(),
        F.col("r.Constructor.constructorId").alias("constructor_id"),
        F.col("r.Constructor.name").alias("constructor_name"),
        _int("r.position").alias("position"),
        lap_time_ms(F.col("r.Q1")).alias("q1_ms"),
        lap_time_ms(F.col("r.Q2")).alias("q2_ms"),
        lap_time_ms(F.col("r.Q3")).alias("q3_ms"),
        "_ingested_at",
    ).withColumn("best_time_ms", F.coalesce("q3_ms", "q2_ms", "q1_ms")).select(
        *WEEKEND,
        "driver_id",
        "driver_code",
        "driver_name",
        "constructor_id",
        "constructor_name",
        "position",
        "q1_ms",
        "q2_ms",
        "q3_ms",
        "best_time_ms",
        "_ingested_at",
    )


def stg_results(raw: DataFrame) -> DataFrame:
    """Race (or sprint) results; the sprint feed has the same record layout."""
    rows = parsed_records(raw, RESULT_RECORD, lambda r: r["Driver"]["driverId"])
    return rows.select(
        *WEEKEND,
        *_driver_columns(),
        F.col("r.Constructor.constructorId").alias("constructor_id"),
        F.col("r.Constructor.name").alias("constructor_name"),
        _int("r.grid").alias("grid"),
        _int("r.position").alias("finish_position"),
        F.col("r.points").try_cast("double").alias("points"),
        F.col("r.status").alias("status"),
        _int("r.laps").alias("laps_completed"),
        "_ingested_at",
    )


stg_sprint_results = stg_results


def stg_driver_standings(raw: DataFrame) -> DataFrame:
    rows = parsed_records(raw, STANDINGS_RECORD, lambda r: r["Driver"]["driverId"])
    return rows.select(
        *WEEKEND,
        *_driver_columns(),
        F.get(F.col("r.Constructors"), 0)["constructorId"].alias("constructor_id"),
        _int("r.position").alias("standings_position"),
        F.col("r.points").try_cast("double").alias("cumulative_points"),
        _int("r.wins").alias("wins"),
        "_ingested_at",
    )


def stg_pit_stops(raw: DataFrame) -> DataFrame:
    rows = parsed_records(raw, PIT_STOP_RECORD, lambda r: F.concat(r["driverId"], F.lit("|"), r["stop"].try_cast("int")))
    return rows.select(
        *WEEKEND,
        F.col("r.driverId").alias("driver_id"),
        _int("r.stop").alias("stop_number"),
        _int("r.lap").alias("lap_number"),
        F.col("r.time").alias("time_of_day"),
        F.col("r.duration").alias("duration_str"),
        ms_to_seconds(pit_duration_ms(F.col("r.duration"))).alias("pit_duration_s"),
        "_ingested_at",
    )


def stg_schedule(raw: DataFrame) -> DataFrame:
    """One row per calendar race of each series-season's current calendar."""
    rows = parsed_records(raw, CALENDAR_RECORD, lambda r: r["round"].try_cast("int")).select("series_id", "season", "r")
    return rows.select(
        "series_id",
        "season",
        _int("r.round").alias("round"),
        F.col("r.raceName").alias("race_name"),
        F.col("r.Circuit.circuitId").alias("circuit_id"),
        F.col("r.Circuit.circuitName").alias("circuit_name"),
        F.col("r.Circuit.Location.locality").alias("locality"),
        F.col("r.Circuit.Location.country").alias("country"),
        F.col("r.date").try_cast("date").alias("race_date"),
        F.col("r.Sprint.date").isNotNull().alias("is_sprint_round"),
    )


def stg_laps(merged_laps: DataFrame) -> DataFrame:
    """Type merged lap timings (see ``flatten_lap_pages``); unparsed times stay, with
    NULL seconds."""
    ms = lap_time_ms(F.col("time"))
    return merged_laps.select(
        *WEEKEND,
        "lap_number",
        "driver_id",
        "position",
        F.col("time").alias("time_str"),
        ms_to_seconds(ms).alias("lap_time_s"),
        F.col("fetched_at").alias("_ingested_at"),
    )
