"""Declared data checks and parse-failure accounting.

Each table is scanned once per check kind: all of its not-null checks are one
aggregate of ``count_if`` columns, unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.durations import is_unparsed, lap_time_ms, pit_duration_ms
from pitwall.operators.dimensions import dim_constructors, dim_drivers
from pitwall.operators.staging import parsed_records
from pitwall.schemas import PAIRING, PIT_STOP_RECORD, QUALIFYING_RECORD, SEASON, WEEKEND

# Declared not-null checks: table -> columns (31 in all).
NOT_NULL_CHECKS: dict[str, tuple[str, ...]] = {
    "stg_qualifying": ("driver_id", "season", "round"),
    "stg_sprint_results": ("driver_id", "season", "round"),
    "stg_results": ("driver_id",),
    "stg_driver_standings": ("driver_id",),
    "stg_laps": ("driver_id", "lap_number"),
    "dim_drivers": ("driver_id",),
    "dim_constructors": ("constructor_id",),
    "dim_dnf_status": ("status",),
    "mart_qualifying_h2h": ("season", "constructor_id"),
    "mart_pit_stop_h2h": ("season", "constructor_id"),
    "mart_sprint_h2h": ("season", "constructor_id"),
    "mart_season_summary": ("season", "constructor_id"),
    "mart_race_h2h": ("season",),
    "mart_points_trajectory": ("driver_id",),
    "mart_lap_pace": ("season", "driver_id"),
    "mart_lap_pace_summary": ("season", "driver_id"),
    "mart_season_narrative": ("season", "constructor_id", "driver_1_code", "driver_2_code"),
}

# Declared unique keys of the dimensions, checked before publishing.
UNIQUE_CHECKS: dict[str, tuple[str, ...]] = {
    "dim_drivers": ("driver_id",),
    "dim_constructors": ("constructor_id",),
    "dim_dnf_status": ("status",),
}
# Keys that are intended but not enforced on stored tables; reported, never blocking.
UNIQUE_REPORTS: dict[str, tuple[str, ...]] = {"recap_cache": tuple(PAIRING)}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame], checks: Mapping[str, tuple[str, ...]] = NOT_NULL_CHECKS) -> DataFrame:
    """One row per declared (table, column) with the number of NULL rows."""
    parts = []
    for table, columns in checks.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
        )
        stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
        parts.append(
            counts.selectExpr(f"'{table}' AS table_name", f"stack({len(columns)}, {stack}) AS (column_name, failures)")
        )
    return _union(parts).select("table_name", "column_name", F.col("failures").cast("bigint"))


def write_counts(table: str) -> list[Column]:
    """What to count while a table is written: its rows, and NULLs in its declared not-null columns."""
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_CHECKS.get(table, ())]
    return [F.count(F.lit(1)).alias("rows"), *nulls]


def counted_not_null(spark: SparkSession, counts: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """The rows of ``check_not_null`` from counts taken while the tables were written."""
    rows = [(table, c, counts[table][c]) for table, columns in NOT_NULL_CHECKS.items() for c in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, failures bigint")


def duplicate_keys(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, as ``a|b|...`` text (NULL as 'NULL')."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), text.alias("key_value"), F.col("n").cast("bigint"))
    )


def check_unique(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    checks = checks if checks is not None else {**UNIQUE_CHECKS, **UNIQUE_REPORTS}
    return _union([duplicate_keys(tables[t], t, key) for t, key in checks.items()])


def run_data_checks(tables: Mapping[str, DataFrame], counts: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """All blocking checks as (check_name, failures, passed). With ``counts`` of the tables'
    writing (see ``write_counts``), only the keys that must be unique are read."""
    spark = next(iter(tables.values())).sparkSession
    nn = (check_not_null(tables) if counts is None else counted_not_null(spark, counts)).select(
        F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("check_name"),
        "failures",
    )
    uniq = []
    for table, key in UNIQUE_CHECKS.items():
        dupes = duplicate_keys(tables[table], table, key).agg(F.count(F.lit(1)).alias("failures"))
        uniq.append(dupes.select(F.lit(f"unique:{table}.{'.'.join(key)}").alias("check_name"), F.col("failures").cast("bigint")))
    return _union([nn] + uniq).withColumn("passed", F.col("failures") == 0)


def may_publish(report: DataFrame) -> bool:
    """Whether every check of a report passed."""
    return report.where(~F.col("passed")).isEmpty()


def season_failures(tables: Mapping[str, DataFrame], seasons: DataFrame) -> DataFrame:
    """The blocking checks of every series-season that fail, with the number of ``failures``.

    A season answers for its own rows: drivers and teams are those of its own qualifying,
    so a driver who was renamed between seasons repeats in none of them. The status lookup
    belongs to no season; its failures count for each of ``seasons``.
    """
    own = {
        **tables,
        "dim_drivers": dim_drivers(tables["stg_qualifying"], SEASON),
        "dim_constructors": dim_constructors(tables["stg_qualifying"], SEASON),
    }
    parts = []
    for table, columns in NOT_NULL_CHECKS.items():
        if table != "dim_dnf_status":
            nulls = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
            stack = ", ".join(f"'not_null:{table}.{c}', c{i}" for i, c in enumerate(columns))
            counts = own[table].groupBy(*SEASON).agg(*nulls)
            parts.append(counts.selectExpr(*SEASON, f"stack({len(columns)}, {stack}) AS (check_name, failures)"))
    for table, key in UNIQUE_CHECKS.items():
        if table != "dim_dnf_status":
            repeated = own[table].groupBy(*SEASON, *key).count().where("count > 1").groupBy(*SEASON).agg(F.count("*").alias("failures"))
            parts.append(repeated.select(*SEASON, F.lit(f"unique:{table}.{'.'.join(key)}").alias("check_name"), "failures"))
    statuses = tables["dim_dnf_status"].groupBy("status").count()
    shared = statuses.agg(
        F.coalesce(F.sum(F.when(F.col("status").isNull(), F.col("count"))), F.lit(0)).alias("not_null:dim_dnf_status.status"),
        F.count_if(F.col("count") > 1).alias("unique:dim_dnf_status.status"),
    ).first()
    checks = [F.struct(F.lit(name).alias("check_name"), F.lit(n).cast("bigint").alias("failures")) for name, n in shared.asDict().items()]
    parts.append(seasons.select(*SEASON, F.inline(F.array(*checks))))
    return _union(parts).where("failures > 0")


def duration_parse_failures(qualifying_raw: DataFrame, merged_laps: DataFrame, pit_raw: DataFrame) -> DataFrame:
    """Per feed and weekend, how many present, non-empty duration texts failed to
    parse (qualifying segments, lap times, pit durations)."""
    q = parsed_records(qualifying_raw, QUALIFYING_RECORD, lambda r: r["Driver"]["driverId"])
    q_bad = sum(
        (is_unparsed(F.col(f"r.{seg}"), lap_time_ms(F.col(f"r.{seg}"))).cast("int") for seg in ("Q1", "Q2", "Q3")),
        F.lit(0),
    )
    quali = q.select(F.lit("qualifying").alias("feed"), *WEEKEND, q_bad.alias("bad"))
    laps = merged_laps.select(
        F.lit("laps").alias("feed"),
        *WEEKEND,
        is_unparsed(F.col("time"), lap_time_ms(F.col("time"))).cast("int").alias("bad"),
    )
    p = parsed_records(
        pit_raw, PIT_STOP_RECORD, lambda r: F.concat(r["driverId"], F.lit("|"), r["stop"].try_cast("int"))
    )
    pits = p.select(
        F.lit("pitstops").alias("feed"),
        *WEEKEND,
        is_unparsed(F.col("r.duration"), pit_duration_ms(F.col("r.duration"))).cast("int").alias("bad"),
    )
    return (
        _union([quali.where("bad > 0"), laps.where("bad > 0"), pits.where("bad > 0")])
        .groupBy("feed", *WEEKEND)
        .agg(F.sum("bad").cast("bigint").alias("bad_values"))
    )
