"""Dimensions: drivers, constructors, race weekends and finishing statuses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dim_drivers(stg_qualifying: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct (id, code, name) seen in qualifying, in all or ``by`` some columns. A
    renamed driver gives two rows, which the uniqueness check then reports."""
    return (
        stg_qualifying.where(F.col("driver_id").isNotNull())
        .select(*by, "driver_id", "driver_code", "driver_name")
        .distinct()
    )


def dim_constructors(stg_qualifying: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        stg_qualifying.where(F.col("constructor_id").isNotNull())
        .select(*by, "constructor_id", "constructor_name")
        .distinct()
    )


def round_label(round_col, locality_col):
    """'R', the round padded to two characters (longer text is cut), a space, the
    locality; NULL when the locality is NULL."""
    return F.concat(F.lit("R"), F.lpad(round_col.cast("string"), 2, "0"), F.lit(" "), locality_col)


def dim_races(stg_schedule: DataFrame) -> DataFrame:
    return stg_schedule.select(
        "series_id",
        "season",
        "round",
        "race_name",
        "circuit_name",
        "locality",
        "country",
        "race_date",
        round_label(F.col("round"), F.col("locality")).alias("round_label"),
    )


def dim_dnf_status(status_seed: DataFrame) -> DataFrame:
    """Status to category; matched elsewhere by exact text."""
    return status_seed.select("status", "category")


def driver_registry(*staged: DataFrame) -> DataFrame:
    """One name and one code per driver id, from all rows of several staged tables.

    The feeds spell a driver's name in more than one way (a trailing space, a lost accent), which
    gives ``dim_drivers`` several rows for one id. Here the most frequent name wins, spaces at
    its ends aside, and so does the most frequent code; ties go to the first in text order.
    ``other_names`` lists the spellings that differ from the settled name.
    """
    rows = [df.where(F.col("driver_id").isNotNull()).select("driver_id", "driver_code", "driver_name") for df in staged]
    votes = reduce(DataFrame.unionByName, rows).groupBy("driver_id", "driver_code", "driver_name").agg(F.count("*").alias("n"))

    def settled(value: str) -> Column:
        return F.min(F.struct((-F.col("n")).alias("n"), value))[value].alias(value)

    names = votes.where("driver_name IS NOT NULL").groupBy("driver_id", F.trim("driver_name").alias("name"))
    names = names.agg(F.sum("n").alias("n"), F.collect_set("driver_name").alias("spellings"))
    names = names.groupBy("driver_id").agg(settled("name"), F.sort_array(F.flatten(F.collect_list("spellings"))).alias("spellings"))
    codes = votes.where("driver_code IS NOT NULL").groupBy("driver_id", "driver_code").agg(F.sum("n").alias("n"))
    codes = codes.groupBy("driver_id").agg(settled("driver_code"))
    found = votes.select("driver_id").distinct().join(names, "driver_id", "left").join(codes, "driver_id", "left")
    others = F.coalesce(F.array_remove("spellings", F.col("name")), F.array().cast("array<string>"))
    return found.select("driver_id", F.col("name").alias("driver_name"), "driver_code", others.alias("other_names"))
