"""Landed API responses: validity, record lists and the current response per weekend.

A landed row holds one response document as JSON text. A response is *usable* when
the text parses and its record list is non-empty; a feed's *current* response for a
weekend is its usable response with the latest ``fetched_at``. Older, empty and broken
landings never win, and exact repeats count once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import WEEKEND


@dataclass(frozen=True)
class Feed:
    name: str  # feed label in the raw table
    table: str  # landed table it comes from
    records_path: str  # JSON path of the record list
    container_path: str  # JSON path whose absence marks a malformed response


RACE_LIST = "$.MRData.RaceTable.Races"
STANDINGS_LIST = "$.MRData.StandingsTable.StandingsLists"

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("schedule", "race_calendar", RACE_LIST, RACE_LIST),
        Feed("qualifying", "qualifying_feed", RACE_LIST + "[0].QualifyingResults", RACE_LIST),
        Feed("results", "race_result_feed", RACE_LIST + "[0].Results", RACE_LIST),
        Feed("sprint", "sprint_result_feed", RACE_LIST + "[0].SprintResults", RACE_LIST),
        Feed("driverstandings", "standings_feed", STANDINGS_LIST + "[0].DriverStandings", STANDINGS_LIST),
        Feed("pitstops", "pit_stop_feed", RACE_LIST + "[0].PitStops", RACE_LIST),
    )
}
FEED_BY_TABLE = {f.table: f for f in FEEDS.values()}


def is_valid_json(body: Column) -> Column:
    """Whether a body parses to its end, by the parser that also extracts its records."""
    return F.get_json_object(body, "$").isNotNull()


def examine(landed: DataFrame, feed: Feed) -> DataFrame:
    """Take landed rows of one feed apart: ``records`` (the record list as JSON text, as
    received), ``n_records``, and for malformed responses the ``reason``.

    ``get_json_object`` parses the document through to the end of its root object
    and returns NULL on any syntax error, so a body that is not JSON (a truncated
    response, say) yields no records. Only bodies without records are looked at again:
    they are malformed if they are not JSON or lack the record path. An empty list is not
    malformed; it is only not usable.
    """
    container = F.json_array_length(F.get_json_object("body", feed.container_path))
    reason = F.when(~is_valid_json(F.col("body")), F.lit("unparsable")).when(container.isNull(), F.lit("no_record_path"))
    n_records = F.json_array_length("records")
    return (
        landed.withColumn("records", F.get_json_object("body", feed.records_path))
        .withColumn("reason", F.when(n_records.isNull(), reason))
        .select(F.lit(feed.name).alias("feed"), *WEEKEND, "fetched_at", "source_file", "records", n_records.alias("n_records"), "reason")
    )


def current_responses(landed: DataFrame, feed: Feed) -> DataFrame:
    """One row per weekend that has a usable response: the latest one."""
    return latest_usable(examine(landed, feed))


def latest_usable(examined: DataFrame) -> DataFrame:
    """The latest usable response per feed and weekend.

    A grouped ``max`` over ``struct(fetched_at, ...)`` picks it; the aggregate is
    partial, so each input partition sends at most one candidate per weekend through
    the shuffle.
    """
    latest = examined.where(F.col("n_records") > 0).groupBy("feed", *WEEKEND).agg(
        F.max(F.struct("fetched_at", "source_file", "n_records", "records")).alias("c")
    )
    return latest.select(
        "feed",
        *WEEKEND,
        F.col("c.fetched_at").alias("fetched_at"),
        F.col("c.source_file").alias("source_file"),
        F.col("c.n_records").cast("int").alias("n_records"),
        F.col("c.records").alias("records"),
    )


def usable_weekends(landed: DataFrame, feed: Feed) -> DataFrame:
    """Distinct weekends with at least one usable response."""
    return examine(landed, feed).where(F.col("n_records") > 0).select(*WEEKEND).distinct()


def malformed(examined: DataFrame) -> DataFrame:
    """Examined rows (repeats kept) whose body is not JSON, or lacks the record path."""
    return examined.where(F.col("reason").isNotNull()).select("feed", *WEEKEND, "fetched_at", "source_file", "reason")


def examine_all(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Examined rows of several feeds, given by table name."""
    return reduce(DataFrame.unionByName, [examine(df, FEED_BY_TABLE[name]) for name, df in landed.items()])


def land_current_responses(tables) -> DataFrame:
    """Current response of every feed and weekend, as one raw record array each."""
    parts = [current_responses(tables[f.table], f) for f in FEEDS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_responses(tables) -> DataFrame:
    return malformed(examine_all({table: tables[table] for table in FEED_BY_TABLE}))
