"""The model graph: landed tables -> raw -> staging -> dimensions -> marts.

``Build`` creates each table lazily, once, as a DataFrame over its inputs; nothing
runs until an action. Reusing one ``Build`` for several outputs lets Spark share
scans and exchanges between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from pitwall.operators import dimensions, marts, staging
from pitwall.sources import feeds, laps, seed
from pitwall.sources.tables import Tables

STAGING_TABLES = (
    "stg_schedule",
    "stg_qualifying",
    "stg_results",
    "stg_sprint_results",
    "stg_driver_standings",
    "stg_laps",
    "stg_pit_stops",
)
DIMENSION_TABLES = ("dim_drivers", "dim_constructors", "dim_races", "dim_dnf_status")
MART_TABLES = (
    "mart_qualifying_h2h",
    "mart_race_h2h",
    "mart_sprint_h2h",
    "mart_pit_stop_h2h",
    "mart_points_trajectory",
    "mart_lap_pace",
    "mart_lap_pace_summary",
    "mart_season_summary",
    "mart_season_narrative",
)
BUILT_TABLES = STAGING_TABLES + DIMENSION_TABLES + MART_TABLES


class Build:
    """All built tables over one set of inputs.

    ``raw`` may be a stored raw landing table (see ``pitwall.sources.landing``); by
    default the current responses are derived from the landed feed tables.
    """

    def __init__(self, tables: Tables, raw: DataFrame | None = None):
        self.tables = tables
        self._raw = raw

    # raw: current response per feed and weekend
    def current(self, feed_name: str) -> DataFrame:
        if self._raw is not None:
            return self._raw.where(self._raw["feed"] == feed_name)
        feed = feeds.FEEDS[feed_name]
        return feeds.current_responses(self.tables[feed.table], feed)

    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return feeds.land_current_responses(self.tables)

    @cached_property
    def merged_laps(self) -> DataFrame:
        return laps.flatten_lap_pages(self.tables["lap_timings"])

    # staging
    @cached_property
    def stg_schedule(self) -> DataFrame:
        return staging.stg_schedule(self.current("schedule"))

    @cached_property
    def stg_qualifying(self) -> DataFrame:
        return staging.stg_qualifying(self.current("qualifying"))

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.stg_results(self.current("results"))

    @cached_property
    def stg_sprint_results(self) -> DataFrame:
        return staging.stg_sprint_results(self.current("sprint"))

    @cached_property
    def stg_driver_standings(self) -> DataFrame:
        return staging.stg_driver_standings(self.current("driverstandings"))

    @cached_property
    def stg_laps(self) -> DataFrame:
        return staging.stg_laps(self.merged_laps)

    @cached_property
    def stg_pit_stops(self) -> DataFrame:
        return staging.stg_pit_stops(self.current("pitstops"))

    # dimensions
    @cached_property
    def status_seed(self) -> DataFrame:
        return seed.load_status_seed(self.tables["status_lookup"])

    @cached_property
    def status_for_join(self) -> DataFrame:
        return self.tables["status_lookup"].select("status", "category")

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return dimensions.dim_drivers(self.stg_qualifying)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return dimensions.dim_constructors(self.stg_qualifying)

    @cached_property
    def dim_races(self) -> DataFrame:
        return dimensions.dim_races(self.stg_schedule)

    @cached_property
    def dim_dnf_status(self) -> DataFrame:
        return dimensions.dim_dnf_status(self.status_seed)

    # marts
    @cached_property
    def classified_results(self) -> DataFrame:
        return marts.classify_status(self.stg_results, self.status_for_join)

    @cached_property
    def classified_sprints(self) -> DataFrame:
        return marts.classify_status(self.stg_sprint_results, self.status_for_join)

    @cached_property
    def mart_qualifying_h2h(self) -> DataFrame:
        return marts.mart_qualifying_h2h(self.stg_qualifying, self.dim_races)

    @cached_property
    def mart_race_h2h(self) -> DataFrame:
        return marts.mart_race_h2h(self.classified_results, self.dim_races)

    @cached_property
    def mart_sprint_h2h(self) -> DataFrame:
        return marts.mart_sprint_h2h(self.classified_sprints, self.dim_races)

    @cached_property
    def mart_pit_stop_h2h(self) -> DataFrame:
        return marts.mart_pit_stop_h2h(self.stg_pit_stops, self.stg_results, self.dim_races)

    @cached_property
    def mart_points_trajectory(self) -> DataFrame:
        return marts.mart_points_trajectory(self.stg_driver_standings, self.dim_races)

    @cached_property
    def mart_lap_pace(self) -> DataFrame:
        return marts.mart_lap_pace(self.stg_laps, self.stg_results, self.dim_races)

    @cached_property
    def mart_lap_pace_summary(self) -> DataFrame:
        return marts.mart_lap_pace_summary(self.mart_lap_pace)

    @cached_property
    def mart_season_summary(self) -> DataFrame:
        return marts.mart_season_summary(
            self.mart_qualifying_h2h, self.mart_race_h2h, self.mart_pit_stop_h2h, self.mart_sprint_h2h
        )

    @cached_property
    def mart_season_narrative(self) -> DataFrame:
        return marts.mart_season_narrative(self.tables["recap_cache"])

    def table(self, name: str) -> DataFrame:
        if name not in BUILT_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def use(self, **frames: DataFrame) -> Build:
        """Take already built tables (for example read back from storage) instead of
        deriving them again; later layers are then built on top of these."""
        for name, df in frames.items():
            if name not in BUILT_TABLES:
                raise KeyError(name)
            self.__dict__[name] = df
        return self


# Build order in layers: each layer reads only tables of earlier layers.
LAYERS = (
    STAGING_TABLES,
    DIMENSION_TABLES,
    (
        "mart_qualifying_h2h",
        "mart_race_h2h",
        "mart_sprint_h2h",
        "mart_pit_stop_h2h",
        "mart_points_trajectory",
        "mart_lap_pace",
        "mart_season_narrative",
    ),
    ("mart_lap_pace_summary", "mart_season_summary"),
)
