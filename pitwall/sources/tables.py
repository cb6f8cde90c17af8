"""Read the landed input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "race_calendar",
    "qualifying_feed",
    "race_result_feed",
    "sprint_result_feed",
    "standings_feed",
    "pit_stop_feed",
)
ALL_TABLES = FEED_TABLES + ("lap_timings", "status_lookup", "recap_cache", "timing_sessions", "load_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazily opened input tables of one folder, optionally replaced by DataFrames.

    ``Tables(spark, folder)["lap_timings"]`` reads the file on first use;
    ``tables.with_frames(lap_timings=df)`` swaps in a DataFrame (a filtered slice for
    an incremental rebuild, or rows built by a test).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no table {name!r} given and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    def map_feeds(self, fn) -> Tables:
        """Apply ``fn`` to every feed table and to ``lap_timings``."""
        return self.with_frames(**{name: fn(self[name]) for name in FEED_TABLES + ("lap_timings",)})
