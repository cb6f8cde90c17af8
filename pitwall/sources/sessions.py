"""Session index of a second timing source: derive round numbers for race sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Number each series' race sessions within a year by start time.

    Repeated rows of one ``session_key`` are identical and count once. Sessions
    without a start time come after all dated ones, by key. The window is
    partitioned by series and year, whose size is bounded by a calendar.
    """
    races = (
        sessions.where(F.col("session_name") == "Race")
        .select("session_key", "meeting_key", "series_id", "year", F.col("date_start").cast("timestamp_ntz"))
        .dropDuplicates(["session_key"])
    )
    order = Window.partitionBy("series_id", "year").orderBy(F.col("date_start").asc_nulls_last(), "session_key")
    return races.withColumn("derived_round", F.row_number().over(order).cast("int"))
