"""Record layouts of the landed feeds and the keys shared across tables.

Every JSON leaf is declared as a string: the feeds send numbers as strings, and a
string field accepts both forms, while a numeric field would silently turn "4" into
NULL. Staging casts afterwards with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

DRIVER = T.StructType(
    [
        T.StructField("driverId", S),
        T.StructField("code", S),
        T.StructField("givenName", S),
        T.StructField("familyName", S),
    ]
)
CONSTRUCTOR = T.StructType([T.StructField("constructorId", S), T.StructField("name", S)])

QUALIFYING_RECORD = T.StructType(
    [
        T.StructField("number", S),
        T.StructField("position", S),
        T.StructField("Driver", DRIVER),
        T.StructField("Constructor", CONSTRUCTOR),
        T.StructField("Q1", S),
        T.StructField("Q2", S),
        T.StructField("Q3", S),
    ]
)

RESULT_RECORD = T.StructType(
    [
        T.StructField("number", S),
        T.StructField("position", S),
        T.StructField("positionText", S),
        T.StructField("points", S),
        T.StructField("Driver", DRIVER),
        T.StructField("Constructor", CONSTRUCTOR),
        T.StructField("grid", S),
        T.StructField("laps", S),
        T.StructField("status", S),
    ]
)

STANDINGS_RECORD = T.StructType(
    [
        T.StructField("position", S),
        T.StructField("positionText", S),
        T.StructField("points", S),
        T.StructField("wins", S),
        T.StructField("Driver", DRIVER),
        T.StructField("Constructors", T.ArrayType(T.StructType([T.StructField("constructorId", S)]))),
    ]
)

PIT_STOP_RECORD = T.StructType(
    [
        T.StructField("driverId", S),
        T.StructField("lap", S),
        T.StructField("stop", S),
        T.StructField("time", S),
        T.StructField("duration", S),
    ]
)

CALENDAR_RECORD = T.StructType(
    [
        T.StructField("season", S),
        T.StructField("round", S),
        T.StructField("raceName", S),
        T.StructField(
            "Circuit",
            T.StructType(
                [
                    T.StructField("circuitId", S),
                    T.StructField("circuitName", S),
                    T.StructField(
                        "Location",
                        T.StructType([T.StructField("locality", S), T.StructField("country", S)]),
                    ),
                ]
            ),
        ),
        T.StructField("date", S),
        T.StructField("time", S),
        T.StructField("Sprint", T.StructType([T.StructField("date", S)])),
    ]
)

# A race weekend.
WEEKEND = ["series_id", "season", "round"]
# A teammate pairing within one series-season; null codes group together.
PAIRING = ["series_id", "season", "constructor_id", "driver_1_code", "driver_2_code"]
# A series-season, the unit of incremental rebuilds and of mart partitions.
SEASON = ["series_id", "season"]

FEED_TABLE = T.StructType(
    [
        T.StructField("series_id", S),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source_file", S),
        T.StructField("body", S),
    ]
)

LAP_TABLE = T.StructType(
    [
        T.StructField("series_id", S),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuit_id", S),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("driver_id", S),
        T.StructField("position", T.IntegerType()),
        T.StructField("time", S),
    ]
)

RAW_TABLE = T.StructType(
    [
        T.StructField("feed", S),
        T.StructField("series_id", S),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source_file", S),
        T.StructField("n_records", T.IntegerType()),
        T.StructField("records", S),
    ]
)
