"""Build small landed feed tables from Python records, for tests.

Every value here is made up for the tests. Bodies follow the results API envelope,
with all leaves as strings.
"""

from __future__ import annotations

import datetime as dt
import json

from pitwall.schemas import FEED_TABLE
from pitwall.sources.tables import Tables

T0 = dt.datetime(2030, 3, 1, 2, 0)
SERIES = "test-series"


def driver(driver_id, code=None, given="Test", family=None):
    d = {"driverId": driver_id, "givenName": given, "familyName": family or driver_id.title()}
    if code is not None:
        d["code"] = code
    return d


def team(cid, name=None):
    return {"constructorId": cid, "name": name or cid.title()}


def race_body(season, rnd, key, records):
    return json.dumps(
        {"MRData": {"total": str(len(records)), "RaceTable": {"season": str(season), "round": str(rnd),
                    "Races": [{"season": str(season), "round": str(rnd), key: records}] if records is not None else []}}}
    )


def standings_body(season, rnd, records):
    lists = [{"season": str(season), "round": str(rnd), "DriverStandings": records}] if records is not None else []
    return json.dumps({"MRData": {"StandingsTable": {"season": str(season), "StandingsLists": lists}}})


def calendar_body(season, races):
    return json.dumps({"MRData": {"RaceTable": {"season": str(season), "Races": races}}})


def calendar_race(season, rnd, date, locality="Testville", sprint=False):
    race = {
        "season": str(season),
        "round": str(rnd),
        "raceName": f"Race {rnd}",
        "Circuit": {"circuitId": f"c{rnd}", "circuitName": f"Circuit {rnd}", "Location": {"country": "Nowhere"}},
        "date": date,
    }
    if locality is not None:
        race["Circuit"]["Location"]["locality"] = locality
    if sprint:
        race["Sprint"] = {"date": date}
    return race


def qualifying(d, t, q1=None, q2=None, q3=None, position="1"):
    r = {"position": position, "Driver": d, "Constructor": t}
    for k, v in (("Q1", q1), ("Q2", q2), ("Q3", q3)):
        if v is not None:
            r[k] = v
    return r


def result(d, t, grid, position, points="0", laps="50", status="Finished"):
    r = {"grid": str(grid), "points": str(points), "laps": str(laps), "Driver": d, "Constructor": t}
    if position is not None:
        r["position"] = str(position)
    if status is not None:
        r["status"] = status
    return r


def pit(driver_id, stop, lap, duration):
    return {"driverId": driver_id, "stop": str(stop), "lap": str(lap), "time": "14:00:00", "duration": duration}


def standing(d, points, position="1", wins="0", teams=("north",)):
    return {"position": position, "points": str(points), "wins": wins, "Driver": d,
            "Constructors": [{"constructorId": t} for t in teams]}


def row(season, rnd, body, feed, fetched_at=T0, series=SERIES):
    return (series, season, rnd, fetched_at, f"timingapi/{series}/{season}/{rnd}/{feed}", body)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_TABLE)


LAP_SCHEMA = (
    "series_id string, season int, round int, circuit_id string, page_offset int, fetched_at timestamp_ntz, "
    "lap_number int, driver_id string, position int, time string"
)
STATUS_SCHEMA = "status string, category string"
CACHE_SCHEMA = (
    "series_id string, season int, constructor_id string, driver_1_code string, driver_2_code string, "
    "narrative_text string, model_id string, prompt_hash string, generated_at timestamp_ntz"
)

STATUSES = [
    ("Finished", "finished"),
    ("+1 Lap", "finished"),
    ("Collision", "crash"),
    ("Engine", "mechanical"),
    ("Retired", "other"),
    ("Disqualified", "other"),
]


def laps_frame(spark, laps, season=2030, rnd=1, fetched_at=T0):
    """``laps``: list of (driver_id, lap_number, time text)."""
    rows = [(SERIES, season, rnd, f"c{rnd}", 0, fetched_at, n, d, None, t) for d, n, t in laps]
    return spark.createDataFrame(rows, LAP_SCHEMA)


def tables(spark, *, calendar=(), qualifying=(), results=(), sprint=(), standings=(), pits=(), laps=None,
           statuses=STATUSES, cache=()):
    """Tables from lists of landed rows (see ``row``)."""
    empty_laps = spark.createDataFrame([], LAP_SCHEMA)
    return Tables(
        spark,
        None,
        {
            "race_calendar": feed_frame(spark, list(calendar)),
            "qualifying_feed": feed_frame(spark, list(qualifying)),
            "race_result_feed": feed_frame(spark, list(results)),
            "sprint_result_feed": feed_frame(spark, list(sprint)),
            "standings_feed": feed_frame(spark, list(standings)),
            "pit_stop_feed": feed_frame(spark, list(pits)),
            "lap_timings": laps if laps is not None else empty_laps,
            "status_lookup": spark.createDataFrame(list(statuses), STATUS_SCHEMA),
            "recap_cache": spark.createDataFrame(list(cache), CACHE_SCHEMA),
        },
    )
