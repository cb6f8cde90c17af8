"""Hand-worked cases pinning the head-to-head semantics. All inputs are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import quality, serving
from pitwall.plans.build import Build
from pitwall.sources import requests
from tests import feeds_builder as fb

NORTH = fb.team("north", "North Racing")
ALDER = fb.driver("alder", "ZED", "Sam", "Alder")
BIRCH = fb.driver("birch", "ABE", "Ann", "Birch")
CEDAR = fb.driver("cedar", "CED", "Cy", "Cedar")


def cal(*rounds, season=2030):
    races = [fb.calendar_race(season, r, f"{season}-03-{10 + r:02d}") for r in rounds]
    return [fb.row(season, 0, fb.calendar_body(season, races), "schedule")]


def results_row(rnd, recs, fetched_at=fb.T0):
    return fb.row(2030, rnd, fb.race_body(2030, rnd, "Results", recs), "results", fetched_at)


def quali_row(rnd, recs):
    return fb.row(2030, rnd, fb.race_body(2030, rnd, "QualifyingResults", recs), "qualifying")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_swap_makes_two_pairings_driver_one_by_id(spark):
    res = [
        results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)]),
        results_row(2, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)]),
        results_row(3, [fb.result(ALDER, NORTH, 1, 1), fb.result(CEDAR, NORTH, 2, 2)]),
    ]
    b = Build(fb.tables(spark, calendar=cal(1, 2, 3), results=res))
    pairs = collect(serving.pairings(b.mart_race_h2h), "pairing_label")
    assert pairs == [("ZED vs ABE",), ("ZED vs CED",)]
    assert b.mart_race_h2h.count() == 3


def test_team_sizes(spark):
    lone = [results_row(1, [fb.result(ALDER, NORTH, 1, 1)])]
    assert Build(fb.tables(spark, calendar=cal(1), results=lone)).mart_race_h2h.count() == 0
    three = [results_row(1, [fb.result(d, NORTH, i, i) for i, d in enumerate((ALDER, BIRCH, CEDAR), 1)])]
    assert Build(fb.tables(spark, calendar=cal(1), results=three)).mart_race_h2h.count() == 3


def test_qualifying_last_segment_and_missing_time(spark):
    q = [
        quali_row(1, [fb.qualifying(ALDER, NORTH, "1:21.500", "1:20.900", "1:21.200"), fb.qualifying(BIRCH, NORTH, "1:21.000")]),
        quali_row(2, [fb.qualifying(ALDER, NORTH, "1:21.500"), fb.qualifying(BIRCH, NORTH, "")]),
    ]
    b = Build(fb.tables(spark, calendar=cal(1, 2), qualifying=q))
    rows = {r["round"]: r for r in b.mart_qualifying_h2h.collect()}
    r1 = rows[1]
    assert (r1["driver_1_time_ms"], r1["driver_2_time_ms"], r1["gap_ms"]) == (81200, 81000, 200)
    assert r1["faster_driver_code"] == "ABE" and r1["both_set_time"]
    r2 = rows[2]
    assert r2["gap_ms"] is None and r2["faster_driver_code"] == "TIE" and not r2["both_set_time"]
    stats = serving.quali_stats(b.mart_qualifying_h2h).collect()
    assert [(s["total_rounds"], s["d1_quali_wins"], s["d2_quali_wins"], s["avg_gap_ms"]) for s in stats] == [(1, 0, 1, 200.0)]


def test_places_gained_signs_and_grid_zero(spark):
    res = [
        results_row(1, [fb.result(ALDER, NORTH, 10, 4), fb.result(BIRCH, NORTH, 3, 5)]),
        results_row(2, [fb.result(ALDER, NORTH, 0, 4), fb.result(BIRCH, NORTH, 5, 6)]),
    ]
    b = Build(fb.tables(spark, calendar=cal(1, 2), results=res))
    mart = {r["round"]: r for r in b.mart_race_h2h.collect()}
    assert mart[1]["driver_1_places_gained"] == -6
    gained = collect(serving.places_gained_by_driver(b.mart_race_h2h), "round", "driver_code", "places_gained")
    assert gained == [(1, "ABE", -2), (1, "ZED", 6)]
    cumulative = collect(serving.places_gained_cumulative(b.mart_race_h2h), "round", "driver_code", "cumulative_places_gained")
    assert cumulative == [(1, "ABE", -2), (1, "ZED", 6)]


def test_sprint_grid_zero_counts_as_qualifying_win(spark):
    spr = [fb.row(2030, 1, fb.race_body(2030, 1, "SprintResults", [fb.result(ALDER, NORTH, 0, 3), fb.result(BIRCH, NORTH, 5, 2)]), "sprint")]
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)])]
    b = Build(fb.tables(spark, calendar=cal(1), results=res, sprint=spr))
    s = b.mart_season_summary.first()
    assert (s["d1_sprint_quali_wins"], s["d2_sprint_quali_wins"], s["sprint_quali_verdict"]) == (1, 0, "ZED")
    assert s["d2_sprint_wins"] == 1


def test_status_classification_exact_text(spark):
    drivers = [fb.driver(f"d{i}", f"C{i}") for i in range(6)]
    statuses = ["Engine", "Collision", "Retired", "Gremlins", None, "engine"]
    recs = [fb.result(d, fb.team(f"t{i}"), 1, 1, status=s) for i, (d, s) in enumerate(zip(drivers, statuses))]
    b = Build(fb.tables(spark, calendar=cal(1), results=[results_row(1, recs)]))
    got = dict(collect(b.classified_results, "driver_id", "dnf_category"))
    assert got == {"d0": "mechanical", "d1": "crash", "d2": "other", "d3": "finished", "d4": "finished", "d5": "finished"}


def test_winner_falls_back_to_laps(spark):
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, None, laps=40), fb.result(BIRCH, NORTH, 2, None, laps=50)])]
    b = Build(fb.tables(spark, calendar=cal(1), results=res))
    assert b.mart_race_h2h.first()["race_winner_code"] == "ABE"


def test_pit_limit_and_matching(spark):
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)])]
    pits = [fb.row(2030, 1, fb.race_body(2030, 1, "PitStops", [
        fb.pit("alder", 1, 12, "22.500"), fb.pit("alder", 2, 30, "1:59.999"), fb.pit("alder", 3, 40, "2:00.000"),
        fb.pit("birch", 1, 12, "23.000"), fb.pit("birch", 3, 41, "25.000"),
    ]), "pitstops")]
    b = Build(fb.tables(spark, calendar=cal(1), results=res, pits=pits))
    durations = dict(collect(b.stg_pit_stops.where("driver_id = 'alder'"), "stop_number", "pit_duration_s"))
    assert durations == {1: 22.5, 2: 119.999, 3: 120.0}
    rows = b.mart_pit_stop_h2h.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["driver_1_stop_number"], r["pitted_first_code"], r["faster_pit_code"]) == (1, "SAME", "ZED")
    assert r["pit_duration_diff_s"] == -0.5


def _pace(spark, laps, results=None):
    res = results or [results_row(1, [fb.result(ALDER, NORTH, 1, 1)])]
    return Build(fb.tables(spark, calendar=cal(1), results=res, laps=fb.laps_frame(spark, laps)))


def test_pace_cut_and_summary(spark):
    laps = [("alder", i + 1, t) for i, t in enumerate(["1:30.000", "1:30.500", "1:31.000", "1:32.000", "2:30.000"])]
    b = _pace(spark, laps)
    assert b.mart_lap_pace.count() == 4
    s = b.mart_lap_pace_summary.first()
    got = (s["lap_count"], s["avg_lap_s"], s["median_lap_s"], s["p25_lap_s"], s["p75_lap_s"], s["stddev_lap_s"], s["iqr_s"], s["consistency_score"])
    assert got == (4, 90.875, 90.75, 90.375, 91.25, 0.854, 0.875, 83.9)


def test_pace_boundary_inclusive(spark):
    b = _pace(spark, [("alder", 1, "1:20.000"), ("alder", 2, "1:20.000"), ("alder", 3, "2:00.000")])
    assert b.mart_lap_pace.count() == 3


def test_one_lap(spark):
    s = _pace(spark, [("alder", 1, "1:30.000")]).mart_lap_pace_summary.first()
    assert (s["stddev_lap_s"], s["iqr_s"], s["consistency_score"]) == (None, 0.0, 100.0)


def test_race_time_gap_common_laps(spark):
    laps = [("alder", 1, "1:30.000"), ("alder", 2, "1:31.000"), ("alder", 3, "1:32.000"),
            ("birch", 1, "1:30.500"), ("birch", 2, "1:31.500")]
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)])]
    b = _pace(spark, laps, res)
    r = serving.race_time_gap(b.mart_lap_pace, b.mart_race_h2h).first()
    assert (r["d1_total_time"], r["d2_total_time"], r["time_gap_s"], r["faster_driver"]) == (181.0, 182.0, 1.0, "ZED")


def test_teammate_pace_delta_over_shared_laps(spark):
    laps = [("alder", 1, "1:30.000"), ("alder", 2, "1:31.000"), ("alder", 3, "1:35.000"), ("alder", 4, "1:30.000"),
            ("birch", 1, "1:30.500"), ("birch", 2, "1:31.200"), ("birch", 3, "1:34.000")]
    shared_code = fb.driver("birch", "ZED", "Ann", "Birch")
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(shared_code, NORTH, 2, 2)])]
    gaps = serving.teammate_pace_delta(_pace(spark, laps, res).mart_lap_pace)
    assert collect(gaps, "driver_1_id", "driver_2_id", "shared_laps", "median_gap_s", "faster_driver_id") == [
        ("alder", "birch", 3, 0.2, "alder")
    ]


def test_pairing_form_trend_skips_rounds_apart(spark):
    ahead, behind = (1, 2), (2, 1)
    rounds = {1: ahead, 2: (None, None), 3: behind, 5: ahead, 6: behind, 7: behind}
    res = [results_row(r, [fb.result(ALDER, NORTH, 1, a), fb.result(BIRCH, NORTH, 2, b)]) for r, (a, b) in rounds.items()]
    res.append(results_row(4, [fb.result(ALDER, NORTH, 1, 1)]))
    trend = serving.pairing_form_trend(Build(fb.tables(spark, calendar=cal(*range(1, 8)), results=res)).mart_race_h2h)
    assert collect(trend, "round", "rounds_in_window", "d1_win_share", "d2_win_share") == [
        (1, 1, 1.0, 0.0), (2, 2, 0.5, 0.0), (3, 3, 1 / 3, 1 / 3), (5, 4, 0.5, 0.25), (6, 5, 0.4, 0.4), (7, 5, 0.2, 0.6)
    ]


def test_sparse_season_and_qualifying_only(spark):
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)])]
    q = [quali_row(1, [fb.qualifying(ALDER, NORTH, "1:21.000"), fb.qualifying(BIRCH, NORTH, "1:21.100")]),
         quali_row(2, [fb.qualifying(ALDER, NORTH, "1:21.000"), fb.qualifying(CEDAR, NORTH, "1:21.100")])]
    b = Build(fb.tables(spark, calendar=cal(1, 2), results=res, qualifying=q))
    rows = b.mart_season_summary.collect()
    assert len(rows) == 1
    s = rows[0]
    assert (s["d1_avg_pit"], s["d1_sprint_wins"], s["sprint_rounds"]) == (0.0, 0, 0)
    assert (s["pit_verdict"], s["sprint_race_verdict"], s["sprint_quali_verdict"]) == ("TIE", "TIE", "TIE")
    assert b.mart_qualifying_h2h.count() == 2


def test_odd_durations_are_null_and_counted(spark):
    laps = [("alder", 1, "59.123"), ("alder", 2, "1:23.4"), ("alder", 3, "1:02:03.456"), ("alder", 4, "1:23.456"), ("alder", 5, None)]
    b = _pace(spark, laps)
    got = dict(collect(b.stg_laps, "lap_number", "lap_time_s"))
    assert got == {1: None, 2: None, 3: None, 4: 83.456, 5: None}
    fails = quality.duration_parse_failures(b.current("qualifying"), b.merged_laps, b.current("pitstops")).collect()
    assert [(r["feed"], r["bad_values"]) for r in fails] == [("laps", 3)]


def test_current_round(spark):
    races = [fb.calendar_race(2030, 1, "2030-03-10"), fb.calendar_race(2030, 2, "2030-03-24")]
    b = Build(fb.tables(spark, calendar=[fb.row(2030, 0, fb.calendar_body(2030, races), "schedule")]))
    reqs = spark.createDataFrame(
        [(i, fb.SERIES, dt.date(2030, 3, d)) for i, d in enumerate((7, 8, 17, 22))],
        "request_id bigint, series_id string, as_of date",
    )
    got = dict(collect(requests.current_round(reqs, b.stg_schedule), "request_id", "round"))
    assert got == {1: 1, 2: 1, 3: 2}


def test_missing_schedule_keeps_row(spark):
    res = [results_row(5, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)])]
    r = Build(fb.tables(spark, calendar=cal(1), results=res)).mart_race_h2h.first()
    assert r["round_label"] is None and r["race_winner_code"] == "ZED"


def test_rename_gives_two_dimension_rows(spark):
    renamed = fb.driver("alder", "ZED", "Sam", "Alder ")
    q = [quali_row(1, [fb.qualifying(ALDER, NORTH, "1:21.000")]), quali_row(2, [fb.qualifying(renamed, NORTH, "1:21.000")])]
    b = Build(fb.tables(spark, calendar=cal(1, 2), qualifying=q))
    assert b.dim_drivers.count() == 2
    dupes = quality.duplicate_keys(b.dim_drivers, "dim_drivers", ("driver_id",)).collect()
    assert [(d["key_value"], d["n"]) for d in dupes] == [("alder", 2)]


@pytest.mark.parametrize("label,expected", [(5, "R05 Testville"), (105, "R10 Testville")])
def test_round_label(spark, label, expected):
    races = [fb.calendar_race(2030, label, "2030-03-10")]
    b = Build(fb.tables(spark, calendar=[fb.row(2030, 0, fb.calendar_body(2030, races), "schedule")]))
    assert b.dim_races.first()["round_label"] == expected


def test_first_listed_record_wins(spark):
    recs = [fb.result(ALDER, NORTH, 1, 1), fb.result(ALDER, NORTH, 9, 9), fb.result(BIRCH, NORTH, 2, 2)]
    b = Build(fb.tables(spark, calendar=cal(1), results=[results_row(1, recs)]))
    assert collect(b.stg_results, "driver_id", "grid") == [("alder", 1), ("birch", 2)]


def test_latest_usable_response_wins(spark):
    later = fb.T0 + dt.timedelta(days=2)
    res = [
        results_row(1, [fb.result(ALDER, NORTH, 1, 1), fb.result(BIRCH, NORTH, 2, 2)]),
        results_row(1, [fb.result(ALDER, NORTH, 1, 2, status="Disqualified"), fb.result(BIRCH, NORTH, 2, 1)], later),
        results_row(1, [], later + dt.timedelta(days=1)),
        fb.row(2030, 1, '{"MRData": {"RaceTable": ', "results", later + dt.timedelta(days=2)),
    ]
    b = Build(fb.tables(spark, calendar=cal(1), results=res))
    r = b.mart_race_h2h.first()
    assert r["race_winner_code"] == "ABE" and r["driver_1_dnf_category"] == "other"
