"""Hand-worked cases for the season reviews. All inputs are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import reviews
from pitwall.operators.dimensions import driver_registry
from pitwall.plans.build import Build
from tests import feeds_builder as fb
from tests.test_golden import ALDER, BIRCH, NORTH, cal, collect, results_row


def test_dnf_costs_the_points_of_the_running_position(spark):
    res = [results_row(1, [fb.result(ALDER, NORTH, 1, 1, "15"), fb.result(BIRCH, NORTH, 2, 2, "0", status="Engine")])]
    b = Build(fb.tables(spark, results=res))
    stopped = b.stg_results.selectExpr("*", "if(status = 'Engine', 'mechanical', 'finished') AS dnf_category")
    laps = spark.createDataFrame(
        [(fb.SERIES, 2030, 1, 1, "birch", 4), (fb.SERIES, 2030, 1, 2, "birch", 1), (fb.SERIES, 2030, 1, 3, "birch", None)],
        "series_id string, season int, round int, lap_number int, driver_id string, position int",
    )
    columns = ("driver_id", "running_position", "projected_points", "points_lost", "season_points_lost")
    assert collect(reviews.dnf_points_cost(stopped, laps), *columns) == [("birch", 1, 15.0, 15.0, 15.0)]
    assert collect(reviews.dnf_points_cost(stopped, laps.limit(0)), *columns) == [("birch", None, None, None, 0.0)]


def test_stints_leave_out_pit_laps(spark):
    times = {1: 99.0, 2: 90.0, 3: 90.2, 4: 90.4, 5: 99.0, 6: 99.0, 7: 91.0}
    laps = spark.createDataFrame(
        [("s", 2030, 1, "alder", None, "north", lap, t) for lap, t in times.items()],
        "series_id string, season int, round int, driver_id string, driver_code string, constructor_id string, lap_number int, lap_time_s double",
    )
    stops = spark.createDataFrame([("s", 2030, 1, "alder", 5), ("s", 2030, 1, "alder", None)], "series_id string, season int, round int, driver_id string, lap_number int")
    columns = ("stint_number", "lap_count", "first_lap", "last_lap", "mean_lap_s", "fade_s_per_lap")
    assert collect(reviews.stint_pace(laps, stops), *columns) == [(1, 3, 2, 4, 90.2, 0.2), (2, 1, 7, 7, 91.0, None)]
    assert [r.stint_number for r in reviews.stint_pace(laps, stops.limit(0)).collect()] == [1]


def test_points_that_do_not_add_up_are_reported(spark):
    weekend = "series_id string, season int, round int, driver_id string"
    results = spark.createDataFrame([("s", 2030, 1, "a", 10.0), ("s", 2030, 3, "a", None), ("s", 2030, 1, "b", 5.0)], f"{weekend}, points double")
    sprints = spark.createDataFrame([("s", 2030, 2, "a", 2.5)], results.schema)
    published = [(1, "a", 10.0), (2, "a", 12.5), (3, "a", 11.0), (1, "b", None), (1, "c", 0.0)]
    standings = spark.createDataFrame([("s", 2030, *row) for row in published], f"{weekend}, cumulative_points double")
    report = reviews.points_reconciliation(standings, results, sprints)
    assert {tuple(r)[2:] for r in report.collect()} == {(3, "a", 11.0, 12.5, -1.5), (1, "b", None, 5.0, None)}


def test_reloads_list_missing_and_partial_feeds(spark):
    tables = fb.tables(spark, calendar=cal(1, 2), results=[results_row(1, [fb.result(ALDER, NORTH, 1, 1)])])
    pages = [(fb.SERIES, 2030, 1, offset) for offset in (0, 200, 200)]
    laps = spark.createDataFrame(pages, "series_id string, season int, round int, page_offset int")
    due = reviews.plan_reloads(Build(tables).stg_schedule, {"results": tables["race_result_feed"]}, laps, dt.date(2030, 3, 12))
    assert collect(due, "round", "feed", "gap") == [(1, "laps", "partial")]
    due = reviews.plan_reloads(Build(tables).stg_schedule, {"results": tables["race_result_feed"]}, laps, dt.date(2031, 1, 1))
    assert collect(due, "round", "feed", "gap") == [(1, "laps", "partial"), (2, "laps", "missing"), (2, "results", "missing")]


def test_ratings_link_drivers_through_shared_teammates(spark):
    rows = [("s", "a", "b", -100, True), ("s", "a", "b", -300, True), ("s", "b", "c", -100, True), ("s", "x", "y", 50, True), ("s", "a", "x", None, False)]
    pairs = spark.createDataFrame(rows, "series_id string, driver_1_id string, driver_2_id string, gap_ms int, both_set_time boolean")
    ratings = {r.driver_id: (r.group_driver_id, r.comparisons, r.rating_ms) for r in reviews.driver_ratings(pairs).collect()}
    wanted = {"a": ("a", 2, -500 / 3), "b": ("a", 3, 100 / 3), "c": ("a", 1, 400 / 3), "x": ("x", 1, 25), "y": ("x", 1, -25)}
    assert ratings == {name: (group, n, pytest.approx(value)) for name, (group, n, value) in wanted.items()}
    assert reviews.driver_ratings(pairs.limit(0)).isEmpty()


def test_one_name_and_code_per_driver(spark):
    """Names are made up for the test."""
    seen = [("zoe", "HAL", "Zoë Halberg")] * 4 + [("zoe", "ZOE", "Zoë Halberg ")] * 2 + [("zoe", None, "Zoe Halberg")]
    seen += [("tie", "B", "b b"), ("tie", "A", "a a "), ("none", None, None), (None, "X", "x x")]
    rows = spark.createDataFrame(seen, "driver_id string, driver_code string, driver_name string")
    one, other = rows.where("driver_code <=> 'HAL'"), rows.where("NOT driver_code <=> 'HAL'")
    found = {r.driver_id: tuple(r)[1:] for r in driver_registry(one, other).collect()}
    assert found["zoe"] == ("Zoë Halberg", "HAL", ["Zoe Halberg", "Zoë Halberg "])
    assert found["tie"] == ("a a", "A", ["a a ", "b b"]) and found["none"] == (None, None, []) and len(found) == 3
