"""Plan shape and whole-job properties over the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions import ntz_literal
from pitwall.functions.pairing import pair_within_group
from pitwall.operators import marts, quality, staging
from pitwall.plans import jobs, refresh
from pitwall.plans.build import BUILT_TABLES, MART_TABLES, Build
from pitwall.schemas import FEED_TABLE, LAP_TABLE, WEEKEND
from pitwall.sources import laps as lap_pages
from pitwall.sources.laps import flatten_lap_pages
from pitwall.sources.seed import InvalidLookup, load_status_seed
from pitwall.sources.tables import Tables
from tests.compare import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["mart_race_h2h", "mart_pit_stop_h2h", "mart_lap_pace_summary", "mart_season_summary", "race_time_gap",
     "race_h2h_cumulative", "points_final", "narrative_prompts", "pace_consistency_stats", "quali_coverage"],
)
def test_no_cartesian_products_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_laps_are_dealt_out_once(spark, scratch):
    """Without broadcasts, laps, results and races are each shuffled by weekend, and the statistics need no more."""
    weekend = "series_id string, season int, round int"
    kinds = (
        f"{weekend}, lap_number int, driver_id string, position int, lap_time_s double",
        f"{weekend}, driver_id string, driver_code string, constructor_id string, constructor_name string",
        f"{weekend}, round_label string, locality string",
    )
    for i, kind in enumerate(kinds):
        spark.createDataFrame([], kind).write.parquet(f"{scratch}/{i}")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        laps = marts.mart_lap_pace(*[spark.read.schema(kind).parquet(f"{scratch}/{i}") for i, kind in enumerate(kinds)])
        assert [_plan(df).count("Exchange ") for df in (laps, marts.mart_lap_pace_summary(laps))] == [3, 3]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_more_laps_are_dealt_out_to_more_tasks(spark, monkeypatch):
    """However well laps compress, a task gets only as many as it can sort in memory."""
    monkeypatch.setattr(lap_pages, "LAPS_PER_TASK", 50, raising=False)
    day = dt.datetime(2024, 1, 1)
    pages = [("s", 2024, lap % 100, "c", 0, day, lap, "d", 1, "1:20.000") for lap in range(1000)]
    merged = flatten_lap_pages(spark.createDataFrame(pages, LAP_TABLE))
    assert merged.rdd.getNumPartitions() == 20 and merged.count() == 1000


def test_merged_laps_are_not_dealt_out_again(spark, scratch):
    """From landed pages to pace statistics, laps go through one shuffle and one sort; results and races bring the other shuffles."""
    weekend = "series_id string, season int, round int"
    spark.createDataFrame([], LAP_TABLE).write.parquet(f"{scratch}/pages")
    spark.createDataFrame([], f"{weekend}, driver_id string, driver_code string, constructor_id string, constructor_name string").write.parquet(f"{scratch}/results")
    spark.createDataFrame([], f"{weekend}, round_label string, locality string").write.parquet(f"{scratch}/races")
    pages, results, races = (spark.read.parquet(f"{scratch}/{name}") for name in ("pages", "results", "races"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pace = marts.mart_lap_pace(staging.stg_laps(flatten_lap_pages(pages)), results, races)
        plan = _plan(marts.mart_lap_pace_summary(pace))
        assert (plan.count("Exchange "), plan.count("Sort ")) == (3, 3)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_teammates_pair_without_a_join(spark):
    """Rows of one weekend that lie together are paired where they are."""
    rows = [("s", 2030, 1, team, driver) for team, driver in (("n", "b"), ("n", "a"), ("n", "c"), ("n", None), ("t", "d"), (None, "e"), (None, "f"))]
    together = spark.createDataFrame(rows, "series_id string, season int, round int, team string, driver_id string").repartition(4, *WEEKEND)
    pairs = pair_within_group(together, [*WEEKEND, "team"], ["driver_id"])
    assert sorted((r.team, r.d1.driver_id, r.d2.driver_id) for r in pairs.collect()) == [("n", "a", "b"), ("n", "a", "c"), ("n", "b", "c")]
    plan = _plan(pairs)
    assert "Join" not in plan and plan.split("Initial Plan")[-1].count("Exchange ") == 1


def test_windows_are_partitioned(spark, data_root):
    plan = _plan(jobs.race_h2h_cumulative(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = Tables(spark, folder)
    shuffled = base.map_feeds(lambda df: df.repartition(7))
    a = spark_rows(Build(base).mart_season_summary)
    b = spark_rows(Build(shuffled).mart_season_summary)
    assert a == b


def test_laws_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stats = jobs.race_stats(spark, folder)
    cum = jobs.race_h2h_cumulative(spark, folder)
    last = cum.groupBy("series_id", "season", "constructor_id", "driver_1_code", "driver_2_code", "driver_order").agg(
        F.max("cumulative_wins").alias("w")
    )
    joined = stats.join(last.where("driver_order = 1"), ["series_id", "season", "constructor_id", "driver_1_code", "driver_2_code"])
    assert joined.where(F.col("w") != F.col("d1_race_wins")).count() == 0
    rel = jobs.reliability_stats(spark, folder)
    assert rel.where((F.col("d1_reliability_pct") < 0) | (F.col("d1_reliability_pct") > 100)).count() == 0
    pace = jobs.mart_lap_pace_summary(spark, folder)
    assert pace.where((F.col("consistency_score") < 0) | (F.col("consistency_score") > 100)).count() == 0


def test_incremental_refresh_equals_full_rebuild(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.001")
    cutoff = refresh.latest_fetch(tables) - dt.timedelta(days=60)
    marts_root = f"{scratch}/marts"
    earlier = tables.map_feeds(lambda df: df.where(F.col("fetched_at") <= ntz_literal(cutoff)))
    refresh.write_marts(refresh.build_marts(earlier), marts_root)
    touched = refresh.incremental_mart_refresh(tables, cutoff, marts_root).collect()
    assert touched
    full = refresh.build_marts(tables)
    for name, df in full.items():
        stored = spark.read.parquet(f"{marts_root}/{name}").select(*df.columns)
        assert spark_rows(stored) == spark_rows(df), name


def test_pace_statistics_take_laps_where_the_pace_mart_left_them(spark, data_root, scratch, monkeypatch):
    """Rebuilding marts merges laps once; both pace marts read the kept result, and its summary shuffles nothing."""
    plans, write = {}, refresh.landing.rewrite_partitions

    def noted(df, path, columns):
        plans[path.rsplit("/", 1)[-1]] = _plan(df)
        write(df, path, columns)

    monkeypatch.setattr(refresh.landing, "rewrite_partitions", noted)
    refresh.rebuild_marts(Tables(spark, f"{data_root}/sf0.001"), scratch)
    for name in ("mart_lap_pace", "mart_lap_pace_summary"):
        above, kept, _ = plans[name].partition("InMemoryTableScan")
        assert kept and "Exchange" not in above, name
    pace = Build(Tables(spark, f"{data_root}/sf0.001")).mart_lap_pace_summary
    assert "InMemoryTableScan" not in _plan(pace)


def test_rows_of_untouched_seasons_are_dropped_where_they_are_read(spark, data_root, scratch, monkeypatch):
    tables, narrowed = Tables(spark, f"{data_root}/sf0.001"), []
    monkeypatch.setattr(refresh, "rebuild_marts", lambda inputs, *_: narrowed.append(inputs))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        refresh.incremental_mart_refresh(tables, refresh.latest_fetch(tables) - dt.timedelta(days=60), scratch)
        assert "hashpartitioning" not in _plan(narrowed[0]["lap_timings"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_build_keeps_laps_only_while_it_runs(spark, data_root, scratch, monkeypatch):
    plans, write = {}, refresh.write_table

    def noted(df, path, name=None):
        plans[path.rsplit("/", 1)[-1]] = _plan(df)
        return write(df, path, name)

    monkeypatch.setattr(refresh, "write_table", noted)
    build = Build(Tables(spark, f"{data_root}/sf0.001"))
    built = refresh.materialise_layers(spark, build, scratch)
    above, kept, _ = plans["mart_lap_pace_summary"].partition("InMemoryTableScan")
    assert kept and "Exchange" not in above
    assert build.mart_lap_pace is built["mart_lap_pace"] and "InMemoryTableScan" not in _plan(build.mart_lap_pace)


def _distinct_drivers(tables: Tables) -> dict:
    """Built tables of the sample, with one row per driver id, as clean input has."""
    built = {name: Build(tables).table(name) for name in BUILT_TABLES}
    return {**built, "dim_drivers": built["dim_drivers"].dropDuplicates(["driver_id"])}


def test_failed_checks_leave_the_published_version(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.001")
    clean = refresh.materialise(spark, _distinct_drivers(tables), f"{scratch}/first")
    assert refresh.check_and_publish(spark, tables, clean, scratch, f"{scratch}/first")
    for name in MART_TABLES:
        assert spark_rows(refresh.read_published(spark, scratch, name).select(*clean[name].columns)) == spark_rows(clean[name])
    repeated = {**clean, "dim_drivers": clean["dim_drivers"].unionByName(clean["dim_drivers"])}
    assert not refresh.check_and_publish(spark, tables, repeated, scratch, f"{scratch}/second")
    assert refresh.read_published(spark, scratch, "dim_drivers").count() == clean["dim_drivers"].count()


def test_seasons_without_rows_are_emptied(spark, scratch):
    kind = "series_id string, season int, points int"
    before = spark.createDataFrame([("a", 2030, 1), ("a", 2031, 2), ("b", 2030, 3)], kind)
    refresh.write_marts({"mart": before}, scratch)
    touched = spark.createDataFrame([("a", 2030), ("a", 2031)], "series_id string, season int")
    refresh.write_marts({"mart": spark.createDataFrame([("a", 2031, 5)], kind)}, scratch, touched)
    stored = spark.read.schema(kind).parquet(f"{scratch}/mart").select("series_id", "season", "points")
    assert spark_rows(stored) == [("a", 2031, 5), ("b", 2030, 3)]


@pytest.mark.parametrize("rows", [[(None, "other")], [("Finished", "finished")] * 2, [("Engine", "broken")]])
def test_invalid_status_lookup_is_rejected(spark, rows):
    with pytest.raises(InvalidLookup):
        load_status_seed(spark.createDataFrame(rows, "status string, category string"))


def test_nulls_are_counted_while_writing(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.001")
    build, counts = Build(tables), {}
    missing = F.when(F.col("round") > 3, F.col("driver_id")).alias("driver_id")
    build.use(stg_qualifying=build.stg_qualifying.withColumn("driver_id", missing))
    built = refresh.materialise_layers(spark, build, scratch, counts=counts)
    dimensions = {name: built[name] for name in quality.UNIQUE_CHECKS}
    counted, read = quality.run_data_checks(dimensions, counts), quality.run_data_checks(built)
    assert spark_rows(counted) == spark_rows(read)
    assert counted.where("check_name = 'not_null:stg_qualifying.driver_id' AND failures > 0").count() == 1
    assert {name: df.count() for name, df in built.items()} == {name: counts[name]["rows"] for name in built}


def test_more_series_do_not_make_more_files(spark, scratch):
    """Files follow the amount of data: many small series share those of a season, in order."""
    seasons = [(f"series-{n:03}", season) for n in range(100) for season in (2030, 2031)]
    rows = spark.createDataFrame(seasons, "series_id string, season int").repartition(7)
    assert refresh.write_table(rows, f"{scratch}/mart_example")["rows"] == 200
    written = spark.read.parquet(f"{scratch}/mart_example")
    assert len(written.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    found = written.select(F.input_file_name().alias("file"), "series_id", "season").collect()
    assert sorted((r.series_id, r.season) for r in found) == seasons
    for file in {r.file for r in found}:
        series = [r.series_id for r in found if r.file == file]
        assert "/season=203" in file and series == sorted(series)


def test_raw_responses_of_a_season_share_files(spark, scratch):
    body = '{"MRData": {"RaceTable": {"Races": [{"Results": [{}]}]}}}'
    day = dt.datetime(2030, 1, 1)
    landed = spark.createDataFrame([(f"series-{n:03}", 2030, 1, day, "f", body) for n in range(50)], FEED_TABLE)
    assert refresh.landing.land_batch({"race_result_feed": landed}, f"{scratch}/raw") == 50
    stored = refresh.landing.read_raw(spark, f"{scratch}/raw")
    assert stored.count() == 50 and len(stored.inputFiles()) == 1
