"""Recap cache cycle: stale detection, generation failures, upsert and rerun.
Recap texts and hashes here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators import narratives as nar
from pitwall.plans.build import Build
from tests import feeds_builder as fb

NORTH, SOUTH = fb.team("north"), fb.team("south")
A, B = fb.driver("alder", "ZED"), fb.driver("birch", "ABE")
C, D = fb.driver("cedar", "CED"), fb.driver("dune", "DUN")
RUN = dt.datetime(2031, 1, 1)


def _build(spark, cache=()):
    res = [fb.row(2030, 1, fb.race_body(2030, 1, "Results", [
        fb.result(A, NORTH, 1, 1), fb.result(B, NORTH, 2, 2), fb.result(C, SOUTH, 3, 3), fb.result(D, SOUTH, 4, 4),
    ]), "results")]
    cal = [fb.row(2030, 0, fb.calendar_body(2030, [fb.calendar_race(2030, 1, "2030-03-10")]), "schedule")]
    return Build(fb.tables(spark, calendar=cal, results=res, cache=cache))


def _prompts(b):
    pairs = nar.narrative_pairings(b.mart_season_summary)
    ctx = nar.narrative_context(
        pairs, b.mart_season_summary, b.mart_qualifying_h2h, b.mart_race_h2h, b.mart_sprint_h2h,
        nar.points_final(b.mart_points_trajectory, pairs), nar.pace_averages(b.mart_lap_pace_summary, pairs),
    )
    return nar.narrative_prompts(ctx, 2031)


def test_hash_is_stable_and_sensitive(spark):
    p1 = {r["constructor_id"]: r["prompt_hash"] for r in _prompts(_build(spark)).collect()}
    p2 = {r["constructor_id"]: r["prompt_hash"] for r in _prompts(_build(spark)).repartition(3).collect()}
    assert p1 == p2 and len(p1) == 2 and all(len(h) == 64 for h in p1.values())


def test_cycle_generate_fail_upsert_rerun(spark):
    b = _build(spark)
    prompts = _prompts(b).cache()
    hashes = {r["constructor_id"]: r["prompt_hash"] for r in prompts.collect()}
    cache_rows = [
        (fb.SERIES, 2030, "north", "ZED", "ABE", "<p>old north</p>", "m0", "0" * 64, dt.datetime(2030, 6, 1)),
        (fb.SERIES, 2030, "south", "CED", "DUN", "<p>old south</p>", "m0", hashes["south"], dt.datetime(2030, 6, 1)),
    ]
    cache = spark.createDataFrame(cache_rows, fb.CACHE_SCHEMA)
    stale = nar.stale_narratives(prompts, cache)
    assert [(r["constructor_id"], r["reason"]) for r in stale.collect()] == [("north", "changed")]

    def failing(prompt):
        raise RuntimeError("service unavailable")

    failed = nar.generate_narratives(nar.prompts_for(stale, prompts), failing).cache()
    assert [r["outcome"] for r in failed.collect()] == ["failed"]
    kept = nar.upsert_narratives(cache, failed, RUN)
    assert sorted(r["narrative_text"] for r in kept.collect()) == ["<p>old north</p>", "<p>old south</p>"]
    report = nar.narrative_run_report(prompts, stale, failed).first()
    assert (report["pairings"], report["generated"], report["cached"], report["failed"]) == (2, 0, 1, 1)

    ok = nar.generate_narratives(nar.prompts_for(stale, prompts)).cache()
    new_cache = nar.upsert_narratives(cache, ok, RUN).cache()
    north = new_cache.where(F.col("constructor_id") == "north").collect()
    assert len(north) == 1 and north[0]["prompt_hash"] == hashes["north"] and north[0]["generated_at"] == RUN
    again = nar.upsert_narratives(new_cache, ok, RUN)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new_cache.collect()))
    assert nar.stale_narratives(prompts, new_cache).count() == 0
    forced = nar.stale_narratives(prompts, new_cache, force=True)
    assert {r["reason"] for r in forced.collect()} == {"forced"}


def test_swapped_codes_do_not_match(spark):
    b = _build(spark)
    prompts = _prompts(b)
    h = {r["constructor_id"]: r["prompt_hash"] for r in prompts.collect()}
    cache = spark.createDataFrame(
        [(fb.SERIES, 2030, "north", "ABE", "ZED", "<p>x</p>", "m0", h["north"], dt.datetime(2030, 6, 1))], fb.CACHE_SCHEMA
    )
    got = {r["constructor_id"]: r["reason"] for r in nar.stale_narratives(prompts, cache).collect()}
    assert got == {"north": "missing", "south": "missing"}


def test_missing_code_is_cached_after_one_run(spark):
    prompts = _prompts(_build(spark)).withColumn("driver_1_code", F.lit(None).cast("string")).cache()
    cache = spark.createDataFrame([], fb.CACHE_SCHEMA)
    written = nar.generate_narratives(nar.prompts_for(nar.stale_narratives(prompts, cache), prompts)).cache()
    first = nar.upsert_narratives(cache, written, RUN).cache()
    assert first.count() == 2 and nar.stale_narratives(prompts, first).count() == 0
    again = nar.upsert_narratives(first, written, RUN)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))


def test_a_killed_task_generates_nothing_twice(spark, scratch):
    prompts = _prompts(_build(spark))
    rows = [(r.series_id, r.season, r.constructor_id, str(i), "x", f"{i:064d}", f"prompt {i}") for r in prompts.collect()[:1] for i in range(8)]
    stale = spark.createDataFrame(rows, "series_id string, season int, constructor_id string, driver_1_code string, driver_2_code string, prompt_hash string, prompt string").coalesce(1)

    def generator(prompt):
        if prompt == "prompt 5" and not os.path.exists(f"{scratch}/killed"):
            open(f"{scratch}/killed", "w").close()
            os._exit(1)
        with open(f"{scratch}/calls", "a") as calls:
            calls.write(f"{prompt}\n")
        if prompt == "prompt 2":
            raise RuntimeError("no answer")
        return prompt.upper()

    def run():
        return nar.generate_narratives(stale, generator, outcomes=f"{scratch}/outcomes").collect()

    with pytest.raises(Exception, match="[Ww]orker"):
        run()
    found = run()
    assert sorted(open(f"{scratch}/calls").read().split("\n")[:-1]) == [f"prompt {i}" for i in range(8)]
    assert [(r.narrative_text, r.outcome) for r in found] == [(None, "failed") if i == 2 else (f"PROMPT {i}", "generated") for i in range(8)]
