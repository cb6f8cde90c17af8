"""Publishing season by season. All results here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import serving
from pitwall.plans import published
from pitwall.plans.build import MART_TABLES
from tests import feeds_builder as fb
from tests.compare import spark_rows

NORTH = fb.team("north")
SEASONS = (2030, 2031)


def _tables(spark, points, names=("Alder",)):
    """Two seasons of one race; in 2031 a driver may appear under several family names."""
    calendar, races, qualifying = [], [], []
    for season in SEASONS:
        calendar.append(fb.row(season, 0, fb.calendar_body(season, [fb.calendar_race(season, 1, f"{season}-03-10")]), "schedule"))
        pair = fb.driver("alder", "ALD"), fb.driver("birch", "BIR")
        results = [fb.result(d, NORTH, i, i, points) for i, d in enumerate(pair, 1)]
        races.append(fb.row(season, 1, fb.race_body(season, 1, "Results", results), "results"))
        for rnd, name in enumerate(names if season == 2031 else names[:1], 1):
            times = [fb.qualifying(fb.driver("alder", "ALD", family=name), NORTH, "1:20.000"), fb.qualifying(pair[1], NORTH, "1:21.000")]
            qualifying.append(fb.row(season, rnd, fb.race_body(season, rnd, "QualifyingResults", times), "qualifying"))
    return fb.tables(spark, calendar=calendar, results=races, qualifying=qualifying)


def _verdicts(df):
    return sorted((r.season, r.failed_checks, r.published) for r in df.collect())


def _points(marts):
    return sorted((r.season, r.driver_1_points) for r in marts.table("mart_race_h2h").collect())


def test_a_bad_season_keeps_its_earlier_version(spark, scratch):
    good = published.publish_checked_seasons(spark, _tables(spark, 10), scratch)
    assert _verdicts(good) == [(2030, 0, True), (2031, 0, True)]
    before = published.PublishedMarts(spark, scratch)
    bad = published.publish_checked_seasons(spark, _tables(spark, 20, ("Alder", "Álder")), scratch)
    assert _verdicts(bad) == [(2030, 0, True), (2031, 1, False)]
    after = published.PublishedMarts(spark, scratch)
    assert _points(before) == [(2030, 10), (2031, 10)] and _points(after) == [(2030, 20), (2031, 10)]
    for name in MART_TABLES:
        earlier, later = (spark_rows(m.table(name).where("season = 2031")) for m in (before, after))
        assert earlier == later, name
    failures = spark.read.parquet(f"{scratch}/runs/*/_failures").collect()
    assert [(r.season, r.check_name, r.failures) for r in failures] == [(2031, "unique:dim_drivers.driver_id", 1)]


def test_a_repeated_status_holds_back_every_season(spark, scratch):
    tables = _tables(spark, 10).with_frames(status_lookup=spark.createDataFrame([("Finished", "finished")] * 2, fb.STATUS_SCHEMA))
    assert _verdicts(published.publish_checked_seasons(spark, tables, scratch)) == [(2030, 1, False), (2031, 1, False)]
    with pytest.raises(LookupError):
        published.PublishedMarts(spark, scratch).table("mart_race_h2h")


def test_a_chosen_pairing_reads_one_season(spark, scratch):
    published.publish_marts(spark, _tables(spark, 10, ("Alder", "Álder")), scratch)
    everything = published.PublishedMarts(spark, scratch)
    assert everything.seasons.count() == 2
    marts = published.PublishedMarts(spark, scratch, fb.SERIES, 2030)
    pairing = (fb.SERIES, 2030, "north", "ALD", "BIR")
    found = serving.race_stats(marts.table("mart_race_h2h"), pairing)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = found._jdf.queryExecution().explainString(mode).splitlines()
    filters = [line for line in plan if line.startswith("PartitionFilters")]
    assert filters and all("= 2030)" in f for f in filters)
    pushed = [line for line in plan if line.startswith("PushedFilters")]
    assert len(pushed) == len(filters) and all(f"EqualTo(series_id,{fb.SERIES})" in f for f in pushed)
    assert spark_rows(found) == spark_rows(serving.race_stats(everything.table("mart_race_h2h")).where(F.col("season") == 2030))
