"""Named jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, reads the landed tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame. Jobs whose work
includes writing (landing, publishing, cache versions) write below a fresh folder of
the shared root (``pitwall.session.run_folder``) and return what they wrote, read
back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import ntz_literal
from pitwall.operators import narratives as nar
from pitwall.operators import dimensions, quality, reviews, serving
from pitwall.operators import marts as mart_ops
from pitwall.plans import published, refresh
from pitwall.plans.build import BUILT_TABLES, MART_TABLES, Build
from pitwall.schemas import SEASON, WEEKEND
from pitwall.session import run_folder
from pitwall.sources import feeds, landing, lap_store, requests, seed, sessions
from pitwall.sources.tables import FEED_TABLES, Tables, table_path
from pitwall.streaming.landing_stream import start_stream_landing
from pitwall.streaming.lap_stream import start_lap_stream


def _build(spark: SparkSession, data_dir: str) -> Build:
    return Build(Tables(spark, data_dir))


# ---- landing and sources ---------------------------------------------------------


def land_current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every feed's current response per weekend into a raw table partitioned by
    feed and season (malformed responses quarantined); returns the raw table."""
    tables = Tables(spark, data_dir)
    root = run_folder(spark, "land")
    landing.land_batch({t: tables[t] for t in FEED_TABLES}, f"{root}/raw", quarantine_path=f"{root}/quarantine")
    return landing.read_raw(spark, f"{root}/raw")


def malformed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that are not JSON or lack the record path, written to their
    own quarantine table; returns that table."""
    out = feeds.malformed_responses(Tables(spark, data_dir))
    path = f"{run_folder(spark, 'quarantine')}/malformed"
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def flatten_lap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = _build(spark, data_dir).merged_laps
    return merged.drop("fetched_at")


def load_status_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the status lookup and write it; returns the written table."""
    valid = seed.load_status_seed(Tables(spark, data_dir)["status_lookup"])
    path = f"{run_folder(spark, 'seed')}/status_lookup"
    valid.write.mode("overwrite").parquet(path)
    return spark.read.schema(valid.schema).parquet(path)


def current_round(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return requests.current_round(b.tables["load_requests"], b.stg_schedule)


def backfill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    loaded = feeds.usable_weekends(tables["race_result_feed"], feeds.FEEDS["results"])
    return requests.backfill_rounds(tables["load_requests"], loaded)


def number_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.number_sessions(Tables(spark, data_dir)["timing_sessions"])


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing stream over the feed tables until caught up; returns the raw
    table it maintains."""
    root = run_folder(spark, "stream")
    # A file stream watches a folder or glob; the bracket glob matches exactly one file.
    sources = {t: table_path(data_dir, t)[:-1] + "[t]" for t in FEED_TABLES}
    query = start_stream_landing(
        spark,
        sources,
        raw_path=f"{root}/raw",
        checkpoint_path=f"{root}/checkpoint",
        quarantine_path=f"{root}/quarantine",
        available_now=True,
    )
    query.awaitTermination()
    return landing.read_raw(spark, f"{root}/raw")


def stream_land_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lap stream until caught up; returns the lap store it maintains."""
    root = run_folder(spark, "laps")
    source = table_path(data_dir, "lap_timings")[:-1] + "[t]"
    start_lap_stream(spark, source, f"{root}/laps", f"{root}/checkpoint").awaitTermination()
    return lap_store.read_laps(spark, f"{root}/laps")


# ---- staging, dimensions, marts --------------------------------------------------


def stg_schedule(spark, data_dir):
    return _build(spark, data_dir).stg_schedule


def stg_qualifying(spark, data_dir):
    return _build(spark, data_dir).stg_qualifying


def stg_results(spark, data_dir):
    return _build(spark, data_dir).stg_results


def stg_sprint_results(spark, data_dir):
    return _build(spark, data_dir).stg_sprint_results


def stg_driver_standings(spark, data_dir):
    return _build(spark, data_dir).stg_driver_standings


def stg_laps(spark, data_dir):
    return _build(spark, data_dir).stg_laps


def stg_pit_stops(spark, data_dir):
    return _build(spark, data_dir).stg_pit_stops


def dim_drivers(spark, data_dir):
    return _build(spark, data_dir).dim_drivers


def driver_registry(spark, data_dir):
    b = _build(spark, data_dir)
    return dimensions.driver_registry(b.stg_qualifying, b.stg_results, b.stg_sprint_results, b.stg_driver_standings)


def dim_constructors(spark, data_dir):
    return _build(spark, data_dir).dim_constructors


def dim_races(spark, data_dir):
    return _build(spark, data_dir).dim_races


def dim_dnf_status(spark, data_dir):
    return _build(spark, data_dir).dim_dnf_status


def classify_status(spark, data_dir):
    return _build(spark, data_dir).classified_results.select(*WEEKEND, "driver_id", "status", "dnf_category")


def mart_qualifying_h2h(spark, data_dir):
    return _build(spark, data_dir).mart_qualifying_h2h


def mart_race_h2h(spark, data_dir):
    return _build(spark, data_dir).mart_race_h2h


def mart_sprint_h2h(spark, data_dir):
    return _build(spark, data_dir).mart_sprint_h2h


def mart_pit_stop_h2h(spark, data_dir):
    return _build(spark, data_dir).mart_pit_stop_h2h


def mart_points_trajectory(spark, data_dir):
    return _build(spark, data_dir).mart_points_trajectory


def mart_lap_pace(spark, data_dir):
    return _build(spark, data_dir).mart_lap_pace


def mart_lap_pace_summary(spark, data_dir):
    return _build(spark, data_dir).mart_lap_pace_summary


def mart_season_summary(spark, data_dir):
    return _build(spark, data_dir).mart_season_summary


def mart_season_narrative(spark, data_dir):
    return _build(spark, data_dir).mart_season_narrative


# ---- data checks -----------------------------------------------------------------


def _all_built(spark, data_dir) -> dict[str, DataFrame]:
    """Every built table as one lazy plan (Spark shares scans and exchanges between
    them), plus the stored recap cache."""
    b = _build(spark, data_dir)
    frames = {name: b.table(name) for name in BUILT_TABLES}
    frames["recap_cache"] = b.tables["recap_cache"]
    return frames


def check_not_null(spark, data_dir):
    return quality.check_not_null(_all_built(spark, data_dir))


def check_unique(spark, data_dir):
    return quality.check_unique(_all_built(spark, data_dir))


def run_data_checks(spark, data_dir):
    """All declared checks; the report is kept in a new shared folder."""
    path = f"{run_folder(spark, 'checks')}/report"
    quality.run_data_checks(_all_built(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def duration_parse_failures(spark, data_dir):
    b = _build(spark, data_dir)
    return quality.duration_parse_failures(b.current("qualifying"), b.merged_laps, b.current("pitstops"))


# ---- refreshes -------------------------------------------------------------------


def refresh_round_marts(spark, data_dir):
    return refresh.refresh_round_marts(spark, Tables(spark, data_dir), run_folder(spark, "refresh"))


INCREMENTAL_WINDOW_DAYS = 30


def incremental_mart_refresh(spark, data_dir):
    """Build the marts as they stood ``INCREMENTAL_WINDOW_DAYS`` before the latest
    landing, then bring them up to date by rebuilding only touched seasons; returns
    the touched series-seasons."""
    import datetime as dt

    tables = Tables(spark, data_dir)
    cutoff = refresh.latest_fetch(tables) - dt.timedelta(days=INCREMENTAL_WINDOW_DAYS)
    marts_root = f"{run_folder(spark, 'marts')}"
    earlier = tables.map_feeds(lambda df: df.where(F.col("fetched_at") <= ntz_literal(cutoff)))
    refresh.rebuild_marts(earlier, marts_root)
    return refresh.incremental_mart_refresh(tables, cutoff, marts_root)


def publish_checked_seasons(spark, data_dir):
    """Build all tables and publish the marts of every season that passes its checks."""
    return published.publish_checked_seasons(spark, Tables(spark, data_dir), run_folder(spark, "publish"))


def publish_marts(spark, data_dir):
    """Publish the marts whole and return what readers then find: seasons and rows of each."""
    root = run_folder(spark, "publish")
    published.publish_marts(spark, Tables(spark, data_dir), root)
    marts = published.PublishedMarts(spark, root)
    counts = [
        marts.table(name).agg(F.count_distinct(*SEASON).alias("seasons"), F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "*")
        for name in MART_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


# ---- recaps ----------------------------------------------------------------------


def _as_of_year(tables: Tables) -> int:
    """The year of the latest landing: seasons before it are complete."""
    return refresh.latest_fetch(tables).year


def _recap_inputs(spark, data_dir):
    b = _build(spark, data_dir)
    pairs = nar.narrative_pairings(b.mart_season_summary)
    return b, pairs


def narrative_pairings(spark, data_dir):
    return nar.narrative_pairings(_build(spark, data_dir).mart_season_summary)


def points_final(spark, data_dir):
    b, pairs = _recap_inputs(spark, data_dir)
    return nar.points_final(b.mart_points_trajectory, pairs)


def pace_averages(spark, data_dir):
    b, pairs = _recap_inputs(spark, data_dir)
    return nar.pace_averages(b.mart_lap_pace_summary, pairs)


def _prompts(b: Build, pairs: DataFrame) -> DataFrame:
    ctx = nar.narrative_context(
        pairs,
        b.mart_season_summary,
        b.mart_qualifying_h2h,
        b.mart_race_h2h,
        b.mart_sprint_h2h,
        nar.points_final(b.mart_points_trajectory, pairs),
        nar.pace_averages(b.mart_lap_pace_summary, pairs),
    )
    return nar.narrative_prompts(ctx, _as_of_year(b.tables))


def narrative_prompts(spark, data_dir):
    b, pairs = _recap_inputs(spark, data_dir)
    return _prompts(b, pairs)


def stale_narratives(spark, data_dir):
    b, pairs = _recap_inputs(spark, data_dir)
    return nar.stale_narratives(_prompts(b, pairs), b.tables["recap_cache"])


def _recap_run(spark, data_dir: str, folder: str):
    """Materialise a recap run's prompts, then the generator's outcomes, each once;
    later steps read the written files. The marts feeding the prompts stay one lazy
    plan (writing them first measured slower than sharing their lineage)."""
    b = _build(spark, data_dir)
    pairs = nar.narrative_pairings(b.mart_season_summary)
    prompts = refresh.materialise(spark, {"prompts": _prompts(b, pairs)}, folder)["prompts"]
    stale = nar.stale_narratives(prompts, b.tables["recap_cache"])
    generated = nar.generate_narratives(nar.prompts_for(stale, prompts), outcomes=f"{folder}/outcomes")
    path = f"{folder}/generated"
    generated.write.mode("overwrite").parquet(path)
    return b, prompts, stale, spark.read.schema(nar.GENERATED_SCHEMA).parquet(path)


def generate_narratives(spark, data_dir):
    """Recaps for stale pairings from the offline template writer, with outcomes."""
    _, _, _, generated = _recap_run(spark, data_dir, run_folder(spark, "recaps"))
    return generated


def upsert_narratives(spark, data_dir):
    """Upsert freshly generated recaps into the cache, written as a new version."""
    folder = run_folder(spark, "recaps")
    b, _, _, generated = _recap_run(spark, data_dir, folder)
    new_cache = nar.upsert_narratives(b.tables["recap_cache"], generated, refresh.latest_fetch(b.tables))
    path = f"{folder}/recap_cache"
    new_cache.write.mode("overwrite").parquet(path)
    return spark.read.schema(new_cache.schema).parquet(path)


def narrative_run_report(spark, data_dir):
    _, prompts, stale, generated = _recap_run(spark, data_dir, run_folder(spark, "recaps"))
    return nar.narrative_run_report(prompts, stale, generated)


def refresh_narratives(spark, data_dir):
    """The recap job: prompts for all pairings, generate stale ones once, write the
    cache as a new version, republish the narrative mart, keep the counts of the run
    beside it, report per pairing."""
    folder = run_folder(spark, "recaps")
    b, prompts, stale, generated = _recap_run(spark, data_dir, folder)
    new_cache = nar.upsert_narratives(b.tables["recap_cache"], generated, refresh.latest_fetch(b.tables))
    new_cache.write.mode("overwrite").parquet(f"{folder}/recap_cache")
    cache = spark.read.schema(new_cache.schema).parquet(f"{folder}/recap_cache")
    served = mart_ops.mart_season_narrative(cache)
    refresh.write_table(served, f"{folder}/mart_season_narrative")
    refresh.set_current(spark, folder, {"mart_season_narrative": f"{folder}/mart_season_narrative"})
    nar.narrative_run_report(prompts, stale, generated).write.parquet(f"{folder}/report")
    return nar.recap_outcomes(prompts, stale, generated)


def narrative(spark, data_dir):
    return nar.narrative(_build(spark, data_dir).mart_season_narrative)


# ---- serving ---------------------------------------------------------------------


def seasons(spark, data_dir):
    return serving.seasons(_build(spark, data_dir).mart_qualifying_h2h)


def constructors(spark, data_dir):
    return serving.constructors(_build(spark, data_dir).mart_qualifying_h2h)


def pairings(spark, data_dir):
    return serving.pairings(_build(spark, data_dir).mart_race_h2h)


def quali_filtered(spark, data_dir):
    return serving.quali_filtered(_build(spark, data_dir).mart_qualifying_h2h)


def race_filtered(spark, data_dir):
    return serving.race_filtered(_build(spark, data_dir).mart_race_h2h)


def sprint_filtered(spark, data_dir):
    return serving.sprint_filtered(_build(spark, data_dir).mart_sprint_h2h)


def pit_filtered(spark, data_dir):
    return serving.pit_filtered(_build(spark, data_dir).mart_pit_stop_h2h)


def season_summary(spark, data_dir):
    return serving.season_summary(_build(spark, data_dir).mart_season_summary)


def sprint_stats(spark, data_dir):
    return serving.sprint_stats(_build(spark, data_dir).mart_sprint_h2h)


def sprint_points_by_round(spark, data_dir):
    return serving.sprint_points_by_round(_build(spark, data_dir).mart_sprint_h2h)


def points_filtered(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.points_filtered(b.mart_points_trajectory, b.mart_race_h2h)


def quali_stats(spark, data_dir):
    return serving.quali_stats(_build(spark, data_dir).mart_qualifying_h2h)


def quali_coverage(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.quali_coverage(b.mart_qualifying_h2h, b.mart_race_h2h)


def race_stats(spark, data_dir):
    return serving.race_stats(_build(spark, data_dir).mart_race_h2h)


def quali_delta(spark, data_dir):
    return serving.quali_delta(_build(spark, data_dir).mart_qualifying_h2h)


def race_wins_by_driver(spark, data_dir):
    return serving.race_wins_by_driver(_build(spark, data_dir).mart_race_h2h)


def quali_wins_by_driver(spark, data_dir):
    return serving.quali_wins_by_driver(_build(spark, data_dir).mart_qualifying_h2h)


def race_points_swing(spark, data_dir):
    return serving.race_points_swing(_build(spark, data_dir).mart_race_h2h)


def race_position_gap(spark, data_dir):
    return serving.race_position_gap(_build(spark, data_dir).mart_race_h2h)


def race_h2h_cumulative(spark, data_dir):
    return serving.race_h2h_cumulative(_build(spark, data_dir).mart_race_h2h)


def places_gained_by_driver(spark, data_dir):
    return serving.places_gained_by_driver(_build(spark, data_dir).mart_race_h2h)


def places_gained_stats(spark, data_dir):
    return serving.places_gained_stats(_build(spark, data_dir).mart_race_h2h)


def places_gained_cumulative(spark, data_dir):
    return serving.places_gained_cumulative(_build(spark, data_dir).mart_race_h2h)


def pit_stats(spark, data_dir):
    return serving.pit_stats(_build(spark, data_dir).mart_pit_stop_h2h)


def pit_duration_by_round(spark, data_dir):
    return serving.pit_duration_by_round(_build(spark, data_dir).mart_pit_stop_h2h)


def pit_lap_scatter(spark, data_dir):
    return serving.pit_lap_scatter(_build(spark, data_dir).mart_pit_stop_h2h)


def reliability_stats(spark, data_dir):
    return serving.reliability_stats(_build(spark, data_dir).mart_race_h2h)


def dnf_by_category(spark, data_dir):
    return serving.dnf_by_category(_build(spark, data_dir).mart_race_h2h)


def dnf_log(spark, data_dir):
    return serving.dnf_log(_build(spark, data_dir).mart_race_h2h)


def pace_summary(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.pace_summary(b.mart_lap_pace_summary, b.mart_race_h2h)


def pace_consistency_stats(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.pace_consistency_stats(b.mart_lap_pace_summary, b.mart_race_h2h)


def pace_spread_by_round(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.pace_spread_by_round(b.mart_lap_pace_summary, b.mart_race_h2h)


def pace_consistency_by_round(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.pace_consistency_by_round(b.mart_lap_pace_summary, b.mart_race_h2h)


def race_time_gap(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.race_time_gap(b.mart_lap_pace, b.mart_race_h2h)


def teammate_pace_delta(spark, data_dir):
    return serving.teammate_pace_delta(_build(spark, data_dir).mart_lap_pace)


def pairing_form_trend(spark, data_dir):
    return serving.pairing_form_trend(_build(spark, data_dir).mart_race_h2h)


def driver_ratings(spark, data_dir):
    return reviews.driver_ratings(_build(spark, data_dir).mart_qualifying_h2h)


def dnf_points_cost(spark, data_dir):
    b = _build(spark, data_dir)
    return reviews.dnf_points_cost(b.classified_results, b.merged_laps)


def stint_pace(spark, data_dir):
    b = _build(spark, data_dir)
    return reviews.stint_pace(b.mart_lap_pace, b.stg_pit_stops)


def points_reconciliation(spark, data_dir):
    b = _build(spark, data_dir)
    return reviews.points_reconciliation(b.stg_driver_standings, b.stg_results, b.stg_sprint_results)


def plan_reloads(spark, data_dir):
    """Gaps in the landed feeds as of the day of the latest landing."""
    b = _build(spark, data_dir)
    landed = {name: b.tables[feed.table] for name, feed in feeds.FEEDS.items() if name != "schedule"}
    as_of = refresh.latest_fetch(b.tables).date()
    return reviews.plan_reloads(b.stg_schedule, landed, b.tables["lap_timings"], as_of)


def rounds_available(spark, data_dir):
    return serving.rounds_available(_build(spark, data_dir).mart_race_h2h)


def lap_pace_filtered(spark, data_dir):
    b = _build(spark, data_dir)
    return serving.lap_pace_filtered(b.mart_lap_pace, b.mart_race_h2h)
