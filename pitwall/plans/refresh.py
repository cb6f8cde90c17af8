"""Scheduled refreshes: land, build, check, publish; and incremental season rebuilds.

A run writes its tables to a fresh folder ``<root>/runs/<run_id>``, checks them
there, and publishes by adding one file to ``<root>/published`` that names the folder of
every table. Readers follow the newest entry, so all tables switch at once. A run that
fails a check adds none and leaves the previous versions in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import ntz_literal
from pitwall.operators import quality
from pitwall.plans.build import BUILT_TABLES, DIMENSION_TABLES, LAYERS, MART_TABLES, STAGING_TABLES, Build
from pitwall.schemas import SEASON
from pitwall.sources import landing
from pitwall.sources.seed import validate_status_lookup
from pitwall.sources.tables import FEED_TABLES, Tables

# Marts derived from the feeds; each is a function of one series-season's rows.
FEED_MARTS = tuple(m for m in MART_TABLES if m != "mart_season_narrative")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("checks_passed", T.BooleanType()),
    ]
)


def _is_seasonal(name: str, df: DataFrame) -> bool:
    """Marts are stored by season, the unit that readers select; other tables are written unpartitioned."""
    return name.startswith("mart_") and all(c in df.columns for c in SEASON)


def write_table(df: DataFrame, path: str, name: str | None = None) -> dict[str, int]:
    """Write a built table to a fresh folder (static overwrite: the folder is
    new, so nothing needs per-partition replacement).

    A mart has one folder per season. Its files follow the amount of data, not the number of
    series, and are sorted by series, so that a reader of one series skips most of each.

    Returns what was counted while writing: its ``rows``, and the NULLs of every column
    that is declared not null.
    """
    name = name or path.rstrip("/").rsplit("/", 1)[-1]
    seasonal = _is_seasonal(name, df)
    if seasonal:
        df = df.hint("rebalance", *SEASON).sortWithinPartitions("season", "series_id")
    counted = Observation()
    writer = df.observe(counted, *quality.write_counts(name)).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if seasonal:
        writer = writer.partitionBy("season")
    writer.parquet(path)
    return counted.get


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a written table with the column order and types it was built with."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


Counts = dict[str, dict[str, int]]


def materialise(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, counts: Counts | None = None
) -> dict[str, DataFrame]:
    """Write each table below ``folder`` and return DataFrames over the written files.

    Later steps read these files instead of recomputing the lineage, and they
    survive the loss of the executors that computed them. ``counts`` takes what
    ``write_table`` counts for each.
    """
    out = {}
    for name, df in tables.items():
        counted = write_table(df, f"{folder}/{name}")
        if counts is not None:
            counts[name] = counted
        out[name] = read_written(spark, f"{folder}/{name}", df)
    return out


def materialise_layers(
    spark: SparkSession, build: Build, folder: str, names=BUILT_TABLES, counts: Counts | None = None
) -> dict[str, DataFrame]:
    """Build and write the tables in ``names`` layer by layer.

    Each layer is computed from the written files of the layers before it, so no
    table's lineage is recomputed for the tables that depend on it, and a lost
    executor costs at most the layer in progress. Only the laps of the pace mart are also kept
    in place until their statistics are written (see ``keep_lap_pace``).
    """
    wanted = set(names)
    out: dict[str, DataFrame] = {}
    with ExitStack() as kept:
        for layer in LAYERS:
            todo = [n for n in layer if n in wanted or any(_needs(m, n) for m in wanted)]
            if not todo:
                continue
            if "mart_lap_pace" in todo:
                kept.enter_context(keep_lap_pace(build))
            written = materialise(spark, {n: build.table(n) for n in todo}, folder, counts)
            build.use(**{n: df for n, df in written.items() if n != "mart_lap_pace"})
            out.update(written)
    build.use(**out)
    return {n: out[n] for n in names}


@contextmanager
def keep_lap_pace(build: Build) -> Iterator[None]:
    """Keep the rows of the pace mart while it and its summary are written.

    They lie together by weekend, as the summary needs them; read back from the files of the
    mart, or built again, all laps would be shuffled once more.
    """
    laps = build.mart_lap_pace.persist()
    try:
        yield
    finally:
        laps.unpersist()


def _needs(target: str, name: str) -> bool:
    """Whether building ``target`` reads ``name`` (layers are small, so be generous:
    any table of an earlier layer may be read)."""
    order = [n for layer in LAYERS for n in layer]
    return order.index(name) < order.index(target)


def set_current(spark: SparkSession, root: str, locations: Mapping[str, str]) -> None:
    """Point readers at new versions of all tables in ``locations`` with one new file."""
    rows = [(name, location, time.time_ns()) for name, location in locations.items()]
    entry = spark.createDataFrame(rows, "table_name string, location string, published_at long")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published version of ``table`` under ``root``."""
    entries = spark.read.parquet(f"{root}/published").where(F.col("table_name") == table)
    return spark.read.parquet(entries.agg(F.max_by("location", "published_at")).first()[0])


def check_and_publish(
    spark: SparkSession,
    tables: Tables,
    built: Mapping[str, DataFrame],
    root: str,
    folder: str,
    counts: Counts | None = None,
) -> bool:
    """Run the data checks on built tables, keep the report in ``folder``, and publish the
    dimensions and marts if they pass. Returns whether they did. With the ``counts`` of their
    writing, the tables are not read again for NULLs."""
    quality.run_data_checks(check_inputs(built, tables), counts).write.parquet(f"{folder}/_checks")
    passed = quality.may_publish(spark.read.parquet(f"{folder}/_checks"))
    if passed:
        set_current(spark, root, {name: f"{folder}/{name}" for name in DIMENSION_TABLES + MART_TABLES})
    return passed


def check_inputs(built: Mapping[str, DataFrame], tables: Tables) -> dict[str, DataFrame]:
    frames = dict(built)
    frames.setdefault("recap_cache", tables["recap_cache"])
    return frames


def refresh_round_marts(
    spark: SparkSession, tables: Tables, root: str, run_id: str | None = None, lap_store: DataFrame | None = None
) -> DataFrame:
    """Scheduled run over all landed feeds.

    1. Land the current responses into ``<root>/raw`` (merge by weekend) and quarantine
       malformed ones.
    2. Build the 7 staging, 4 dimension and 9 mart tables from the landed raw table,
       and materialise them under ``<root>/runs/<run_id>``.
    3. Run the declared data checks on the materialised tables; keep the report there.
    4. Publish (one new entry for all tables) only when every check passes.

    With ``lap_store`` (see ``pitwall.sources.lap_store``) laps are taken from there, and the
    lap pages are not merged again. Returns one row per built table with its row count and
    whether checks passed.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    raw_path = f"{root}/raw"
    landing.land_batch(
        {name: tables[name] for name in FEED_TABLES},
        raw_path,
        quarantine_path=f"{root}/quarantine",
        batch_label=run_id,
    )
    raw = landing.read_raw(spark, raw_path)
    validate_status_lookup(tables["status_lookup"])
    build = Build(tables, raw=raw)
    if lap_store is not None:
        build.use(stg_laps=lap_store.select(*build.stg_laps.columns))
    run_folder = f"{root}/runs/{run_id}"
    counts: Counts = {}
    built = materialise_layers(spark, build, run_folder, counts=counts)
    passed = check_and_publish(spark, tables, built, root, run_folder, counts)
    return spark.createDataFrame([(name, counts[name]["rows"], passed) for name in BUILT_TABLES], REPORT_SCHEMA)


def touched_seasons(tables: Tables, cutoff) -> DataFrame:
    """Series-seasons with any feed or lap row landed after ``cutoff``."""
    parts = [
        tables[name].where(F.col("fetched_at") > ntz_literal(cutoff)).select(*SEASON)
        for name in FEED_TABLES + ("lap_timings",)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def build_marts(tables: Tables, names=FEED_MARTS) -> dict[str, DataFrame]:
    """Marts over ``tables``, as lazy plans."""
    b = Build(tables)
    return {name: b.table(name) for name in names}


def rebuild_marts(tables: Tables, marts_root: str, touched: DataFrame | None = None) -> None:
    """Build the feed marts over ``tables`` and write them; see ``write_marts``.

    Staging and dimension tables are written first and the marts read them, so each is
    computed once. Laps are not: only the pace mart reads them, and takes them as they were merged.
    """
    build = Build(tables)
    folder = f"{marts_root}/_staging/{uuid.uuid4().hex[:12]}"
    for layer in (STAGING_TABLES, DIMENSION_TABLES):
        build.use(**materialise(tables.spark, {n: build.table(n) for n in layer if n != "stg_laps"}, folder))
    with keep_lap_pace(build):
        write_marts({name: build.table(name) for name in FEED_MARTS}, marts_root, touched)


def write_marts(marts: Mapping[str, DataFrame], marts_root: str, touched: DataFrame | None = None) -> None:
    """Write marts partitioned by series-season; only partitions present in the
    data are replaced (dynamic partition overwrite). Stored partitions of ``touched``
    series-seasons that the write left as they were have no rows any more and are emptied."""
    for name, df in marts.items():
        path = f"{marts_root}/{name}"
        before = {} if touched is None else _season_files(df, path, touched)
        landing.rewrite_partitions(df, path, SEASON)
        after = {} if touched is None else _season_files(df, path, touched)
        for folder in {folder for file, folder in before.items() if file in after}:
            df.drop(*SEASON).limit(0).write.mode("overwrite").parquet(folder)


def _season_files(df: DataFrame, path: str, seasons: DataFrame) -> dict[str, str]:
    """Stored files of some series-seasons, and the folder of each."""
    file = F.col("_metadata.file_path").alias("file")
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*SEASON, file).distinct()
    return {r.file: r.file.rpartition("/")[0] for r in stored.join(seasons, SEASON, "left_semi").select("file").collect()}


def incremental_mart_refresh(tables: Tables, cutoff, marts_root: str) -> DataFrame:
    """Rebuild the feed marts for series-seasons touched after ``cutoff`` only.

    Every mart is a function of one series-season's rows, so rebuilding a touched
    season from all of its rows equals a full rebuild for it, and other season
    partitions stay byte for byte as they were. Inputs are narrowed with a semi-join
    on the touched set, which is sent to where they are read: it has one short row per
    series-season, and otherwise every lap and response would be shuffled only to be dropped.
    Returns the touched series-seasons (materialised first, so the list is the one acted on).
    """
    touched = touched_seasons(tables, cutoff).checkpoint(eager=True)
    narrowed = tables.map_feeds(lambda df: df.join(F.broadcast(touched), SEASON, "left_semi"))
    rebuild_marts(narrowed, marts_root, touched)
    return touched


def latest_fetch(tables: Tables, names=(*FEED_TABLES, "lap_timings")):
    """Latest ``fetched_at`` over the tables in ``names`` (one aggregate row)."""
    parts = [tables[name].agg(F.max("fetched_at").alias("m")) for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.max("m")).first()[0]
