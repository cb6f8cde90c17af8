"""Marts published season by season.

Each run builds its marts in a folder of its own and then adds one file to
``<root>/published_seasons``, which names the run for every series-season that it publishes:
all of them, or those that passed their checks. A reader takes the newest entry of each season. So a season's nine marts change
together, a season that fails keeps its earlier version, and files that readers use are never
written again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import quality
from pitwall.operators.dimensions import dim_dnf_status
from pitwall.plans.build import MART_TABLES, Build
from pitwall.plans.refresh import materialise_layers
from pitwall.schemas import SEASON
from pitwall.sources.tables import Tables

_ENTRIES = "series_id string, season int, folder string, published_at long"
_VERDICTS = "series_id string, season int, failed_checks bigint, published boolean"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_seasons(built: Mapping[str, DataFrame]) -> DataFrame:
    """The series-seasons found in any mart."""
    return _union([built[name].select(*SEASON) for name in MART_TABLES]).distinct()


def publish(spark: SparkSession, built: Mapping[str, DataFrame], root: str, folder: str, seasons: DataFrame) -> None:
    """Let readers take ``seasons`` from the marts written in ``folder``, all with one new file."""
    layouts = [(name, built[name].schema.json()) for name in MART_TABLES]
    spark.createDataFrame(layouts, "table_name string, layout string").coalesce(1).write.parquet(f"{folder}/_layouts")
    entries = seasons.select(*SEASON, F.lit(folder).alias("folder"), F.lit(time.time_ns()).alias("published_at"))
    entries.coalesce(1).write.mode("append").parquet(f"{root}/published_seasons")


def publish_built(spark: SparkSession, built: Mapping[str, DataFrame], root: str, folder: str) -> DataFrame:
    """Check written tables season by season and publish the seasons without a failure.

    ``folder`` holds the tables that ``built`` reads, and keeps the failures found
    (``_failures``) and the verdicts (``_seasons``). Returns the verdicts: one row per
    series-season in any mart, with the number of ``failed_checks`` and whether it was ``published``.
    """
    seasons = mart_seasons(built)
    quality.season_failures(built, seasons).write.parquet(f"{folder}/_failures")
    failed = spark.read.parquet(f"{folder}/_failures").groupBy(*SEASON).agg(F.count("*").alias("failed_checks"))
    verdicts = seasons.join(failed, SEASON, "left").select(*SEASON, F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"))
    verdicts.withColumn("published", F.col("failed_checks") == 0).write.parquet(f"{folder}/_seasons")
    verdicts = spark.read.schema(_VERDICTS).parquet(f"{folder}/_seasons")
    publish(spark, built, root, folder, verdicts.where("published"))
    return verdicts


def publish_checked_seasons(spark: SparkSession, tables: Tables, root: str, run_id: str | None = None) -> DataFrame:
    """Build all tables in a new run folder and publish the seasons that pass; see ``publish_built``.

    A status lookup with null or repeated statuses counts against every season.
    """
    folder = f"{root}/runs/{run_id or uuid.uuid4().hex[:12]}"
    build = Build(tables)
    build.use(dim_dnf_status=dim_dnf_status(build.status_for_join))
    return publish_built(spark, materialise_layers(spark, build, folder), root, folder)


def publish_marts(spark: SparkSession, tables: Tables, root: str, run_id: str | None = None) -> None:
    """Build all tables in a new run folder and publish the marts whole, whatever their checks would say."""
    folder = f"{root}/runs/{run_id or uuid.uuid4().hex[:12]}"
    built = materialise_layers(spark, Build(tables), folder)
    publish(spark, built, root, folder, mart_seasons(built))


class PublishedMarts:
    """The published marts below ``root``, for the serving queries.

    With a series, a season or both, only their partitions are read. The versions are those
    of the moment when the object is made, so several queries on it agree with each other.
    """

    def __init__(self, spark: SparkSession, root: str, series_id: str | None = None, season: int | None = None):
        self._spark = spark
        self._chosen = {k: v for k, v in (("series_id", series_id), ("season", season)) if v is not None}
        entries = self._select(spark.read.schema(_ENTRIES).parquet(f"{root}/published_seasons"))
        newest = entries.groupBy(*SEASON).agg(F.max_by("folder", "published_at").alias("folder"))
        self._seasons = newest.checkpoint()
        self._folders = sorted(r.folder for r in self._seasons.select("folder").distinct().collect())

    def _select(self, df: DataFrame) -> DataFrame:
        for column, value in self._chosen.items():
            df = df.where(F.col(column) == value)
        return df

    @property
    def seasons(self) -> DataFrame:
        """The series-seasons that can be read."""
        return self._seasons.select(*SEASON)

    def table(self, name: str) -> DataFrame:
        """One of the nine marts, each season in its newest published version.

        A run publishes all seasons that pass, so few runs are read: the last one and those
        that hold a season that has failed since.
        """
        if name not in MART_TABLES:
            raise KeyError(name)
        if not self._folders:
            raise LookupError("nothing is published for this choice")
        parts = []
        for folder in self._folders:
            layouts = self._spark.read.parquet(f"{folder}/_layouts").where(F.col("table_name") == name)
            layout = T.StructType.fromJson(json.loads(layouts.first().layout))
            rows = self._select(self._spark.read.schema(layout).parquet(f"{folder}/{name}").select(*layout.names))
            if len(self._chosen) < len(SEASON):
                rows = rows.join(self._seasons.where(F.col("folder") == folder).select(*SEASON), SEASON, "left_semi")
            parts.append(rows)
        return _union(parts)
