"""Land feed responses continuously as files of landed rows arrive.

Each feed table is a file stream; their union feeds ``foreachBatch``, which merges
every micro-batch into the raw landing table exactly as a batch load does (latest
usable response per feed and weekend wins; empty and broken responses never
replace anything; malformed rows are quarantined per batch). The merge is
idempotent and order-free, and the stream's checkpoint records which files were
processed, so stopping and restarting at any point - even replaying the last batch -
neither loses nor repeats a response.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.schemas import FEED_TABLE
from pitwall.sources import feeds, landing


def feed_streams(spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of file streams, one per feed table, each row examined by its feed's rules.

    ``sources`` maps feed table name to a Parquet folder or glob of its landed rows.
    """
    reader = spark.readStream.schema(FEED_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feeds.examine_all({table: reader.parquet(path) for table, path in sources.items()})


def start_stream_landing(
    spark: SparkSession,
    sources: Mapping[str, str],
    raw_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the landing stream; returns the running query.

    ``available_now`` processes everything present and stops (a restartable
    catch-up run); otherwise it runs every ``processing_time``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        landing.land_examined(batch, raw_path, quarantine_path, str(batch_id))

    writer = feed_streams(spark, sources, max_files_per_trigger).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
