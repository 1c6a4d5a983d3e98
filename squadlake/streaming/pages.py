"""Roster extraction from squad pages arriving as a stream of fetch files.

Every micro-batch parses its usable fetches inside the tasks that read them
and lands three logs under ``epoch=<id>`` (rerunning an epoch replaces only
its own rows): one marker per usable fetch, the extracted player rows, and
what could not be used (failed fetches, pages without a table, short or
incomplete rows). When the trigger has consumed all available files, the logs
give the current state: per URL, only the latest usable fetch counts across
all epochs. A later usable fetch replaces every row of an earlier one (players
who left disappear, and so do its rejects), while an unusable fetch changes
nothing. Records go to ``page_records``, rejects to the quarantine, in one run
of the warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.config import DEFAULT_AS_OF
from squadlake.functions.columns import url_season, url_segment
from squadlake.operators import extract as X
from squadlake.plans.store import Warehouse
from squadlake.session import written
from squadlake.sources.tables import PAGES_SCHEMA


def current_records(fetches: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of each URL's latest usable fetch."""
    latest = fetches.groupBy("url").agg(F.max("fetched_on").alias("fetched_on"))
    return rows.join(latest, ["url", "fetched_on"], "left_semi").select(*X.ROSTER_EXTRACT_COLUMNS)


def current_rejects(fetches: DataFrame, rejects: DataFrame) -> DataFrame:
    """What is wrong now: with each URL's latest usable fetch, or with its latest fetch if none was usable."""
    latest = fetches.groupBy("url").agg(F.max("fetched_on").alias("fetched_on"))
    failed = F.col("reason").isin("bad_status", "empty_body")
    in_use = rejects.where(~failed).join(latest, ["url", "fetched_on"], "left_semi")
    never = rejects.where(failed).join(latest, "url", "left_anti")
    last = F.max(F.struct("fetched_on", (F.col("reason") == "bad_status").alias("by_status"), "row_pos", "tokens", "reason"))
    never = never.groupBy("url").agg(last.alias("last")).select("url", "last.row_pos", "last.tokens", "last.reason")
    return in_use.select("url", "row_pos", "tokens", "reason").unionByName(never).select(
        "url", "row_pos", url_segment("url", 3).alias("team"), url_season("url").alias("season"), "tokens", "reason"
    )


def _process(wh: Warehouse, as_of: dt.date):
    def run(batch: DataFrame, epoch_id: int) -> None:
        parsed = written(X.parse_pages(batch), f"parsed-epoch-{epoch_id}")
        epoch = F.lit(epoch_id).alias("epoch")
        markers = parsed.where(F.col("row_pos").isNull()).select("url", "fetched_on", url_season("url").alias("season"))
        wh.replace_partitions(markers.select("*", epoch), "stream/fetches", "epoch")
        rows = X.roster_records_with_fetch(parsed, as_of)
        wh.replace_partitions(rows.select("*", epoch), "stream/rows", "epoch")
        failed = batch.where(~X.usable(batch)).select(
            "url",
            "fetched_on",
            F.lit(None).cast("int").alias("row_pos"),
            F.lit(None).cast("array<string>").alias("tokens"),
            F.when(F.col("status") != 200, F.lit("bad_status")).otherwise(F.lit("empty_body")).alias("reason"),
        )
        rejects = failed.unionByName(X.parsed_rejects(parsed))
        wh.replace_partitions(rejects.select("*", epoch), "stream/rejects", "epoch")

    return run


def extract_page_stream(
    spark: SparkSession,
    landing_dir: str,
    wh: Warehouse,
    checkpoint_location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Consume every fetch file available in ``landing_dir``; return the current records."""
    stream = (
        spark.readStream.schema(PAGES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_process(wh, as_of))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    fetches, rows = wh.read("stream", "fetches"), wh.read("stream", "rows")
    if fetches is None or rows is None:
        empty = spark.createDataFrame([], PAGES_SCHEMA)
        return X.roster_extract(X.parse_pages(empty), as_of)
    with wh.run():
        rejects = current_rejects(fetches, wh.read("stream", "rejects"))
        wh.overwrite(rejects.withColumn("load_season", F.col("season")), "quarantine/rejected_rows", "load_season")
        return wh.publish(current_records(fetches, rows), "page_records").select(*X.ROSTER_EXTRACT_COLUMNS)
