"""Follows roster batches as a stream and tells who is in every squad, since when, and at what value.

Each micro-batch adds what it lists -- players with their largest value and the
load time, per squad and batch -- to the stored table ``listings``. Listings
combine by maximum, so a batch may come in parts, in any order or twice, and a
micro-batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlake.operators.roster import SQUAD_KEY
from squadlake.plans.store import Warehouse
from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA
from squadlake.streaming.ingest import _batch_files

ID = "player_transfermarkt_id"
LISTING_KEY = [*SQUAD_KEY, "load_id", ID]


def listings(records: DataFrame) -> DataFrame:
    """Each player that a batch lists in a squad, with the largest value and the latest load time."""
    return records.groupBy(*LISTING_KEY).agg(F.max("market_value").alias("market_value"), F.max("loaded_at").alias("loaded_at"))


def live_squads(listed: DataFrame) -> DataFrame:
    """The players of every squad's latest batch, since when each is listed without a gap, and since when at this value.

    Batches follow each other by load time, then by ``load_id``. Windows hold
    the batches of one squad, or of one player in it.
    """
    whole = listed.groupBy(*LISTING_KEY).agg(F.max("market_value").alias("market_value"), F.max("loaded_at").alias("loaded_at"))
    squad = Window.partitionBy(*SQUAD_KEY)
    batches = whole.groupBy(*SQUAD_KEY, "load_id").agg(F.max("loaded_at").alias("time"))
    # The latest batch is number 1.
    numbered = batches.withColumn("back", F.row_number().over(squad.orderBy(F.desc("time"), F.desc("load_id"))))
    player = Window.partitionBy(*SQUAD_KEY, ID).orderBy("back")
    rows = whole.where(F.col(ID).isNotNull()).join(numbered, [*SQUAD_KEY, "load_id"])
    # As long as a player's k-th listing is in the squad's k-th batch, none is missing.
    run = rows.withColumns({"k": F.row_number().over(player), "now": F.first("market_value").over(player)}).where("k = back")
    other = F.max(~F.col("market_value").eqNullSafe(F.col("now"))).over(player)
    return (
        run.withColumn("other", other)
        .groupBy(*SQUAD_KEY, ID)
        .agg(
            F.first("now").alias("market_value"),
            F.min("time").alias("listed_since"),
            F.min(F.when(~F.col("other"), F.col("time"))).alias("valued_since"),
        )
    )


def follow_squads(
    spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_location: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Take in every batch file that has arrived in ``landing_dir`` and return the squads as of now.

    ``checkpoint_location`` holds the progress: the next call goes on after the
    last file taken in. Keep one for each warehouse.
    """
    query = (
        _batch_files(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: wh.append(listings(batch), "listings"))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    listed = wh.read("listings")
    return live_squads(listings(spark.createDataFrame([], ROSTER_RECORDS_SCHEMA)) if listed is None else listed)
