"""Keeps the tables behind the dashboard's charts up to date day by day, and records every point that moves.

A day's batches replace squads. That changes the results of their seasons, and
also those of other seasons in which a player appears whose nationality or
height now comes from another row. Only these seasons are computed and written
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions.columns import utc_date
from squadlake.operators import marts as M
from squadlake.operators import warehouse as W
from squadlake.operators.roster import RAW_COLUMNS
from squadlake.plans.loads import merge_into_raw, published_charts
from squadlake.plans.store import Warehouse

TABLES = ["foreigner_ratio", "role_averages"]
POINT = ["league", "role", "metric", "season"]
#: Values this close, relative to the larger one, are the same.
TOLERANCE = 1e-9


def moved_points(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Chart points that were ``added``, ``removed`` or ``changed``, with their old and new value."""
    sides = after.select(*POINT, F.lit(True).alias("new"), "value")
    if before is not None:
        sides = sides.union(before.select(*POINT, F.lit(False), "value"))
    points = sides.groupBy(*POINT).agg(
        F.bool_or(~F.col("new")).alias("was"),
        F.bool_or("new").alias("is"),
        F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"),
    )
    old, new = F.col("old_value"), F.col("new_value")
    apart = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    change = (
        F.when(~F.col("was"), "added")
        .when(~F.col("is"), "removed")
        .when(F.coalesce(apart, old.isNull() != new.isNull()), "changed")
    )
    return points.select(*POINT, change.alias("change"), "old_value", "new_value").where("change is not null")


def _seasons_of_changed_members(before: DataFrame, after: DataFrame, history: DataFrame) -> DataFrame:
    """Seasons of ``history`` in which a player appears whose traits differ between two states."""
    shown = ["transfermarkt_id", "first_season", "height", "nationality"]
    members = before.select(*shown).union(after.select(*shown))
    # Members that both states have are counted twice and drop out.
    changed = members.groupBy(*shown).count().where("count = 1").select(F.col("transfermarkt_id").alias("player_transfermarkt_id"))
    return history.join(changed, "player_transfermarkt_id", "left_semi").select("season")


def _load_day(wh: Warehouse, today: DataFrame, leagues: DataFrame) -> DataFrame:
    """Merge a day's batches, bring both result tables up to date, and return the charts read from them.

    Tables that are new, or that another job has published whole, are written anew for all seasons.
    Players' traits are stored, so that the whole history is searched for them once a day.
    """
    before, known = wh.read("raw"), wh.read("charted_players")
    merge_into_raw(wh, today)
    after = wh.read("raw").select(*RAW_COLUMNS)
    wh.overwrite(W.player_traits(after), "charted_players")
    traits = wh.read("charted_players")
    facts = W.member_facts(after, traits)
    by_season = before is not None and all(wh.partitioned("marts", t) for t in TABLES)
    if by_season:
        known = W.player_traits(before) if known is None else known
        seasons = today.select("season").union(_seasons_of_changed_members(known, traits, after))
        # Seasons are calendar years, so this list is a few dozen values at most.
        touched = [r["season"] for r in seasons.distinct().collect()]
        facts = facts.where(F.col("year").isin(touched))
    ratios = M.foreigner_ratio(M.foreigner_flag(W.fact_nationality(facts), leagues))
    for name, table in zip(TABLES, [ratios, M.role_averages(facts)]):
        if by_season:
            # A season's results are a handful of rows: one task writes them all.
            wh.replace_partitions(table.repartition(1), f"marts/{name}", "season", covering=touched)
        else:
            wh.overwrite(table, f"marts/{name}", "season")
    return published_charts(wh)


def daily_chart_changes(wh: Warehouse, staged: DataFrame, leagues: DataFrame) -> DataFrame:
    """Load the batches of each day in turn and return every chart point that a day moved.

    ``load_day, league, role, metric, season, change, old_value, new_value``:
    applied in the order of days, the changes give the current charts. Each
    day is one run of the warehouse, so its tables and its changes become
    visible together. Batches loaded before are skipped; one that arrives
    after its day was loaded counts to the next new day.
    """
    batches = staged.groupBy("load_id").agg(utc_date(F.max("loaded_at")).alias("load_day"))
    known, last = wh.read("charted_batches"), None
    if known is not None:
        batches = batches.join(known, "load_id", "left_anti")
        last = known.agg(F.max("load_day")).first()[0]
    wh.overwrite(staged.join(batches, "load_id").select(*staged.columns, "load_day"), "arrivals", "load_day")
    arrivals, since = wh.read("arrivals"), None
    # One entry for each calendar day with a load.
    days = sorted(r["load_day"] for r in arrivals.select("load_day").distinct().collect())
    charts = published_charts(wh) if all(wh.exists("marts", t) for t in TABLES) else None
    for day in [d for d in days if last is None or d > last]:
        new = F.col("load_day") <= F.lit(day)
        today = arrivals.where(new if since is None else new & (F.col("load_day") > F.lit(since)))
        with wh.run():
            before, charts = charts, _load_day(wh, today.select(*staged.columns), leagues)
            wh.append(moved_points(before, charts).select(F.lit(day).alias("load_day"), "*").repartition(1), "chart_changes")
            wh.append(today.select("load_id", F.lit(day).alias("load_day")).distinct(), "charted_batches")
        since = day
    changes = wh.read("chart_changes")
    if changes is None:
        schema = "load_day date, league string, role string, metric string, season int, change string, old_value double, new_value double"
        return wh.spark.createDataFrame([], schema)
    return changes
