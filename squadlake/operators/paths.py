"""Finds the usual career routes: sequences of clubs that several players went through in the same order."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "player_transfermarkt_id"


def career_paths(roster: DataFrame, cut: Callable[[DataFrame, str], DataFrame], min_players: int = 3) -> DataFrame:
    """Every path of two or more clubs that at least ``min_players`` players follow, with its length and their number.

    Paths grow by one club at a time. Of each player only the earliest season
    in which a path can be complete is kept: whatever continues a later
    completion continues that one too. A path with too few players is not
    continued, as none of its continuations can have more. There are at most
    as many steps as seasons. ``cut`` stores the players of each step.
    """
    stints = cut(roster.select(ID, "season", "team").dropna().distinct(), "stints")
    next_stint = stints.select(ID, F.col("season").alias("next_season"), F.col("team").alias("next_team"))
    followed = stints.groupBy(ID, F.array("team").alias("teams")).agg(F.min("season").alias("season"))
    found = []
    while True:
        onward = followed.join(next_stint, ID).where((F.col("next_season") > F.col("season")) & (F.col("next_team") != F.element_at("teams", -1)))
        longer = F.concat("teams", F.array("next_team")).alias("teams")
        reached = cut(onward.groupBy(ID, longer).agg(F.min("next_season").alias("season")), f"reached-{len(found)}")
        usual = cut(reached.groupBy("teams").agg(F.count(F.lit(1)).alias("players")).where(F.col("players") >= min_players), f"usual-{len(found)}")
        found.append(usual)
        if usual.isEmpty():
            break
        followed = reached.join(usual, "teams", "left_semi")
    every = reduce(DataFrame.unionByName, found)
    return every.select(F.array_join("teams", " > ").alias("path"), F.size("teams").alias("clubs"), "players")
