"""Finds player ids that may stand for one person: born on the same day, with names a slip of spelling apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ID = "player_transfermarkt_id"


def plain_name(name: str) -> str:
    """``name`` in lower case, without accents, with single spaces between its words."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join("".join(letters).split())


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _close_names(names: DataFrame, max_distance: int) -> DataFrame:
    """``date_of_birth, a, b, distance`` of distinct names at most ``max_distance`` edits apart, each pair in one order.

    The shorter name is cut into ``max_distance + 1`` pieces. One of them
    stands unchanged in the longer name, and for at least one such piece,
    number i, no more than i edits come before it: so it is moved by i places
    at most. Names are joined on these pieces, which finds every pair without
    comparing all names of a day.
    """
    pieces = max_distance + 1
    n = F.length("name")

    def bounds(length, i):
        start = F.floor(length * i / pieces).cast("int")
        return start, F.floor(length * (i + 1) / pieces).cast("int") - start

    def key(length, i, start, size):
        return F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring(F.col("name"), start + 1, size).alias("piece"))

    own = [key(n, i, *bounds(n, i)) for i in range(pieces)]
    probes = []
    for shorter_by in range(max_distance + 1):
        length = n - shorter_by
        for i in range(pieces):
            start, size = bounds(length, i)
            for shift in range(-i, i + 1):
                inside = (length >= 0) & (start + shift >= 0) & (start + shift + size <= n)
                probes.append(F.when(inside, key(length, i, start + shift, size)))
    short = names.select("date_of_birth", F.col("name").alias("a"), F.explode(F.array(*own)).alias("key"))
    long = names.select("date_of_birth", F.col("name").alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("key"))
    met = short.join(long.hint("merge"), ["date_of_birth", "key"]).where((F.length("a") < F.length("b")) | (F.col("a") <= F.col("b")))
    near = met.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= max_distance)
    return near.select("date_of_birth", "a", "b", "distance").distinct()


def respelt_players(records: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of player ids with the same birth date and names at most ``max_distance`` characters apart.

    A name counts with the birth date of its own row. ``distance`` is the
    smallest one found; ``shared_seasons`` counts seasons that list both ids,
    which speaks for two persons. Rows without a name, id or birth date match nothing.

    All joins are sort-merge joins. Names and seasons compress so well that
    their tables look small enough to broadcast, but fill the driver once unpacked.
    """
    rows = records.select(ID, "date_of_birth", "name").dropna().distinct()
    named = rows.select(ID, "date_of_birth", _plain("name").alias("name")).distinct()
    close = _close_names(named.select("date_of_birth", "name").distinct(), max_distance)
    one = named.select(F.col(ID).alias("one"), "date_of_birth", F.col("name").alias("a"))
    other = named.select(F.col(ID).alias("other"), "date_of_birth", F.col("name").alias("b"))
    met = close.join(one.hint("merge"), ["date_of_birth", "a"]).join(other.hint("merge"), ["date_of_birth", "b"]).where("one <> other")
    pairs = met.groupBy(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b")).agg(F.min("distance").alias("distance"))
    # At most one entry for each season of a player.
    seasons = records.groupBy(ID).agg(F.collect_set("season").alias("seasons"))
    of_a = seasons.select(F.col(ID).alias("id_a"), F.col("seasons").alias("seasons_a"))
    of_b = seasons.select(F.col(ID).alias("id_b"), F.col("seasons").alias("seasons_b"))
    shared = F.size(F.array_intersect("seasons_a", "seasons_b")).cast("long")
    return pairs.join(of_a.hint("merge"), "id_a").join(of_b.hint("merge"), "id_b").select("id_a", "id_b", "distance", shared.alias("shared_seasons"))
