"""Compares sources of squads, and finds the players behind rows that came without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions import normalize as N
from squadlake.operators.audit import normalized_name

ID = "player_transfermarkt_id"
SQUAD_PLAYER = ["season", "team", ID]
COMPARED = ["age", "contract_expires", "date_of_birth", "foot", "height", "joined", "market_value", "name", "nationality", "role"]


def latest_landed_rows(squad_rows: DataFrame) -> DataFrame:
    """The rows of each page's latest fetch, repeats counted once."""
    latest = squad_rows.groupBy("page_url").agg(F.max("fetched_on").alias("fetched_on"))
    return squad_rows.join(latest, ["page_url", "fetched_on"], "left_semi").select(*squad_rows.columns).distinct()


def source_reconciliation(crawled: DataFrame, landed: DataFrame) -> DataFrame:
    """Players and fields on which crawled and landed squads disagree.

    Both are roster records. Only squads with a crawled record are compared.
    A player may have several rows in a squad, so each field is compared by
    its set of values, in which a missing value is one too.
    """
    fields = [F.round(c, 5).alias(c) if c == "market_value" else F.col(c) for c in COMPARED]
    known = crawled.where(F.col(ID).isNotNull() & F.col("season").isNotNull()).select(*SQUAD_PLAYER, *fields)
    squads = known.select("season", "team").distinct()
    other = landed.join(squads, ["season", "team"], "left_semi").select(*SQUAD_PLAYER, *fields)
    rows = known.withColumn("crawled", F.lit(True)).unionByName(other.withColumn("crawled", F.lit(False)))

    def values(column: str, crawled: bool):
        return F.array_sort(F.collect_set(F.when(F.col("crawled") == crawled, F.struct(column))))

    sets = [F.struct(values(c, True).alias("crawled"), values(c, False).alias("landed")).alias(c) for c in COMPARED]
    players = rows.groupBy(*SQUAD_PLAYER).agg(F.bool_or("crawled").alias("in_crawled"), F.bool_or(~F.col("crawled")).alias("in_landed"), *sets)
    differing = F.array_compact(F.array(*[F.when(F.col(f"{c}.crawled") != F.col(f"{c}.landed"), F.lit(c)) for c in COMPARED]))
    kind = F.when(~F.col("in_landed"), "only_crawled").when(~F.col("in_crawled"), "only_landed").when(F.size(differing) > 0, "differs")
    nothing = F.array().cast("array<string>")
    found = players.select(*SQUAD_PLAYER, kind.alias("kind"), F.when(kind == "differs", differing).otherwise(nothing).alias("fields"))
    return found.where("kind is not null")


def recover_player_ids(rejects: DataFrame, squad_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Squad rows without an id, each with the players that have its name and birth date.

    ``rejects`` are what page extraction could not use, ``squad_rows`` the
    rows parsed earlier, ``records`` the staged roster rows of all batches. An
    id is given only if exactly one player fits; namesakes born on the same
    day are counted, never guessed.
    """
    from_pages = rejects.where("reason = 'no_id'").select(F.lit("squad_pages").alias("source"), F.col("url").alias("page_url"), "row_pos", "tokens")
    landed = latest_landed_rows(squad_rows).where("profile_id is null").withColumn("tokens", N.realign_tokens("tokens"))
    from_rows = landed.where(F.size("tokens") >= 10).select(F.lit("squad_rows").alias("source"), "page_url", "row_pos", "tokens")
    rows = from_pages.unionByName(from_rows).select(
        "source", "page_url", "row_pos", N.token("tokens", 1).alias("name"), N.parse_birth_date(N.token("tokens", 4)).alias("date_of_birth")
    )
    players = records.where("date_of_birth is not null").select(normalized_name().alias("known_as"), "date_of_birth", ID).distinct()
    fitting = players.groupBy("known_as", "date_of_birth").agg(F.count(F.lit(1)).alias("candidates"), F.min(ID).alias("only"))
    found = rows.withColumn("known_as", normalized_name()).join(fitting, ["known_as", "date_of_birth"], "left")
    return found.select(
        "source",
        "page_url",
        "row_pos",
        "name",
        "date_of_birth",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias(ID),
    )
