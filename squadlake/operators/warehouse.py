"""Star schema: nation, team, role and player dimensions and the season fact.

Members are derived from the current roster. Each dimension keeps one
member per natural key, taken from the key's first season; later seasons
never change a member. ``first_season`` is stored on every member so that a
fact row of an earlier season (for instance a player first seen without a
nationality) keeps a NULL player key, exactly as loading seasons one at a
time in ascending order would.

All "first row per key" choices are a single ``min`` over a struct, which
Spark combines map-side before the shuffle, so a key holding a third of all
rows still costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions.columns import nulls_last

NATION_COLUMNS = ["id", "name", "flag_url", "updated_on", "first_season"]
TEAM_COLUMNS = ["id", "name", "updated_on", "first_season"]
ROLE_COLUMNS = ["id", "name", "updated_on", "first_season"]
PLAYER_COLUMNS = [
    "id",
    "name",
    "date_of_birth",
    "height",
    "foot",
    "nationality_id_fk",
    "transfermarkt_id",
    "picture_url",
    "updated_on",
    "first_season",
]
FACT_COLUMNS = [
    "year",
    "player_id_fk",
    "team_id_fk",
    "league",
    "player_market_value",
    "role_id_fk",
    "player_age",
    "player_joined_team",
    "player_contract_expires",
    "updated_on",
]


def _first_row(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per ``key``: first season, then the first row of that season by ``order``."""
    pick = F.min(F.struct(F.col("season").alias("_s"), *nulls_last(*order), *[F.col(c).alias(c) for c in order]))
    return df.groupBy(key).agg(pick.alias("_m")).select(
        F.col(key), F.col("_m._s").alias("first_season"), *[F.col(f"_m.{c}").alias(c) for c in order]
    )


def nation_members(roster: DataFrame) -> DataFrame:
    """One member per non-NULL nationality, without ids."""
    rows = roster.where(F.col("nationality").isNotNull()).select("nationality", "season", "nation_flag_url", "updated_on")
    first = _first_row(rows, "nationality", ["nation_flag_url", "updated_on"])
    return first.select(
        F.col("nationality").alias("name"),
        F.col("nation_flag_url").alias("flag_url"),
        "updated_on",
        "first_season",
    )


def team_members(roster: DataFrame) -> DataFrame:
    """One member per team slug, without ids."""
    first = _first_row(roster.select("team", "season", "updated_on"), "team", ["updated_on"])
    return first.select(F.col("team").alias("name"), "updated_on", "first_season")


def role_members(roster: DataFrame) -> DataFrame:
    """One member per non-NULL role text, without ids."""
    rows = roster.where(F.col("role").isNotNull()).select("role", "season", "updated_on")
    first = _first_row(rows, "role", ["updated_on"])
    return first.select(F.col("role").alias("name"), "updated_on", "first_season")


PLAYER_ORDER = [
    "name",
    "date_of_birth",
    "height",
    "foot",
    "nationality",
    "player_picture_url",
    "updated_on",
]


def player_members(roster: DataFrame) -> DataFrame:
    """One member per source id, frozen at its first season with a nationality.

    Returns the member attributes with the nationality text; the nation key
    is resolved by ``resolve_player_nation``.
    """
    rows = roster.where(F.col("nationality").isNotNull()).select(
        "player_transfermarkt_id", "season", *PLAYER_ORDER
    )
    first = _first_row(rows, "player_transfermarkt_id", PLAYER_ORDER)
    return first.select(
        "name",
        "date_of_birth",
        "height",
        "foot",
        "nationality",
        F.col("player_transfermarkt_id").alias("transfermarkt_id"),
        F.col("player_picture_url").alias("picture_url"),
        "updated_on",
        "first_season",
    )


def player_traits(roster: DataFrame) -> DataFrame:
    """What the marts read of each player's member: the same values as in :func:`player_members`, without pictures and dates.

    Pictures and update dates only decide between rows that agree in all of
    these columns, so they need not be moved.
    """
    order = PLAYER_ORDER[: PLAYER_ORDER.index("nationality") + 1]
    rows = roster.where(F.col("nationality").isNotNull()).select("player_transfermarkt_id", "season", *order)
    first = _first_row(rows, "player_transfermarkt_id", order)
    return first.select(F.col("player_transfermarkt_id").alias("transfermarkt_id"), "first_season", "name", "height", "foot", "nationality")


def resolve_player_nation(members: DataFrame, nations: DataFrame) -> DataFrame:
    """Give each player member its nation id in place of the nationality text.

    Every member nationality has a nation member (both come from rows with a
    non-NULL nationality), so the inner join loses nothing.
    """
    keyed = nations.select(F.col("name").alias("nationality"), F.col("id").alias("nationality_id_fk"))
    return members.join(keyed, "nationality", "inner").drop("nationality")


def fact_table(roster: DataFrame, players: DataFrame, teams: DataFrame, roles: DataFrame) -> DataFrame:
    """The season fact: one row per roster row with member ids for its natural keys.

    Repeated rows stay repeated. The player key is set only from the member's
    first season on; a NULL role gives a NULL role key. Pass dimensions read
    back from storage: the planner then knows their sizes and broadcasts
    teams and roles while they are small, instead of shuffling the facts by
    a handful of roles.
    """
    p = players.select(
        F.col("transfermarkt_id").alias("_pid"), F.col("id").alias("player_id_fk"), F.col("first_season").alias("_pfirst")
    )
    t = teams.select(F.col("name").alias("team"), F.col("id").alias("team_id_fk"))
    r = roles.select(F.col("name").alias("role"), F.col("id").alias("role_id_fk"))
    own_member = (F.col("player_transfermarkt_id") == F.col("_pid")) & (F.col("_pfirst") <= F.col("season"))
    return roster.join(t, "team", "inner").join(r, "role", "left").join(p, own_member, "left").select(
        F.col("season").alias("year"),
        "player_id_fk",
        "team_id_fk",
        "league",
        F.col("market_value").alias("player_market_value"),
        "role_id_fk",
        F.col("age").alias("player_age"),
        F.col("joined").alias("player_joined_team"),
        F.col("contract_expires").alias("player_contract_expires"),
        "updated_on",
    )


# What the marts need of a fact: its own values, the role's name and the
# attributes of its player member (NULL where the fact has no player).
MEMBER_FACT_COLUMNS = [
    "year",
    "league",
    "role",
    "player_age",
    "player_market_value",
    "member_transfermarkt_id",
    "member_name",
    "member_height",
    "member_foot",
    "member_nationality",
]


def member_facts(roster: DataFrame, traits: DataFrame | None = None) -> DataFrame:
    """Facts for the marts straight from the roster, without surrogate ids.

    A player has one member per source id and the roster row names its role,
    so the only join is the one with the player's member. ``traits`` are those
    of the whole history, if they are known already.
    """
    p = (player_traits(roster) if traits is None else traits).select(
        F.col("transfermarkt_id").alias("member_transfermarkt_id"),
        F.col("name").alias("member_name"),
        F.col("height").alias("member_height"),
        F.col("foot").alias("member_foot"),
        F.col("nationality").alias("member_nationality"),
        F.col("first_season").alias("_pfirst"),
    )
    rows = roster.select(
        F.col("season").alias("year"),
        "league",
        "role",
        F.col("age").alias("player_age"),
        F.col("market_value").alias("player_market_value"),
        "player_transfermarkt_id",
    )
    own_member = (F.col("player_transfermarkt_id") == F.col("member_transfermarkt_id")) & (F.col("_pfirst") <= F.col("year"))
    return rows.join(p, own_member, "left").select(*MEMBER_FACT_COLUMNS)


def stored_member_facts(facts: DataFrame, players: DataFrame, nations: DataFrame, roles: DataFrame) -> DataFrame:
    """As :func:`member_facts`, from a stored star; nations and roles are small stored tables."""
    n = nations.select(F.col("id").alias("nationality_id_fk"), F.col("name").alias("member_nationality"))
    p = players.join(n, "nationality_id_fk", "left").select(
        F.col("id").alias("player_id_fk"),
        F.col("transfermarkt_id").alias("member_transfermarkt_id"),
        F.col("name").alias("member_name"),
        F.col("height").alias("member_height"),
        F.col("foot").alias("member_foot"),
        "member_nationality",
    )
    r = roles.select(F.col("id").alias("role_id_fk"), F.col("name").alias("role"))
    return facts.join(r, "role_id_fk", "left").join(p, "player_id_fk", "left").select(*MEMBER_FACT_COLUMNS)


def fact_nationality(wide: DataFrame) -> DataFrame:
    """Facts with a player, with the player's frozen nationality (carried on the member facts)."""
    return wide.where(F.col("member_nationality").isNotNull()).select(
        "year", "league", F.col("member_transfermarkt_id").alias("player_transfermarkt_id"),
        F.col("member_nationality").alias("nationality"),
    )


def surrogate_key_table(nations: DataFrame, teams: DataFrame, roles: DataFrame, players: DataFrame) -> DataFrame:
    """All members of the four dimensions as ``(dimension, natural_key, first_season, id)``."""
    def rows(df: DataFrame, dim: str, key: str) -> DataFrame:
        return df.select(
            F.lit(dim).alias("dimension"),
            F.col(key).cast("string").alias("natural_key"),
            "first_season",
            "id",
        )

    return (
        rows(nations, "nation", "name")
        .unionByName(rows(teams, "team", "name"))
        .unionByName(rows(roles, "role", "name"))
        .unionByName(rows(players, "player", "transfermarkt_id"))
    )


# Reference SQL (DuckDB) for the star schema built from the merged history.

STAR_SQL_CTES = """,
nation_dim AS (
  SELECT row_number() OVER (ORDER BY season, nationality) AS id, nationality AS name,
         nation_flag_url AS flag_url, updated_on, season AS first_season
  FROM (SELECT nationality, season, nation_flag_url, updated_on,
               row_number() OVER (PARTITION BY nationality
                                  ORDER BY season, nation_flag_url NULLS LAST, updated_on NULLS LAST) AS rn
        FROM current_roster WHERE nationality IS NOT NULL)
  WHERE rn = 1
),
team_first AS (SELECT team, min(season) AS first_season FROM current_roster GROUP BY team),
team_dim AS (
  SELECT row_number() OVER (ORDER BY f.first_season, f.team) AS id, f.team AS name,
         min(r.updated_on) AS updated_on, f.first_season
  FROM team_first f JOIN current_roster r ON r.team = f.team AND r.season = f.first_season
  GROUP BY f.team, f.first_season
),
role_first AS (SELECT role, min(season) AS first_season FROM current_roster WHERE role IS NOT NULL GROUP BY role),
role_dim AS (
  SELECT row_number() OVER (ORDER BY f.first_season, f.role) AS id, f.role AS name,
         min(r.updated_on) AS updated_on, f.first_season
  FROM role_first f JOIN current_roster r ON r.role = f.role AND r.season = f.first_season
  GROUP BY f.role, f.first_season
),
player_pick AS (
  SELECT *, row_number() OVER (PARTITION BY player_transfermarkt_id
      ORDER BY season, name NULLS LAST, date_of_birth NULLS LAST, height NULLS LAST, foot NULLS LAST,
               nationality NULLS LAST, player_picture_url NULLS LAST, updated_on NULLS LAST) AS rn
  FROM current_roster WHERE nationality IS NOT NULL
),
player_dim AS (
  SELECT row_number() OVER (ORDER BY p.season, p.player_transfermarkt_id) AS id, p.name, p.date_of_birth,
         p.height, p.foot, n.id AS nationality_id_fk, p.player_transfermarkt_id AS transfermarkt_id,
         p.player_picture_url AS picture_url, p.updated_on, p.season AS first_season
  FROM player_pick p JOIN nation_dim n ON n.name = p.nationality
  WHERE p.rn = 1
),
fact AS (
  SELECT r.season AS year, p.id AS player_id_fk, t.id AS team_id_fk, r.league,
         r.market_value AS player_market_value, ro.id AS role_id_fk, r.age AS player_age,
         r.joined AS player_joined_team, r.contract_expires AS player_contract_expires, r.updated_on
  FROM current_roster r
  JOIN team_dim t ON t.name = r.team
  LEFT JOIN role_dim ro ON ro.name = r.role
  LEFT JOIN player_dim p ON p.transfermarkt_id = r.player_transfermarkt_id AND p.first_season <= r.season
),
fact_nat AS (
  SELECT f.year, f.league, p.transfermarkt_id AS player_transfermarkt_id, n.name AS nationality
  FROM fact f JOIN player_dim p ON p.id = f.player_id_fk JOIN nation_dim n ON n.id = p.nationality_id_fk
)"""


def _star_sql(select: str) -> str:
    from squadlake.operators.roster import CURRENT_ROSTER_CTES

    return "WITH " + CURRENT_ROSTER_CTES + STAR_SQL_CTES + "\n" + select


NATION_DIMENSION_SQL = _star_sql("SELECT * FROM nation_dim")
TEAM_DIMENSION_SQL = _star_sql("SELECT * FROM team_dim")
ROLE_DIMENSION_SQL = _star_sql("SELECT * FROM role_dim")
PLAYER_DIMENSION_SQL = _star_sql("SELECT * FROM player_dim")
FACT_TABLE_SQL = _star_sql("SELECT * FROM fact")
FACT_NATIONALITY_SQL = _star_sql("SELECT * FROM fact_nat")
SURROGATE_KEYS_SQL = _star_sql(
    """SELECT 'nation' AS dimension, name AS natural_key, first_season, id FROM nation_dim
UNION ALL SELECT 'team', name, first_season, id FROM team_dim
UNION ALL SELECT 'role', name, first_season, id FROM role_dim
UNION ALL SELECT 'player', CAST(transfermarkt_id AS VARCHAR), first_season, id FROM player_dim"""
)
