"""Staging and raw history of roster batches.

``stage`` types a landed batch; ``current_roster`` merges all batches into
the raw history, where the latest batch of a squad replaces that squad's
earlier rows. Everything downstream (star schema, marts, analytics) reads the
current roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.config import ROSTER_COLUMNS
from squadlake.functions.columns import iso_date

SQUAD_KEY = ["season", "league", "team"]
# Staged rows and the stored history carry their batch and its time; what jobs return has its id only.
ROSTER_COLUMNS_WITH_BATCH = [*ROSTER_COLUMNS, "load_id", "loaded_at"]
RAW_COLUMNS = [*ROSTER_COLUMNS, "load_id"]
DATE_COLUMNS = ["date_of_birth", "joined", "contract_expires", "updated_on"]


def stage(records: DataFrame) -> DataFrame:
    """Type landed roster records into the 17-column roster plus batch columns.

    Text columns are copied byte for byte; ISO date texts become dates (an
    invalid date becomes NULL); numbers keep their width, and money stays a
    double so fractions such as 2.5 survive.
    """
    cols = []
    for name in ROSTER_COLUMNS:
        if name in DATE_COLUMNS:
            cols.append(iso_date(name).alias(name))
        elif name in ("age", "height", "season"):
            cols.append(F.col(name).cast("int").alias(name))
        elif name == "player_transfermarkt_id":
            cols.append(F.col(name).cast("bigint").alias(name))
        elif name == "market_value":
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return records.select(*cols, F.col("load_id").cast("bigint"), F.col("loaded_at"))


def latest_batch_per_squad(staged: DataFrame) -> DataFrame:
    """``(season, league, team, load_id)`` of the batch that owns each squad.

    The owner is the batch with the latest ``loaded_at`` (ties: larger
    ``load_id``). One ``max`` over ``(loaded_at, load_id)`` per squad, combined
    map-side, so a season reloaded many times costs one small row per squad
    and task before the shuffle.
    """
    return staged.groupBy(*SQUAD_KEY).agg(
        F.max(F.struct("loaded_at", "load_id")).getField("load_id").alias("load_id")
    )


def latest_batches(staged: DataFrame) -> DataFrame:
    """Every row of each squad's owning batch, with the batch's id and time.

    Rows repeated inside the owning batch stay repeated; a batch that covers
    one team never touches the other teams of its season. The result does not
    depend on the order in which batches were landed.
    """
    owners = latest_batch_per_squad(staged)
    return staged.join(owners, [*SQUAD_KEY, "load_id"], "left_semi").select(*ROSTER_COLUMNS_WITH_BATCH)


def current_roster(staged: DataFrame) -> DataFrame:
    """The merged raw history: the rows of :func:`latest_batches` with the 17 roster columns and ``load_id``."""
    return latest_batches(staged).select(*RAW_COLUMNS)


# Reference SQL (DuckDB, over views named after the landed tables) stating
# what staging and the merged history return; tests compare the jobs with it.

STAGED_ROSTER_CTES = """
staged AS (
  SELECT name, team, league, role,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
    age, height, foot,
    CASE WHEN regexp_full_match(joined, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(joined AS DATE) END AS joined,
    CASE WHEN regexp_full_match(contract_expires, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(contract_expires AS DATE) END AS contract_expires,
    market_value, nationality, nation_flag_url, player_transfermarkt_id, player_picture_url,
    CASE WHEN regexp_full_match(updated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(updated_on AS DATE) END AS updated_on,
    season, load_id, loaded_at
  FROM roster_records
)"""

CURRENT_ROSTER_CTES = STAGED_ROSTER_CTES + """,
squad_batches AS (
  SELECT season, league, team, load_id, max(loaded_at) AS loaded_at
  FROM staged GROUP BY season, league, team, load_id
),
squad_owner AS (
  SELECT season, league, team, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY season, league, team ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM squad_batches) WHERE rn = 1
),
current_roster AS (
  SELECT s.name, s.team, s.league, s.role, s.date_of_birth, s.age, s.height, s.foot, s.joined,
         s.contract_expires, s.market_value, s.nationality, s.nation_flag_url, s.player_transfermarkt_id,
         s.player_picture_url, s.updated_on, s.season, s.load_id
  FROM staged s JOIN squad_owner o
    ON s.season = o.season AND s.league = o.league AND s.team = o.team AND s.load_id = o.load_id
)"""

STAGING_LOAD_SQL = "WITH " + STAGED_ROSTER_CTES + "\nSELECT * FROM staged"

RAW_HISTORY_MERGE_SQL = "WITH " + CURRENT_ROSTER_CTES + "\nSELECT * FROM current_roster"
