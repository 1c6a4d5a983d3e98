"""Fixed vocabularies, schemas and defaults shared by all jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Site the crawler reads; squad and league page URLs start with it.
SITE_HOST = "https://www.squadarchive.example"

# Date a run pretends to be "today" unless the caller passes one; the clock is
# never read, so reruns are reproducible.
DEFAULT_AS_OF = _dt.date(2027, 1, 9)

# First season of the backfill.
FIRST_SEASON = 1970

# The 17 roster columns, in the order the staged and raw tables keep them.
ROSTER_COLUMNS = [
    "name",
    "team",
    "league",
    "role",
    "date_of_birth",
    "age",
    "height",
    "foot",
    "joined",
    "contract_expires",
    "market_value",
    "nationality",
    "nation_flag_url",
    "player_transfermarkt_id",
    "player_picture_url",
    "updated_on",
    "season",
]

# Typed roster record: dates are dates, money is a double in millions of euros.
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("foot", T.StringType()),
        T.StructField("joined", T.DateType()),
        T.StructField("contract_expires", T.DateType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("nation_flag_url", T.StringType()),
        T.StructField("player_transfermarkt_id", T.LongType()),
        T.StructField("player_picture_url", T.StringType()),
        T.StructField("updated_on", T.DateType()),
        T.StructField("season", T.IntegerType()),
    ]
)

# Allowed playing positions (quality rule and row quarantine), in the site's spelling.
ROLES = [
    "Attacking Midfield",
    "Central Midfield",
    "Centre-Back",
    "Centre-Forward",
    "Defender",
    "Defensive Midfield",
    "Goalkeeper",
    "Left Midfield",
    "Left Winger",
    "Left-Back",
    "Right Midfield",
    "Right Winger",
    "Right-Back",
    "Second Striker",
    "Sweeper",
    "attack",
    "midfield",
]

# Allowed preferred-foot values; "-" is the site's "unknown" and is allowed.
FEET = ["-", "both", "left", "right"]

# Placeholder the site shows for a missing role or foot.
NOT_AVAILABLE = "N/A"

# Default row-count bounds of one batch for the quality gate.
ROW_COUNT_BOUNDS = (1000, 4500)
