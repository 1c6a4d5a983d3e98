"""Made-up clubs and players for tests that write their own roster batches."""

from __future__ import annotations

import datetime as dt

from squadlake.sources.tables import LEAGUES_SCHEMA, ROSTER_RECORDS_SCHEMA

LEAGUES = [("serie-a", "IT1", 1970, "Italy", 3), ("ligue-1", "FR1", 1970, "France", 4)]


def batch(load_id, day, season, team, players, nationality="Italy"):
    """Rows of one batch, loaded on a day of January 2027."""
    at = dt.datetime(2027, 1, day, tzinfo=dt.timezone.utc)
    return [
        (f"Player {p}", team, "serie-a", "Goalkeeper", "1990-01-01", 25, 180, "right", None, None, 1.0 + p % 3,
         nationality, "https://flags.example/f.png", p, "https://pics.example/p.jpg", "2027-01-01", season, load_id, at)
        for p in players
    ]


def records(spark, rows):
    return spark.createDataFrame(rows, ROSTER_RECORDS_SCHEMA)


def leagues(spark):
    return spark.createDataFrame(LEAGUES, LEAGUES_SCHEMA)
