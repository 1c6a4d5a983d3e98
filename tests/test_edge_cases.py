"""Hand-written rosters for the edge cases the landed tables are too regular to pin.

All names, clubs and ids here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from squadlake.operators.roster import current_roster, stage
from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA

LEAGUES = [
    ("premier-league", "GB1", 1992, "England", 0),
    ("1-bundesliga", "L1", 1970, "Germany", 1),
    ("primera-division", "ES1", 1970, "Spain", 2),
    ("serie-a", "IT1", 1970, "Italy", 3),
    ("ligue-1", "FR1", 1970, "France", 4),
]
AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def rec(pid, season, team="club-a", league="serie-a", role="Goalkeeper", nationality="Italy", height=180,
        value=1.0, age=25, name=None, flag=None, picture=None, load_id=1, loaded_at=AT):
    return (
        name or f"Player {pid}", team, league, role, "1990-01-01", age, height, "right", None, None, value,
        nationality, flag or (f"https://flags.example/{nationality}.png" if nationality else None), pid,
        picture or f"https://pics.example/{pid}.jpg", f"{season + 1}-01-01", season, load_id, loaded_at,
    )


def test_reload_replaces_the_squad_but_not_other_squads(spark):
    later = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        rec(1, 2026, team="club-a", load_id=1), rec(2, 2026, team="club-a", load_id=1),
        rec(3, 2026, team="club-b", load_id=1),
        rec(1, 2026, team="club-a", load_id=2, loaded_at=later, value=9.0),  # reload of club-a only
        rec(1, 2026, team="club-a", load_id=2, loaded_at=later, value=9.0),  # a repeat inside the reload
    ]
    merged = current_roster(stage(spark.createDataFrame(rows, ROSTER_RECORDS_SCHEMA))).collect()
    got = sorted((r["team"], r["player_transfermarkt_id"], r["load_id"]) for r in merged)
    assert got == [("club-a", 1, 2), ("club-a", 1, 2), ("club-b", 3, 1)]


def test_loan_notes_count_each_row_once(spark):
    from squadlake.operators.extract import loan_notes

    def url(team, season):
        return f"https://squads.example/{team}/kader/verein/1/saison_id/{season}/plus/1"

    old, new = AT, AT + dt.timedelta(days=1)
    kinds = "url string, fetched_on timestamp, row_pos int, tokens array<string>"
    pages = [
        (url("a", 2020), new, 0, ["1", "Player", "P.", "On loan", "Injured", "Goalkeeper"]),
        (url("a", 2020), new, 1, ["On loan", "Injured", "P.", "Goalkeeper"]),
        (url("a", 2020), new, 2, ["Total", "2"]),
    ]
    landed = [
        (url("a", 2020), old, 0, ["1", "Player", "P.", "Injured"]),  # the page itself was read
        (url("b", 1999), old, 0, ["1", "Player", "P.", "On loan"]),  # an earlier fetch
        (url("b", 1999), new, 0, ["1", "Player", "P.", "Injured"]),
        (url("b", 1999), new, 0, ["1", "Player", "P.", "Injured"]),
        (url("c", 1999), new, 0, []),
    ]
    rows = spark.createDataFrame(landed, kinds).withColumnRenamed("url", "page_url")
    got = {tuple(r) for r in loan_notes(spark.createDataFrame(pages, kinds), rows).collect()}
    assert got == {("a", 2020, 1, 1, 1), ("b", 1999, 1, 0, 1), ("c", 1999, 0, 0, 0)}
