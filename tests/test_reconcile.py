"""Comparison of sources and recovery of ids, on made-up players."""

from __future__ import annotations

import datetime as dt

from squadlake.config import ROSTER_SCHEMA
from squadlake.operators.reconcile import recover_player_ids, source_reconciliation
from squadlake.plans import jobs
from squadlake.sources.tables import SQUAD_ROWS_SCHEMA

BORN = dt.date(1990, 1, 2)


def player(pid, team="club-a", season=2020, **other):
    row = dict.fromkeys(ROSTER_SCHEMA.names) | {"name": "Ann", "team": team, "season": season, "player_transfermarkt_id": pid, "date_of_birth": BORN}
    return tuple((row | other).values())


def test_disagreements_by_field(spark):
    crawled = [player(1), player(1), player(2, height=180), player(3, market_value=0.1), player(4, foot=None), player(4, foot="left"), player(None), player(9, season=None)]
    landed = [player(1), player(2, height=181, role="Sweeper"), player(3, market_value=0.1000000001), player(4, foot="left"), player(5), player(6, team="club-b")]
    frames = [spark.createDataFrame(rows, ROSTER_SCHEMA) for rows in (crawled + [player(7)], landed)]
    got = {(r.player_transfermarkt_id, r.kind, tuple(r.fields)) for r in source_reconciliation(*frames).collect()}
    assert got == {(2, "differs", ("height", "role")), (4, "differs", ("foot",)), (5, "only_landed", ()), (7, "only_crawled", ())}


def test_ids_are_found_but_never_guessed(spark):
    tokens = lambda name, birth: ["1", name, name, "Sweeper", birth, "1,80 m", "left", "-", "-", "-"]
    at, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    row = lambda url, pos, name, birth, when=later, pid=None: (url, pos, tokens(name, birth), [], [], pid, "p.jpg", when)
    rows = [
        row("u1", 0, "Ann\u00a0 Lee", "Jan 2, 1990 (30)"),
        row("u1", 0, "Ann\u00a0 Lee", "Jan 2, 1990 (30)"),
        row("u1", 1, "Bo", "Jan 2, 1990 (30)"),
        row("u1", 2, "Bo", "-"),
        row("u1", 3, "ann lee", "Jan 2, 1990 (30)"),
        row("u1", 4, "Known", "Jan 2, 1990 (30)", pid="8"),
        row("u1", 5, "Left", "Jan 2, 1990 (30)", when=at),
    ]
    records = spark.createDataFrame([player(1, name="Ann Lee"), player(1, name="Ann  Lee", season=2021), player(2, name="Bo"), player(3, name="Bo")], ROSTER_SCHEMA)
    rejects = spark.createDataFrame(
        [("u2", 7, tokens("Ann Lee", "Jan 2, 1990 (30)"), "no_id"), ("u2", 8, ["x"], "short_row")], "url string, row_pos int, tokens array<string>, reason string"
    )
    got = recover_player_ids(rejects, spark.createDataFrame(rows, SQUAD_ROWS_SCHEMA), records).collect()
    assert {(r.source, r.row_pos, r.candidates, r.player_transfermarkt_id) for r in got} == {
        ("squad_pages", 7, 1, 1), ("squad_rows", 0, 1, 1), ("squad_rows", 1, 2, None), ("squad_rows", 2, 0, None), ("squad_rows", 3, 0, None)
    }
    assert len(got) == 5


def test_jobs_on_landed_tables(spark, odd):
    found = jobs.recover_player_ids(spark, odd).collect()
    assert len({(r.source, r.page_url, r.row_pos) for r in found}) == len(found) > 0
    assert any(r.player_transfermarkt_id for r in found)
    kinds = {r.kind for r in jobs.source_reconciliation(spark, odd).collect()}
    assert kinds == {"only_crawled", "only_landed", "differs"}
