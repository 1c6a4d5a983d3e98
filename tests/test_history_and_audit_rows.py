"""Roster history and batch audits on a few rows, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt

from squadlake.operators import audit, history
from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA


def loaded(day: int) -> dt.datetime:
    return dt.datetime(2027, 1, day, tzinfo=dt.timezone.utc)


def roster(spark, *rows: dict):
    """Made-up roster records; fields that a row leaves out have one fixed value."""
    usual = dict(league="serie-a", team="alba", season=2020, load_id=1, loaded_at=loaded(1), nationality="Italy", role="Goalkeeper")
    names = ROSTER_RECORDS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple((usual | r).get(n) for n in names) for r in rows], ROSTER_RECORDS_SCHEMA)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def player(number: int, **fields) -> dict:
    return {"player_transfermarkt_id": number} | fields


def test_player_moves(spark):
    rows = roster(
        spark,
        player(1, season=2018, team="alba"),
        player(1, season=2020, team="borgo"),
        player(1, season=2020, team="borgo"),
        player(1, season=2020, team="corte"),
        player(2, season=2018, team="alba"),
        player(2, season=2019, team="alba"),
    )
    assert found(history.player_moves(rows)) == [
        (1, 2018, "alba", 2020, "borgo"),
        (1, 2018, "alba", 2020, "corte"),
        (1, 2020, "borgo", 2020, "corte"),
    ]


def test_squad_sizes(spark):
    leagues = spark.createDataFrame([("serie-a", "Italy")], "league string, home_nation string")
    rows = roster(
        spark,
        player(1, age=20, market_value=1.5),
        player(1, age=20, market_value=1.5),
        player(2, age=31, market_value=2.0, nationality="France", role="Sweeper"),
        player(3, nationality=None, role=None),
        player(4, league="elsewhere", nationality="France"),
    )
    assert found(history.squad_sizes(rows, leagues)) == [
        (2020, "elsewhere", "alba", 1, 0, 1, None, None),
        (2020, "serie-a", "alba", 3, 1, 1, 25.5, 3.5),
    ]


def test_batch_diff(spark):
    first, second = dict(load_id=7, loaded_at=loaded(1)), dict(load_id=3, loaded_at=loaded(2))
    rows = roster(
        spark,
        player(1, market_value=1.0, **first),
        player(2, market_value=2.0, **first),
        player(3, **first),
        player(1, market_value=1.0, **second),
        player(1, market_value=4.0, **second),
        player(3, market_value=0.5, **second),
        player(4, **second),
        player(5, team="borgo", **second),
    )
    assert found(audit.batch_diff(rows)) == [
        (3, 2020, "serie-a", "alba", 1, "revalued", 1.0, 4.0),
        (3, 2020, "serie-a", "alba", 2, "removed", 2.0, None),
        (3, 2020, "serie-a", "alba", 3, "revalued", None, 0.5),
        (3, 2020, "serie-a", "alba", 4, "added", None, None),
    ]


def test_late_batches(spark):
    batches = [(1, 2020, 1), (2, 2022, 2), (3, 2021, 3), (4, 2020, 4), (5, 2023, 5)]
    rows = roster(spark, *[player(1, load_id=b, season=s, loaded_at=loaded(day)) for b, s, day in batches])
    late = audit.late_batches(rows).select("load_id", "season", "kind", "later_seasons")
    assert found(late) == [(3, 2021, "out_of_order", 1), (4, 2020, "reload", 2)]
