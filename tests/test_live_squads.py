"""Squads followed from a stream of batch files, against a plain replay of all batches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from squadlake.plans.store import Warehouse
from squadlake.sources import tables
from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA
from squadlake.streaming.squads import follow_squads, live_squads


def replay(rows) -> dict:
    """Go through every squad's batches in order and keep the players of the last one."""
    squads = defaultdict(lambda: defaultdict(list))
    for season, league, team, load, number, value, time in rows:
        squads[season, league, team][load].append((number, value, time))
    now = {}
    for squad, batches in squads.items():
        listed: dict = {}
        for time, load in sorted((max(t for *_, t in b), load) for load, b in batches.items()):
            before, listed = listed, {}
            for number in {n for n, *_ in batches[load]} - {None}:
                value = max((v for n, v, _ in batches[load] if n == number and v is not None), default=None)
                _, since, valued = before.get(number, (None, time, time))
                same = number in before and before[number][0] == value
                listed[number] = (value, since, valued if same else time)
        now |= {(*squad, number): state for number, state in listed.items()}
    return now


def found(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:4] for r in rows}) == len(rows)
    return {r[:4]: r[4:] for r in rows}


COLUMNS = ["season", "league", "team", "load_id", "player_transfermarkt_id", "market_value", "loaded_at"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_files_in_any_order_and_a_restart(spark, folder, request, tmp_path):
    records = tables.roster_records(spark, request.getfixturevalue(folder))
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    wh, landing, progress = Warehouse(spark, f"{tmp_path}/store"), f"{tmp_path}/landing", f"{tmp_path}/progress"
    first.repartition(3).write.parquet(f"{landing}/a")
    some = found(follow_squads(spark, landing, wh, progress, max_files_per_trigger=2))
    assert some == replay([tuple(r) for r in first.select(*COLUMNS).collect()])
    second.repartition(2).write.parquet(f"{landing}/b")
    first.limit(50).write.parquet(f"{landing}/again")
    every = found(follow_squads(spark, landing, wh, progress))
    assert every == replay([tuple(r) for r in records.select(*COLUMNS).collect()])


def test_gaps_and_values(spark):
    day = lambda n: dt.datetime(2027, 1, n)
    # Made-up listings: player 1 stays and changes value, 2 leaves and returns, 3 is gone, 4 has no value.
    rows = [(1, 1, 5.0, 1), (1, 2, 1.0, 1), (1, 3, 1.0, 1), (1, 4, None, 1), (9, 1, 6.0, 2), (9, 4, None, 2), (3, 1, 6.0, 3), (3, 2, 1.0, 3), (3, 4, None, 3)]
    listed = spark.createDataFrame(
        [(2026, "serie-a", "alba", load, number, value, day(n)) for load, number, value, n in rows],
        "season int, league string, team string, load_id long, player_transfermarkt_id long, market_value double, loaded_at timestamp",
    )
    got = {k[3]: (v[0], v[1].day, v[2].day) for k, v in found(live_squads(listed)).items()}
    assert got == {1: (6.0, 1, 2), 2: (1.0, 3, 3), 4: (None, 1, 1)}


def test_nothing_has_arrived(spark, tmp_path):
    spark.createDataFrame([], ROSTER_RECORDS_SCHEMA).write.parquet(f"{tmp_path}/landing")
    assert follow_squads(spark, f"{tmp_path}/landing", Warehouse(spark, f"{tmp_path}/store"), f"{tmp_path}/progress").count() == 0
