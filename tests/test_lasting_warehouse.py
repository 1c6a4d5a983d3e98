"""One warehouse over many loads: whatever is loaded, and in whatever order, it ends as if all came at once."""

from __future__ import annotations

import random

import pytest

from compare import assert_same_rows, duck, rows_of
from made_up import batch, leagues, records
from squadlake.operators.roster import RAW_COLUMNS, current_roster, stage
from squadlake.plans import jobs
from squadlake.plans import loads as L
from squadlake.plans.store import Warehouse
from test_loads import RELAXED


def history(wh):
    return rows_of(wh.read("raw").select(*RAW_COLUMNS))


def test_batches_in_any_order_give_the_same_history(spark):
    first = batch(1, 1, 2025, "club-a", range(5)) + batch(1, 1, 2025, "club-b", range(10, 14))
    batches = [
        first,
        batch(2, 2, 2025, "club-b", [10, 10, 11]),
        batch(3, 3, 2025, "club-c", range(20, 23)),
        batch(4, 4, 2024, "club-a", range(3)) + batch(4, 4, 2025, "club-a", range(4)),
    ]
    want = rows_of(current_roster(stage(records(spark, sum(batches, [])))))
    for seed in range(2):
        wh = Warehouse.fresh(spark, "any-order")
        order = random.Random(seed).sample(batches, len(batches))
        for rows in [*order, order[0]]:
            L.merge_into_raw(wh, stage(records(spark, rows)))
        assert_same_rows(history(wh), want)


def test_a_load_works_after_a_gate_that_refused_all(spark, tmp_path):
    records(spark, batch(1, 1, 2025, "club-a", range(5))).write.parquet(f"{tmp_path}/roster_records.parquet")
    leagues(spark).write.parquet(f"{tmp_path}/leagues.parquet")
    root = f"{tmp_path}/warehouse"
    assert [r.passed for r in jobs.quality_gate(spark, str(tmp_path), warehouse=root).collect()] == [False]
    assert Warehouse(spark, root).read("raw").count() == 0
    assert jobs.fact_load(spark, str(tmp_path), warehouse=root).count() == 5


def test_season_rules_of_a_backfill_and_a_later_load_stay_side_by_side(spark):
    wh = Warehouse.fresh(spark, "side-by-side")
    L.backfill(wh, stage(records(spark, batch(1, 1, 2024, "club-a", range(5)) + batch(1, 1, 2025, "club-a", range(5)))), leagues(spark), suite=RELAXED)
    rows = stage(records(spark, batch(2, 2, 2025, "club-b", range(3)))).drop("load_id", "loaded_at")
    rejects = spark.createDataFrame([], "url string, reason string")
    out = L._stage_gate_publish(wh, rows, rejects, leagues(spark), 2025, L.DEFAULT_AS_OF, RELAXED).first()
    assert out["facts_written"] == 3
    assert {r["season"] for r in wh.read("gate", "season_rules").collect()} == {2024, 2025}
    assert sorted(r["year"] for r in wh.read("fact").collect()) == [2024] * 5 + [2025] * 8


def test_a_failed_run_changes_nothing(spark):
    wh = Warehouse.fresh(spark, "failed-run")
    L.merge_into_raw(wh, stage(records(spark, batch(1, 1, 2025, "club-a", range(5)))))
    before = history(wh)
    with pytest.raises(ZeroDivisionError), wh.run():
        L.merge_into_raw(wh, stage(records(spark, batch(2, 2, 2025, "club-a", range(9)))))
        assert len(history(wh)) == 9
        assert_same_rows(history(Warehouse(spark, wh.root)), before)
        1 / 0
    assert_same_rows(history(wh), before)
    assert_same_rows(history(Warehouse(spark, wh.root)), before)


def test_daily_loads_keep_one_warehouse(spark, sf001):
    wh = Warehouse.fresh(spark, "daily")
    args = jobs.staged_records(spark, sf001), jobs.tables.leagues(spark, sf001)
    reports = rows_of(L.daily_loads(wh, *args))
    assert_same_rows(reports, duck(sf001, L.WAREHOUSE_LOADS_SQL))
    players = rows_of(wh.read("dim", "player").select("id", "transfermarkt_id"))
    assert_same_rows(rows_of(L.daily_loads(wh, *args)), reports)
    assert_same_rows(rows_of(wh.read("dim", "player").select("id", "transfermarkt_id")), players)
    assert len({i for i, _ in players}) == len(players)
