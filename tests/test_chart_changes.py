"""Chart points that each day moves, against charts computed afresh from all batches up to that day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up import batch, leagues, records
from squadlake.functions.columns import utc_date
from squadlake.operators import marts as M
from squadlake.operators import warehouse as W
from squadlake.operators.roster import current_roster, stage
from squadlake.plans import jobs
from squadlake.plans.deltas import daily_chart_changes, moved_points
from squadlake.plans.loads import published_charts
from squadlake.plans.store import Warehouse


def points(charts):
    return {(r.league, r.role, r.metric, r.season): r.value for r in charts.collect()}


def computed(staged, homes, day):
    """The charts of all batches whose last row was loaded by ``day``."""
    loaded = staged.groupBy("load_id").agg(utc_date(F.max("loaded_at")).alias("day")).where(F.col("day") <= F.lit(day))
    facts = W.member_facts(current_roster(staged.join(loaded, "load_id", "left_semi").select(*staged.columns)))
    ratios = M.foreigner_ratio(M.foreigner_flag(W.fact_nationality(facts), homes))
    return points(M.chart_points(ratios, M.role_averages(facts)))


def same(a, b):
    return a == b if a is None or b is None else a == pytest.approx(b, rel=1e-9)


def check(wh, staged, homes):
    changes = daily_chart_changes(wh, staged, homes).collect()
    days = sorted({r.day for r in staged.groupBy("load_id").agg(utc_date(F.max("loaded_at")).alias("day")).collect()})
    before = {}
    for day in days:
        after = computed(staged, homes, day)
        want = {p: "added" for p in after.keys() - before.keys()} | {p: "removed" for p in before.keys() - after.keys()}
        want |= {p: "changed" for p in after.keys() & before.keys() if not same(before[p], after[p])}
        got = {(r.league, r.role, r.metric, r.season): r for r in changes if r.load_day == day}
        assert {p: r.change for p, r in got.items()} == want
        assert all(same(r.old_value, before.get(p)) and same(r.new_value, after.get(p)) for p, r in got.items())
        before = after
    stored = points(published_charts(wh))
    assert stored.keys() == before.keys() and all(same(stored[p], before[p]) for p in stored)
    assert len(daily_chart_changes(wh, staged, homes).collect()) == len(changes)
    return changes


def test_landed_days(spark, sf001):
    staged = jobs.written(jobs.staged_records(spark, sf001), "staged")
    check(Warehouse.fresh(spark, "chart-days"), staged, jobs.tables.leagues(spark, sf001))


def test_a_correction_of_an_old_season_moves_later_ones(spark):
    days = [
        batch(1, 1, 2024, "club-a", range(12)) + batch(1, 1, 2025, "club-a", range(12)),
        # Player 3 turns out to have been French from the start, which 2025 shows too.
        batch(2, 2, 2024, "club-a", [p for p in range(12) if p != 3]) + batch(2, 2, 2024, "club-a", [3], "France"),
        # Too few goalkeepers are left for an average.
        batch(3, 3, 2024, "club-a", range(5)),
        # Nobody's nationality is known any more, so 2025 has no foreign percentage.
        batch(4, 4, 2024, "club-a", range(12), None) + batch(4, 4, 2025, "club-a", range(12), None),
    ]
    staged = jobs.written(stage(records(spark, sum(days, []))), "staged")
    wh = Warehouse.fresh(spark, "corrections")
    changes = check(wh, staged, leagues(spark))
    second = {(r.metric, r.season, r.change) for r in changes if r.load_day == dt.date(2027, 1, 2)}
    assert second == {("ratio_foreigners", 2024, "changed"), ("ratio_foreigners", 2025, "changed")}
    assert {r.change for r in changes if r.load_day == dt.date(2027, 1, 4)} == {"removed"}


def test_tables_published_whole_are_taken_over(spark):
    wh = Warehouse.fresh(spark, "taken-over")
    staged = stage(records(spark, batch(1, 1, 2024, "club-a", range(12)) + batch(1, 1, 2025, "club-a", range(12)) + batch(2, 2, 2025, "club-b", [20], "France")))
    daily_chart_changes(wh, staged.where("load_id = 1"), leagues(spark))
    for name in ("foreigner_ratio", "role_averages"):
        wh.publish(wh.read_published(name), name)
    moved = daily_chart_changes(wh, staged, leagues(spark)).where("load_day = '2027-01-02' and metric = 'ratio_foreigners'").collect()
    assert [(r.season, r.change, r.old_value) for r in moved] == [(2025, "changed", 0.0)]
    assert wh.read_published("foreigner_ratio").count() == 2


def test_nulls_differ_from_numbers_only(spark):
    schema = "league string, role string, metric string, season int, value double"
    before = spark.createDataFrame([("a", None, "m", 1, None), ("a", None, "m", 2, None), ("a", "r", "m", 3, 1.0)], schema)
    after = spark.createDataFrame([("a", None, "m", 1, None), ("a", None, "m", 2, 0.0), ("a", "r", "m", 3, 1.0 + 1e-12)], schema)
    assert [tuple(r) for r in moved_points(before, after).collect()] == [("a", None, "m", 2, "changed", None, 0.0)]


def test_the_history_is_searched_for_players_once_a_day(spark, monkeypatch):
    searched = []
    traits = W.player_traits
    monkeypatch.setattr(W, "player_traits", lambda roster: searched.append(1) or traits(roster))
    days = [batch(day, day, 2024, "club-a", range(10 + day)) for day in (1, 2)]
    daily_chart_changes(Warehouse.fresh(spark, "once"), stage(records(spark, sum(days, []))), leagues(spark))
    assert len(searched) == 2


def test_traits_are_those_of_the_members(spark):
    rows = batch(1, 1, 2024, "club-a", range(5)) + batch(2, 2, 2025, "club-b", range(3, 9), "France") + batch(3, 3, 2023, "club-c", [4], None)
    roster = jobs.written(stage(records(spark, rows)), "roster")
    traits = W.player_traits(roster)
    assert {tuple(r) for r in traits.collect()} == {tuple(r) for r in W.player_members(roster).select(*traits.columns).collect()}
    assert "player_picture_url" not in traits._jdf.queryExecution().executedPlan().toString()
