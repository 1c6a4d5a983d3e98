"""Club graph, sketches and the value model against brute-force or held-out checks."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadlake.operators import history as H
from squadlake.plans import jobs


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _roster_pairs(spark, data_dir):
    return [(r[0], r[1]) for r in jobs.current_roster(spark, data_dir).select("player_transfermarkt_id", "team").distinct().collect()]


def test_components_match_union_find(spark, data_dir):
    pairs = _roster_pairs(spark, data_dir)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_player = defaultdict(list)
    for pid, team in pairs:
        by_player[pid].append(team)
        find(team)
    for teams in by_player.values():
        for t in teams[1:]:
            a, b = find(teams[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r["team"]: (r["component"], r["size"]) for r in jobs.club_network_components(spark, data_dir).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, data_dir):
    roster = jobs.current_roster(spark, data_dir)
    teams = sorted(r[0] for r in roster.select("team").distinct().collect())
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for r in H.player_moves(roster).collect():
        w[idx[r["from_team"]], idx[r["to_team"]]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (share @ w + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r["team"]: r["rank"] for r in jobs.club_transfer_pagerank(spark, data_dir).collect()}
    assert set(got) == set(teams)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for t in teams:
        assert math.isclose(got[t], rank[idx[t]], rel_tol=1e-8, abs_tol=1e-12)


def test_distinct_players_within_bounds(spark, data_dir):
    roster = jobs.current_roster(spark, data_dir)
    exact = {
        (r[0], r[1]): r[2]
        for r in roster.groupBy("season", "league").agg(F.count_distinct("player_transfermarkt_id")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_players_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        bound = 0.05 * e if e >= 100 else 5
        assert abs(got[k] - e) <= bound, (k, got[k], e)


def test_value_quantiles_are_members_near_their_rank(spark, data_dir):
    roster = jobs.current_roster(spark, data_dir).where(F.col("market_value").isNotNull())
    values = defaultdict(list)
    for r in roster.select("season", "league", "market_value").collect():
        values[(r[0], r[1])].append(r[2])
    got = {(r["season"], r["league"]): r for r in jobs.value_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[k][col]
            assert v in vs
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - slack <= target <= hi + slack, (k, col, v, target)


def test_value_model_beats_median(spark, data_dir):
    preds = {r[0]: r[1] for r in jobs.market_value_model(spark, data_dir).collect()}
    test = jobs.test_dataset(spark, data_dir).collect()
    train = jobs.train_dataset(spark, data_dir, exclude_test=True).where(F.col("market_value").isNotNull())
    assert set(preds) == {r["player_transfermarkt_id"] for r in test}
    assert all(v is not None and v >= 0 for v in preds.values())
    median = float(np.median([r[0] for r in train.select("market_value").collect()]))
    known = [r for r in test if r["market_value"] is not None]
    model_err = np.mean([abs(math.log1p(preds[r["player_transfermarkt_id"]]) - math.log1p(r["market_value"])) for r in known])
    base_err = np.mean([abs(math.log1p(median) - math.log1p(r["market_value"])) for r in known])
    assert model_err <= 0.9 * base_err, (model_err, base_err)
    again = {r[0]: r[1] for r in jobs.market_value_model(spark, data_dir).collect()}
    assert again == preds
