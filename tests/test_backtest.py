"""The backtest of the value model against a version that trains each season on its own."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

import pytest

from squadlake.operators.backtest import backtest, career_rows
from squadlake.plans import jobs


def expected(rows):
    """Players, training rows and baseline error of each season, from collected feature rows."""
    def order(r):
        return (r.market_value is None, -(r.market_value or 0), r.role is None, r.role or "", r.age is None, r.age or 0)

    careers = defaultdict(dict)
    for r in sorted(rows, key=order):
        careers[r.player_transfermarkt_id].setdefault(r.season, r.market_value)
    out = {}
    for season in {r.season for r in rows}:
        tests = [c[season] for c in careers.values() if min(c) == season]
        latest = [c[max(s for s in c if 2001 < s < season)] for c in careers.values() if any(2001 < s < season for s in c)]
        tests, latest = ([v for v in values if v is not None and v >= 0] for values in (tests, latest))
        if tests and latest:
            guess = math.log1p(median(latest))
            out[season] = len(tests), len(latest), sum(abs(guess - math.log1p(v)) for v in tests) / len(tests)
    return out


@pytest.fixture(scope="module")
def features(spark, sf01):
    return jobs.written(jobs.player_features(spark, sf01), "features")


def test_every_season_is_tested_on_what_came_before(features):
    careers = jobs.written(career_rows(features), "careers")
    rows = {r.season: r for r in backtest(careers).collect()}
    want = expected(features.collect())
    assert set(rows) == set(want)
    for season, (players, trained_on, error) in want.items():
        assert (rows[season].players, rows[season].trained_on) == (players, trained_on)
        assert rows[season].baseline_error == pytest.approx(error, rel=1e-9)
    assert sum(r.players * r.model_error for r in rows.values()) <= 0.9 * sum(r.players * r.baseline_error for r in rows.values())
    # Without what came later, the same errors.
    cut = jobs.written(career_rows(features.where("season <= 2015")), "careers")
    assert {r.season: r for r in backtest(cut).collect()} == {s: r for s, r in rows.items() if s <= 2015}


def test_nothing_to_learn_from(features):
    assert backtest(career_rows(features.where("false"))).collect() == []
    assert backtest(career_rows(features.where("season = 2015"))).collect() == []
