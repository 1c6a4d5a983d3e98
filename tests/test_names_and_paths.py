"""Respelt players, career routes and season summaries against versions that try everything."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest

from squadlake.operators import approx, names, paths
from squadlake.plans import jobs

BORN = dt.date(1990, 5, 17)
RECORDS = "player_transfermarkt_id long, name string, date_of_birth date, season int"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pairs_by_trying_all(rows, most: int) -> set[tuple]:
    seasons = defaultdict(set)
    for number, _, _, season in rows:
        seasons[number].add(season)
    best: dict[tuple, int] = {}
    known = {(n, born, names.plain_name(name)) for n, name, born, _ in rows if None not in (n, name, born)}
    for (a, born_a, name_a), (b, born_b, name_b) in itertools.combinations(sorted(known), 2):
        if a != b and born_a == born_b and (d := distance(name_a, name_b)) <= most:
            best[a, b] = min(d, best.get((a, b), d))
    return {(a, b, d, len(seasons[a] & seasons[b])) for (a, b), d in best.items()}


def test_plain_name():
    assert names.plain_name(" JOSÉ  da Silva ") == "jose da silva"
    assert names.plain_name("José") == "jose"
    assert names.plain_name(" ") == ""


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_respelt_players(spark, most):
    # Made-up names: a few stems with up to four random slips each, short ones and accents among them.
    rng = random.Random(most)
    rows = [(900, None, BORN, 2000), (901, "anna", None, 2000), (None, "anna", BORN, 2000), (902, "", BORN, 2001), (903, " ", BORN, 2001), (904, "a", BORN, 2001)]
    for number in range(150):
        name = list(rng.choice(["Mario Rossi", "Jo", "Ana", "Óscar Núñez", "Jean-Pierre de la Fontaine", "øø"]))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", " ", "r"])
        row = (number, "".join(name), BORN + dt.timedelta(days=rng.randrange(2)), 2000 + number % 3)
        rows += [row] * rng.randrange(1, 3) + [(*row[:3], 2001)] * rng.randrange(2)
    found = names.respelt_players(spark.createDataFrame(rows, RECORDS), most)
    got = [tuple(r) for r in found.collect()]
    want = pairs_by_trying_all(rows, most)
    assert len(got) == len(set(got)) and len(want) > 20
    assert set(got) == want


def test_respelt_players_of_landed_records(spark, sf001, odd):
    for data_dir in (sf001, odd):
        rows = [tuple(r) for r in jobs.staged_records(spark, data_dir).select("player_transfermarkt_id", "name", "date_of_birth", "season").distinct().collect()]
        by_day = defaultdict(list)
        for row in rows:
            by_day[row[2]].append(row)
        seasons = defaultdict(set)
        for number, _, _, season in rows:
            seasons[number].add(season)
        want = {p[:2]: p[2] for day, some in by_day.items() if day for p in pairs_by_trying_all(some, 2)}
        got = {(r.id_a, r.id_b): (r.distance, r.shared_seasons) for r in jobs.respelt_players(spark, data_dir).collect()}
        assert {k: v[0] for k, v in got.items()}.keys() == want.keys()
        assert all(v[1] == len(seasons[k[0]] & seasons[k[1]]) for k, v in got.items())


def test_career_paths(spark):
    rng = random.Random(7)
    stints = {(n, 2000 + s, rng.choice("abcd")) for n in range(12) for s in range(5) for _ in range(rng.choice([0, 1, 1, 2]))}
    rows = [*stints, *list(stints)[:9], (1, 2001, None), (None, 2001, "a")]
    roster = spark.createDataFrame(rows, "player_transfermarkt_id long, season int, team string")

    followers = defaultdict(set)
    for number in range(12):
        own = sorted((s, t) for n, s, t in stints if n == number)
        for size in range(2, 6):
            for some in itertools.combinations(own, size):
                if all(a[0] < b[0] and a[1] != b[1] for a, b in itertools.pairwise(some)):
                    followers[" > ".join(t for _, t in some)].add(number)
    want = {(p, p.count(">") + 1, len(who)) for p, who in followers.items() if len(who) >= 3}
    keep = lambda df, name: df.checkpoint()
    got = [tuple(r) for r in paths.career_paths(roster, keep, 3).collect()]
    assert max(clubs for _, clubs, _ in want) >= 3
    assert sorted(got) == sorted(want)
    assert paths.career_paths(roster.limit(0), keep, 3).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_season_sketches(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    players, values = defaultdict(set), defaultdict(list)
    for league, season, number, value in jobs.current_roster(spark, data_dir).select("league", "season", "player_transfermarkt_id", "market_value").collect():
        players[league, season].add(number)
        values[league, season] += [] if value is None else [value]
    got = {(r.league, r.from_season, r.to_season): r for r in jobs.season_sketches(spark, data_dir).collect()}
    assert got.keys() == {(l, a, b) for l, a in players for m, b in players if l == m and a <= b}
    for (league, first, last), row in got.items():
        span = [k for k in players if k[0] == league and first <= k[1] <= last]
        exact = len(set().union(*(players[k] for k in span)))
        assert abs(row.approx_players - exact) <= (0.05 * exact if exact >= 100 else 5)
        listed = sorted(v for k in span for v in values[k])
        assert row.valued_rows == len(listed)
        if not listed:
            assert row.approx_median is None
            continue
        low, high = listed.index(row.approx_median) + 1, len(listed) - listed[::-1].index(row.approx_median)
        slack, target = max(1, 0.01 * len(listed)), math.ceil(0.5 * len(listed))
        assert low - slack <= target <= high + slack


def test_summaries_of_an_empty_roster(spark):
    empty = spark.createDataFrame([], "league string, season int, player_transfermarkt_id long, market_value double")
    assert approx.span_answers(approx.season_summaries(empty)).count() == 0


def test_respelt_players_broadcasts_no_table(spark):
    rows = [(1, "1990-01-01", "Jon Smith", 2001), (2, "1990-01-01", "John Smith", 2002)]
    records = spark.createDataFrame(rows, f"{names.ID} long, date_of_birth string, name string, season int")
    found = names.respelt_players(records)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
