"""Field parsers: the site's own examples, and parity with reference SQL over landed rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of
from squadlake.functions import normalize as N
from squadlake.plans import jobs
from squadlake.sources import frontier, pages


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text,want",
    [("€1.50m", 1.5), ("€500Th.", 0.5), ("€75Th.", 0.075), ("€500k", 0.005), ("-", None), ("", None), (None, None),
     ("€1.2.3m", None), ("€1dm", None)],
)
def test_money(spark, text, want):
    assert _one(spark, N.parse_money, text) == want


@pytest.mark.parametrize(
    "text,want",
    [("1,56 m", 156), ("1,8 m", 180), ("1,93m", 190), ("2 m", 2), ("1.93 m", None), ("-", None), (None, None)],
)
def test_height(spark, text, want):
    assert _one(spark, N.parse_height, text) == want


@pytest.mark.parametrize(
    "text,want",
    [("Jan 01, 2021", dt.date(2021, 1, 1)), ("Jul 9, 2012", dt.date(2012, 7, 9)), ("Feb 30, 2021", None),
     ("January 1, 2021", None), ("Jan 001, 2021", None), ("-", None), (None, None), ("  Jul   9, 2012 ", dt.date(2012, 7, 9))],
)
def test_text_date(spark, text, want):
    assert _one(spark, N.parse_text_date, text) == want


@pytest.mark.parametrize(
    "text,date,age",
    [("Jan 01, 1995 (28)", dt.date(1995, 1, 1), 28), ("- (31)", None, 31), ("(9)", None, None), ("(100)", None, None),
     ("-", None, None)],
)
def test_birth_and_age(spark, text, date, age):
    assert _one(spark, N.parse_birth_date, text) == date
    assert _one(spark, N.parse_age, text) == age


def test_sentinel_keeps_dash(spark):
    assert _one(spark, N.drop_not_available, "N/A") is None
    assert _one(spark, N.drop_not_available, "-") == "-"
    assert _one(spark, N.drop_not_available, "n/a") == "n/a"


def test_realign(spark):
    df = spark.createDataFrame(
        [(list("abcdefghijk"),), (list("abcdefghijkl"),), (list("abcdefghi"),), (list("abcdefghijklm"),)], "t array<string>"
    )
    got = [r["v"] for r in df.select(N.realign_tokens("t").alias("v")).collect()]
    assert got[0] == list("abcefghijk")
    assert got[1] == list("abcfghijkl")
    assert got[2] == list("abcdefghi")
    assert got[3] == list("abcdefghijklm")


CASES = [
    ("token_realign", N.TOKEN_REALIGN_SQL),
    ("normalize_money", N.NORMALIZE_MONEY_SQL),
    ("normalize_dates", N.NORMALIZE_DATES_SQL),
    ("extract_birth_dates", N.EXTRACT_BIRTH_DATES_SQL),
    ("extract_ages", N.EXTRACT_AGES_SQL),
    ("normalize_heights", N.NORMALIZE_HEIGHTS_SQL),
    ("normalize_sentinels", N.NORMALIZE_SENTINELS_SQL),
    ("derive_provenance", N.DERIVE_PROVENANCE_SQL),
    ("parsed_rows_roster", N.PARSED_ROWS_ROSTER_SQL),
    ("season_frontier", frontier.SEASON_FRONTIER_SQL),
    ("page_scan", pages.PAGE_SCAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, sql, where):
    data_dir = request.getfixturevalue(where)
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    want = duck(data_dir, sql)
    assert len(got) > 0
    assert_same_rows(got, want)


def test_frontier_bounds(spark, sf01):
    f = jobs.season_frontier(spark, sf01, 1991, 1992)
    counts = {r["season"]: r["n"] for r in f.groupBy("season").agg(F.count("*").alias("n")).collect()}
    assert counts == {1991: 4, 1992: 5}
    assert jobs.season_frontier(spark, sf01, 2000, 1999).count() == 0
