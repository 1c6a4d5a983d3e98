"""Property tests: native parsers against plain-Python statements of the same rules.

The Python functions below restate each parsing rule directly; Hypothesis
feeds both sides the same generated texts (site-shaped and arbitrary).
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squadlake.functions import normalize as N
from squadlake.functions.htmlrows import read_rows
from squadlake.plans import jobs

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def money_rule(t):
    if t is None or t in ("", "-"):
        return None
    rest = t[1:]
    if rest.endswith("m"):
        num, scale = rest[:-1], 1.0
    else:
        num, scale = rest[: max(len(rest) - 3, 0)], 1000.0
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", num):
        return None
    return float(num) / scale if scale != 1.0 else float(num)


def height_rule(t):
    if t is None or t in ("", "-"):
        return None
    s = t.replace(",", "")
    s = s[: max(len(s) - 2, 0)]
    if len(s) == 2:
        s += "0"
    return int(s) if re.fullmatch(r"[0-9]+", s) else None


def text_date_rule(t):
    if t is None:
        return None
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", t).strip(" ")
    m = re.fullmatch(r"(" + "|".join(MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2)))
    except ValueError:
        return None


def age_rule(t):
    if t is None:
        return None
    m = re.search(r"\(([0-9]{2})\)", t)
    return int(m.group(1)) if m else None


money_text = st.one_of(
    st.builds(lambda n, u: f"€{n}{u}", st.decimals(min_value=0, max_value=500, places=2).map(str), st.sampled_from(["m", "Th.", "k", "", "M"])),
    st.text(alphabet="€0123456789.,mTh k-", max_size=10),
    st.none(),
)
height_text = st.one_of(
    st.builds(lambda a, b, u: f"{a},{b}{u}", st.integers(0, 2), st.integers(0, 99), st.sampled_from([" m", "m", ""])),
    st.text(alphabet="0123456789,. m-", max_size=8),
    st.none(),
)
date_text = st.one_of(
    st.builds(
        lambda m, d, y, sep: f"{m}{sep}{d},{sep}{y}",
        st.sampled_from(MONTHS + ["Jun.", "jan", "Sept"]),
        st.integers(0, 40),
        st.integers(900, 2100),
        st.sampled_from([" ", "  ", "\t", " "]),
    ),
    st.text(max_size=14),
    st.none(),
)

FAST = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r["v"] for r in df.select(expr(F.col("t")).alias("v")).collect()]


@FAST
@given(st.lists(money_text, min_size=1, max_size=25))
def test_money_matches_rule(spark, values):
    assert _apply(spark, N.parse_money, values) == [money_rule(v) for v in values]


@FAST
@given(st.lists(height_text, min_size=1, max_size=25))
def test_height_matches_rule(spark, values):
    assert _apply(spark, N.parse_height, values) == [height_rule(v) for v in values]


@FAST
@given(st.lists(date_text, min_size=1, max_size=25))
def test_text_date_matches_rule(spark, values):
    assert _apply(spark, N.parse_text_date, values) == [text_date_rule(v) for v in values]


@FAST
@given(st.lists(st.one_of(st.text(alphabet="()0123456789 -Jan,", max_size=12), st.none()), min_size=1, max_size=25))
def test_age_matches_rule(spark, values):
    assert _apply(spark, N.parse_age, values) == [age_rule(v) for v in values]


@FAST
@given(st.lists(st.lists(st.text(max_size=3), max_size=14), min_size=1, max_size=20))
def test_realign_matches_rule(spark, rows):
    def rule(t):
        if len(t) == 11:
            return t[:3] + t[4:]
        if len(t) == 12:
            return t[:3] + t[5:]
        return t

    df = spark.createDataFrame([(r,) for r in rows], "t array<string>")
    got = [r["v"] for r in df.select(N.realign_tokens("t").alias("v")).collect()]
    assert got == [rule(r) for r in rows]


# Tag soup made up for the test: random nesting, unclosed and stray tags.
_tags = st.sampled_from(
    ["<div class='responsive-table'>", "</div>", "<table>", "</table>", "<tr class='odd'>", "<tr class='even'>",
     "</tr>", "<td>", "</td>", "<img class='flaggenrahmen' title='X' src='s'/>", "<a class='spielprofil_tooltip' id='7'>",
     "</a>", "<br>", "&nbsp;", "&amp;", "text", "  ", "<script>x<tr class='odd'></script>", "<!-- c -->", "<p>"]
)


@settings(max_examples=200, deadline=None)
@given(st.lists(_tags, max_size=60))
def test_row_reader_never_fails_and_rows_hold_stripped_tokens(parts):
    has_table, rows = read_rows("".join(parts))
    assert isinstance(has_table, bool)
    classes = [r.row_class for r in rows]
    assert classes == sorted(classes)  # even rows come before odd rows
    for r in rows:
        assert all(tok and tok == tok.strip() for tok in r.tokens)


def _python_nodes(plan: str) -> list[str]:
    return [k for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas") if k in plan]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_per_key_is_combined_before_the_shuffle(spark, sf001):
    from squadlake.operators import warehouse as W

    roster = jobs.current_roster(spark, sf001)
    for df in (W.nation_members(roster), W.player_members(roster), W.team_members(roster)):
        plan = _plan(df)
        assert "partial_min" in plan, plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_valued_players(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_catalogue_and_small_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.foreigner_flag(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
