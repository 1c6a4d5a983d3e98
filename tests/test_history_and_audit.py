"""Roster-history analytics and batch audits against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of
from squadlake.operators import audit as A
from squadlake.operators import history as H
from squadlake.operators import players as P
from squadlake.plans import jobs

CASES = [
    ("player_moves", H.PLAYER_MOVES_SQL),
    ("squad_sizes", H.SQUAD_SIZES_SQL),
    ("market_value_change", H.MARKET_VALUE_CHANGE_SQL),
    ("top_valued_players", H.TOP_VALUED_PLAYERS_SQL),
    ("player_career_summary", H.PLAYER_CAREER_SUMMARY_SQL),
    ("contract_expiry_outlook", H.CONTRACT_EXPIRY_OUTLOOK_SQL),
    ("nationality_diversity", H.NATIONALITY_DIVERSITY_SQL),
    ("team_league_history", H.TEAM_LEAGUE_HISTORY_SQL),
    ("role_mix", H.ROLE_MIX_SQL),
    ("age_profile", H.AGE_PROFILE_SQL),
    ("squad_turnover", H.SQUAD_TURNOVER_SQL),
    ("player_versions", P.PLAYER_VERSIONS_SQL),
    ("moves_with_value", P.MOVES_WITH_VALUE_SQL),
    ("value_repair", P.VALUE_REPAIR_SQL),
    ("tenure_survival", P.TENURE_SURVIVAL_SQL),
    ("batch_diff", A.BATCH_DIFF_SQL),
    ("duplicate_records", A.DUPLICATE_RECORDS_SQL),
    ("identity_conflicts", A.IDENTITY_CONFLICTS_SQL),
    ("namesakes", A.NAMESAKES_SQL),
    ("attribute_conflicts", A.ATTRIBUTE_CONFLICTS_SQL),
    ("late_batches", A.LATE_BATCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, sql, where):
    data_dir = request.getfixturevalue(where)
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    want = duck(data_dir, sql)
    assert len(got) > 0 or name in {"identity_conflicts"}
    assert_same_rows(got, want)


def test_repeats_are_judged_on_landed_text(spark):
    """Two rows differing only in invalid date texts are not repeats; identical rows are."""
    import datetime as dt

    from squadlake.operators.audit import duplicate_records
    from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA

    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    # made-up rows for the test
    base = ["Ann Lee", "club-a", "serie-a", "Goalkeeper", "1990-02-30", 30, 180, "right", None, None, 1.5,
            "Italy", "f.png", 1, "p.jpg", "2027-01-01", 2026, 9, at]
    other = list(base)
    other[4] = "1990-02-31"
    second_team = list(base)
    second_team[1] = "club-b"
    df = spark.createDataFrame([tuple(base), tuple(base), tuple(other), tuple(second_team)], ROSTER_RECORDS_SCHEMA)
    row = duplicate_records(df).first()
    assert (row["rows"], row["exact_repeats"], row["multi_team_players"]) == (4, 1, 1)
