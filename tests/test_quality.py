"""Quality rules, gate and row quarantine against their reference SQL, plus failure cases."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck, rows_of
from squadlake.operators import quality as Q
from squadlake.operators import roster as R
from squadlake.plans import jobs
from squadlake.sources import tables

CASES = [
    ("check_column_order", Q.CHECK_COLUMN_ORDER_SQL),
    ("check_row_count", Q.CHECK_ROW_COUNT_SQL),
    ("check_not_null", Q.CHECK_NOT_NULL_SQL),
    ("check_unique_ratio", Q.CHECK_UNIQUE_RATIO_SQL),
    ("check_types", Q.CHECK_TYPES_SQL),
    ("check_in_set", Q.CHECK_IN_SET_SQL),
    ("check_min", Q.CHECK_MIN_SQL),
    ("check_max", Q.CHECK_MAX_SQL),
    ("check_mean", Q.CHECK_MEAN_SQL),
    ("quality_gate", Q.QUALITY_GATE_SQL),
    ("record_quarantine", Q.RECORD_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, sql, where):
    data_dir = request.getfixturevalue(where)
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    want = duck(data_dir, sql)
    assert_same_rows(got, want)


def test_suite_has_39_rules_per_batch(spark, sf01):
    res = jobs._batch_rules(spark, sf01)
    per_batch = {r["n"] for r in res.groupBy("load_id").count().withColumnRenamed("count", "n").collect()}
    assert per_batch == {39}


def _batch(spark, rows):
    from squadlake.sources.tables import ROSTER_RECORDS_SCHEMA

    return R.stage(spark.createDataFrame(rows, ROSTER_RECORDS_SCHEMA))


def _row(i, **kw):
    base = dict(
        name=f"Player {i}", team=f"team-{i % 40}", league="serie-a", role="Goalkeeper", date_of_birth=f"19{60 + i % 30}-01-{1 + i % 28:02d}",
        age=18 + i % 20, height=176 + i % 10, foot="right", joined="2020-07-01", contract_expires="2022-06-30",
        market_value=1.5, nationality="Italy", nation_flag_url="https://flags.example/it.png",
        player_transfermarkt_id=1000 + i, player_picture_url="https://pics.example/p.jpg", updated_on="2021-01-01",
        season=2020, load_id=7, loaded_at=dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
    )
    base.update(kw)
    return base


def test_each_rule_kind_can_fail(spark, sf01):
    # A made-up batch of 12 rows: too few rows, a bad role, foot and league,
    # an age minimum out of range, and heights all NULL.
    rows = [_row(i, height=None) for i in range(12)]
    rows[0]["role"] = "Wing-Back"
    rows[1]["foot"] = "Left"
    rows[2]["league"] = "liga-norte"
    rows[3]["age"] = 5
    res = {r["rule_id"]: r for r in Q.rule_results(_batch(spark, rows), tables.leagues(spark, sf01), ["load_id"]).collect()}
    assert not res["row_count"]["success"]
    assert not res["in_set:role"]["success"] and res["in_set:role"]["observed"] == 1.0
    assert not res["in_set:foot"]["success"]
    assert not res["in_set:league"]["success"]
    assert not res["min:age"]["success"]
    assert res["min:height"]["observed"] is None and not res["min:height"]["success"]
    assert res["mean:height"]["observed"] is None and not res["mean:height"]["success"]
    assert not res["not_null:height"]["success"]
    assert res["type:age"]["success"] and res["column_order"]["success"]


def test_type_and_order_rules_read_the_schema(spark, sf01):
    rows = [_row(i) for i in range(3)]
    staged = _batch(spark, rows)
    swapped = staged.select("team", "name", *[c for c in staged.columns if c not in ("team", "name")])
    res = {r["rule_id"]: r for r in Q.rule_results(swapped.withColumn("age", swapped["age"].cast("string")),
                                                 tables.leagues(spark, sf01), ["load_id"]).collect()}
    assert res["column_order"]["observed"] == 0.0
    assert not res["type:age"]["success"]


def test_batch_gate_blocks_on_any_failed_rule(spark, sf01):
    # made-up batches: one fine apart from its size, one with an unknown league as well
    good = [_row(i, load_id=1) for i in range(12)]
    bad = [_row(i, load_id=2, league="liga-norte" if i == 0 else "serie-a") for i in range(12)]
    loose = Q.Suite(row_bounds=(10, 20))
    results, gate = Q.batch_gate(_batch(spark, good + bad), tables.leagues(spark, sf01), loose)
    verdicts = {r["load_id"]: r for r in gate.collect()}
    assert results.count() == 2 * 39
    assert "in_set:league" in verdicts[2]["failed_rule_ids"] and not verdicts[2]["passed"]
    assert set(verdicts[2]["failed_rule_ids"]) - set(verdicts[1]["failed_rule_ids"]) == {"in_set:league"}
    for v in verdicts.values():
        assert v["failed_rules"] == len(v["failed_rule_ids"]) and v["failed_rule_ids"] == sorted(v["failed_rule_ids"])
        assert v["passed"] == (v["failed_rules"] == 0) and v["rows"] == 12 and v["season"] == 2020
