"""Star schema, marts and feature tables against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from squadlake.operators import marts as M
from squadlake.plans import jobs

ORDERED = {"career_length", "league_series", "role_metric_series"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partition_count(spark, sf01, partitions):
    names = ["surrogate_keys", "foreigner_ratio", "test_dataset", "train_dataset", "player_dim_load"]
    before = {n: rows_of(getattr(jobs, n)(spark, sf01)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        for n in names:
            assert_same_rows(rows_of(getattr(jobs, n)(spark, sf01)), before[n])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_ids_are_consecutive_per_dimension(spark, odd):
    keys = jobs.surrogate_keys(spark, odd).collect()
    by_dim: dict[str, list[int]] = {}
    for r in keys:
        by_dim.setdefault(r["dimension"], []).append(r["id"])
    assert set(by_dim) == {"nation", "team", "role", "player"}
    for ids in by_dim.values():
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_every_foreign_key_resolves(spark, odd):
    from pyspark.sql import functions as F

    s = jobs.star(spark, odd)
    for fk, dim in (("player_id_fk", s.players), ("team_id_fk", s.teams), ("role_id_fk", s.roles)):
        dangling = s.facts.where(F.col(fk).isNotNull()).join(dim.select(F.col("id").alias(fk)), fk, "left_anti")
        assert dangling.count() == 0, fk
    orphans = s.players.join(s.nations.select(F.col("id").alias("nationality_id_fk")), "nationality_id_fk", "left_anti")
    assert orphans.count() == 0
    assert s.facts.where(F.col("team_id_fk").isNull()).count() == 0
    assert s.facts.count() == jobs.current_roster(spark, odd).count()


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_join_and_number_nothing_but_player_members(spark, sf01):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        plan = _executed(M.role_averages(jobs.member_facts(spark, sf01)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "row_number" not in plan
    assert "hashpartitioning(role" not in plan and "hashpartitioning(team" not in plan


def test_jobs_share_a_lasting_warehouse(spark, sf001, odd, tmp_path):
    where = str(tmp_path / "lasting")
    jobs.fact_load(spark, sf001, warehouse=where).collect()
    before = {r["name"]: r["id"] for r in jobs.team_dim_load(spark, sf001, warehouse=where).collect()}
    facts = jobs.fact_load(spark, odd, warehouse=where)
    after = {r["name"]: r["id"] for r in jobs.team_dim_load(spark, odd, warehouse=where).collect()}
    assert after.items() >= before.items()
    seasons = {r[0] for d in (sf001, odd) for r in jobs.current_roster(spark, d).select("season").distinct().collect()}
    assert {r[0] for r in facts.select("year").distinct().collect()} == seasons
