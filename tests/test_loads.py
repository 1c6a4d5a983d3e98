"""End-to-end loads: refresh idempotence, gate blocking, and backfill versus sequential loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of
from squadlake.operators import quality as Q
from squadlake.operators.roster import RAW_COLUMNS
from squadlake.plans import jobs
from squadlake.plans import loads as L
from squadlake.plans.store import Warehouse
from squadlake.sources import tables

RELAXED = Q.Suite(
    row_bounds=(1, 10**9),
    unique_ratio=[("name", 0.0, 1.0), ("team", 0.0, 1.0), ("date_of_birth", 0.0, 1.0)],
    not_null=[(c, 0.0) for c, _ in Q.NOT_NULL_RULES],
    minimum=[("age", 0, 100), ("height", 0, 1000)],
    maximum=[("age", 0, 100), ("height", 0, 1000)],
    mean=[("height", 0, 1000)],
)


def test_failed_gate_changes_no_published_table(spark, sf01):
    wh = Warehouse.fresh(spark, "gate-blocks")
    out = L.load_season(wh, tables.squad_pages(spark, sf01), tables.leagues(spark, sf01), 2026).first()
    assert out["staged"] > 0 and not out["passed"] and out["facts_written"] == 0
    assert not wh.exists("raw") and not wh.exists("fact") and not wh.exists("dim")
    assert wh.exists("gate", "season_rules") and wh.exists("quarantine", "rejected_rows")


def test_season_load_publishes_and_reload_is_idempotent(spark, sf01):
    wh = Warehouse.fresh(spark, "season-load")
    pages, leagues = tables.squad_pages(spark, sf01), tables.leagues(spark, sf01)
    out = L.load_season(wh, pages, leagues, 2026, suite=RELAXED).first()
    if out["held_back"]:
        assert out["facts_written"] == 0
        return
    assert out["passed"] and out["facts_written"] == out["staged"]
    facts1 = rows_of(wh.read("fact"))
    players1 = rows_of(wh.read("dim", "player"))
    L.load_season(wh, pages, leagues, 2026, suite=RELAXED)
    assert_same_rows(rows_of(wh.read("fact")), facts1)
    assert_same_rows(rows_of(wh.read("dim", "player")), players1)
    assert wh.read("raw").count() == out["staged"]


def test_backfill_default_suite_reports_every_season(spark, sf01):
    out = jobs.backfill(spark, sf01).collect()
    seasons = {r["season"] for r in out}
    expected = {r[0] for r in jobs.current_roster(spark, sf01).where("season <= 2026").select("season").distinct().collect()}
    assert seasons == expected
    assert all((r["fact_rows"] == r["rows"]) if r["passed"] else r["fact_rows"] == 0 for r in out)


def test_season_load_from_parsed_rows(spark, sf01):
    from squadlake.operators import extract as X

    season = 2015
    wh = Warehouse.fresh(spark, "season-from-rows")
    listed = tables.league_pages(spark, sf01).where(F.col("url").contains(f"saison_id={season}"))
    links = X.team_links(X.latest_parsed(X.parse_pages(listed)))
    rows = tables.squad_rows(spark, sf01)
    out = L.load_season_from_rows(wh, rows, links, tables.leagues(spark, sf01), season, suite=RELAXED).first()
    want = X.parsed_rows_roster(rows).where(F.col("season") == season).count()
    assert out["staged"] == want > 0
    staged = wh.read("staging").where(F.col("season") == season)
    assert staged.where(F.col("league").isNull()).count() == 0
    if out["passed"] and not out["held_back"]:
        assert out["facts_written"] == want and wh.read("fact").count() == want


def test_backfill_and_refresh_match_reference_sql(spark, sf01, odd):
    for data_dir in (sf01, odd):
        assert_same_rows(rows_of(jobs.backfill(spark, data_dir)), duck(data_dir, L.BACKFILL_SQL))
        assert_same_rows(rows_of(jobs.mart_refresh(spark, data_dir)), duck(data_dir, L.MART_REFRESH_SQL))


def test_reload_forgets_what_the_last_attempt_left(spark, sf01):
    wh = Warehouse.fresh(spark, "reload")
    records = L.X.roster_extract(L.X.latest_parsed(L.X.parse_pages(tables.squad_pages(spark, sf01))))
    records = records.where("season = 2020").limit(20).cache()
    rejects = spark.createDataFrame([("u", "no_id")], "url string, reason string")
    load = lambda rows, bad: L._stage_gate_publish(wh, rows, bad, tables.leagues(spark, sf01), 2020, L.DEFAULT_AS_OF, RELAXED).first()
    held = load(records, rejects)
    assert (held["rejected"], held["held_back"], held["facts_written"]) == (1, True, 0)
    mended = load(records, rejects.limit(0))
    assert (mended["rejected"], mended["held_back"], mended["facts_written"]) == (0, False, 20)
    empty = load(records.limit(0), rejects.limit(0))
    assert (empty["staged"], empty["passed"], empty["facts_written"]) == (0, False, 0)


def test_backfill_drops_seasons_that_no_longer_pass(spark, sf01):
    wh = Warehouse.fresh(spark, "stricter")
    staged, leagues = jobs.staged_records(spark, sf01), tables.leagues(spark, sf01)
    assert L.backfill(wh, staged, leagues, suite=RELAXED).where("fact_rows > 0").count() > 10
    again = L.backfill(wh, staged, leagues).collect()
    assert all(r["passed"] or r["fact_rows"] == 0 for r in again)
