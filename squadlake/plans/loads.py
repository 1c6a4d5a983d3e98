"""End-to-end loads: one season from pages, the gated backfill, and the mart refresh.

A load is one run of the warehouse: raw history (whole squads replaced), new
dimension members, fact partitions and marts become visible together, and a
load that fails halfway changes nothing, so it can be run again. A season that
fails its gate or is held back writes only its rule results and rejects; no
published table changes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.config import DEFAULT_AS_OF, FIRST_SEASON
from squadlake.functions.columns import url_season, utc_date
from squadlake.operators import datasets as D
from squadlake.operators import extract as X
from squadlake.operators import marts as M
from squadlake.operators import quality as Q
from squadlake.operators import warehouse as W
from squadlake.operators.roster import RAW_COLUMNS, SQUAD_KEY, latest_batches
from squadlake.plans.star import Star, load_star, rebuild_star
from squadlake.plans.store import Warehouse
from squadlake.session import written

MART_TABLES = ["foreigner_ratio", "role_averages", "career_length", "train_dataset", "test_dataset"]


def mart_frames(star: Star, leagues: DataFrame, target: int = 2020, floor: int = 2001) -> dict[str, DataFrame]:
    """Every result table as a lazy DataFrame over one star schema."""
    wide = star.wide
    fact_nat = W.fact_nationality(wide)
    features = D.player_features(wide)
    return {
        "foreigner_ratio": M.foreigner_ratio(M.foreigner_flag(fact_nat, leagues)),
        "role_averages": M.role_averages(wide),
        "career_length": M.career_length(wide),
        "train_dataset": D.train_dataset(M.latest_season(wide, floor), features),
        "test_dataset": D.test_dataset(features, target),
    }


def refresh_marts(wh: Warehouse, star: Star, leagues: DataFrame) -> DataFrame:
    """Publish every result table whole from ``star``; return ``(table_name, rows)`` as read back."""
    counts = []
    with wh.run():
        for name, frame in mart_frames(star, leagues).items():
            stored = wh.publish(frame, name)
            counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def published_charts(wh: Warehouse) -> DataFrame:
    """Every point of the dashboard's charts, from the latest published result tables alone."""
    ratios, averages = wh.read_published("foreigner_ratio"), wh.read_published("role_averages")
    if ratios is None or averages is None:
        raise ValueError(f"{wh.root} has no published result tables yet")
    return M.chart_points(ratios, averages)


def merge_into_raw(wh: Warehouse, batches: DataFrame, in_parts: bool = False) -> DataFrame:
    """Merge ``batches`` into the stored raw history; return the whole history of the seasons they cover.

    ``batches`` holds staged rows (roster columns, ``load_id``, ``loaded_at``).
    For each squad the latest batch wins, whether it was stored before or
    comes now, so batches may be loaded in any order. A batch that is loaded
    again replaces its own rows; with ``in_parts``, its rows are added to
    those that came earlier. Only the seasons in ``batches`` are read and
    written.
    """
    with wh.run():
        stored = wh.read("raw")
        if stored is None:
            wh.replace_partitions(latest_batches(batches), "raw", "season", rebalance=True)
            return wh.read("raw").select(*RAW_COLUMNS)
        incoming = written(latest_batches(batches), "incoming")
        # Seasons are calendar years, so this list is a few dozen values at most.
        seasons = [r["season"] for r in incoming.select("season").distinct().collect()]
        touched = stored.where(F.col("season").isin(seasons))
        if not in_parts:
            again = incoming.select(*SQUAD_KEY, "load_id").distinct()
            touched = touched.join(again, [*SQUAD_KEY, "load_id"], "left_anti").select(*stored.columns)
        wh.replace_partitions(latest_batches(touched.unionByName(incoming)), "raw", "season", rebalance=True)
        return wh.read("raw").where(F.col("season").isin(seasons)).select(*RAW_COLUMNS)


def load_season(
    wh: Warehouse,
    squad_pages: DataFrame,
    leagues: DataFrame,
    season: int,
    as_of: dt.date = DEFAULT_AS_OF,
    suite: Q.Suite | None = None,
) -> DataFrame:
    """Extract, stage, gate and publish one season from its squad pages.

    Returns one row ``(season, staged, rejected, passed, held_back, facts_written)``.
    """
    cut = wh.lineage_cutter()
    pages = squad_pages.where(url_season("url") == season)
    latest = cut(X.latest_parsed(X.parse_pages(pages)), f"parsed_{season}")
    records = X.roster_extract(latest, as_of).where(F.col("season") == season)
    return _stage_gate_publish(wh, records, X.roster_rejects(pages, latest), leagues, season, as_of, suite)


def load_season_from_rows(
    wh: Warehouse,
    squad_rows: DataFrame,
    links: DataFrame,
    leagues: DataFrame,
    season: int,
    as_of: dt.date = DEFAULT_AS_OF,
    suite: Q.Suite | None = None,
) -> DataFrame:
    """Stage, gate and publish one season from already-parsed squad rows.

    For seasons whose page bodies were not kept. The field rules are those of
    page extraction; a squad page's league is the league whose league pages
    list it (``links``, from ``team_links``; the smallest slug if two do), and
    a page no league lists gets a NULL league, which the gate rejects.
    """
    rows = squad_rows.where(url_season("page_url") == season)
    page_league = (
        links.where(F.col("season") == season)
        .groupBy(F.col("squad_url").alias("page_url"))
        .agg(F.min("league").alias("league"))
    )
    records = (
        X.parsed_rows_roster(rows, as_of)
        .join(page_league, "page_url", "left")
        .withColumnRenamed("page_url", "url")
        .where(F.col("season") == season)
    )
    return _stage_gate_publish(wh, records, X.parsed_row_rejects(rows), leagues, season, as_of, suite)


def _stage_gate_publish(
    wh: Warehouse,
    records: DataFrame,
    rejects: DataFrame,
    leagues: DataFrame,
    season: int,
    as_of: dt.date,
    suite: Q.Suite | None,
) -> DataFrame:
    """Stage a season's records, store rejects and rule results, and publish if it passes."""
    spark = wh.spark
    load_id = int(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc).timestamp()) * 10_000 + season
    staged = records.select(
        *[c for c in RAW_COLUMNS if c != "load_id"],
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)).alias("loaded_at"),
    )
    # Each load replaces what an earlier attempt left, also with no rows at all.
    staged = wh.replace_partition(staged, "staging", "load_id", load_id).select(*RAW_COLUMNS, "loaded_at")
    rejects = wh.replace_partition(rejects, "quarantine/rejected_rows", "load_season", season)

    results = Q.rule_results(staged.drop("loaded_at"), leagues, ["season"], suite)
    results = wh.replace_partition(results, "gate/season_rules", "season", season)
    verdict = Q.verdicts(results, ["season"]).first()
    passed = bool(verdict["passed"]) if verdict is not None else False
    staged_n = int(staged.agg(F.count(F.lit(1)).alias("n")).first()["n"])
    reject_row = rejects.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason") != "short_row").alias("blocking")
    ).first()
    held_back = int(reject_row["blocking"]) > 0
    facts_written = 0
    if passed and not held_back and staged_n > 0:
        with wh.run():
            star = load_star(wh, merge_into_raw(wh, staged))
            refresh_marts(wh, star, leagues)
        facts_written = staged_n
    return spark.createDataFrame(
        [(season, staged_n, int(reject_row["n"]), passed, held_back, facts_written)],
        "season int, staged bigint, rejected bigint, passed boolean, held_back boolean, facts_written bigint",
    )


def backfill(
    wh: Warehouse,
    staged: DataFrame,
    leagues: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    first: int = FIRST_SEASON,
    suite: Q.Suite | None = None,
) -> DataFrame:
    """Load every season from ``first`` to the year before ``as_of``, each gated on its own.

    One plan for all seasons: the merged history is written once, the suite
    runs per season in a single aggregation, and the star is built from the
    passing seasons only -- which gives the same members and ids as loading
    those seasons one by one in ascending order. Marts are rebuilt once.
    Returns ``(season, rows, passed, fact_rows)`` per season with rows.
    """
    seasons = F.col("season").between(first, as_of.year - 1)
    with wh.run():
        merge_into_raw(wh, staged.where(seasons))
        raw = wh.read("raw").where(seasons).select(*RAW_COLUMNS)
        wh.replace_partitions(Q.rule_results(raw, leagues, ["season"], suite), "gate/season_rules", "season", rebalance=True)
        verdicts = Q.verdicts(wh.read("gate", "season_rules"), ["season"])
        sizes = raw.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
        wh.overwrite(sizes.join(verdicts.select("season", "passed"), "season", "inner"), "gate/season_verdicts")
        outcome = wh.read("gate", "season_verdicts")
        passing = raw.join(outcome.where("passed").select("season"), "season", "left_semi").select(*RAW_COLUMNS)
        stored = rebuild_star(wh, passing)
        refresh_marts(wh, stored, leagues)
    fact_rows = stored.facts.groupBy(F.col("year").alias("season")).agg(F.count(F.lit(1)).alias("fact_rows"))
    return outcome.join(fact_rows, "season", "left").select(
        "season", "rows", "passed", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
    )


REFUSING_RULE = "in_set:league"


def _held(wh: Warehouse, verdicts: DataFrame) -> DataFrame:
    """One row: batches judged and refused, and rows of the stored fact and dimensions."""
    counts = [verdicts.agg(F.count(F.lit(1)).alias("n")), verdicts.agg(F.count_if(~F.col("passed")).alias("n"))]
    counts += [wh.read(t).agg(F.count(F.lit(1)).alias("n")) for t in ("fact", "dim/nation", "dim/team", "dim/role", "dim/player")]
    names = ["batches", "refused", "facts", "nations", "teams", "roles", "players"]
    rows = reduce(DataFrame.union, [c.select(F.lit(name).alias("name"), "n") for name, c in zip(names, counts)])
    return rows.agg(*[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in names])


def daily_loads(wh: Warehouse, staged: DataFrame, leagues: DataFrame, refusing: str = REFUSING_RULE) -> DataFrame:
    """Load the batches of each day into one lasting warehouse, a run a day, and report what it holds after each.

    A batch is refused whole when it breaks a rule whose id begins with
    ``refusing``. Each run becomes visible at once, together with its report.
    Days whose batches were all loaded before are skipped, so that loading
    them again changes nothing. After the last run the star takes its
    attributes from the whole history, with the ids assigned so far, and the
    marts are rebuilt.
    """
    batches = staged.groupBy("load_id").agg(utc_date(F.max("loaded_at")).alias("load_day"))
    judged = wh.read("gate", "day_rules")
    if judged is not None:
        new = batches.join(judged.select("load_id"), "load_id", "left_anti").select("load_day").distinct()
        batches = batches.join(new, "load_day", "left_semi")
    wh.overwrite(staged.join(batches, "load_id").select(*staged.columns, "load_day"), "arrivals", "load_day")
    arrivals = wh.read("arrivals")
    # One entry for each calendar day with a load.
    for load_day in sorted(r["load_day"] for r in arrivals.select("load_day").distinct().collect()):
        on_day = F.col("load_day") == F.lit(load_day)
        with wh.run():
            today = arrivals.where(on_day).select(*staged.columns)
            rules = Q.rule_results(today, leagues, ["load_id"], kind=refusing).withColumn("load_day", F.lit(load_day))
            wh.replace_partitions(rules, "gate/day_rules", "load_day")
            verdicts = Q.verdicts(wh.read("gate", "day_rules").where(on_day), ["load_id"])
            accepted = today.join(verdicts.where("passed"), "load_id", "left_semi").select(*staged.columns)
            # Members come from all accepted rows, also from those that a later batch has already replaced.
            load_star(wh, merge_into_raw(wh, accepted), members=accepted)
            wh.replace_partitions(_held(wh, verdicts).withColumn("load_day", F.lit(load_day)), "load_reports", "load_day")
    if not wh.exists("load_reports"):
        counts = ", ".join(f"{name} bigint" for name in ("batches", "refused", "facts", "nations", "teams", "roles", "players"))
        return wh.spark.createDataFrame([], f"load_day date, {counts}")
    with wh.run():
        refresh_marts(wh, rebuild_star(wh, wh.read("raw").select(*RAW_COLUMNS)), leagues)
        return wh.read("load_reports").select("load_day", "batches", "refused", "facts", "nations", "teams", "roles", "players")


# Reference SQL (DuckDB) for the backfill outcome and the refreshed tables'
# sizes, with the default suite, seasons 1970-2026 and default parameters.


def _backfill_sql() -> str:
    from squadlake.operators.quality import _rule_sql
    from squadlake.operators.roster import CURRENT_ROSTER_CTES

    rules = _rule_sql(
        CURRENT_ROSTER_CTES,
        "(SELECT * FROM current_roster WHERE season BETWEEN 1970 AND 2026)",
        "season",
    )
    return (
        rules
        + """,
v AS (SELECT season, bool_and(success) AS passed FROM rule_rows GROUP BY season),
n AS (SELECT season, count(*) AS rows FROM current_roster WHERE season BETWEEN 1970 AND 2026 GROUP BY season)
SELECT n.season, n.rows, v.passed, CASE WHEN v.passed THEN n.rows ELSE 0 END AS fact_rows
FROM n JOIN v USING (season)"""
    )


BACKFILL_SQL = _backfill_sql()


def _mart_refresh_sql() -> str:
    from squadlake.operators.datasets import FEATURE_CTES
    from squadlake.operators.marts import FOREIGNER_FLAG_CTES
    from squadlake.operators.roster import CURRENT_ROSTER_CTES
    from squadlake.operators.warehouse import STAR_SQL_CTES

    return (
        "WITH "
        + CURRENT_ROSTER_CTES
        + STAR_SQL_CTES
        + FOREIGNER_FLAG_CTES
        + FEATURE_CTES
        + """
SELECT 'foreigner_ratio' AS table_name, count(*) AS rows FROM ratios
UNION ALL SELECT 'role_averages', count(*) FROM role_avgs
UNION ALL SELECT 'career_length', count(DISTINCT player_id_fk) FROM fact WHERE player_id_fk IS NOT NULL
UNION ALL SELECT 'train_dataset', count(*) FROM train_rows
UNION ALL SELECT 'test_dataset', count(*) FROM test_rows"""
    )


MART_REFRESH_SQL = _mart_refresh_sql()


def _warehouse_loads_sql() -> str:
    from squadlake.operators.roster import STAGED_ROSTER_CTES

    return (
        "WITH "
        + STAGED_ROSTER_CTES
        + """,
batches AS (
  SELECT load_id, CAST(max(loaded_at) AS DATE) AS load_day,
         count(*) FILTER (league IS NOT NULL AND league NOT IN (SELECT league FROM leagues)) > 0 AS refused
  FROM staged GROUP BY load_id
),
days AS (SELECT load_day, count(*) AS batches, count(*) FILTER (refused) AS refused FROM batches GROUP BY load_day),
accepted AS (
  SELECT d.load_day AS run_day, s.* FROM staged s JOIN batches b ON b.load_id = s.load_id AND NOT b.refused
  JOIN days d ON b.load_day <= d.load_day
),
owners AS (
  SELECT run_day, season, league, team, max((loaded_at, load_id)) AS latest
  FROM accepted GROUP BY run_day, season, league, team
),
facts AS (
  SELECT a.run_day, count(*) AS facts FROM accepted a
  JOIN owners o ON a.run_day = o.run_day AND a.season = o.season AND a.league = o.league AND a.team = o.team
   AND a.load_id = o.latest[2]
  GROUP BY a.run_day
),
members AS (
  SELECT run_day, count(DISTINCT nationality) AS nations, count(DISTINCT team) AS teams, count(DISTINCT role) AS roles,
         count(DISTINCT player_transfermarkt_id) FILTER (nationality IS NOT NULL) AS players
  FROM accepted GROUP BY run_day
)
SELECT d.load_day, d.batches, d.refused, coalesce(f.facts, 0), coalesce(m.nations, 0), coalesce(m.teams, 0),
       coalesce(m.roles, 0), coalesce(m.players, 0)
FROM days d LEFT JOIN facts f ON f.run_day = d.load_day LEFT JOIN members m ON m.run_day = d.load_day"""
    )


WAREHOUSE_LOADS_SQL = _warehouse_loads_sql()
