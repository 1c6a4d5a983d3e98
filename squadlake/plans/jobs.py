"""Runnable jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler or a notebook calls. Each reads the
landed tables it needs with declared schemas, composes the operators into one
plan and returns the result DataFrame. Jobs whose purpose includes storing a
table write it into ``warehouse``, a folder that lasts from one job to the
next, and return the table as read back. Without one they write into a new
folder under the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.config import DEFAULT_AS_OF, FIRST_SEASON
from squadlake.functions import normalize as N
from squadlake.functions.columns import url_season, url_segment
from squadlake.operators import approx as AP
from squadlake.operators import audit as A
from squadlake.operators import backtest as BT
from squadlake.operators import crawl as C
from squadlake.operators import extract as X
from squadlake.operators import datasets as D
from squadlake.operators import graph as G
from squadlake.operators import history as H
from squadlake.operators import model as MD
from squadlake.operators import quality as Q
from squadlake.operators import marts as M
from squadlake.operators import names as NM
from squadlake.operators import paths as PT
from squadlake.operators import players as P
from squadlake.operators import reconcile as RC
from squadlake.operators import roster as R
from squadlake.operators import warehouse as W
from squadlake.plans import deltas as DL
from squadlake.plans import loads as L
from squadlake.plans.star import Star, build_star, dimensions, extend_dimensions, load_star
from squadlake.plans.store import Warehouse
from squadlake.session import written
from squadlake.sources import frontier as frontier_src
from squadlake.sources import pages as pages_src
from squadlake.sources import tables


def _open(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, job)


def staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed roster row, typed (dates as dates, money as double)."""
    return R.stage(tables.roster_records(spark, data_dir))


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged raw history: each squad's rows from its latest batch."""
    return R.current_roster(staged_records(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema (dimensions and fact) of the merged history."""
    return build_star(current_roster(spark, data_dir))


def member_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the merged history with their player member's attributes, which every mart starts from."""
    return W.member_facts(current_roster(spark, data_dir))


def _merged_history(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Merge the landed batches into the stored raw history once; return the seasons they cover."""
    return L.merge_into_raw(wh, staged_records(spark, data_dir))


# Staging and raw history


def staging_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage every roster batch, replacing earlier staging of the same batch."""
    wh = _open(spark, "staging_load", warehouse)
    wh.replace_partitions(staged_records(spark, data_dir), "staging", "load_id", rebalance=True)
    return wh.read("staging").select(*R.ROSTER_COLUMNS_WITH_BATCH)


def raw_history_merge(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge all batches into the raw history, partitioned by season."""
    wh = _open(spark, "raw_history_merge", warehouse)
    _merged_history(spark, data_dir, wh)
    return wh.read("raw").select(*R.RAW_COLUMNS)


# Star schema


def nation_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Nation dimension: one member per nationality, with its first flag and season."""
    wh = _open(spark, "nation_dim_load", warehouse)
    return extend_dimensions(wh, current_roster(spark, data_dir), ["nation"])["nation"]


def team_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Team dimension: one member per team slug, from its first season."""
    wh = _open(spark, "team_dim_load", warehouse)
    return extend_dimensions(wh, current_roster(spark, data_dir), ["team"])["team"]


def role_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Role dimension: one member per non-NULL role text, from its first season."""
    wh = _open(spark, "role_dim_load", warehouse)
    return extend_dimensions(wh, current_roster(spark, data_dir), ["role"])["role"]


def player_dim_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Player dimension: one member per source id, frozen at its first season with a nationality."""
    wh = _open(spark, "player_dim_load", warehouse)
    return extend_dimensions(wh, written(current_roster(spark, data_dir), "roster"), ["nation", "player"])["player"]


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension member's stable id, as (dimension, natural_key, first_season, id)."""
    s = build_star(written(current_roster(spark, data_dir), "roster"))
    return W.surrogate_key_table(s.nations, s.teams, s.roles, s.players)


def fact_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the fact, partitioned by year, from stored dimensions."""
    wh = _open(spark, "fact_load", warehouse)
    with wh.run():
        return load_star(wh, _merged_history(spark, data_dir, wh)).facts


def fact_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with a known player and that player's frozen nationality."""
    return W.fact_nationality(member_facts(spark, data_dir))


def foreigner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts flagged 1 when the player's nationality differs from the league's home nation."""
    return M.foreigner_flag(fact_nationality(spark, data_dir), tables.leagues(spark, data_dir))


def foreigner_ratio(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Flagship mart: foreign share per season and league, stored whole."""
    wh = _open(spark, "foreigner_ratio", warehouse)
    return wh.publish(M.foreigner_ratio(foreigner_flag(spark, data_dir)), "foreigner_ratio")


def role_averages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean age, height and value per season, league and role (groups above ten rows), stored whole."""
    wh = _open(spark, "role_averages", warehouse)
    return M.order_role_averages(wh.publish(M.role_averages(member_facts(spark, data_dir)), "role_averages"))


def career_length(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fact rows per player member, longest first, stored whole."""
    wh = _open(spark, "career_length", warehouse)
    return M.order_careers(wh.publish(M.career_length(member_facts(spark, data_dir)), "career_length"))


def latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player member's most recent season after 2001."""
    return M.latest_season(member_facts(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard choices: leagues with foreign ratios and roles above the role-average threshold."""
    ratios = M.foreigner_ratio(foreigner_flag(spark, data_dir))
    return M.filter_options(ratios, M.role_averages(member_facts(spark, data_dir)))


def league_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean market value and valued rows per league over all facts."""
    return M.league_avg_value(current_roster(spark, data_dir).withColumnRenamed("market_value", "player_market_value"))


def nationality_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player members per nationality."""
    return M.nationality_frequency(W.player_members(current_roster(spark, data_dir)))


def league_series(spark: SparkSession, data_dir: str, league: str = "serie-a") -> DataFrame:
    """Foreign-percentage series of one league by season."""
    return M.league_series(M.foreigner_ratio(foreigner_flag(spark, data_dir)), league)


def role_metric_series(
    spark: SparkSession,
    data_dir: str,
    league: str = "serie-a",
    role: str = "Goalkeeper",
    metric: str = "avg_height",
) -> DataFrame:
    """One role-average metric of one league and role by season."""
    return M.role_metric_series(M.role_averages(member_facts(spark, data_dir)), league, role, metric)


def dashboard_charts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the two result tables behind the charts, then read every chart's points from them."""
    wh = _open(spark, "dashboard_charts", warehouse)
    wh.publish(M.foreigner_ratio(foreigner_flag(spark, data_dir)), "foreigner_ratio")
    wh.publish(M.role_averages(member_facts(spark, data_dir)), "role_averages")
    return L.published_charts(wh)


# Feature tables


def newcomers(spark: SparkSession, data_dir: str, target: int = 2020) -> DataFrame:
    """Player members with no fact of their own before the target season."""
    roster = written(current_roster(spark, data_dir), "roster")
    return D.newcomers(dimensions(roster, ["nation", "player"])["player"], W.member_facts(roster), target)


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features for every fact with a known player."""
    return D.player_features(member_facts(spark, data_dir))


def _train_rows(wide: DataFrame, floor: int, exclude_test: bool) -> DataFrame:
    features = D.player_features(wide)
    tests = D.test_dataset(features) if exclude_test else None
    return D.train_dataset(M.latest_season(wide, floor), features, tests, exclude_test)


def test_dataset(spark: SparkSession, data_dir: str, target: int = 2020, warehouse: str | None = None) -> DataFrame:
    """Test set: one feature row per newcomer playing in the target season, stored whole."""
    wh = _open(spark, "test_dataset", warehouse)
    return wh.publish(D.test_dataset(player_features(spark, data_dir), target), "test_dataset")


def train_dataset(
    spark: SparkSession, data_dir: str, floor: int = 2001, exclude_test: bool = False, warehouse: str | None = None
) -> DataFrame:
    """Training set: one feature row per player from their latest season after the floor, stored whole."""
    wh = _open(spark, "train_dataset", warehouse)
    return wh.publish(_train_rows(member_facts(spark, data_dir), floor, exclude_test), "train_dataset")


# History analytics over the merged roster


def player_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club changes between a player's consecutive seasons, and same-season club pairs."""
    return H.player_moves(current_roster(spark, data_dir))


def squad_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, foreigners, goalkeepers, mean age and total value per squad."""
    return H.squad_sizes(current_roster(spark, data_dir), tables.leagues(spark, data_dir))


def market_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's value against their previous valued season."""
    return H.market_value_change(current_roster(spark, data_dir))


def top_valued_players(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most valuable players per season and league."""
    return H.top_valued_players(current_roster(spark, data_dir), k)


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last season, seasons, clubs, leagues and peak value per player."""
    return H.player_career_summary(current_roster(spark, data_dir))


def contract_expiry_outlook(spark: SparkSession, data_dir: str, season: int = 2026) -> DataFrame:
    """Per team: players whose contracts end with the season or the next, and their value."""
    return H.contract_expiry_outlook(current_roster(spark, data_dir), season)


def nationality_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nationalities and players per league-season, and the largest foreign group."""
    return H.nationality_diversity(current_roster(spark, data_dir), tables.leagues(spark, data_dir))


def team_league_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive seasons of each team in each league."""
    return H.team_league_history(current_roster(spark, data_dir))


def player_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's name, birth date, height, foot and nationality as dated versions."""
    return P.player_versions(current_roster(spark, data_dir))


def moves_with_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every club change with the player's last value before it and the first one after."""
    return P.moves_with_value(written(current_roster(spark, data_dir), "roster"))


def value_repair(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the roster with repaired heights and market values, and list what was repaired."""
    wh = _open(spark, "value_repair", warehouse)
    marked = written(P.mark_damage(written(current_roster(spark, data_dir), "roster")), "marked-roster")
    wh.overwrite(P.repaired(marked), "clean/repaired_roster", "season")
    return P.repairs(marked)


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the estimated share of players who stay at a club longer than each number of seasons."""
    return P.tenure_survival(written(current_roster(spark, data_dir), "roster"))


# Sources compared


def career_paths(spark: SparkSession, data_dir: str, min_players: int = 3) -> DataFrame:
    """Sequences of clubs that at least ``min_players`` players went through in the same order."""
    cut = Warehouse.fresh(spark, "career_paths").lineage_cutter()
    return PT.career_paths(current_roster(spark, data_dir), cut, min_players)


def respelt_players(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of player ids born on the same day whose names are a slip of spelling apart."""
    return NM.respelt_players(staged_records(spark, data_dir), max_distance)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and fields on which squads read from pages disagree with the landed records."""
    from_rows = X.parsed_rows_roster(RC.latest_landed_rows(tables.squad_rows(spark, data_dir)))
    columns = [*RC.SQUAD_PLAYER, *RC.COMPARED]
    crawled = roster_extract(spark, data_dir).select(*columns).unionByName(from_rows.select(*columns))
    return RC.source_reconciliation(written(crawled, "crawled"), current_roster(spark, data_dir))


def recover_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players behind squad rows without an id link, where name and birth date fit exactly one."""
    pages = tables.squad_pages(spark, data_dir)
    rejects = X.roster_rejects(pages, X.latest_parsed(written(X.parse_pages(pages), "parsed-squads")))
    return RC.recover_player_ids(rejects, tables.squad_rows(spark, data_dir), staged_records(spark, data_dir))


# Audits of the landed batches


def batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players added, removed or revalued in a squad by each reload."""
    return A.batch_diff(staged_records(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats are judged on the landed rows as they are, before any typing."""
    return A.duplicate_records(tables.roster_records(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids carrying several names or several birth dates."""
    return A.identity_conflicts(staged_records(spark, data_dir))


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names shared by several source ids."""
    return A.namesakes(staged_records(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within a batch: nations with several flags, players with several pictures or heights."""
    return A.attribute_conflicts(staged_records(spark, data_dir))


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that arrived after a later season's batch, or that reload a season."""
    return A.late_batches(staged_records(spark, data_dir))


# Quality rules and gate over staged batches


def _batch_rules(spark: SparkSession, data_dir: str, kind: str = "") -> DataFrame:
    return Q.rule_results(staged_records(spark, data_dir), tables.leagues(spark, data_dir), ["load_id"], kind=kind)


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: the 17 roster columns in the expected order."""
    return _batch_rules(spark, data_dir, "column_order")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: row count within bounds."""
    return _batch_rules(spark, data_dir, "row_count")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: each listed column's non-NULL share against its minimum."""
    return _batch_rules(spark, data_dir, "not_null:")


def check_unique_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: distinct-value share of name, team and birth date within range."""
    return _batch_rules(spark, data_dir, "unique_ratio:")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: each listed column's type in its expected family."""
    return _batch_rules(spark, data_dir, "type:")


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: league, role and foot values outside their allowed sets."""
    return _batch_rules(spark, data_dir, "in_set:")


def check_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: smallest age and height within range."""
    return _batch_rules(spark, data_dir, "min:")


def check_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: largest age and height within range."""
    return _batch_rules(spark, data_dir, "max:")


def check_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: mean height within range."""
    return _batch_rules(spark, data_dir, "mean:")


def quality_gate(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Gate every batch; store rule results and verdicts; publish only passing batches.

    Passing batches are merged into the raw history (whole squads replaced);
    a failed batch changes no published table.
    """
    wh = _open(spark, "quality_gate", warehouse)
    staged = staged_records(spark, data_dir)
    with wh.run():
        wh.overwrite(Q.rule_results(staged, tables.leagues(spark, data_dir), ["load_id"]), "gate/batch_rules")
        wh.overwrite(Q.gate_from_results(staged, wh.read("gate", "batch_rules")), "gate/batch_verdicts")
        verdicts = wh.read("gate", "batch_verdicts")
        passing = staged.join(verdicts.where("passed").select("load_id"), "load_id", "left_semi")
        L.merge_into_raw(wh, passing.select(*staged.columns))
    return verdicts.select("load_id", "season", "rows", "failed_rules", "failed_rule_ids", "passed")


def record_quarantine(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split staged rows into clean and quarantined tables, naming every broken rule."""
    wh = _open(spark, "record_quarantine", warehouse)
    marked = Q.row_rule_breaks(staged_records(spark, data_dir), tables.leagues(spark, data_dir))
    wh.overwrite(marked, "quarantine/marked_rows")
    stored = wh.read("quarantine", "marked_rows")
    wh.overwrite(stored.where(~F.col("quarantined")).drop("broken", "quarantined"), "clean/roster_rows")
    wh.overwrite(stored.where(F.col("quarantined")), "quarantine/roster_rows")
    return stored.select("load_id", "player_transfermarkt_id", "team", "season", "broken", "quarantined")


# Pages: scan, frontier and extraction


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page URL: fetches, usable fetches, the fetch extraction reads, last status and reason."""
    return pages_src.page_scan(tables.league_pages(spark, data_dir), tables.squad_pages(spark, data_dir))


def season_frontier(
    spark: SparkSession, data_dir: str, first: int = FIRST_SEASON, last: int | None = None
) -> DataFrame:
    """League-page URLs to fetch per season, leagues from their first season on."""
    last = DEFAULT_AS_OF.year - 1 if last is None else last
    return frontier_src.season_frontier(tables.leagues(spark, data_dir), first, last)


def _parsed_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.parse_pages(tables.squad_pages(spark, data_dir))


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows (even, then odd) of the first responsive table of every usable squad-page fetch."""
    return X.table_rows(_parsed_squads(spark, data_dir))


def row_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text tokens of every squad data row."""
    return X.row_tokens(_parsed_squads(spark, data_dir))


def row_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationality, flag, player id and picture of every squad data row."""
    return X.row_attributes(_parsed_squads(spark, data_dir))


def roster_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed roster records from each squad page's latest usable fetch."""
    return X.roster_extract(X.latest_parsed(_parsed_squads(spark, data_dir)), as_of)


def roster_rejects(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reject failed pages and unusable rows, and store them in the quarantine table."""
    wh = _open(spark, "roster_rejects", warehouse)
    pages = tables.squad_pages(spark, data_dir)
    rejects = X.roster_rejects(pages, X.latest_parsed(written(X.parse_pages(pages), "parsed-squads")))
    wh.overwrite(rejects.withColumn("load_season", F.col("season")), "quarantine/rejected_rows", "load_season")
    return wh.read("quarantine", "rejected_rows").select("url", "row_pos", "team", "season", "tokens", "reason")


def parsed_rows_roster(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed roster records from the landed parsed rows."""
    return X.parsed_rows_roster(tables.squad_rows(spark, data_dir), as_of)


def team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad-page URLs of every club listed on the latest league-page fetches."""
    return X.team_links(X.latest_parsed(X.parse_pages(tables.league_pages(spark, data_dir))))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, outcomes and retries per page kind and UTC day."""
    return C.crawl_health(tables.league_pages(spark, data_dir), tables.squad_pages(spark, data_dir))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier league pages and listed squad pages that have no usable fetch."""
    league_pages = tables.league_pages(spark, data_dir)
    links = X.team_links(X.latest_parsed(X.parse_pages(league_pages)))
    return C.crawl_gaps(
        season_frontier(spark, data_dir), league_pages, links, tables.squad_pages(spark, data_dir)
    )


# Field parsers over landed parsed rows


def _realigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.squad_row_fields(tables.squad_rows(spark, data_dir))


def token_realign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed parsed rows brought back to the ten-token layout."""
    rows = tables.squad_rows(spark, data_dir)
    t = N.realign_tokens("tokens")
    return rows.select("page_url", "fetched_on", "row_pos", t.alias("tokens"), F.size(t).alias("n_tokens"))


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value token of every landed parsed row, in millions of euros."""
    text = N.token("tokens", 9)
    return _realigned(spark, data_dir).select(
        "page_url", "row_pos", text.alias("value_text"), N.parse_money(text).alias("market_value")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined and contract-end tokens of every landed parsed row, as dates."""
    joined, contract = N.token("tokens", 7), N.token("tokens", 8)
    return _realigned(spark, data_dir).select(
        "page_url",
        "row_pos",
        joined.alias("joined_text"),
        N.parse_text_date(joined).alias("joined"),
        contract.alias("contract_text"),
        N.parse_text_date(contract).alias("contract_expires"),
    )


def extract_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date inside the birth token of every landed parsed row."""
    birth = N.token("tokens", 4)
    return _realigned(spark, data_dir).select(
        "page_url", "row_pos", birth.alias("birth_text"), N.parse_birth_date(birth).alias("date_of_birth")
    )


def extract_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in parentheses in the birth token of every landed parsed row."""
    birth = N.token("tokens", 4)
    return _realigned(spark, data_dir).select(
        "page_url", "row_pos", birth.alias("birth_text"), N.parse_age(birth).alias("age")
    )


def normalize_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height token of every landed parsed row, in centimetres."""
    text = N.token("tokens", 5)
    return _realigned(spark, data_dir).select(
        "page_url", "row_pos", text.alias("height_text"), N.parse_height(text).alias("height")
    )


def normalize_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and foot tokens of every landed parsed row, with 'N/A' as NULL."""
    return _realigned(spark, data_dir).select(
        "page_url",
        "row_pos",
        N.drop_not_available(N.token("tokens", 3)).alias("role"),
        N.drop_not_available(N.token("tokens", 6)).alias("foot"),
    )


def derive_provenance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Team, season and load date of every landed parsed row, from its page URL."""
    rows = tables.squad_rows(spark, data_dir)
    return rows.select(
        "page_url",
        "row_pos",
        url_segment("page_url", 3).alias("team"),
        url_season("page_url").alias("season"),
        F.lit(as_of).cast("date").alias("updated_on"),
    )


# Sketches, graph and model


def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per season and league (HyperLogLog++)."""
    return AP.distinct_players_approx(current_roster(spark, data_dir))


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of market value per season and league."""
    return AP.value_quantiles_approx(current_roster(spark, data_dir))


def season_sketches(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store one summary per league and season; answer players and median value of every span of seasons from them."""
    wh = _open(spark, "season_sketches", warehouse)
    wh.overwrite(AP.season_summaries(current_roster(spark, data_dir)), "season_summaries")
    return AP.span_answers(wh.read("season_summaries"))


def club_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs grouped into networks linked by shared players."""
    wh = Warehouse.fresh(spark, "club_network_components")
    return G.club_network_components(current_roster(spark, data_dir), wh.lineage_cutter())


def club_transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of clubs over the player-move graph."""
    wh = Warehouse.fresh(spark, "club_transfer_pagerank")
    cut = wh.lineage_cutter()
    roster = cut(current_roster(spark, data_dir), "current_roster")
    return G.club_transfer_pagerank(H.player_moves(roster), roster.select("team"), cut)


def market_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict market value for the test players from the training set without them."""
    wh = Warehouse.fresh(spark, "market_value_model")
    cut = wh.lineage_cutter()
    wide = cut(member_facts(spark, data_dir), "member_facts")
    train = cut(_train_rows(wide, 2001, exclude_test=True), "train")
    test = cut(D.test_dataset(D.player_features(wide)), "test")
    return MD.fit_and_predict(train, test)


def value_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the value model predicts each past season's newcomers, trained on earlier seasons only."""
    return BT.backtest(written(BT.career_rows(player_features(spark, data_dir)), "careers"))


# End-to-end loads


def mart_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the star of the merged history, then publish every result table from it."""
    wh = _open(spark, "mart_refresh", warehouse)
    with wh.run():
        s = load_star(wh, _merged_history(spark, data_dir, wh))
        return L.refresh_marts(wh, s, tables.leagues(spark, data_dir))


def season_load(spark: SparkSession, data_dir: str, season: int | None = None, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load one season (default: the year before ``as_of``) from its squad pages."""
    wh = _open(spark, "season_load", warehouse)
    season = as_of.year - 1 if season is None else season
    return L.load_season(wh, tables.squad_pages(spark, data_dir), tables.leagues(spark, data_dir), season, as_of)


def season_load_from_rows(spark: SparkSession, data_dir: str, season: int = 2015, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load one season (default 2015) from landed parsed rows, leagues taken from that season's league pages."""
    wh = _open(spark, "season_load_from_rows", warehouse)
    league_pages = tables.league_pages(spark, data_dir)
    listed = league_pages.where(F.regexp_extract("url", r"saison_id=([0-9]+)", 1) == F.lit(str(season)))
    links = X.team_links(X.latest_parsed(X.parse_pages(listed)))
    return L.load_season_from_rows(
        wh, tables.squad_rows(spark, data_dir), links, tables.leagues(spark, data_dir), season, as_of
    )


def backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Gate and load every season from the landed roster batches."""
    wh = _open(spark, "backfill", warehouse)
    return L.backfill(wh, staged_records(spark, data_dir), tables.leagues(spark, data_dir), as_of)


def warehouse_loads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load each day's batches into one lasting warehouse and report what it holds after each day."""
    wh = _open(spark, "warehouse_loads", warehouse)
    return L.daily_loads(wh, staged_records(spark, data_dir), tables.leagues(spark, data_dir))


def mart_deltas(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the chart tables up to date after each day's batches and return every chart point that moved."""
    wh = _open(spark, "mart_deltas", warehouse)
    return DL.daily_chart_changes(wh, staged_records(spark, data_dir), tables.leagues(spark, data_dir))


def role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per season, league and role, and their share of the league-season."""
    return H.role_mix(current_roster(spark, data_dir))


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age make-up of distinct players per season and league."""
    return H.age_profile(current_roster(spark, data_dir))


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players kept, arriving and leaving per team against its previous season."""
    return H.squad_turnover(current_roster(spark, data_dir))


def age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact age quantiles of distinct players per season and league."""
    return H.age_quantiles(current_roster(spark, data_dir))


def loan_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad rows whose notes mark a loan or an injury, per team and season, from pages and parsed rows."""
    read = X.row_tokens(X.latest_parsed(_parsed_squads(spark, data_dir)))
    # Its rows are read twice, the pages only once.
    return X.loan_notes(written(read, "squad-tokens"), tables.squad_rows(spark, data_dir))
