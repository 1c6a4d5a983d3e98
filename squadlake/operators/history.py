"""Analytics over the merged roster history.

Each function takes the current roster (``operators.roster.current_roster``)
and, where nationality matters, the league catalogue. All of them aggregate
before they widen: the per-player or per-squad state that crosses a shuffle
is one row per key, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.config import ROSTER_COLUMNS


def distinct_rows(roster: DataFrame) -> DataFrame:
    """The roster with repeated rows counted once."""
    return roster.select(*ROSTER_COLUMNS).distinct()


def player_moves(roster: DataFrame) -> DataFrame:
    """Club changes between a player's consecutive seasons, and same-season pairs.

    Team sets are per player and season (a handful of clubs at most), so the
    sets and the pairs drawn from them stay small even for a player who
    appears in every season.
    """
    sets = (
        roster.select("player_transfermarkt_id", "season", "team")
        .distinct()
        .groupBy("player_transfermarkt_id", "season")
        .agg(F.array_sort(F.collect_set("team")).alias("teams"))
    )
    w = Window.partitionBy("player_transfermarkt_id").orderBy("season")
    with_prev = sets.select(
        "player_transfermarkt_id",
        "season",
        "teams",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("teams").over(w).alias("prev_teams"),
    )
    across = (
        with_prev.where(F.col("prev_season").isNotNull())
        .select(
            "player_transfermarkt_id",
            F.col("prev_season").alias("from_season"),
            F.explode(F.array_except("prev_teams", "teams")).alias("from_team"),
            F.col("season").alias("to_season"),
            F.array_except("teams", "prev_teams").alias("to_teams"),
        )
        .select(
            "player_transfermarkt_id", "from_season", "from_team", "to_season", F.explode("to_teams").alias("to_team")
        )
    )
    within = (
        sets.where(F.size("teams") > 1)
        .select("player_transfermarkt_id", "season", "teams", F.posexplode("teams").alias("i", "from_team"))
        .select(
            "player_transfermarkt_id",
            F.col("season").alias("from_season"),
            "from_team",
            F.col("season").alias("to_season"),
            F.explode(F.slice("teams", F.col("i") + 2, F.size("teams"))).alias("to_team"),
        )
    )
    return across.unionByName(within)


def squad_sizes(roster: DataFrame, leagues: DataFrame) -> DataFrame:
    """Players, foreigners, goalkeepers, mean age and total value per squad.

    Rows are first reduced to one row per squad and player, so the squad
    aggregate needs no distinct-count expansion.
    """
    homes = leagues.select("league", "home_nation")
    rows = distinct_rows(roster).join(homes, "league", "left")
    foreign = F.col("nationality").isNotNull() & F.col("home_nation").isNotNull() & (
        F.col("nationality") != F.col("home_nation")
    )
    per_player = rows.groupBy("season", "league", "team", "player_transfermarkt_id").agg(
        F.max(foreign.cast("int")).alias("is_foreign"),
        F.max((F.col("role") == F.lit("Goalkeeper")).cast("int")).alias("is_keeper"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_n"),
        F.sum("market_value").alias("value_sum"),
    )
    return per_player.groupBy("season", "league", "team").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.coalesce("is_foreign", F.lit(0))).cast("bigint").alias("foreigners"),
        F.sum(F.coalesce("is_keeper", F.lit(0))).cast("bigint").alias("goalkeepers"),
        F.try_divide(F.sum("age_sum").cast("double"), F.sum("age_n").cast("double")).alias("avg_age"),
        F.sum("value_sum").alias("total_value"),
    )


def season_values(roster: DataFrame) -> DataFrame:
    """A player's value per season: the largest non-NULL market value."""
    return (
        roster.where(F.col("market_value").isNotNull())
        .groupBy("player_transfermarkt_id", "season")
        .agg(F.max("market_value").alias("value"))
    )


def market_value_change(roster: DataFrame) -> DataFrame:
    """Change of each player's value against their previous valued season."""
    w = Window.partitionBy("player_transfermarkt_id").orderBy("season")
    vals = season_values(roster).select(
        "player_transfermarkt_id",
        "season",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("value").over(w).alias("prev_value"),
        "value",
    )
    change = F.col("value") - F.col("prev_value")
    return vals.where(F.col("prev_season").isNotNull()).select(
        "player_transfermarkt_id",
        "season",
        "prev_season",
        "prev_value",
        "value",
        change.alias("change"),
        F.when(F.col("prev_value") != 0, change * 100 / F.col("prev_value")).alias("pct_change"),
    )


def top_valued_players(roster: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable players per season and league.

    The rank filter on ``row_number`` lets Spark keep only ``k`` rows per group
    in each task before the shuffle, so a huge league-season costs ``k`` rows
    per task, not all of its players.
    """
    best = (
        roster.where(F.col("market_value").isNotNull())
        .groupBy("season", "league", "player_transfermarkt_id")
        .agg(F.min(F.struct((-F.col("market_value")).alias("neg"), F.col("name"))).alias("b"))
        .select(
            "season",
            "league",
            "player_transfermarkt_id",
            (-F.col("b.neg")).alias("market_value"),
            F.col("b.name").alias("name"),
        )
    )
    w = Window.partitionBy("season", "league").orderBy(F.desc("market_value"), F.asc("player_transfermarkt_id"))
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("season", "league", F.col("rank").cast("int"), "player_transfermarkt_id", "name", "market_value")
    )


def player_career_summary(roster: DataFrame) -> DataFrame:
    """First and last season, seasons, clubs, leagues and peak value per player."""
    peak = F.min(
        F.struct(
            F.col("market_value").isNull().alias("n"), (-F.col("market_value")).alias("v"), F.col("season").alias("s")
        )
    )
    last_name = F.min(F.struct((-F.col("season")).alias("s"), F.col("name").alias("name")))
    agg = roster.groupBy("player_transfermarkt_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("team").alias("teams"),
        F.count_distinct("league").alias("leagues"),
        peak.alias("p"),
        last_name.alias("l"),
    )
    return agg.select(
        "player_transfermarkt_id",
        F.col("l.name").alias("name"),
        "first_season",
        "last_season",
        "seasons",
        "teams",
        "leagues",
        F.when(~F.col("p.n"), -F.col("p.v")).alias("peak_value"),
        F.when(~F.col("p.n"), F.col("p.s")).alias("peak_season"),
    )


def contract_expiry_outlook(roster: DataFrame, season: int = 2026) -> DataFrame:
    """Per team of ``season``: players whose contracts end with this or the next season."""
    rows = roster.where(
        (F.col("season") == season) & F.year("contract_expires").isin(season + 1, season + 2)
    ).select("team", F.year("contract_expires").alias("expiry_year"), "player_transfermarkt_id", "market_value")
    per_player = rows.groupBy("team", "expiry_year", "player_transfermarkt_id").agg(F.max("market_value").alias("v"))
    return per_player.groupBy("team", "expiry_year").agg(
        F.count(F.lit(1)).alias("players"), F.sum("v").alias("value_at_risk")
    )


def nationality_diversity(roster: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct nationalities and players per league-season, and the largest foreign group."""
    base = roster.select("season", "league", "nationality", "player_transfermarkt_id")
    totals = base.groupBy("season", "league").agg(
        F.count_distinct("nationality").alias("nationalities"),
        F.count_distinct("player_transfermarkt_id").alias("players"),
    )
    homes = leagues.select("league", "home_nation")
    per_nation = (
        base.where(F.col("nationality").isNotNull())
        .select("season", "league", "nationality", "player_transfermarkt_id")
        .distinct()
        .groupBy("season", "league", "nationality")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(homes, "league", "left")
        .where(F.col("home_nation").isNull() | (F.col("nationality") != F.col("home_nation")))
    )
    top = per_nation.groupBy("season", "league").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("nationality").alias("name"))).alias("t")
    )
    return totals.join(top, ["season", "league"], "left").select(
        "season",
        "league",
        "nationalities",
        "players",
        F.col("t.name").alias("top_foreign"),
        F.coalesce(-F.col("t.neg"), F.lit(0)).cast("bigint").alias("top_foreign_players"),
    )


def team_league_history(roster: DataFrame) -> DataFrame:
    """Runs of consecutive seasons of each team in each league (gaps and islands)."""
    triples = roster.select("team", "league", "season").distinct()
    w = Window.partitionBy("team", "league").orderBy("season")
    grouped = triples.withColumn("grp", F.col("season") - F.row_number().over(w))
    return grouped.groupBy("team", "league", "grp").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season")
    ).select(
        "team",
        "league",
        "first_season",
        "last_season",
        (F.col("last_season") - F.col("first_season") + 1).cast("int").alias("seasons"),
    )


# Reference SQL (DuckDB) over the merged history, default parameters.


def _with_roster(tail: str) -> str:
    from squadlake.operators.roster import CURRENT_ROSTER_CTES

    return "WITH " + CURRENT_ROSTER_CTES + tail

PLAYER_MOVES_SQL = _with_roster(""",
pts AS (SELECT DISTINCT player_transfermarkt_id AS pid, season, team FROM current_roster),
ps AS (SELECT DISTINCT pid, season FROM pts),
consec AS (
  SELECT pid, season AS s2, lag(season) OVER (PARTITION BY pid ORDER BY season) AS s1 FROM ps
)
SELECT c.pid AS player_transfermarkt_id, c.s1 AS from_season, a.team AS from_team, c.s2 AS to_season, b.team AS to_team
FROM consec c JOIN pts a ON a.pid = c.pid AND a.season = c.s1
JOIN pts b ON b.pid = c.pid AND b.season = c.s2
WHERE c.s1 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pts x WHERE x.pid = c.pid AND x.season = c.s2 AND x.team = a.team)
  AND NOT EXISTS (SELECT 1 FROM pts y WHERE y.pid = c.pid AND y.season = c.s1 AND y.team = b.team)
UNION ALL
SELECT a.pid, a.season, a.team, b.season, b.team
FROM pts a JOIN pts b ON a.pid = b.pid AND a.season = b.season AND a.team < b.team
""")

SQUAD_SIZES_SQL = _with_roster(""",
d AS (SELECT DISTINCT name, team, league, role, date_of_birth, age, height, foot, joined, contract_expires,
        market_value, nationality, nation_flag_url, player_transfermarkt_id, player_picture_url, updated_on, season
        FROM current_roster)
SELECT d.season, d.league, d.team, count(DISTINCT d.player_transfermarkt_id) AS players,
  count(DISTINCT CASE WHEN d.nationality IS NOT NULL AND l.home_nation IS NOT NULL AND d.nationality <> l.home_nation
                      THEN d.player_transfermarkt_id END) AS foreigners,
  count(DISTINCT CASE WHEN d.role = 'Goalkeeper' THEN d.player_transfermarkt_id END) AS goalkeepers,
  avg(d.age) AS avg_age, sum(d.market_value) AS total_value
FROM d LEFT JOIN leagues l ON l.league = d.league
GROUP BY d.season, d.league, d.team
""")

MARKET_VALUE_CHANGE_SQL = _with_roster(""",
v AS (SELECT player_transfermarkt_id, season, max(market_value) AS value FROM current_roster
        WHERE market_value IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(season) OVER w AS prev_season, lag(value) OVER w AS prev_value FROM v
      WINDOW w AS (PARTITION BY player_transfermarkt_id ORDER BY season))
SELECT player_transfermarkt_id, season, prev_season, prev_value, value, value - prev_value AS change,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) * 100 / prev_value END AS pct_change
FROM l WHERE prev_season IS NOT NULL
""")

TOP_VALUED_PLAYERS_SQL = _with_roster(""",
v AS (SELECT season, league, player_transfermarkt_id, max(market_value) AS market_value FROM current_roster
        WHERE market_value IS NOT NULL GROUP BY ALL),
n AS (SELECT v.*, (SELECT min(r.name) FROM current_roster r WHERE r.season = v.season AND r.league = v.league
        AND r.player_transfermarkt_id = v.player_transfermarkt_id AND r.market_value = v.market_value) AS name FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY season, league ORDER BY market_value DESC, player_transfermarkt_id) AS rank FROM n)
SELECT season, league, rank::INTEGER AS rank, player_transfermarkt_id, name, market_value FROM r WHERE rank <= 10
""")

PLAYER_CAREER_SUMMARY_SQL = _with_roster(""",
a AS (SELECT player_transfermarkt_id, min(season) AS first_season, max(season) AS last_season,
        count(DISTINCT season) AS seasons, count(DISTINCT team) AS teams, count(DISTINCT league) AS leagues,
        max(market_value) AS peak_value FROM current_roster GROUP BY 1)
SELECT a.player_transfermarkt_id,
  (SELECT min(r.name) FROM current_roster r WHERE r.player_transfermarkt_id = a.player_transfermarkt_id AND r.season = a.last_season) AS name,
  a.first_season, a.last_season, a.seasons, a.teams, a.leagues, a.peak_value,
  (SELECT min(r.season) FROM current_roster r WHERE r.player_transfermarkt_id = a.player_transfermarkt_id AND r.market_value = a.peak_value) AS peak_season
FROM a
""")

CONTRACT_EXPIRY_OUTLOOK_SQL = _with_roster(""",
p AS (SELECT team, year(contract_expires)::INTEGER AS expiry_year, player_transfermarkt_id, max(market_value) AS v
        FROM current_roster WHERE season = 2026 AND year(contract_expires) IN (2027, 2028) GROUP BY ALL)
SELECT team, expiry_year, count(*) AS players, sum(v) AS value_at_risk FROM p GROUP BY team, expiry_year
""")

NATIONALITY_DIVERSITY_SQL = _with_roster(""",
t AS (SELECT season, league, count(DISTINCT nationality) AS nationalities, count(DISTINCT player_transfermarkt_id) AS players
        FROM current_roster GROUP BY ALL),
n AS (SELECT r.season, r.league, r.nationality, count(DISTINCT r.player_transfermarkt_id) AS n
      FROM current_roster r LEFT JOIN leagues l ON l.league = r.league
      WHERE r.nationality IS NOT NULL AND (l.home_nation IS NULL OR r.nationality <> l.home_nation) GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, league ORDER BY n DESC, nationality) AS rn FROM n) WHERE rn = 1)
SELECT t.season, t.league, t.nationalities, t.players, b.nationality AS top_foreign, coalesce(b.n, 0) AS top_foreign_players
FROM t LEFT JOIN b ON b.season = t.season AND b.league = t.league
""")

TEAM_LEAGUE_HISTORY_SQL = _with_roster(""",
d AS (SELECT DISTINCT team, league, season FROM current_roster),
g AS (SELECT *, season - row_number() OVER (PARTITION BY team, league ORDER BY season) AS grp FROM d)
SELECT team, league, min(season) AS first_season, max(season) AS last_season,
       (max(season) - min(season) + 1)::INTEGER AS seasons
FROM g GROUP BY team, league, grp
""")


# Squad composition over time.


def role_mix(roster: DataFrame) -> DataFrame:
    """Distinct players per season, league and role, and their share of the league-season.

    A player listed under two roles in one league-season counts under both;
    rows without a role form their own (NULL) group.
    """
    pairs = roster.select("season", "league", "role", "player_transfermarkt_id").distinct()
    per_role = pairs.groupBy("season", "league", "role").agg(F.count(F.lit(1)).alias("players"))
    totals = (
        roster.select("season", "league", "player_transfermarkt_id")
        .distinct()
        .groupBy("season", "league")
        .agg(F.count(F.lit(1)).alias("league_players"))
    )
    return per_role.join(totals, ["season", "league"]).select(
        "season",
        "league",
        "role",
        "players",
        (F.col("players").cast("double") / F.col("league_players").cast("double")).alias("share"),
    )


def age_profile(roster: DataFrame, young: int = 23, old: int = 30) -> DataFrame:
    """Age make-up per season and league over distinct players.

    A player's age in a league-season is the largest age on their rows there;
    players with no age count in ``players`` only.
    """
    ages = roster.groupBy("season", "league", "player_transfermarkt_id").agg(F.max("age").alias("age"))
    return ages.groupBy("season", "league").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
        F.count_if(F.col("age") < young).alias("under_23"),
        F.count_if(F.col("age") >= old).alias("over_30"),
    )


AGE_SHARES = (10, 25, 50, 75, 90)


def age_quantiles(roster: DataFrame) -> DataFrame:
    """Exact age quantiles per season and league over distinct players with a known age.

    ``p10`` is the smallest age that at least 10 percent of the players have
    or are below. Players are counted by age first, so the window sees one
    row per age, however many players there are.
    """
    ages = roster.groupBy("season", "league", "player_transfermarkt_id").agg(F.max("age").alias("age")).where("age is not null")
    counts = ages.groupBy("season", "league", "age").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("season", "league")
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy("age"))).withColumn("all", F.sum("n").over(group))
    reached = [F.min(F.when(100 * F.col("up_to") >= q * F.col("all"), F.col("age"))).alias(f"p{q}") for q in AGE_SHARES]
    return ranked.groupBy("season", "league").agg(F.sum("n").alias("players"), *reached)


def squad_turnover(roster: DataFrame) -> DataFrame:
    """Players kept, arriving and leaving per team against the team's previous season.

    The previous season is the latest earlier season in which the team has
    rows (in any league); a team's first season has no previous one and is
    not reported. Only one row per team, season and player takes part.
    """
    members = roster.select("team", "season", "player_transfermarkt_id").distinct()
    seasons = members.select("team", "season").distinct()
    w = Window.partitionBy("team").orderBy("season")
    pairs = seasons.select("team", "season", F.lag("season").over(w).alias("prev_season")).where(
        F.col("prev_season").isNotNull()
    )
    now = members.join(pairs, ["team", "season"]).select("team", "season", "player_transfermarkt_id", F.lit(1).alias("in_now"))
    before = members.withColumnRenamed("season", "prev_season").join(pairs, ["team", "prev_season"]).select(
        "team", "season", "player_transfermarkt_id", F.lit(1).alias("in_before")
    )
    both = now.join(before, ["team", "season", "player_transfermarkt_id"], "full_outer")
    counts = both.groupBy("team", "season").agg(
        F.count_if(F.col("in_now").isNotNull() & F.col("in_before").isNotNull()).alias("retained"),
        F.count_if(F.col("in_before").isNull()).alias("arrivals"),
        F.count_if(F.col("in_now").isNull()).alias("departures"),
    )
    return counts.join(pairs, ["team", "season"]).select(
        "team", "season", "prev_season", "retained", "arrivals", "departures"
    )


ROLE_MIX_SQL = _with_roster(""",
p AS (SELECT DISTINCT season, league, role, player_transfermarkt_id FROM current_roster),
t AS (SELECT season, league, count(DISTINCT player_transfermarkt_id) AS n FROM current_roster GROUP BY ALL)
SELECT p.season, p.league, p.role, count(*) AS players, count(*)::DOUBLE / t.n AS share
FROM p JOIN t ON t.season = p.season AND t.league = p.league
GROUP BY p.season, p.league, p.role, t.n
""")

AGE_PROFILE_SQL = _with_roster(""",
a AS (SELECT season, league, player_transfermarkt_id, max(age) AS age FROM current_roster GROUP BY ALL)
SELECT season, league, count(*) AS players, avg(age) AS avg_age, min(age) AS youngest, max(age) AS oldest,
       count(*) FILTER (WHERE age < 23) AS under_23, count(*) FILTER (WHERE age >= 30) AS over_30
FROM a GROUP BY season, league
""")

SQUAD_TURNOVER_SQL = _with_roster(""",
m AS (SELECT DISTINCT team, season, player_transfermarkt_id AS pid FROM current_roster),
s AS (SELECT team, season, lag(season) OVER (PARTITION BY team ORDER BY season) AS prev_season
      FROM (SELECT DISTINCT team, season FROM m))
SELECT s.team, s.season, s.prev_season,
  (SELECT count(*) FROM m a WHERE a.team = s.team AND a.season = s.season
     AND EXISTS (SELECT 1 FROM m b WHERE b.team = s.team AND b.season = s.prev_season AND b.pid = a.pid)) AS retained,
  (SELECT count(*) FROM m a WHERE a.team = s.team AND a.season = s.season
     AND NOT EXISTS (SELECT 1 FROM m b WHERE b.team = s.team AND b.season = s.prev_season AND b.pid = a.pid)) AS arrivals,
  (SELECT count(*) FROM m b WHERE b.team = s.team AND b.season = s.prev_season
     AND NOT EXISTS (SELECT 1 FROM m a WHERE a.team = s.team AND a.season = s.season AND a.pid = b.pid)) AS departures
FROM s WHERE s.prev_season IS NOT NULL
""")

AGE_QUANTILES_SQL = _with_roster(""",
a AS (SELECT season, league, player_transfermarkt_id, max(age) AS age FROM current_roster GROUP BY ALL HAVING max(age) IS NOT NULL),
r AS (SELECT season, league, age, row_number() OVER (PARTITION BY season, league ORDER BY age) AS place,
             count(*) OVER (PARTITION BY season, league) AS players FROM a)
SELECT season, league, any_value(players) AS players,
       min(age) FILTER (WHERE 100 * place >= 10 * players) AS p10, min(age) FILTER (WHERE 100 * place >= 25 * players) AS p25,
       min(age) FILTER (WHERE 100 * place >= 50 * players) AS p50, min(age) FILTER (WHERE 100 * place >= 75 * players) AS p75,
       min(age) FILTER (WHERE 100 * place >= 90 * players) AS p90
FROM r GROUP BY season, league
""")
