"""Dashboard marts computed from the star schema.

The flagship mart is ``foreigner_ratio``: per season and league, how many
fact rows have a known player and what share of them are foreign. The other
marts feed the role-average chart, the career table and the dashboard's
filter choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AVERAGE_METRICS = ("avg_age", "avg_height", "avg_value")


def foreigner_flag(fact_nat: DataFrame, leagues: DataFrame) -> DataFrame:
    """Mark a fact as foreign when the player's nation differs from the league's home nation.

    A league missing from the catalogue gives 0. The catalogue has one row
    per league, so the left join never multiplies facts.
    """
    homes = leagues.select("league", "home_nation")
    return (
        fact_nat.join(homes, "league", "left")
        .select(
            "year",
            "league",
            "player_transfermarkt_id",
            "nationality",
            F.when(
                F.col("home_nation").isNotNull() & (F.col("nationality") != F.col("home_nation")), F.lit(1)
            )
            .otherwise(F.lit(0))
            .alias("is_foreigner"),
        )
    )


def foreigner_ratio(flags: DataFrame) -> DataFrame:
    """Rows, foreign rows and foreign percentage per season and league.

    ``locals`` is the number of rows in the group, foreigners included (the
    published column name is kept for dashboard compatibility). The ratio is
    a double-precision percentage, not rounded.
    """
    agg = flags.groupBy(F.col("year").alias("season"), "league").agg(
        F.count(F.lit(1)).alias("locals"), F.sum("is_foreigner").cast("bigint").alias("foreigners")
    )
    return agg.select(
        "season",
        "league",
        "locals",
        "foreigners",
        (F.col("foreigners").cast("double") * F.lit(100.0).cast("double") / F.col("locals").cast("double")).alias(
            "ratio_foreigners"
        ),
    )


def role_averages(wide: DataFrame, min_rows: int = 10) -> DataFrame:
    """Mean age, height and value per season, league and role, for groups above ``min_rows``.

    Facts without a role are dropped; facts without a player stay and count,
    contributing no height. Means skip NULLs; ``total`` counts every fact.
    """
    agg = wide.where(F.col("role").isNotNull()).groupBy(F.col("year").alias("season"), "league", "role").agg(
        F.avg(F.col("player_age").cast("double")).alias("avg_age"),
        F.avg(F.col("member_height").cast("double")).alias("avg_height"),
        F.avg("player_market_value").alias("avg_value"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.where(F.col("total") > min_rows)


def order_role_averages(avgs: DataFrame) -> DataFrame:
    """Display order of the role-average table: league up, role down, season up."""
    return avgs.orderBy(F.asc("league"), F.desc("role"), F.asc("season"))


def career_length(wide: DataFrame) -> DataFrame:
    """Fact rows per player member; :func:`order_careers` gives the display order.

    Grouped by source id (the name depends on it), so namesakes stay apart.
    """
    return (
        wide.where(F.col("member_transfermarkt_id").isNotNull())
        .groupBy("member_transfermarkt_id", "member_name")
        .agg(F.count(F.lit(1)).alias("career"))
        .select(
            F.col("member_transfermarkt_id").alias("player_transfermarkt_id"),
            F.col("member_name").alias("player_name"),
            "career",
        )
    )


def order_careers(careers: DataFrame) -> DataFrame:
    """Display order of the career table: longest first, then by name and source id."""
    return careers.orderBy(F.desc("career"), F.asc("player_name"), F.asc("player_transfermarkt_id"))


def latest_season(wide: DataFrame, floor: int = 2001) -> DataFrame:
    """Each player member's most recent season after ``floor``."""
    return (
        wide.where(F.col("member_transfermarkt_id").isNotNull() & (F.col("year") > floor))
        .groupBy(F.col("member_transfermarkt_id").alias("player_transfermarkt_id"))
        .agg(F.max("year").alias("most_recent_season"))
    )


def filter_options(ratios: DataFrame, avgs: DataFrame) -> DataFrame:
    """Dashboard dropdown choices: leagues with ratios and roles that passed the threshold."""
    leagues = ratios.select(F.lit("league").alias("kind"), F.col("league").alias("value")).distinct()
    roles = avgs.select(F.lit("role").alias("kind"), F.col("role").alias("value")).distinct()
    return leagues.unionByName(roles)


def league_avg_value(facts: DataFrame) -> DataFrame:
    """Mean market value per league over all facts, NULLs skipped."""
    return facts.groupBy("league").agg(
        F.avg("player_market_value").alias("avg_value"),
        F.count("player_market_value").alias("valued_rows"),
    )


def nationality_frequency(members: DataFrame) -> DataFrame:
    """Player members per nation, each under its frozen nationality."""
    return members.groupBy("nationality").agg(F.count(F.lit(1)).alias("players"))


def league_series(ratios: DataFrame, league: str = "serie-a") -> DataFrame:
    """Foreign-percentage series of one league, by season."""
    return ratios.where(F.col("league") == F.lit(league)).select("season", "ratio_foreigners").orderBy("season")


def role_metric_series(
    avgs: DataFrame, league: str = "serie-a", role: str = "Goalkeeper", metric: str = "avg_height"
) -> DataFrame:
    """One role-average metric of one league and role, by season."""
    if metric not in AVERAGE_METRICS:
        raise ValueError(f"metric must be one of {AVERAGE_METRICS}, got {metric!r}")
    return (
        avgs.where((F.col("league") == F.lit(league)) & (F.col("role") == F.lit(role)))
        .select("season", F.col(metric).cast("double").alias("metric"))
        .orderBy("season")
    )


def chart_points(ratios: DataFrame, avgs: DataFrame) -> DataFrame:
    """One row per chart point: the foreign percentage of each league, and three averages of each league and role."""
    foreign = ratios.select(
        "league",
        F.lit(None).cast("string").alias("role"),
        F.lit("ratio_foreigners").alias("metric"),
        "season",
        F.concat(F.lit("Percentage foreign players for "), "league").alias("title"),
        F.col("ratio_foreigners").alias("value"),
    )
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in AVERAGE_METRICS]))
    shown = avgs.join(ratios.select("league").distinct(), "league", "left_semi").select("league", "role", "season", values.alias("v"))
    title = F.concat(
        F.lit("Average "), "role", F.lit(" player "), F.replace("v.metric", F.lit("avg_"), F.lit("")), F.lit(" for "), "league"
    )
    averages = shown.select("league", "role", "v.metric", "season", title.alias("title"), "v.value")
    return foreign.unionByName(averages).orderBy("league", "role", "metric", "season")


# Reference SQL (DuckDB) for the marts, over the star of the merged history.

FOREIGNER_FLAG_CTES = """,
flagged AS (
  SELECT fn.year, fn.league, fn.player_transfermarkt_id, fn.nationality,
         CASE WHEN l.home_nation IS NOT NULL AND fn.nationality <> l.home_nation THEN 1 ELSE 0 END AS is_foreigner
  FROM fact_nat fn LEFT JOIN leagues l ON l.league = fn.league
),
ratios AS (
  SELECT year AS season, league, count(*) AS locals, sum(is_foreigner)::BIGINT AS foreigners,
         sum(is_foreigner)::DOUBLE * 100.0 / count(*)::DOUBLE AS ratio_foreigners
  FROM flagged GROUP BY year, league
),
role_avgs AS (
  SELECT f.year AS season, f.league, ro.name AS role, avg(f.player_age::DOUBLE) AS avg_age,
         avg(p.height::DOUBLE) AS avg_height, avg(f.player_market_value) AS avg_value, count(*) AS total
  FROM fact f JOIN role_dim ro ON ro.id = f.role_id_fk LEFT JOIN player_dim p ON p.id = f.player_id_fk
  GROUP BY f.year, f.league, ro.name HAVING count(*) > 10
)"""


def _mart_sql(select: str) -> str:
    from squadlake.operators.roster import CURRENT_ROSTER_CTES
    from squadlake.operators.warehouse import STAR_SQL_CTES

    return "WITH " + CURRENT_ROSTER_CTES + STAR_SQL_CTES + FOREIGNER_FLAG_CTES + "\n" + select


FOREIGNER_FLAG_SQL = _mart_sql("SELECT * FROM flagged")
FOREIGNER_RATIO_SQL = _mart_sql("SELECT * FROM ratios")
ROLE_AVERAGES_SQL = _mart_sql("SELECT * FROM role_avgs")
CAREER_LENGTH_SQL = _mart_sql(
    """SELECT p.transfermarkt_id AS player_transfermarkt_id, p.name AS player_name, count(*) AS career
FROM fact f JOIN player_dim p ON p.id = f.player_id_fk
GROUP BY p.id, p.transfermarkt_id, p.name
ORDER BY career DESC, player_name, player_transfermarkt_id"""
)
LATEST_SEASON_SQL = _mart_sql(
    """SELECT p.transfermarkt_id AS player_transfermarkt_id, max(f.year) AS most_recent_season
FROM fact f JOIN player_dim p ON p.id = f.player_id_fk WHERE f.year > 2001
GROUP BY p.transfermarkt_id"""
)
FILTER_OPTIONS_SQL = _mart_sql(
    """SELECT DISTINCT 'league' AS kind, league AS value FROM ratios
UNION ALL SELECT DISTINCT 'role', role FROM role_avgs"""
)
LEAGUE_AVG_VALUE_SQL = _mart_sql(
    "SELECT league, avg(player_market_value) AS avg_value, count(player_market_value) AS valued_rows FROM fact GROUP BY league"
)
NATIONALITY_FREQUENCY_SQL = _mart_sql(
    """SELECT n.name AS nationality, count(*) AS players
FROM player_dim p JOIN nation_dim n ON n.id = p.nationality_id_fk GROUP BY n.name"""
)
LEAGUE_SERIES_SQL = _mart_sql("SELECT season, ratio_foreigners FROM ratios WHERE league = 'serie-a' ORDER BY season")
ROLE_METRIC_SERIES_SQL = _mart_sql(
    "SELECT season, avg_height AS metric FROM role_avgs WHERE league = 'serie-a' AND role = 'Goalkeeper' ORDER BY season"
)
CHART_POINTS_SQL = _mart_sql(
    """SELECT league, NULL::VARCHAR AS role, 'ratio_foreigners' AS metric, season,
       'Percentage foreign players for ' || league AS title, ratio_foreigners AS value FROM ratios
UNION ALL
SELECT league, role, 'avg_' || m.metric, season, 'Average ' || role || ' player ' || m.metric || ' for ' || league,
       CASE m.metric WHEN 'age' THEN avg_age WHEN 'height' THEN avg_height ELSE avg_value END
FROM role_avgs, (VALUES ('age'), ('height'), ('value')) m(metric)
WHERE league IN (SELECT league FROM ratios)"""
)
