"""Players over the seasons: dated attributes, priced moves, repaired values and time spent at clubs.

All read the merged roster history. What one player brings together is bounded
by the seasons, so windows per player stay small whatever the roster's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.columns import nulls_last
from squadlake.operators.history import PLAYER_MOVES_SQL, _with_roster, player_moves, season_values

ID = "player_transfermarkt_id"
VERSIONED = ["name", "date_of_birth", "height", "foot", "nationality"]


def player_versions(roster: DataFrame) -> DataFrame:
    """Each player's attributes as versions with the seasons they were valid.

    Of a season with several rows the first by the attributes counts. A
    missing value is taken from the nearest earlier season that has one, else
    from the nearest later one, so it never makes a version of its own.
    """
    first = F.min(F.struct(*nulls_last(*VERSIONED), *[F.col(c).alias(c) for c in VERSIONED])).alias("row")
    seasons = roster.groupBy(ID, "season").agg(first).select(ID, "season", "row.*")
    order = Window.partitionBy(ID).orderBy("season")
    back, ahead = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    known = [F.coalesce(F.last(c, ignorenulls=True).over(back), F.first(c, ignorenulls=True).over(ahead)).alias(c) for c in VERSIONED]
    filled = seasons.select(ID, "season", F.struct(*known).alias("now"))
    before = filled.withColumn("before", F.lag("now").over(order))
    starts = before.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        ID,
        F.row_number().over(order).alias("version"),
        F.col("season").alias("valid_from"),
        (F.lead("season").over(order) - 1).alias("valid_to"),
        "now.*",
    )


def moves_with_value(roster: DataFrame) -> DataFrame:
    """Every move with the player's last value up to the season they left, and the first one after it.

    Moves and valued seasons form one timeline per player, on which each move
    looks back and ahead for the nearest value.
    """
    moves = player_moves(roster).select(ID, F.col("from_season").alias("season"), F.struct("from_season", "from_team", "to_season", "to_team").alias("move"))
    values = season_values(roster).select(ID, "season", F.struct("season", "value").alias("valued"))
    # A value of the season of the move itself still counts as before it.
    timeline = Window.partitionBy(ID).orderBy("season", F.col("move").isNotNull())
    before = F.last("valued", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("valued", ignorenulls=True).over(timeline.rowsBetween(1, Window.unboundedFollowing))
    both = moves.unionByName(values, allowMissingColumns=True).select(ID, "move", before.alias("b"), after.alias("a"))
    return both.where("move is not null").select(
        ID,
        "move.*",
        F.col("b.season").alias("before_season"),
        F.col("b.value").alias("value_before"),
        F.col("a.season").alias("after_season"),
        F.col("a.value").alias("value_after"),
    )


def mark_damage(roster: DataFrame) -> DataFrame:
    """Add ``new_height`` and ``new_value`` to each roster row, and whether each differs from a damaged old one.

    The parser sometimes keeps only the first digits of a height, and
    sometimes gives values a hundred times too small. A height is judged by
    the player's usual one, a small value by the player's other seasons.
    """
    heights = roster.where("height >= 100").groupBy(ID, "height").agg(F.count(F.lit(1)).alias("n"))
    usual = heights.groupBy(ID).agg(F.max(F.struct("n", "height")).getField("height").alias("usual"))
    values = roster.where("market_value is not null").groupBy(ID, "season").agg(F.max("market_value").alias("most"))
    # At most one entry for each season of a player.
    by_season = values.groupBy(ID).agg(F.collect_list(F.struct("season", "most")).alias("seasons"))
    joined = roster.join(usual, ID, "left").join(by_season, ID, "left")
    cut = (F.col("height") == F.floor(F.col("usual") / 10) * 10) & (F.col("usual") - F.col("height") >= 2)
    others = F.filter("seasons", lambda s: s["season"] != F.col("season"))
    always_small = (F.size(others) > 0) & F.forall(others, lambda s: s["most"] < 0.01)
    small = (F.col("market_value") > 0) & (F.col("market_value") < 0.01) & ~always_small
    marked = joined.withColumns(
        {
            "height_damaged": F.coalesce((F.col("height") < 100) | cut, F.lit(False)),
            "value_damaged": F.coalesce(small, F.lit(False)),
        }
    )
    return marked.select(
        *roster.columns,
        "height_damaged",
        "value_damaged",
        F.when(F.col("height_damaged"), F.col("usual")).otherwise(F.col("height")).alias("new_height"),
        F.when(F.col("value_damaged"), F.col("market_value") * 100).otherwise(F.col("market_value")).alias("new_value"),
    )


def repaired(marked: DataFrame) -> DataFrame:
    """The whole roster with repaired heights and values, from :func:`mark_damage`."""
    roster = marked.withColumns({"height": F.col("new_height"), "market_value": F.col("new_value")})
    return roster.drop("height_damaged", "value_damaged", "new_height", "new_value")


def repairs(marked: DataFrame) -> DataFrame:
    """What was repaired: one row per squad, player, field and old value, with the number of roster rows."""

    def of(field: str, damaged: str, new: str) -> Column:
        changed = F.struct(F.lit(field).alias("field"), F.col(field).cast("double").alias("old_value"), F.col(new).cast("double").alias("new_value"))
        return F.when(F.col(damaged), changed)

    found = F.array_compact(F.array(of("height", "height_damaged", "new_height"), of("market_value", "value_damaged", "new_value")))
    rows = marked.select("season", "league", "team", ID, F.inline(found))
    return rows.groupBy("season", "league", "team", ID, "field", "old_value", "new_value").agg(F.count(F.lit(1)).alias("rows")).select(
        "season", "league", "team", ID, "field", "old_value", "new_value", "rows"
    )


def tenure_survival(roster: DataFrame) -> DataFrame:
    """Per league, the estimated share of stays at a club that last longer than each number of seasons.

    A stay is a run of consecutive seasons of a player with one team. Where
    the team's next squad is unknown the stay is open: it counts as long as it
    was seen, and then leaves the estimate without having ended.
    """
    played = roster.groupBy(ID, "team", "season").agg(F.min("league").alias("league"))
    run = F.col("season") - F.row_number().over(Window.partitionBy(ID, "team").orderBy("season"))
    stays = played.withColumn("run", run).groupBy(ID, "team", "run").agg(
        F.min(F.struct("season", "league")).getField("league").alias("league"),
        F.max("season").alias("last"),
        F.count(F.lit(1)).cast("int").alias("seasons"),
    )
    squads = roster.select("team", (F.col("season") - 1).alias("last"), F.lit(True).alias("followed")).distinct()
    ended = F.col("followed").isNotNull()
    lengths = stays.join(squads, ["team", "last"], "left").groupBy("league", "seasons").agg(
        F.count_if(ended).alias("ended"), F.count_if(~ended).alias("open")
    )
    longest = lengths.groupBy("league").agg(F.max("seasons").alias("longest"))
    every = longest.select("league", F.explode(F.sequence(F.lit(1), "longest")).alias("seasons"))
    # At most one row for each season and league from here on.
    counts = every.join(lengths, ["league", "seasons"], "left").fillna(0, ["ended", "open"])
    order = Window.partitionBy("league").orderBy("seasons")
    at_risk = F.sum(F.col("ended") + F.col("open")).over(order.rowsBetween(0, Window.unboundedFollowing))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("at_risk", at_risk).select("league", "seasons", "at_risk", "ended", "open", survival.alias("survival"))


# Reference SQL (DuckDB) over views named after the landed tables.

PLAYER_VERSIONS_SQL = _with_roster(""",
pick AS (
  SELECT player_transfermarkt_id AS pid, season, name, date_of_birth, height, foot, nationality
  FROM current_roster
  QUALIFY row_number() OVER (PARTITION BY player_transfermarkt_id, season ORDER BY name NULLS LAST,
    date_of_birth NULLS LAST, height NULLS LAST, foot NULLS LAST, nationality NULLS LAST) = 1
),
filled AS (
  SELECT p.pid, p.season, p.name,
    coalesce((SELECT arg_max(q.date_of_birth, q.season) FROM pick q WHERE q.pid = p.pid AND q.season <= p.season AND q.date_of_birth IS NOT NULL),
             (SELECT arg_min(q.date_of_birth, q.season) FROM pick q WHERE q.pid = p.pid AND q.season > p.season AND q.date_of_birth IS NOT NULL)) AS date_of_birth,
    coalesce((SELECT arg_max(q.height, q.season) FROM pick q WHERE q.pid = p.pid AND q.season <= p.season AND q.height IS NOT NULL),
             (SELECT arg_min(q.height, q.season) FROM pick q WHERE q.pid = p.pid AND q.season > p.season AND q.height IS NOT NULL)) AS height,
    coalesce((SELECT arg_max(q.foot, q.season) FROM pick q WHERE q.pid = p.pid AND q.season <= p.season AND q.foot IS NOT NULL),
             (SELECT arg_min(q.foot, q.season) FROM pick q WHERE q.pid = p.pid AND q.season > p.season AND q.foot IS NOT NULL)) AS foot,
    coalesce((SELECT arg_max(q.nationality, q.season) FROM pick q WHERE q.pid = p.pid AND q.season <= p.season AND q.nationality IS NOT NULL),
             (SELECT arg_min(q.nationality, q.season) FROM pick q WHERE q.pid = p.pid AND q.season > p.season AND q.nationality IS NOT NULL)) AS nationality
  FROM pick p
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
    OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER w OR height IS DISTINCT FROM lag(height) OVER w
    OR foot IS DISTINCT FROM lag(foot) OVER w OR nationality IS DISTINCT FROM lag(nationality) OVER w AS starts
  FROM filled WINDOW w AS (PARTITION BY pid ORDER BY season)
)
SELECT pid, row_number() OVER w AS version, season AS valid_from, lead(season) OVER w - 1 AS valid_to,
       name, date_of_birth, height, foot, nationality
FROM changes WHERE starts WINDOW w AS (PARTITION BY pid ORDER BY season)""")

_MOVES = PLAYER_MOVES_SQL.removeprefix("WITH ").partition(",\npts AS")
MOVES_WITH_VALUE_SQL = f"""WITH {_MOVES[0]},
moves AS (WITH pts AS{_MOVES[2]}),
vals AS (
  SELECT player_transfermarkt_id AS pid, season, max(market_value) AS v FROM current_roster
  WHERE market_value IS NOT NULL GROUP BY player_transfermarkt_id, season
)
SELECT m.player_transfermarkt_id, m.from_season, m.from_team, m.to_season, m.to_team,
  max(v.season) FILTER (v.season <= m.from_season), arg_max(v.v, v.season) FILTER (v.season <= m.from_season),
  min(v.season) FILTER (v.season > m.from_season), arg_min(v.v, v.season) FILTER (v.season > m.from_season)
FROM moves m LEFT JOIN vals v ON v.pid = m.player_transfermarkt_id
GROUP BY ALL"""

VALUE_REPAIR_SQL = _with_roster(""",
usual AS (
  SELECT player_transfermarkt_id AS pid, height AS usual
  FROM (SELECT player_transfermarkt_id, height, count(*) AS n FROM current_roster WHERE height >= 100 GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY player_transfermarkt_id ORDER BY n DESC, height DESC) = 1
),
heights AS (
  SELECT r.season, r.league, r.team, r.player_transfermarkt_id AS pid, 'height' AS field, r.height::DOUBLE AS old_value,
         u.usual::DOUBLE AS new_value
  FROM current_roster r LEFT JOIN usual u ON u.pid = r.player_transfermarkt_id
  WHERE r.height < 100 OR (r.height = u.usual // 10 * 10 AND u.usual - r.height >= 2)
),
valued AS (
  SELECT r.season, r.league, r.team, r.player_transfermarkt_id AS pid, 'market_value', r.market_value, r.market_value * 100
  FROM current_roster r
  WHERE r.market_value > 0 AND r.market_value < 0.01 AND (
    NOT EXISTS (SELECT 1 FROM current_roster o WHERE o.player_transfermarkt_id = r.player_transfermarkt_id
                AND o.season <> r.season AND o.market_value IS NOT NULL)
    OR EXISTS (SELECT 1 FROM current_roster o WHERE o.player_transfermarkt_id = r.player_transfermarkt_id
               AND o.season <> r.season AND o.market_value >= 0.01))
)
SELECT *, count(*) AS rows FROM (SELECT * FROM heights UNION ALL SELECT * FROM valued) GROUP BY ALL""")

TENURE_SURVIVAL_SQL = _with_roster(""",
played AS (
  SELECT player_transfermarkt_id AS pid, team, season, min(league) AS league FROM current_roster GROUP BY ALL
),
runs AS (SELECT *, season - row_number() OVER (PARTITION BY pid, team ORDER BY season) AS run FROM played),
stays AS (SELECT pid, team, arg_min(league, season) AS league, max(season) AS last, count(*) AS n FROM runs GROUP BY pid, team, run),
marked AS (SELECT s.*, EXISTS (SELECT 1 FROM current_roster r WHERE r.team = s.team AND r.season = s.last + 1) AS ended FROM stays s),
ks AS (SELECT league, unnest(range(1, max(n) + 1)) AS k FROM marked GROUP BY league),
counts AS (
  SELECT ks.league, k, count(*) FILTER (n >= k) AS at_risk, count(*) FILTER (n = k AND ended) AS ended,
         count(*) FILTER (n = k AND NOT ended) AS open
  FROM ks JOIN marked m ON m.league = ks.league GROUP BY ks.league, k
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY league ORDER BY k) FROM counts""")
