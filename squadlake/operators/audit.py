"""Audits of the landed roster batches: reloads, repeats and identity drift.

These read the staged batches (every landed row, typed), not the merged
history, because their subject is what each batch brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.operators.roster import ROSTER_COLUMNS_WITH_BATCH, SQUAD_KEY

# Characters folded to a plain space before namesakes are compared: the
# no-break space and the ASCII white-space class.
_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def batch_diff(staged: DataFrame) -> DataFrame:
    """Players added, removed or revalued in a squad by each reload.

    Each squad's batches are ordered by ``(loaded_at, load_id)``; a batch is
    compared with the one just before it. Only the per-batch, per-player
    summary (largest value) takes part in the comparison.
    """
    per_player = staged.groupBy(*SQUAD_KEY, "load_id", "player_transfermarkt_id").agg(
        F.max("market_value").alias("v")
    )
    batches = staged.groupBy(*SQUAD_KEY, "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    w = Window.partitionBy(*SQUAD_KEY).orderBy("loaded_at", "load_id")
    pairs = batches.select(*SQUAD_KEY, "load_id", F.lag("load_id").over(w).alias("prev_load_id")).where(
        F.col("prev_load_id").isNotNull()
    )
    new_side = per_player.join(pairs, [*SQUAD_KEY, "load_id"], "inner").select(
        *SQUAD_KEY, "load_id", "player_transfermarkt_id", F.col("v").alias("new_value"), F.lit(True).alias("in_new")
    )
    old_side = per_player.withColumnRenamed("load_id", "prev_load_id").join(
        pairs, [*SQUAD_KEY, "prev_load_id"], "inner"
    ).select(*SQUAD_KEY, "load_id", "player_transfermarkt_id", F.col("v").alias("old_value"), F.lit(True).alias("in_old"))
    both = new_side.join(old_side, [*SQUAD_KEY, "load_id", "player_transfermarkt_id"], "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("revalued"))
    )
    return (
        both.select(
            "load_id", *SQUAD_KEY, "player_transfermarkt_id", change.alias("change"), "old_value", "new_value"
        )
        .where(F.col("change").isNotNull())
        .select("load_id", "season", "league", "team", "player_transfermarkt_id", "change", "old_value", "new_value")
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Per batch: rows, exact repeats and players listed for several teams.

    ``records`` are the landed rows; two rows repeat when all 19 columns are
    equal, NULL matching NULL.
    """
    rows = records.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = (
        records.select(*ROSTER_COLUMNS_WITH_BATCH).distinct().groupBy("load_id").agg(F.count(F.lit(1)).alias("d"))
    )
    multi = (
        records.select("load_id", "player_transfermarkt_id", "team")
        .distinct()
        .groupBy("load_id", "player_transfermarkt_id")
        .agg(F.count(F.lit(1)).alias("teams"))
        .where(F.col("teams") >= 2)
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("multi_team_players"))
    )
    return (
        rows.join(distinct, "load_id", "inner")
        .join(multi, "load_id", "left")
        .select(
            "load_id",
            "rows",
            (F.col("rows") - F.col("d")).alias("exact_repeats"),
            F.coalesce("multi_team_players", F.lit(0)).alias("multi_team_players"),
        )
    )


def identity_conflicts(staged: DataFrame) -> DataFrame:
    """Source ids carrying several names or several birth dates.

    The sets are built from distinct values, so their size is bounded by the
    spellings of one player, however many rows the player has.
    """
    agg = staged.groupBy("player_transfermarkt_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("date_of_birth")).alias("birth_dates"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where((F.size("names") >= 2) | (F.size("birth_dates") >= 2))


def normalized_name(c: str = "name"):
    """Name with no-break spaces made plain and white-space runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.col(c), "\u00a0", " "), _SPACE_RUN, " "))


def namesakes(staged: DataFrame) -> DataFrame:
    """Normalised names shared by two or more source ids."""
    named = staged.select(normalized_name().alias("name"), "player_transfermarkt_id", "season")
    per_id = named.groupBy("name", "player_transfermarkt_id").agg(F.min("season").alias("s"))
    return (
        per_id.groupBy("name")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("s").alias("first_seen"))
        .where(F.col("ids") >= 2)
    )


def attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Within a batch: nations with several flags, players with several pictures or heights."""
    def kind(name: str, item, value) -> DataFrame:
        return (
            staged.select("load_id", item.alias("item"), value.alias("value"))
            .where(F.col("item").isNotNull() & F.col("value").isNotNull())
            .groupBy("load_id", "item")
            .agg(F.array_sort(F.collect_set("value")).alias("values"))
            .where(F.size("values") >= 2)
            .select("load_id", F.lit(name).alias("kind"), "item", "values")
        )

    pid = F.col("player_transfermarkt_id").cast("string")
    return (
        kind("flag", F.col("nationality"), F.col("nation_flag_url"))
        .unionByName(kind("picture", pid, F.col("player_picture_url")))
        .unionByName(kind("height", pid, F.col("height").cast("string")))
    )


def late_batches(staged: DataFrame) -> DataFrame:
    """Batches that arrived after a later season's batch, or that reload a season.

    ``later_seasons`` counts the larger seasons whose first batch arrived
    before this one. The per-season first-arrival table has one row per
    season (calendar years, so a few dozen rows); it is the only input of the
    range condition, everything else is keyed.
    """
    batches = staged.groupBy("load_id").agg(F.min("season").alias("season"), F.min("loaded_at").alias("loaded_at"))
    first_arrival = batches.groupBy("season").agg(F.min("loaded_at").alias("first_at"))
    by_season = Window.partitionBy("season")
    reload = batches.select(
        "load_id", "season", "loaded_at", (F.min("loaded_at").over(by_season) < F.col("loaded_at")).alias("is_reload")
    )
    fa = first_arrival.select(F.col("season").alias("later_season"), "first_at")
    later = (
        reload.join(
            F.broadcast(fa),
            (F.col("later_season") > F.col("season")) & (F.col("first_at") < F.col("loaded_at")),
            "left",
        )
        .groupBy("load_id", "season", "loaded_at", "is_reload")
        .agg(F.count("later_season").alias("later_seasons"))
    )
    return later.where(F.col("is_reload") | (F.col("later_seasons") > 0)).select(
        "load_id",
        "season",
        "loaded_at",
        F.when(F.col("is_reload"), F.lit("reload")).otherwise(F.lit("out_of_order")).alias("kind"),
        "later_seasons",
    )


# Reference SQL (DuckDB) over the staged batches.


def _with_staged(tail: str) -> str:
    from squadlake.operators.roster import STAGED_ROSTER_CTES

    return "WITH " + STAGED_ROSTER_CTES + tail


BATCH_DIFF_SQL = _with_staged(""",
b AS (SELECT season, league, team, load_id, max(loaded_at) AS loaded_at FROM staged GROUP BY ALL),
pr AS (SELECT *, lag(load_id) OVER (PARTITION BY season, league, team ORDER BY loaded_at, load_id) AS prev_load_id FROM b),
pp AS (SELECT season, league, team, load_id, player_transfermarkt_id, max(market_value) AS v FROM staged GROUP BY ALL),
nw AS (SELECT pr.load_id, pr.season, pr.league, pr.team, pp.player_transfermarkt_id, pp.v FROM pr JOIN pp
       ON pp.season = pr.season AND pp.league = pr.league AND pp.team = pr.team AND pp.load_id = pr.load_id
       WHERE pr.prev_load_id IS NOT NULL),
od AS (SELECT pr.load_id, pr.season, pr.league, pr.team, pp.player_transfermarkt_id, pp.v FROM pr JOIN pp
       ON pp.season = pr.season AND pp.league = pr.league AND pp.team = pr.team AND pp.load_id = pr.prev_load_id
       WHERE pr.prev_load_id IS NOT NULL)
SELECT coalesce(nw.load_id, od.load_id) AS load_id, coalesce(nw.season, od.season) AS season,
       coalesce(nw.league, od.league) AS league, coalesce(nw.team, od.team) AS team,
       coalesce(nw.player_transfermarkt_id, od.player_transfermarkt_id) AS player_transfermarkt_id,
       CASE WHEN od.load_id IS NULL THEN 'added' WHEN nw.load_id IS NULL THEN 'removed' ELSE 'revalued' END AS change,
       od.v AS old_value, nw.v AS new_value
FROM nw FULL OUTER JOIN od ON nw.load_id = od.load_id AND nw.season = od.season AND nw.league = od.league
  AND nw.team = od.team AND nw.player_transfermarkt_id = od.player_transfermarkt_id
WHERE od.load_id IS NULL OR nw.load_id IS NULL OR nw.v IS DISTINCT FROM od.v
""")

DUPLICATE_RECORDS_SQL = _with_staged(""",
r AS (SELECT load_id, count(*) AS rows FROM roster_records GROUP BY load_id),
d AS (SELECT load_id, count(*) AS d FROM (SELECT DISTINCT * FROM roster_records) GROUP BY load_id),
m AS (SELECT load_id, count(*) AS m FROM (SELECT load_id, player_transfermarkt_id FROM roster_records GROUP BY ALL
      HAVING count(DISTINCT team) >= 2) GROUP BY load_id)
SELECT r.load_id, r.rows, r.rows - d.d AS exact_repeats, coalesce(m.m, 0) AS multi_team_players
FROM r JOIN d USING (load_id) LEFT JOIN m USING (load_id)
""")

IDENTITY_CONFLICTS_SQL = _with_staged("""
SELECT player_transfermarkt_id, list_sort(list_distinct(list(name))) AS names,
       list_sort(list_distinct(list(date_of_birth))) AS birth_dates, count(*) AS rows
FROM staged GROUP BY player_transfermarkt_id
HAVING count(DISTINCT name) >= 2 OR count(DISTINCT date_of_birth) >= 2
""")

NAMESAKES_SQL = _with_staged(""",
n AS (SELECT trim(regexp_replace(replace(name, chr(160), ' '), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS name,
             player_transfermarkt_id, season FROM staged)
SELECT name, count(DISTINCT player_transfermarkt_id) AS ids, min(season) AS first_seen
FROM n GROUP BY name HAVING count(DISTINCT player_transfermarkt_id) >= 2
""")

ATTRIBUTE_CONFLICTS_SQL = _with_staged("""
SELECT load_id, 'flag' AS kind, nationality AS item, list_sort(list_distinct(list(nation_flag_url))) AS values
FROM staged WHERE nationality IS NOT NULL AND nation_flag_url IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT nation_flag_url) >= 2
UNION ALL
SELECT load_id, 'picture', CAST(player_transfermarkt_id AS VARCHAR), list_sort(list_distinct(list(player_picture_url)))
FROM staged WHERE player_picture_url IS NOT NULL GROUP BY ALL HAVING count(DISTINCT player_picture_url) >= 2
UNION ALL
SELECT load_id, 'height', CAST(player_transfermarkt_id AS VARCHAR), list_sort(list_distinct(list(CAST(height AS VARCHAR))))
FROM staged WHERE height IS NOT NULL GROUP BY ALL HAVING count(DISTINCT height) >= 2
""")

LATE_BATCHES_SQL = _with_staged(""",
b AS (SELECT load_id, min(season) AS season, min(loaded_at) AS loaded_at FROM staged GROUP BY load_id),
x AS (SELECT b.*,
        EXISTS (SELECT 1 FROM b o WHERE o.load_id <> b.load_id AND o.loaded_at < b.loaded_at AND o.season = b.season) AS is_reload,
        (SELECT count(DISTINCT o.season) FROM b o WHERE o.loaded_at < b.loaded_at AND o.season > b.season) AS later_seasons
      FROM b)
SELECT load_id, season, loaded_at, CASE WHEN is_reload THEN 'reload' ELSE 'out_of_order' END AS kind, later_seasons
FROM x WHERE is_reload OR later_seasons > 0
""")
