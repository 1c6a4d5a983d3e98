"""The crawl frontier: which league pages should exist for a range of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.config import SITE_HOST


def season_frontier(leagues: DataFrame, first: int, last: int) -> DataFrame:
    """One league-page URL per league and season, from the league's first season on.

    Each catalogue row generates its own seasons (``sequence`` + ``explode``),
    so no join is needed; an empty range gives no rows.
    """
    start = F.greatest(F.col("first_season"), F.lit(first))
    seasons = F.when(start <= F.lit(last), F.sequence(start, F.lit(last))).otherwise(F.array().cast("array<int>"))
    rows = leagues.select("league", "code", "ordinal", F.explode(seasons).alias("season"))
    url = F.concat(
        F.lit(SITE_HOST + "/"),
        F.col("league"),
        F.lit("/startseite/wettbewerb/"),
        F.col("code"),
        F.lit("/plus/?saison_id="),
        F.col("season").cast("string"),
    )
    return rows.select(F.col("season").cast("int"), "league", "ordinal", url.alias("url"))


# Reference SQL (DuckDB) for the default range, 1970 to 2026.

SEASON_FRONTIER_SQL = f"""
SELECT s.season::INTEGER AS season, l.league, l.ordinal,
       '{SITE_HOST}/' || l.league || '/startseite/wettbewerb/' || l.code || '/plus/?saison_id=' || s.season AS url
FROM leagues l JOIN range(1970, 2027) s(season) ON s.season >= l.first_season
"""
