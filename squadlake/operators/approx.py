"""Approximate aggregates for dashboards over the full history.

The first two use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so per-group state is a fixed-size sketch combined
map-side, whatever the size of a league-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps 5% errors out of reach.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Stored sketches: a standard error of 0.7% for players, a rank error of about 0.2% for values.
PLAYER_SKETCH_LG_K = 14
VALUE_SKETCH_K = 1_600


def distinct_players_approx(roster: DataFrame) -> DataFrame:
    """Estimated distinct player ids per season and league."""
    return roster.groupBy("season", "league").agg(
        F.approx_count_distinct("player_transfermarkt_id", DISTINCT_RSD).alias("approx_players")
    )


def value_quantiles_approx(roster: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of market value per season and league."""
    q = F.percentile_approx("market_value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        roster.where(F.col("market_value").isNotNull())
        .groupBy("season", "league")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("season", "league", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def season_summaries(roster: DataFrame) -> DataFrame:
    """One small summary per league and season: sketches of its players and market values, and the number of values.

    Summaries merge, so any span of seasons can be answered from them alone.
    """
    return roster.groupBy("league", "season").agg(
        F.hll_sketch_agg("player_transfermarkt_id", PLAYER_SKETCH_LG_K).alias("players"),
        F.count("market_value").alias("valued_rows"),
        F.kll_sketch_agg_double("market_value", VALUE_SKETCH_K).alias("market_values"),
    )


def span_answers(summaries: DataFrame) -> DataFrame:
    """Players and median value of every span between two seasons of a league, from :func:`season_summaries`.

    Spans that begin in the same season grow by one summary at a time. Their
    number is bounded by the calendar, whatever the size of the roster.
    """
    starts = summaries.select("league", F.col("season").alias("from_season"))
    within = summaries.join(starts, "league").where("from_season <= season")
    span = Window.partitionBy("league", "from_season").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    merged = within.select(
        "league",
        "from_season",
        F.col("season").alias("to_season"),
        F.hll_sketch_estimate(F.hll_union_agg("players").over(span)).alias("approx_players"),
        F.sum("valued_rows").over(span).alias("valued_rows"),
        F.kll_merge_agg_double("market_values", VALUE_SKETCH_K).over(span).alias("market_values"),
    )
    median = F.when(F.col("valued_rows") > 0, F.kll_sketch_get_quantile_double("market_values", F.lit(0.5)))
    return merged.select("league", "from_season", "to_season", "approx_players", "valued_rows", median.alias("approx_median"))
