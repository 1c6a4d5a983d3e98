"""Crawl monitoring: daily fetch health and pages the crawl still owes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.columns import utc_date
from squadlake.sources.pages import tagged_fetches


def crawl_health(league_pages: DataFrame, squad_pages: DataFrame) -> DataFrame:
    """Fetches, outcomes and retries per page kind and UTC day."""
    log = tagged_fetches(league_pages, squad_pages)
    first = Window.partitionBy("kind", "url")
    marked = log.withColumn("is_retry", F.col("fetched_on") > F.min("fetched_on").over(first))
    return marked.groupBy("kind", utc_date("fetched_on").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("usable").alias("ok"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if((F.col("status") == 200) & ~F.col("usable")).alias("empty"),
        F.count_if("is_retry").alias("retries"),
    )


def crawl_gaps(frontier: DataFrame, league_pages: DataFrame, links: DataFrame, squad_pages: DataFrame) -> DataFrame:
    """Frontier league pages with no usable fetch, and listed squad pages never usably fetched."""
    log = tagged_fetches(league_pages, squad_pages).where("usable")
    covered = log.where(F.col("kind") == "league").select(
        F.regexp_replace("url", "&page=[^&]*", "").alias("url")
    )
    league_gaps = frontier.join(covered, "url", "left_anti").select(
        F.lit("league").alias("kind"), "url", "season", "league"
    )
    fetched = log.where(F.col("kind") == "squad").select("url")
    squad_gaps = (
        links.where(F.col("season") >= 2016)
        .select(F.col("squad_url").alias("url"), "season", "league")
        .distinct()
        .join(fetched, "url", "left_anti")
        .select(F.lit("squad").alias("kind"), "url", "season", "league")
    )
    return league_gaps.unionByName(squad_gaps)


# Reference SQL (DuckDB).

CRAWL_HEALTH_SQL = """
WITH log AS (
  SELECT 'league' AS kind, url, status, fetched_on, html FROM league_pages
  UNION ALL SELECT 'squad', url, status, fetched_on, html FROM squad_pages
),
m AS (SELECT *, status = 200 AND html IS NOT NULL AND regexp_matches(html, '\\S') AS usable,
             fetched_on > min(fetched_on) OVER (PARTITION BY kind, url) AS is_retry FROM log)
SELECT kind, CAST(fetched_on AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE usable) AS ok, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status = 200 AND NOT usable) AS empty,
       count(*) FILTER (WHERE is_retry) AS retries
FROM m GROUP BY ALL
"""
