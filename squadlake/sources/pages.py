"""Landed page fetches: which are usable, and which one each URL is read from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.operators.extract import usable


def tagged_fetches(league_pages: DataFrame, squad_pages: DataFrame) -> DataFrame:
    """Both page tables as one fetch log with ``kind`` 'league' or 'squad'.

    Only metadata and the usability flag are kept, so the page bodies are
    read once and dropped inside the scan.
    """
    def meta(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), "url", "status", "fetched_on", usable(df).alias("usable")
        )

    return meta(league_pages, "league").unionByName(meta(squad_pages, "squad"))


def page_scan(league_pages: DataFrame, squad_pages: DataFrame) -> DataFrame:
    """Per URL: fetch counts, the fetch later jobs read, the last status and why nothing is usable."""
    log = tagged_fetches(league_pages, squad_pages)
    agg = log.groupBy("url", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("usable").alias("usable_fetches"),
        F.max(F.when(F.col("usable"), F.col("fetched_on"))).alias("chosen_fetched_on"),
        F.max(F.struct("fetched_on", "status")).getField("status").alias("last_status"),
    )
    reason = (
        F.when(F.col("usable_fetches") > 0, F.lit(None).cast("string"))
        .when(F.col("last_status") == 200, F.lit("no_body"))
        .otherwise(F.concat(F.lit("status_"), F.col("last_status").cast("string")))
    )
    return agg.select("url", "kind", "fetches", "usable_fetches", "chosen_fetched_on", "last_status", reason.alias("reason"))


# Reference SQL (DuckDB) for the page scan.

PAGE_SCAN_SQL = """
WITH log AS (
  SELECT 'league' AS kind, url, status, fetched_on,
         status = 200 AND html IS NOT NULL AND regexp_matches(html, '\\S') AS usable FROM league_pages
  UNION ALL
  SELECT 'squad', url, status, fetched_on,
         status = 200 AND html IS NOT NULL AND regexp_matches(html, '\\S') FROM squad_pages
),
agg AS (
  SELECT url, kind, count(*) AS fetches, count(*) FILTER (WHERE usable) AS usable_fetches,
         max(fetched_on) FILTER (WHERE usable) AS chosen_fetched_on,
         arg_max(status, (fetched_on, status)) AS last_status
  FROM log GROUP BY url, kind
)
SELECT url, kind, fetches, usable_fetches, chosen_fetched_on, last_status,
       CASE WHEN usable_fetches > 0 THEN NULL WHEN last_status = 200 THEN 'no_body'
            ELSE 'status_' || last_status END AS reason
FROM agg
"""
