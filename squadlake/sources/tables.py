"""Readers for the landed tables, always with a declared schema.

Declaring the schema keeps a bad file from silently changing column types and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEAGUES_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("first_season", T.IntegerType()),
        T.StructField("home_nation", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

# league_pages and squad_pages share one layout: one row per fetch.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_on", T.TimestampType()),
    ]
)

SQUAD_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("flag_titles", T.ArrayType(T.StringType())),
        T.StructField("flag_srcs", T.ArrayType(T.StringType())),
        T.StructField("profile_id", T.StringType()),
        T.StructField("picture_src", T.StringType()),
        T.StructField("fetched_on", T.TimestampType()),
    ]
)

# Roster batches as landed: dates are still ISO text, money a double.
ROSTER_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("foot", T.StringType()),
        T.StructField("joined", T.StringType()),
        T.StructField("contract_expires", T.StringType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("nation_flag_url", T.StringType()),
        T.StructField("player_transfermarkt_id", T.LongType()),
        T.StructField("player_picture_url", T.StringType()),
        T.StructField("updated_on", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "leagues": LEAGUES_SCHEMA,
    "league_pages": PAGES_SCHEMA,
    "squad_pages": PAGES_SCHEMA,
    "squad_rows": SQUAD_ROWS_SCHEMA,
    "roster_records": ROSTER_RECORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leagues")


def league_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_pages")


def squad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "squad_pages")


def squad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "squad_rows")


def roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_records")
