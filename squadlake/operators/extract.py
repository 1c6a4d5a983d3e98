"""From landed pages to typed roster records.

The pages table is scanned once; each usable fetch is parsed once, inside
the task that read it (``parse_pages``), into compact rows of tokens and
attributes. Everything after that -- choosing each URL's latest usable
fetch, realigning ragged rows, parsing dates, money and heights, and naming
rejects -- is native DataFrame work. Only the small parsed rows cross a
shuffle; page bodies never do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.config import DEFAULT_AS_OF, SITE_HOST
from squadlake.functions import normalize as N
from squadlake.functions.columns import url_season, url_segment
from squadlake.functions.htmlrows import read_rows

#: A page is tens of kilobytes and its rows take more than that as objects.
PAGES_AT_ONCE = 32

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_on", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("has_table", T.BooleanType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("row_class", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("flag_titles", T.ArrayType(T.StringType())),
        T.StructField("flag_srcs", T.ArrayType(T.StringType())),
        T.StructField("profile_id", T.StringType()),
        T.StructField("picture_src", T.StringType()),
        T.StructField("first_link", T.StringType()),
    ]
)


def usable(pages: DataFrame) -> Column:
    """A fetch is usable when it returned 200 with a body that is not blank."""
    return (F.col("status") == 200) & F.col("html").isNotNull() & F.col("html").rlike(r"\S")


def _parsed(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Marker and data rows of a few pages, as in ``PARSED_SCHEMA``."""
    source: list[int] = []
    values: list[tuple] = []
    for i, html in enumerate(pages["html"]):
        has_table, rows = read_rows(html.as_py())
        source += [i] * (len(rows) + 1)
        values.append((has_table,) + (None,) * 8)
        for pos, r in enumerate(rows):
            values.append(
                (has_table, pos, r.row_class, r.tokens, r.flag_titles, r.flag_srcs, r.profile_id, r.picture_src, r.first_link)
            )
    own = [pages[c].take(pa.array(source, pa.int32())) for c in ("url", "fetched_on", "league")]
    text, texts = pa.string(), pa.list_(pa.string())
    types = [pa.bool_(), pa.int32(), text, texts, texts, texts, text, text, text]
    return pa.RecordBatch.from_arrays([*own, *map(pa.array, zip(*values), types)], PARSED_SCHEMA.fieldNames())


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse a few pages at a time, so that a task never holds the rows of a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _parsed(batch.slice(start, PAGES_AT_ONCE))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every usable fetch into one marker row per page plus one row per data row.

    The marker row has ``row_pos`` NULL and tells whether the page had a
    responsive table. Only the four needed columns enter Python.
    """
    src = pages.where(usable(pages)).select("url", "fetched_on", "league", "html")
    return src.mapInArrow(_parse_batches, PARSED_SCHEMA)


def data_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_pos").isNotNull())


def table_rows(parsed: DataFrame) -> DataFrame:
    return data_rows(parsed).select("url", "fetched_on", "row_pos", "row_class")


def row_tokens(parsed: DataFrame) -> DataFrame:
    return data_rows(parsed).select("url", "fetched_on", "row_pos", "tokens", F.size("tokens").alias("n_tokens"))


def row_attributes(parsed: DataFrame) -> DataFrame:
    return data_rows(parsed).select(
        "url",
        "fetched_on",
        "row_pos",
        F.get("flag_titles", 0).alias("nationality"),
        F.get("flag_srcs", 0).alias("nation_flag_url"),
        "profile_id",
        N.digits_to_long("profile_id").alias("player_transfermarkt_id"),
        F.col("picture_src").alias("picture_url"),
    )


def roster_fields(rows: DataFrame, url_col: str, as_of: dt.date) -> list[Column]:
    """The 17 roster fields (less ``league``) from realigned tokens and attributes."""
    t = F.col("tokens")
    birth = N.token(t, 4)
    return [
        N.token(t, 1).alias("name"),
        url_segment(url_col, 3).alias("team"),
        N.drop_not_available(N.token(t, 3)).alias("role"),
        N.parse_birth_date(birth).alias("date_of_birth"),
        N.parse_age(birth).alias("age"),
        N.parse_height(N.token(t, 5)).alias("height"),
        N.drop_not_available(N.token(t, 6)).alias("foot"),
        N.parse_text_date(N.token(t, 7)).alias("joined"),
        N.parse_text_date(N.token(t, 8)).alias("contract_expires"),
        N.parse_money(N.token(t, 9)).alias("market_value"),
        F.get("flag_titles", 0).alias("nationality"),
        F.get("flag_srcs", 0).alias("nation_flag_url"),
        N.digits_to_long("profile_id").alias("player_transfermarkt_id"),
        F.col("picture_src").alias("player_picture_url"),
        F.lit(as_of).cast("date").alias("updated_on"),
        url_season(url_col).alias("season"),
    ]


ROSTER_EXTRACT_COLUMNS = [
    "url",
    "row_pos",
    "name",
    "team",
    "league",
    "role",
    "date_of_birth",
    "age",
    "height",
    "foot",
    "joined",
    "contract_expires",
    "market_value",
    "nationality",
    "nation_flag_url",
    "player_transfermarkt_id",
    "player_picture_url",
    "updated_on",
    "season",
]


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed rows of each URL's latest usable fetch only.

    Every usable fetch left a marker row in ``parsed``, so the latest one is
    found among the compact parsed rows with one shuffle by URL; the pages
    are not scanned again.
    """
    by_url = Window.partitionBy("url")
    return (
        parsed.withColumn("_latest", F.max("fetched_on").over(by_url))
        .where(F.col("fetched_on") == F.col("_latest"))
        .drop("_latest")
    )


def roster_extract(latest: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Well-formed player rows of the latest fetches as typed roster records.

    Rows need at least ten realigned tokens, a profile id and a picture;
    rows of 13 or more tokens are read as they are.
    """
    return roster_records_with_fetch(latest, as_of).select(*ROSTER_EXTRACT_COLUMNS)


def roster_records_with_fetch(parsed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Well-formed player rows of any parsed fetches, keeping ``fetched_on``."""
    rows = data_rows(parsed).withColumn("tokens", N.realign_tokens("tokens"))
    good = rows.where(
        (F.size("tokens") >= 10) & F.col("profile_id").isNotNull() & F.col("picture_src").isNotNull()
    )
    return good.select("url", "fetched_on", "row_pos", "league", *roster_fields(good, "url", as_of))


def roster_rejects(pages: DataFrame, latest: DataFrame) -> DataFrame:
    """What extraction cannot use, one reason per page or row.

    Pages with no usable fetch are rejected from their latest fetch's status
    (``bad_status`` or ``empty_body``); a latest usable fetch without a table
    gives ``no_table``; its data rows give ``short_row``, ``no_id`` or
    ``no_picture``, first match only.
    """
    by_url = pages.groupBy("url").agg(
        F.max(F.struct("fetched_on", "status")).alias("last"),
        F.max(usable(pages).cast("int")).alias("any_usable"),
    )
    failed = by_url.where(F.col("any_usable") == 0).select(
        "url",
        F.lit(None).cast("int").alias("row_pos"),
        F.lit(None).cast(T.ArrayType(T.StringType())).alias("tokens"),
        F.when(F.col("last.status") != 200, F.lit("bad_status")).otherwise(F.lit("empty_body")).alias("reason"),
    )
    return (
        failed.unionByName(parsed_rejects(latest).drop("fetched_on"))
        .select(
            "url",
            "row_pos",
            url_segment("url", 3).alias("team"),
            url_season("url").alias("season"),
            "tokens",
            "reason",
        )
    )


def parsed_rejects(parsed: DataFrame) -> DataFrame:
    """Rejects found in parsed fetches: ``no_table`` pages and short or incomplete rows."""
    no_table = parsed.where(F.col("row_pos").isNull() & ~F.col("has_table")).select(
        "url",
        "fetched_on",
        F.lit(None).cast("int").alias("row_pos"),
        F.lit(None).cast(T.ArrayType(T.StringType())).alias("tokens"),
        F.lit("no_table").alias("reason"),
    )
    rows = data_rows(parsed).withColumn("tokens", N.realign_tokens("tokens"))
    reason = (
        F.when(F.size("tokens") < 10, F.lit("short_row"))
        .when(F.col("profile_id").isNull(), F.lit("no_id"))
        .when(F.col("picture_src").isNull(), F.lit("no_picture"))
    )
    bad_rows = rows.select("url", "fetched_on", "row_pos", "tokens", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return no_table.unionByName(bad_rows)


def parsed_row_rejects(squad_rows: DataFrame) -> DataFrame:
    """Landed parsed rows extraction cannot use, with the first matching reason.

    Identical landed repeats count once. Columns as in ``roster_rejects``.
    """
    rows = squad_rows.distinct().withColumn("tokens", N.realign_tokens("tokens"))
    reason = (
        F.when(F.size("tokens") < 10, F.lit("short_row"))
        .when(F.col("profile_id").isNull(), F.lit("no_id"))
        .when(F.col("picture_src").isNull(), F.lit("no_picture"))
    )
    return rows.select(
        F.col("page_url").alias("url"),
        "row_pos",
        url_segment("page_url", 3).alias("team"),
        url_season("page_url").alias("season"),
        "tokens",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def parsed_rows_roster(squad_rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Already-parsed rows (tokens and attributes) to typed roster records.

    Identical landed repeats are counted once; the field rules are those of
    page extraction.
    """
    rows = squad_rows.distinct().withColumn("tokens", N.realign_tokens("tokens"))
    good = rows.where(
        (F.size("tokens") >= 10) & F.col("profile_id").isNotNull() & F.col("picture_src").isNotNull()
    )
    return good.select("page_url", "fetched_on", "row_pos", *roster_fields(good, "page_url", as_of))


def team_links(parsed_league_pages: DataFrame) -> DataFrame:
    """Squad-page URLs of every club listed on the latest league-page fetches."""
    rows = data_rows(parsed_league_pages).where(F.col("first_link").isNotNull())
    squad = F.concat(F.lit(SITE_HOST), F.replace(F.col("first_link"), F.lit("startseite"), F.lit("kader")), F.lit("/plus/1"))
    return rows.select(
        F.col("url").alias("page_url"),
        url_segment("url", 3).alias("league"),
        squad.alias("squad_url"),
    ).select("page_url", "league", "squad_url", url_segment("squad_url", 3).alias("team"), url_season("squad_url").alias("season"))


def squad_row_fields(squad_rows: DataFrame) -> DataFrame:
    """Landed parsed rows with realigned tokens, one output row per input row."""
    return squad_rows.select("page_url", "row_pos", N.realign_tokens("tokens").alias("tokens"))


def loan_notes(page_rows: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Rows noted as on loan or injured, per team and season.

    ``page_rows`` are the token rows of each page's latest usable fetch,
    ``landed_rows`` the rows parsed earlier; a page with rows in both counts
    by ``page_rows`` alone. Notes stand behind the short name, so they are
    looked for from the fourth token on. Teams without notes show 0.
    """
    latest = landed_rows.groupBy("page_url").agg(F.max("fetched_on").alias("fetched_on"))
    landed = landed_rows.join(latest, ["page_url", "fetched_on"], "left_semi").distinct()
    landed = landed.withColumnRenamed("page_url", "url").join(page_rows.select("url"), "url", "left_anti")
    rows = page_rows.select("url", "tokens").unionByName(landed.select("url", "tokens"))
    notes = F.slice("tokens", 4, F.greatest(F.size("tokens"), F.lit(1)))
    loan = F.coalesce(F.array_contains(notes, "On loan"), F.lit(False))
    injured = F.coalesce(F.array_contains(notes, "Injured"), F.lit(False))
    marked = rows.select(url_segment("url", 3).alias("team"), url_season("url").alias("season"), loan.alias("l"), injured.alias("i"))
    return marked.groupBy("team", "season").agg(
        F.count_if(F.col("l") | F.col("i")).alias("noted"), F.count_if("l").alias("on_loan"), F.count_if("i").alias("injured")
    )
