"""Field parsers for squad-page text, as native column expressions.

Each function maps a text column to a typed column with the site's own
conventions; none of them calls Python per row, so they stay inside
whole-stage code generation. ANSI mode is assumed: every cast is a
``try_cast`` and every date parse a ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadlake.config import NOT_AVAILABLE

# English month abbreviations the site prints, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_DATE_TEXT = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}$"
_DATE_IN_TEXT = r"[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}"
_AGE_IN_TEXT = r"\(([0-9]{2})\)"
_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_WHITE_RUN = r"[ \t\n\x0B\f\r]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def realign_tokens(tokens: Column | str) -> Column:
    """Drop the note tokens after the short name: index 3 of 11, indexes 3-4 of 12.

    Other lengths (9, 10, 13 or more) are returned unchanged.
    """
    t = _c(tokens)
    return (
        F.when(F.size(t) == 11, F.concat(F.slice(t, 1, 3), F.slice(t, 5, 7)))
        .when(F.size(t) == 12, F.concat(F.slice(t, 1, 3), F.slice(t, 6, 7)))
        .otherwise(t)
    )


def token(tokens: Column | str, index: int) -> Column:
    """Token ``index`` (0-based), NULL when the row is shorter."""
    return F.get(_c(tokens), index)


def parse_money(text: Column | str) -> Column:
    """``€1.50m`` -> 1.5, ``€500Th.`` -> 0.5 (millions of euros); ``-`` -> NULL.

    The unit is read by position, as the site writes it: after the currency
    sign, a trailing ``m`` means millions; otherwise the last three
    characters are dropped and the number is taken as thousands.
    """
    t = _c(text)
    rest = F.substring(t, F.lit(2), F.greatest(F.length(t) - 1, F.lit(0)))
    in_millions = rest.endswith("m")
    number = F.when(in_millions, F.substring(rest, F.lit(1), F.length(rest) - 1)).otherwise(
        F.substring(rest, F.lit(1), F.greatest(F.length(rest) - 3, F.lit(0)))
    )
    value = F.when(number.rlike(_PLAIN_DECIMAL), number.try_cast("double"))
    scaled = F.when(in_millions, value).otherwise(value / F.lit(1000.0))
    return F.when(t.isNull() | (t == "") | (t == "-"), F.lit(None).cast("double")).otherwise(scaled)


def parse_text_date(text: Column | str) -> Column:
    """``Jul 9, 2012`` -> 2012-07-09; anything else (``-``, ``Feb 30, 2021``) -> NULL.

    White space is trimmed and collapsed first; the day has one or two digits.
    """
    t = F.trim(F.regexp_replace(_c(text), _WHITE_RUN, " "))
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "MMM d, yyyy"))


def parse_birth_date(text: Column | str) -> Column:
    """The first date-shaped part of ``Jan 01, 1995 (28)``, parsed as a date."""
    found = F.regexp_extract(_c(text), _DATE_IN_TEXT, 0)
    return F.when(found != "", parse_text_date(found))


def parse_age(text: Column | str) -> Column:
    """The two-digit number in the first ``(NN)``; never derived from the birth date."""
    found = F.regexp_extract(_c(text), _AGE_IN_TEXT, 1)
    return F.when(found != "", found.try_cast("int"))


def parse_height(text: Column | str) -> Column:
    """``1,93 m`` -> 193 cm, read by position as the site writes it.

    Commas are removed, then the last two characters; two remaining digits
    get a trailing ``0`` (``1,8 m`` -> 180). ``1,93m`` gives 190 and ``2 m``
    gives 2: the slicing is kept as is.
    """
    t = _c(text)
    no_comma = F.regexp_replace(t, ",", "")
    cut = F.substring(no_comma, F.lit(1), F.greatest(F.length(no_comma) - 2, F.lit(0)))
    padded = F.when(F.length(cut) == 2, F.concat(cut, F.lit("0"))).otherwise(cut)
    value = F.when(padded.rlike(r"^[0-9]+$"), padded.try_cast("int"))
    return F.when(t.isNull() | (t == "") | (t == "-"), F.lit(None).cast("int")).otherwise(value)


def drop_not_available(text: Column | str) -> Column:
    """The site's ``N/A`` placeholder becomes NULL; ``-`` and all else stay."""
    return F.nullif(_c(text), F.lit(NOT_AVAILABLE))


def digits_to_long(text: Column | str) -> Column:
    """A decimal id as a 64-bit integer, NULL unless all digits."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


# Reference SQL (DuckDB) for the field parsers over the landed parsed rows
# (``squad_rows``), tokens realigned first.

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"

REALIGNED_ROWS_CTE = """realigned AS (
  SELECT page_url, fetched_on, row_pos, flag_titles, flag_srcs, profile_id, picture_src,
         CASE len(tokens) WHEN 11 THEN list_concat(tokens[1:3], tokens[5:11])
                          WHEN 12 THEN list_concat(tokens[1:3], tokens[6:12])
                          ELSE tokens END AS tokens
  FROM squad_rows
)"""


def text_date_sql(expr: str) -> str:
    """DuckDB expression parsing ``Mon D, YYYY`` text like ``parse_text_date``."""
    t = f"trim(regexp_replace({expr}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))"
    pattern = "(" + "|".join(MONTHS) + ") [0-9]{1,2}, [0-9]{4}"
    return (
        f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_cast(printf('%s-%02d-%02d', "
        f"split_part({t}, ', ', 2), list_position({_MONTH_LIST}, {t}[1:3]), "
        f"CAST(split_part(split_part({t}, ' ', 2), ',', 1) AS INTEGER)) AS DATE) END"
    )


def birth_date_sql(expr: str) -> str:
    found = f"nullif(regexp_extract({expr}, '[A-Z][a-z]{{2}} [0-9]{{1,2}}, [0-9]{{4}}', 0), '')"
    return text_date_sql(found)


def age_sql(expr: str) -> str:
    return f"try_cast(nullif(regexp_extract({expr}, '\\(([0-9]{{2}})\\)', 1), '') AS INTEGER)"


def height_sql(expr: str) -> str:
    cut = f"left(replace({expr}, ',', ''), greatest(length(replace({expr}, ',', '')) - 2, 0))"
    padded = f"CASE WHEN length({cut}) = 2 THEN {cut} || '0' ELSE {cut} END"
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} IN ('', '-') THEN NULL "
        f"WHEN regexp_full_match({padded}, '[0-9]+') THEN try_cast({padded} AS INTEGER) END"
    )


def money_sql(expr: str) -> str:
    rest = f"substr({expr}, 2)"
    number = (
        f"CASE WHEN suffix({rest}, 'm') THEN left({rest}, greatest(length({rest}) - 1, 0)) "
        f"ELSE left({rest}, greatest(length({rest}) - 3, 0)) END"
    )
    value = f"CASE WHEN regexp_full_match({number}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN try_cast({number} AS DOUBLE) END"
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} IN ('', '-') THEN NULL "
        f"WHEN suffix({rest}, 'm') THEN {value} ELSE {value} / 1000.0 END"
    )


def sentinel_sql(expr: str) -> str:
    return f"nullif({expr}, 'N/A')"


def season_sql(url: str) -> str:
    seg = f"string_split({url}, '/')[-3]"
    return f"CASE WHEN len(string_split({url}, '/')) >= 3 AND regexp_full_match({seg}, '[0-9]+') THEN try_cast({seg} AS INTEGER) END"


def team_sql(url: str) -> str:
    return f"string_split({url}, '/')[4]"


TOKEN_REALIGN_SQL = f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, fetched_on, row_pos, tokens, len(tokens)::INTEGER AS n_tokens FROM realigned"
NORMALIZE_MONEY_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, tokens[10] AS value_text, "
    f"{money_sql('tokens[10]')} AS market_value FROM realigned"
)
NORMALIZE_DATES_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, tokens[8] AS joined_text, {text_date_sql('tokens[8]')} AS joined, "
    f"tokens[9] AS contract_text, {text_date_sql('tokens[9]')} AS contract_expires FROM realigned"
)
EXTRACT_BIRTH_DATES_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, tokens[5] AS birth_text, "
    f"{birth_date_sql('tokens[5]')} AS date_of_birth FROM realigned"
)
EXTRACT_AGES_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, tokens[5] AS birth_text, {age_sql('tokens[5]')} AS age FROM realigned"
)
NORMALIZE_HEIGHTS_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, tokens[6] AS height_text, "
    f"{height_sql('tokens[6]')} AS height FROM realigned"
)
NORMALIZE_SENTINELS_SQL = (
    f"WITH {REALIGNED_ROWS_CTE}\nSELECT page_url, row_pos, {sentinel_sql('tokens[4]')} AS role, "
    f"{sentinel_sql('tokens[7]')} AS foot FROM realigned"
)
DERIVE_PROVENANCE_SQL = (
    f"SELECT page_url, row_pos, {team_sql('page_url')} AS team, {season_sql('page_url')} AS season, "
    "DATE '2027-01-09' AS updated_on FROM squad_rows"
)
PARSED_ROWS_ROSTER_SQL = f"""WITH {REALIGNED_ROWS_CTE.replace('FROM squad_rows', 'FROM (SELECT DISTINCT * FROM squad_rows)')}
SELECT page_url, fetched_on, row_pos, tokens[2] AS name, {team_sql('page_url')} AS team, {sentinel_sql('tokens[4]')} AS role,
  {birth_date_sql('tokens[5]')} AS date_of_birth, {age_sql('tokens[5]')} AS age, {height_sql('tokens[6]')} AS height,
  {sentinel_sql('tokens[7]')} AS foot, {text_date_sql('tokens[8]')} AS joined, {text_date_sql('tokens[9]')} AS contract_expires,
  {money_sql('tokens[10]')} AS market_value, flag_titles[1] AS nationality, flag_srcs[1] AS nation_flag_url,
  CASE WHEN regexp_full_match(profile_id, '[0-9]+') THEN try_cast(profile_id AS BIGINT) END AS player_transfermarkt_id,
  picture_src AS player_picture_url, DATE '2027-01-09' AS updated_on, {season_sql('page_url')} AS season
FROM realigned WHERE len(tokens) >= 10 AND profile_id IS NOT NULL AND picture_src IS NOT NULL"""
