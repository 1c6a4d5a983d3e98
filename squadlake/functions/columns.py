"""Small column helpers used across jobs; all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c: Column | str) -> Column:
    """An ISO ``YYYY-MM-DD`` text as a date; anything else becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )


def nulls_last(*cols: str | Column) -> list[Column]:
    """Struct fields that order ascending with NULLs after every value.

    Each column becomes ``(is_null, value)``; ``min`` over a struct built from
    these picks the first row of an ``ORDER BY ... ASC NULLS LAST`` in one
    partial aggregate, so hot keys are combined map-side.
    """
    out: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.isNull().alias(f"_n{i}"))
        out.append(col.alias(f"_v{i}"))
    return out


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def url_segment(url: Column | str, index: int) -> Column:
    """Segment ``index`` (0-based) of a URL split on '/', NULL when absent."""
    col = F.col(url) if isinstance(url, str) else url
    return F.get(F.split(col, "/"), index)


def url_season(url: Column | str) -> Column:
    """Third segment from the end of a URL as a season, NULL unless all digits."""
    col = F.col(url) if isinstance(url, str) else url
    seg = F.try_element_at(F.split(col, "/"), F.lit(-3))
    return F.when(seg.rlike(r"^[0-9]+$"), seg.try_cast("int"))
