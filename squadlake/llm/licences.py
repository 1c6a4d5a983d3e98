"""Recognises licence texts by the digest of their canonical form.

Case, punctuation, spacing, copyright lines and spelling variants do not
matter: both the known licences and the texts are brought to one canonical
form, and equal digests of the entire form are a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.licence_texts import LICENCES

#: Spellings that stand for the same word, also inside longer words.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "favour": "favor",
    "https": "http",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|\d|<|\[|by\b)|©|\(c\)\s*\d|all rights reserved)[^\n]*$"
#: What usually stands before the name of a licence in a notice, and after it.
NOTICE_START = (
    r"^(?:spdx license identifier |license |(?:(?:except where|unless) otherwise (?:noted|stated|specified) )?"
    r"(?:(?:(?:this|the|all|our) )?(?:source )?(?:work|software|project|program|code|file|library|package|document|documentation"
    r"|article|page|site|website|content|text|image|photo|book|dataset|data|material|repository|module|font)s? "
    r"(?:(?:on|in|of) this (?:work|project|document|page|site|website|repository) )?(?:is |are )?)?"
    r"(?:free software )?(?:dual )?(?:licensed|released|distributed|published|provided|offered|shared|issued|(?:made )?available) "
    r"under (?:the terms (?:and conditions )?of )?(?:the |an? )?)"
)
NOTICE_END = (
    r"^(under .{1,200}?) (?:please )?see (?:the )?(?:accompanying |included |file )?(?:license|copying)(?: (?:file|md|txt|rst))*"
    r"(?: for (?:more |further |full )?(?:details|information|terms))?$"
)


def canonical(text: Column) -> Column:
    """Lower-case words of ``text`` with single spaces, in one spelling, without copyright lines.

    A notice begins with "under" and the name of its licence; a plus after a version reads "or later".
    """
    later = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), r"(?<=\d)\+(?![\p{L}\p{N}])", " or later")
    words = F.trim(F.regexp_replace(F.lower(later), r"[^\p{L}\p{N}]+", " "))
    for variant, spelling in SPELLINGS.items():
        words = F.replace(words, F.lit(variant), F.lit(spelling))
    return F.regexp_replace(F.regexp_replace(words, NOTICE_START, "under "), NOTICE_END, "$1")


def known_licences(licences: DataFrame) -> DataFrame:
    """Digests of ``licences(licence, text)``; of licences with equal canonical texts the first by name counts."""
    digests = licences.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Licences that make up an entire text, or an entire line, of ``docs(doc_id, text)``.

    One row per match: ``doc_id``, ``line`` (from 0; null when the whole text
    is the licence), ``licence``. Null and empty texts match nothing, repeated
    rows repeat their matches. ``licences(licence, text)`` defaults to the
    common ones of :mod:`licence_texts`.
    """
    spark = docs.sparkSession
    licences = spark.createDataFrame(LICENCES, "licence string, text string") if licences is None else licences
    known = known_licences(licences.where(F.trim("text") != ""))
    lines = F.split("text", "\n")
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("text").alias("part")))
    by_line = F.transform(lines, lambda t, i: F.struct(i.alias("line"), t.alias("part")))
    parts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.explode(F.when(F.size(lines) > 1, F.concat(whole, by_line)).otherwise(whole)).alias("_part")
    )
    digests = parts.select("doc_id", "_part.line", F.sha2(canonical(F.col("_part.part")), 256).alias("digest"))
    return digests.join(F.broadcast(known), "digest").select("doc_id", "line", "licence")
