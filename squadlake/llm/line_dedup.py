"""Removes lines that repeat, exactly or nearly, a line that came earlier in the corpus.

An exact set-similarity join on the distinct words of each line. Words are
ordered from rare to common; two lines that are similar enough must share one
of the rarest words of each (prefix filter), have sets of like size (length
filter) and have enough words left from the first shared one on (positional
filter). Bitmaps of each set also bound how many words two sets can share.
What passes is verified on the whole sets. Everything runs on DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.llm.tables import stored, stored_by_key

SPACE = r"[\x20\x09-\x0D]+"
OTHER_SPACE = r"[\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
#: Near matches compare words by hashes below this number; copies are known by 128 bits of all their words.
HASHES = 1 << 31
#: Words are counted by hash in so many bins; their number bounds what the plan carries.
BINS = 1 << 16
#: Lines of so many words or more fill a bitmap of 64 bits, so they are compared by four.
LONG_LINE = 64
#: Rare words are joined in so many shares, one after the other.
SHARES = 4
PLACE = ["doc_id", "line"]


def text_tag() -> Column:
    """A number that tells texts apart which share an id."""
    return F.crc32("text") % (1 << 30)


def _word_sets(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, line, words, digest, check``: hashes of each line's distinct words, and two digests of the whole set.

    A line's number has its text's tag above the lower 32 bits. Rows without
    an id or a text have no lines.
    """
    known = docs.where("doc_id is not null and text is not null")
    every = known.select("doc_id", text_tag().alias("tag"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # Told by the text itself: a filter on the set would have Spark build each set twice.
    lines = every.where(F.col("content").rlike(WORD))
    # Splitting at a plain space is faster, and few lines need more.
    words = F.when(F.col("content").rlike(OTHER_SPACE), F.split("content", SPACE)).otherwise(F.split("content", " "))
    # Hashed before the empty ones go, since only plain steps outside a lambda are compiled.
    hashes = F.array_remove(F.transform(words, lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))
    hashed = F.sort_array(F.array_distinct(hashes))
    sets = lines.select("doc_id", (F.col("tag") * (1 << 32) + F.col("line")).alias("line"), hashed.alias("all"))
    if least_words > 1:
        sets = sets.where(F.size("all") >= least_words)
    short = F.transform("all", lambda w: w.bitwiseAND(HASHES - 1).cast("int"))
    return sets.select(*PLACE, short.alias("words"), F.xxhash64("all").alias("digest"), F.xxhash64(F.lit(1), "all").alias("check"))


def _rarest_first(sets: DataFrame) -> Column:
    """Ranks of ``words``, ascending: the order of magnitude of a word's bin's count, then its hash."""
    bins = sets.select(F.explode("words").alias("w")).groupBy(F.col("w").bitwiseAND(BINS - 1).alias("bin"))
    counts = {r["bin"]: r["count"] for r in bins.count().collect()}
    levels = F.split(F.lit(",".join(str(counts.get(b, 0).bit_length()) for b in range(BINS))), ",").cast("array<long>")
    # Spark sorts numbers much faster where it knows that none is null.
    return F.sort_array(F.transform("words", lambda w: F.coalesce(F.get(levels, w.bitwiseAND(BINS - 1)) * HASHES + w, F.lit(0).cast("long"))))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The places of lines for which ``pairs(doc_id, line, earlier_doc, earlier_line)`` has a similar earlier line."""
    later = pairs.join(sets.select(*PLACE, F.col("words").alias("a")), PLACE)
    earlier = sets.select(F.col("doc_id").alias("earlier_doc"), F.col("line").alias("earlier_line"), F.col("words").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    enough = common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9
    return later.join(earlier, ["earlier_doc", "earlier_line"]).where(enough).select(*PLACE).distinct()


def _copies_of_first(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each line with the earliest one that has the same words (``same``), or the same three of least or greatest hash.

    Pairs whose sets differ too much in size to be similar are left out.
    """
    whole = F.struct(F.lit(0).alias("kind"), F.col("digest").alias("key"), "check")
    ends = [F.xxhash64(F.slice("words", at, 3)) for at in (1, -3)]
    parts = [F.struct(F.lit(kind).alias("kind"), key.alias("key"), F.lit(0).cast("long").alias("check")) for kind, key in enumerate(ends, 1)]
    # Three words or fewer are the whole set, which the first key already stands for.
    keys = F.when(F.size("words") > 3, F.array(whole, *parts)).otherwise(F.array(whole))
    keyed = sets.select(*PLACE, F.size("words").alias("size"), F.inline(keys))
    group = ["kind", "key", "check"]
    # Groups are counted first, so that only lines that share a key are sorted.
    shared = keyed.groupBy(*group).count().where("count > 1").drop("count")
    first = F.first(F.struct(*PLACE, "size")).over(Window.partitionBy(*group).orderBy(*PLACE)).alias("first")
    met = keyed.join(shared.hint("shuffle_hash"), group).select("*", first)
    later = F.struct(*PLACE) > F.struct("first.doc_id", "first.line")
    sizes = F.col("size"), F.col("first.size")
    pairs = met.where(later & (F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-9))
    earlier = F.col("first.doc_id").alias("earlier_doc"), F.col("first.line").alias("earlier_line")
    return pairs.select(*PLACE, *earlier, (F.col("kind") == 0).alias("same"))


def _needed(sizes: Column, similarity: float) -> Column:
    """How many words two similar sets share at least, by the sum of their sizes."""
    return similarity / (1 + similarity) * sizes - 1e-9


def _parity(words: Column) -> Column:
    """Bitmap with a bit for each of 64 bins of words, set where a set has an odd number of them."""
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(63))))


def _parity_of_part(part: int, parts: int) -> Column:
    """As :func:`_parity`, of one of ``parts`` equal parts of all words; their number is a power of two."""
    return _parity(F.filter("words", lambda w: w.bitwiseAND((parts - 1) << 6) == part << 6))


def _rare_words(sets: DataFrame, similarity: float) -> DataFrame:
    """Each line with the ranks of its ``rare`` words, one of which two similar lines share.

    ``size`` is the number of the line's words. ``bits`` is the bitmap of all
    words; long lines also have those of three quarters of them, each by itself.
    """
    size = F.size("words")
    prefix = size - F.ceil(similarity * size - 1e-9).cast("int") + 1
    rare = F.slice(_rarest_first(sets), 1, prefix)
    quarters = [F.when(size >= LONG_LINE, _parity_of_part(k, 4)).otherwise(F.lit(0).cast("long")).alias(f"bits{k}") for k in (1, 2, 3)]
    return sets.select(*PLACE, size.alias("size"), _parity(F.col("words")).alias("bits"), *quarters, rare.alias("rare"))


def _differing(a: str, b: str) -> Column:
    """The least number of words that only one of two lines has, by the bitmaps of both."""
    every, *some = [F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in ("bits", "bits1", "bits2", "bits3")]
    quarters = [reduce(Column.bitwiseXOR, some, every), *some]
    both_long = F.least(f"{a}.size", f"{b}.size") >= LONG_LINE
    return F.when(both_long, sum(map(F.bit_count, quarters))).otherwise(F.bit_count(every))


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines that share a rare word and pass all filters."""
    lines = stored(_rare_words(sets, similarity), "rare-words")
    rows = lines.select("*", F.posexplode("rare").alias("position", "word")).drop("rare")
    sizes = F.col("a.size") + F.col("b.size")
    needed = _needed(sizes, similarity)
    similar_size = (F.col("a.size") >= similarity * F.col("b.size")) & (F.col("b.size") >= similarity * F.col("a.size"))
    # The first word that two similar lines share has all the others after it.
    left = F.least(F.col("a.size") - F.col("a.position"), F.col("b.size") - F.col("b.position"))
    before = (F.col("b.doc_id") < F.col("a.doc_id")) | ((F.col("b.doc_id") == F.col("a.doc_id")) & (F.col("b.line") < F.col("a.line")))
    similar = before & similar_size & (left >= needed) & (_differing("a", "b") <= sizes - 2 * needed)
    earlier = F.col("b.doc_id").alias("earlier_doc"), F.col("b.line").alias("earlier_line")

    def met(share: int) -> DataFrame:
        some = rows.where(F.col("word") % SHARES == share)
        pairs = some.alias("a").join(some.alias("b").hint("merge"), F.col("a.word") == F.col("b.word")).where(similar)
        return stored(pairs.select("a.doc_id", "a.line", *earlier).distinct(), "line-pairs")

    # One share of the words after the other, so that only its rows are in shuffle files at a time.
    return reduce(DataFrame.union, [met(share) for share in range(SHARES)]).distinct()


def _resembling(candidates: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``candidates`` that can be similar by bitmaps of 1,024 bits.

    Very long lines fill smaller ones, so that any two of them look alike.
    Comparing these first spares such pairs the comparison of whole sets.
    """
    pairs = stored(candidates, "line-pairs")
    earlier = {"doc_id": "earlier_doc", "line": "earlier_line"}
    places = pairs.select(*PLACE).union(pairs.select(*earlier.values())).distinct()

    bits = [_parity_of_part(k, 16).alias(f"bits{k}") for k in range(16)]
    wide = stored(sets.join(places, PLACE).select(*PLACE, F.size("words").alias("size"), *bits), "line-bits")
    other = wide.select(*[F.col(c).alias(earlier.get(c, f"earlier_{c}")) for c in wide.columns])
    differing = sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"earlier_bits{i}"))) for i in range(16))
    sizes = F.col("size") + F.col("earlier_size")
    met = pairs.join(wide, PLACE).join(other, list(earlier.values()))
    return met.where(differing <= sizes - 2 * _needed(sizes, similarity)).select(*pairs.columns)


def _may_differ(similarity: float) -> Column:
    """Whether a set is large enough to be similar to one that is not equal: a word more in the other leaves n of n + 1."""
    return F.size("words") >= similarity * (F.size("words") + 1) - 1e-9


def repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """Places ``doc_id, line`` of lines to remove from ``docs(doc_id, text)``; texts that share an id have their lines apart.

    Every removed line has an earlier line, by document id and line number,
    with a Jaccard similarity of at least ``similarity`` between the sets of
    their words, and no two lines that stay are that similar. Lines of fewer
    than ``least_words`` different words always stay, as do lines without words.

    Lines are first compared only with the earliest line that has the same
    words, or the same few words, which settles groups of copies in linear
    work; all lines that remain are then joined with each other, except those
    so short that only a line with the same words is similar. The upper half
    of a line's number is the tag of its text.
    """
    # Stored by place, so that no later join moves the sets again.
    sets = stored_by_key(_word_sets(docs, least_words), PLACE, "line_words")
    pairs = stored(_copies_of_first(sets, similarity), "first-lines")
    # Lines with the same words need no check, so a line with very many copies makes no large group below.
    copies = pairs.where("same").select(*PLACE)
    others = pairs.where("not same").drop("same").distinct().join(copies, PLACE, "left_anti")
    removed = stored(copies.union(_verified(others, sets, similarity)), "copied-lines")
    # Places are few bytes and spread evenly, so they are hashed; to merge them, all sets would be sorted.
    left = sets.where(_may_differ(similarity)).join(removed.hint("shuffle_hash"), PLACE, "left_anti")
    return removed.union(_verified(_resembling(_candidates(left, similarity), sets, similarity), sets, similarity))


def removed_by_document(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """``doc_id, tag`` and the sorted numbers of removed ``lines``, for texts that lose some."""
    lines = repeated_lines(docs, similarity, least_words)
    number = F.col("line").bitwiseAND((1 << 32) - 1).cast("int")
    return lines.groupBy("doc_id", F.shiftright("line", 32).alias("tag")).agg(F.sort_array(F.collect_set(number)).alias("lines"))


def dedup_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; all other columns stay.

    A document that loses lines and has no words left is dropped. Rows without
    an id or a text stay as they are. Rows with the same id and text are taken
    as one document and lose the same lines; rows with the same id and another
    text are documents of their own.
    """
    removed = removed_by_document(docs, similarity, least_words)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_tag().alias("tag")).join(removed, ["doc_id", "tag"], "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda t, i: ~F.array_contains("lines", i)), "\n")
    changed = rows.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept))
    stays = changed.where(F.col("lines").isNull() | F.col("text").rlike(WORD))
    return stays.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
