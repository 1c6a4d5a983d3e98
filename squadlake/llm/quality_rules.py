"""Rejects documents whose text statistics lie far from those of their language and source.

For every language and source the centre and scatter of the statistics are
minimum-covariance-determinant estimates: those of the half of the documents
that lies closest together, so junk can't pull them towards itself. A document
goes when its Mahalanobis distance from that centre is too large. Everything
runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Smallest scatter of each transformed statistic that counts: word length, symbols, repeated words, repeated lines.
#: Most clean groups have no symbols at all, and without it any symbol would be infinitely far away.
LEAST_SPREAD = [0.05, 0.05, 0.1, 0.15]
#: Ratios start from so many words of average length, so that a few odd words don't decide about a short text.
PRIOR_WORDS, PRIOR_LENGTH = 30, 5
#: Scales the scatter of the closest half of four normal variables to that of all.
HALF_TO_ALL = 2.1
#: Squared distance beyond which a document is rejected: one in 100,000 of four normal variables.
FARTHEST = 28.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also when used inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""

    def covered(windows: Column) -> Column:
        by_window = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = _let(
            by_window,
            lambda s: F.filter(s, lambda x, i: (x["w"] == F.get(s, i - 1)["w"]) | (x["w"] == F.get(s, i + 1)["w"])),
        )
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"))
        total = F.aggregate(places, start, step, lambda a: a["n"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    # Each hash beside the four that follow it; the last four have fewer.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    following = _let(hashes, lambda h: F.arrays_zip(*[F.slice(h, k + 1, F.size(h)) for k in range(WINDOW)]))
    windows = F.transform(F.slice(following, 1, F.size(words) - WINDOW + 1), lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(windows, covered)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of ``text``; a null text counts as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``; input columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", SPACE + "+"), ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    few_or_repeated = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.withColumns({name: c.cast("long") for name, c in counts.items()})
        .withColumn("base_failed", few_or_repeated)
        .drop("_text", "_words")
    )


def _vector() -> list[Column]:
    words = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH) / words / PRIOR_LENGTH),
        F.log1p(F.col("n_symbols") / words),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / (F.col("n_dup_lines") + 5),
    ]


DIMENSIONS = range(len(LEAST_SPREAD))
PAIRS = [(i, j) for i in DIMENSIONS for j in range(i + 1)]


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_ij`` of the scatter ``s_ij``, and the log of its determinant."""
    for i, j in PAIRS:
        rest = F.col(f"s_{i}{j}") - sum((F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}{j}"))
    return estimates.withColumn("log_det", sum((2 * F.log(f"l_{i}{i}") for i in DIMENSIONS), F.lit(0.0)))


def _distance(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance from the centre of their group."""
    known = estimates.select("group", "n", *[f"m_{i}" for i in DIMENSIONS], *[f"l_{i}{j}" for i, j in PAIRS])
    joined = vectors.join(known, "group", "left")
    for i in DIMENSIONS:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}{i}"))
    return joined.withColumn("distance", sum((F.col(f"y_{i}") ** 2 for i in DIMENSIONS), F.lit(0.0)))


def _closest_half(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the half of each group that is closest to the old ones.

    Vectors are summed by distance in steps of a tenth of its logarithm, so
    one pass gives both the half and its moments, however large a group is.
    """
    step = F.floor(10 * F.log(F.col("distance") + 1e-6))
    sums = [F.sum(f"x_{i}").alias(f"m_{i}") for i in DIMENSIONS]
    sums += [F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"s_{i}{j}") for i, j in PAIRS]
    steps = _distance(vectors, estimates).groupBy("group", "n", step.alias("step")).agg(F.count(F.lit(1)).alias("k"), *sums)
    closer = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    half = steps.withColumn("closer", F.coalesce(F.sum("k").over(closer), F.lit(0))).where("closer < (n + 5) / 2")
    names = ["k", *[f"m_{i}" for i in DIMENSIONS], *[f"s_{i}{j}" for i, j in PAIRS]]
    total = half.groupBy("group", "n").agg(*[F.sum(c).alias(c) for c in names])
    mean = {f"m_{i}": F.col(f"m_{i}") / F.col("k") for i in DIMENSIONS}
    scatter = {
        f"s_{i}{j}": HALF_TO_ALL * (F.col(f"s_{i}{j}") - F.col(f"m_{i}") * F.col(f"m_{j}") / F.col("k")) / F.col("k")
        + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
        for i, j in PAIRS
    }
    return _with_factor(total.withColumns(mean | scatter))


def robust_estimates(vectors: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Minimum-covariance-determinant centre and scatter of ``x_0 ...`` for each ``group``.

    Starts from the medians and repeats the concentration step as long as the
    determinants shrink on average. Only that number reaches the driver.
    """
    medians = [F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in DIMENSIONS]
    start = vectors.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *medians)
    spread = {f"s_{i}{j}": F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i, j in PAIRS}
    estimates = stored(_closest_half(vectors, _with_factor(start.withColumns(spread))), "scatter")
    while True:
        closer = stored(_closest_half(vectors, estimates), "scatter")
        old = estimates.select("group", F.col("log_det").alias("old"))
        gain = closer.join(old, "group").agg(F.avg(F.col("old") - F.col("log_det"))).first()[0]
        if gain is None or gain <= tolerance:
            return estimates
        estimates = closer


def _judged(docs: DataFrame, farthest: float) -> DataFrame:
    """``docs(text, group, ...)`` with its statistics, ``distance`` and ``kept``."""
    counts = text_statistics(docs).drop("text")
    counted = stored(counts.withColumns({f"x_{i}": x for i, x in enumerate(_vector())}), "text-statistics")
    vectors = counted.where(~F.col("base_failed")).select("group", *[f"x_{i}" for i in DIMENSIONS])
    judged = _distance(counted, robust_estimates(vectors))
    return judged.withColumns(
        {
            "distance": F.when(~F.col("base_failed"), F.col("distance")),
            "kept": ~F.col("base_failed") & (F.col("distance") <= farthest),
        }
    )


def judge_quality(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """Text statistics and verdict for every row of ``docs(doc_id, text, lang, source)``.

    ``distance`` is the squared Mahalanobis distance from the document's
    language and source (null where the base rules already failed), ``kept``
    tells whether the document stays. A null language or source is a group of
    its own; a null text is an empty one and fails. Repeated rows are judged
    one by one, an empty table gives an empty result.
    """
    group = F.to_json(F.struct("lang", "source")).alias("group")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return _judged(docs.select("doc_id", "text", group), farthest).select("doc_id", *counts, "kept", "distance")


def keep_good(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    group = F.to_json(F.struct("lang", "source")).alias("group")
    return _judged(docs.select("text", group, F.struct("*").alias("row")), farthest).where("kept").select("row.*")
