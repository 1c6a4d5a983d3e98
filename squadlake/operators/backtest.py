"""Tests the market value model on every past season, trained only on the seasons before it.

The model is the ridge regression of ``log(1 + value)`` that
:mod:`squadlake.operators.model` fits, on the same features. Its training set
differs from season to season, but a player's row serves a whole span of them:
from the season after it to the player's next one. So the products of features
that the regression needs are summed once for each span, and every season adds
up the spans that hold it. The cost of reading players doesn't grow with the
number of seasons tested.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.operators.datasets import first_feature_row
from squadlake.operators.model import CATEGORICAL, PEAK_AGE, TYPICAL_HEIGHT

#: Logarithms of values are summed as whole thousandths, so that sums don't depend on the order of rows.
LABEL_UNIT = 1000
LABEL = "value"
CONSTANT = "constant"
#: Ages and heights outside these bounds are misread and count as missing.
AGES, HEIGHTS = (10, 60), (120, 230)


def career_rows(features: DataFrame) -> DataFrame:
    """One feature row per player and season, with ``next_season`` and whether it is the player's ``first``."""
    career = Window.partitionBy("player_transfermarkt_id").orderBy("season")
    return first_feature_row(features, "season").select(
        "*", F.lead("season").over(career).alias("next_season"), (F.row_number().over(career) == 1).alias("first")
    )


def _term(name: str | Column, value: int | Column) -> Column:
    name = F.lit(name) if isinstance(name, str) else name
    return F.struct(name.alias("term"), (F.lit(value) if isinstance(value, int) else value).cast("long").alias("x"))


def _number(column: str, centre: float, bounds: tuple[int, int]) -> Column:
    """A number and its square, counted from ``centre``, or a flag where it is missing."""
    x = F.col(column) - int(centre)
    known = F.array(_term(column, x), _term(f"{column} squared", x * x))
    return F.when(F.col(column).between(*bounds), known).otherwise(F.array(_term(f"{column} missing", 1)))


def _terms() -> Column:
    """The features of a row that are not zero, as ``(term, x)``."""
    texts = [_term(F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit("(missing)"))), 1) for c in CATEGORICAL]
    fixed = F.array(_term(CONSTANT, 1), _term("season", F.col("season") - 2000), *texts)
    return F.concat(fixed, _number("age", PEAK_AGE, AGES), _number("height", TYPICAL_HEIGHT, HEIGHTS))


def _by_season(spans: DataFrame) -> DataFrame:
    """Repeat each row of ``spans`` for every season from ``since`` to ``until``, as ``season``."""
    return spans.withColumn("season", F.explode(F.sequence("since", "until"))).drop("since", "until")


def _weights(sums: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Solve one season's regression from its sums of products ``(a, b, total)``, where ``a <= b``."""
    terms = sorted(set(sums["a"]))
    at = {t: i for i, t in enumerate(terms)}
    a, b = sums["a"].map(at).to_numpy(), sums["b"].map(at).to_numpy()
    products = np.zeros((len(terms), len(terms)))
    products[a, b] = products[b, a] = sums["total"].astype(float)
    label = at[LABEL]
    rest = np.arange(len(terms)) != label
    weights = np.linalg.solve(products[rest][:, rest] + penalty * np.eye(len(terms) - 1), products[rest, label] / LABEL_UNIT)
    return pd.DataFrame({"season": sums["season"].iloc[0], "term": [t for t in terms if t != LABEL], "weight": weights})


def backtest(careers: DataFrame, floor: int = 2001, penalty: float = 1.0) -> DataFrame:
    """``season, players, trained_on, model_error, baseline_error`` for each season that can be tested.

    ``careers`` comes from :func:`career_rows` and is read several times, so
    pass a stored table. A season's test players are those whose first row is
    of that season; its training rows are each other player's latest row after
    ``floor`` and before the season. Rows without a value, or with one below
    0, take no part. Errors are mean distances between logarithms of
    ``1 + value``; the baseline predicts the training median for everyone.
    Seasons without test players or training rows have no row. What one task
    holds is the products of a season's features, whose number depends on how
    many roles and nationalities there are, not on players.
    """
    last = careers.agg(F.max("season")).first()[0]
    until = F.coalesce("next_season", F.lit(last)).cast("int")
    valued = careers.where("market_value >= 0")
    training = valued.where((F.col("season") > floor) & (F.col("season") < until)).select(
        (F.col("season") + 1).alias("since"),
        until.alias("until"),
        "market_value",
        F.concat(_terms(), F.array(_term(LABEL, F.round(F.log1p("market_value") * LABEL_UNIT)))).alias("terms"),
    )

    spans = training.groupBy("since", "until", "market_value").agg(F.count(F.lit(1)).alias("n"))
    medians = _by_season(spans).groupBy("season").agg(
        F.sum("n").alias("trained_on"), F.percentile("market_value", F.lit(0.5), F.col("n")).alias("median")
    )

    first = training.select("since", "until", "terms", F.explode("terms").alias("a"))
    pairs = first.select("since", "until", "a", F.explode("terms").alias("b")).where("a.term <= b.term")
    products = pairs.groupBy("since", "until", F.col("a.term").alias("a"), F.col("b.term").alias("b")).agg(
        F.sum(F.col("a.x") * F.col("b.x")).alias("total")
    )
    sums = _by_season(products).groupBy("season", "a", "b").agg(F.sum("total").alias("total"))
    weights = sums.groupBy("season").applyInPandas(lambda s: _weights(s, penalty), "season int, term string, weight double")

    tests = valued.where("first").select("player_transfermarkt_id", "season", F.log1p("market_value").alias("actual"), F.inline(_terms()))
    # A term that no training row has carries no weight.
    predicted = tests.join(weights, ["season", "term"]).groupBy("season", "player_transfermarkt_id", "actual").agg(
        F.greatest(F.sum(F.col("weight") * F.col("x")), F.lit(0.0)).alias("predicted")
    )

    def mean_error(prediction: Column) -> Column:
        # Decimals add up to the same sum in any order.
        return F.avg(F.abs(prediction - F.col("actual")).cast("decimal(20,15)")).cast("double")

    return predicted.join(medians, "season").groupBy("season", "trained_on").agg(
        F.count(F.lit(1)).alias("players"),
        mean_error(F.col("predicted")).alias("model_error"),
        mean_error(F.log1p("median")).alias("baseline_error"),
    ).select("season", "players", "trained_on", "model_error", "baseline_error")
