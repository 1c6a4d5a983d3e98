"""Market-value model: ridge regression on the training features.

Market value grows with the season (prices inflate), peaks in the mid-
twenties of a player's age and differs by position, so the model fits
``log(1 + value)`` linearly on the season, age and height with squared
age and height terms, plus one-hot role, foot and nationality (unseen values
get their own slot). Missing numbers are replaced by the training median
and flagged. Fitting and scoring are Spark ML stages, so both run on the
cluster; the normal-equation solver makes predictions repeatable. The
prediction is transformed back to millions and clipped at zero.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["role", "foot", "nationality"]
NUMERIC = ["age", "height", "season"]
# Centres of the squared terms: the age of peak value and a typical height.
PEAK_AGE = 26.0
TYPICAL_HEIGHT = 182.0


def _prepared(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    cols = [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL]
    for c in NUMERIC:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    extra = [c for c in ("player_transfermarkt_id", "market_value") if c in df.columns]
    return df.select(*extra, *cols).select(
        "*",
        ((F.col("age") - PEAK_AGE) ** 2).alias("age_sq"),
        ((F.col("height") - TYPICAL_HEIGHT) ** 2).alias("height_sq"),
    )


def fit_and_predict(train: DataFrame, test: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Train on labelled training rows and predict every test row."""
    labelled = train.where(F.col("market_value").isNotNull())
    if labelled.limit(1).count() == 0:
        # Nothing to learn from: every test player still gets a value.
        return test.select("player_transfermarkt_id", F.lit(0.0).alias("predicted_value"))
    quantiles = labelled.select(
        *[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in NUMERIC]  # exact; each has few distinct values
    ).first()
    medians = {c: float(quantiles[c]) if quantiles[c] is not None else 0.0 for c in NUMERIC}
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    features = encoded + NUMERIC + ["age_sq", "height_sq"] + [f"{c}_missing" for c in NUMERIC]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=features, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0, solver="normal"),
        ]
    )
    fitted = pipeline.fit(_prepared(labelled, medians).withColumn("label", F.log1p("market_value")))
    scored = fitted.transform(_prepared(test, medians))
    return scored.select(
        "player_transfermarkt_id",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_value"),
    )
