"""Additive models with one coefficient per category of each feature, fitted with Spark ML.

Rows with the same categories are aggregated into one weighted row before fitting. This produces the
same model, while the solver iterates over distinct combinations rather than all trips. Categories
unseen in training have no categorical effect, but a feature's linear trend, if any, still applies.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.learning import NotConvergedError
from farehouse.storage.scratch import materialize

Features = Mapping[str, Column]

# Raise an error if a fit reaches this many iterations.
MAX_ITERATIONS = 1000
_SOLVER_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-6}


def estimate_mean(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    target: Column,
    shrinkage: float,
    trends: Sequence[str] = (),
) -> DataFrame:
    """Fit a ridge regression of `target` and add its predictions to `scoring_df` as `estimate`.

    A category with `shrinkage` rows gets about half its unregularized effect. `trends` names
    numeric features that also get a linear term. The estimate is null without training rows.
    """
    grouped = training_df.groupBy(*_feature_columns(features, trends))
    weighted_df = grouped.agg(
        F.avg(target).alias("label"), F.count("*").alias("weight")
    )
    estimator = LinearRegression(**_SOLVER_PARAMS)
    return _fit_and_predict(
        weighted_df,
        scoring_df,
        features,
        trends,
        estimator,
        shrinkage,
        F.col("prediction"),
    )


def estimate_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    outcome: Column,
    shrinkage: float,
    trends: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression of `outcome` and add its probability to `scoring_df` as `estimate`.

    `shrinkage` is the inverse prior variance of a coefficient on the log-odds scale. The estimate
    is null without training rows.
    """
    label = outcome.cast("double").alias("label")
    weighted_df = training_df.groupBy(*_feature_columns(features, trends), label).agg(
        F.count("*").alias("weight")
    )
    estimator = LogisticRegression(family="binomial", **_SOLVER_PARAMS)
    probability = vector_to_array(F.col("probability"))[1]
    return _fit_and_predict(
        weighted_df, scoring_df, features, trends, estimator, shrinkage, probability
    )


def _feature_columns(features: Features, trends: Sequence[str]) -> list[Column]:
    """Cast features to strings, with null as its own category, and trend features to doubles."""
    categories = [
        F.array(v).cast("string").alias(f"category_{n}") for n, v in features.items()
    ]
    return categories + [
        features[name].cast("double").alias(f"trend_{name}") for name in trends
    ]


def _fit_and_predict(
    weighted_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    trends: Sequence[str],
    estimator: Predictor,
    shrinkage: float,
    estimate: Column,
) -> DataFrame:
    weighted_df = materialize(weighted_df)
    weight = F.col("weight")
    trend_cols = [f"trend_{name}" for name in trends]
    mean_exprs = [
        F.try_divide(
            F.sum(weight * F.col(name)), F.sum(F.when(F.isnotnull(name), weight))
        )
        for name in trend_cols
    ]
    total_weight, *means = weighted_df.agg(
        F.sum(weight), *map(F.zeroifnull, mean_exprs)
    ).first()
    if not total_weight:
        return scoring_df.withColumn("estimate", F.lit(None).cast("double"))

    def impute_trends(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {n: F.coalesce(n, F.lit(mean)) for n, mean in zip(trend_cols, means)}
        )

    estimator.setParams(regParam=shrinkage / total_weight, maxIter=MAX_ITERATIONS)
    model = _fit(impute_trends(weighted_df), list(features), trend_cols, estimator)
    predictions_df = model.transform(
        impute_trends(scoring_df.select("*", *_feature_columns(features, trends)))
    )
    return predictions_df.select(*scoring_df.columns, estimate.alias("estimate"))


def _fit(
    weighted_df: DataFrame,
    names: list[str],
    trend_cols: list[str],
    estimator: Predictor,
) -> PipelineModel:
    category_cols, index_cols, one_hot_cols = (
        [f"{prefix}_{name}" for name in names]
        for prefix in ("category", "number", "flags")
    )
    stages = [
        # Unseen categories get the last index, which is encoded as an all-zero vector.
        StringIndexer(
            inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
        VectorAssembler(inputCols=one_hot_cols + trend_cols, outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(weighted_df)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"The fit has not converged in {MAX_ITERATIONS} iterations"
        )
    return model
