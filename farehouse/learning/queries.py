"""Queries that train and score the models on a folder of received tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.entities import CARS
from farehouse.learning import clusters, forecast, trip_models
from farehouse.models.queries import trip_fact

SCORE_FROM = date(2024, 2, 12)
TRAINING_WEEKS = 9


def pickup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to eight demand centers per country."""
    return clusters.cluster_pickups(trip_fact(spark, folder))


def fare_model(
    spark: SparkSession, folder: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict euro fares for trips from `score_from` onward, training on earlier trips."""
    return trip_models.quote_fares(trip_fact(spark, folder, CARS), score_from)


def trip_completion_model(
    spark: SparkSession, folder: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict drop-off probability for trips from `score_from` onward, training on earlier ones."""
    return trip_models.predict_completion(trip_fact(spark, folder), score_from)


def hourly_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = SCORE_FROM,
    weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return a week's actual and forecast trips per country and hour, training on prior weeks."""
    return forecast.forecast_week(trip_fact(spark, folder), first_day, weeks)
