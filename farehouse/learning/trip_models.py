"""Predict trip fares and completion probability from features available at order time.

Both models train on trips that start before a cutoff date and score the trips on or after it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.times import minutes_between
from farehouse.functions.trips import DROP_OFF, RESERVATION_MINUTES
from farehouse.learning.effects import Features, estimate_probability, estimate_mean
from farehouse.models.fact import ROUTE_COLUMNS, filter_closing_events
from farehouse.operators.dedupe import first_per_key
from farehouse.storage.scratch import materialize

KM_PER_DEGREE = 111.2

FARE_SHRINKAGE = 0.25
COMPLETION_SHRINKAGE = 10.0

_ORDER_TIME_COLUMNS = ("user_country", "start_day", "start_hour", *ROUTE_COLUMNS)


def quote_fares(fact: DataFrame, score_from: date) -> DataFrame:
    """Return the paid drop-offs on or after `score_from` with their predicted fares.

    Distance, car type and hour affect the fare multiplicatively, so the model is additive in log
    fare. The log transform also limits the influence of price outliers. Distances not seen in
    training are estimated from a power law fitted to the observed ones.
    """
    paid = fact.where((F.col("reason") == DROP_OFF) & (F.col("price_eur") > 0))
    rides = materialize(
        paid.select(
            "trip_id", "updated_at", "price_eur", "car_type", *_ORDER_TIME_COLUMNS
        )
    ).dropna(subset=ROUTE_COLUMNS)
    features = {
        **_location_time_features(),
        "distance": _distance_band(6),
        "car": F.col("car_type"),
    }
    predictions = estimate_mean(
        *_split_by_date(rides, score_from),
        features,
        F.log("price_eur"),
        FARE_SHRINKAGE,
        ["distance"],
    )
    predicted_fare = F.exp("estimate").alias("predicted_eur")
    return predictions.select(
        "trip_id", "updated_at", "user_country", "price_eur", predicted_fare
    )


def predict_completion(fact: DataFrame, score_from: date) -> DataFrame:
    """Return the trips on or after `score_from` with their outcome and completion probability.

    A trip's outcome is the reason on its earliest closing event.
    """
    lead_minutes = minutes_between(F.col("created_at"), F.col("start_at"))
    trips = first_per_key(
        filter_closing_events(fact), ["trip_id"], ["updated_at"]
    ).select(
        "trip_id",
        (F.col("reason") == DROP_OFF).alias("completed"),
        (lead_minutes > RESERVATION_MINUTES).alias("reserved"),
        *_ORDER_TIME_COLUMNS,
    )
    features = {
        **_location_time_features(),
        "distance": _distance_band(2),
        "reserved": F.col("reserved"),
    }
    train_df, score_df = _split_by_date(materialize(trips), score_from)
    predictions = estimate_probability(
        train_df,
        score_df,
        features,
        F.col("completed"),
        COMPLETION_SHRINKAGE,
        ["distance"],
    )
    return predictions.select(
        "trip_id", "completed", F.col("estimate").alias("p_completed")
    )


def _split_by_date(df: DataFrame, score_from: date) -> tuple[DataFrame, DataFrame]:
    """Split into rows before `score_from` and rows on or after it, dropping null start days."""
    is_before_cutoff = F.col("start_day") < score_from
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def _location_time_features() -> Features:
    rounded_coords = F.array(F.rint("start_lat"), F.rint("start_lon")).try_cast(
        "array<int>"
    )
    area = F.when(_has_valid_coordinates("start"), rounded_coords)
    return {"country": F.col("user_country"), "area": area, "hour": F.col("start_hour")}


def _has_valid_coordinates(prefix: str) -> Column:
    return F.col(f"{prefix}_lat").between(-90, 90) & F.col(f"{prefix}_lon").between(
        -180, 180
    )


def _distance_band(bands_per_doubling: int) -> Column:
    """Bucket the straight-line route distance on a log scale, or return null if it is unknown."""
    delta_north = F.col("end_lat") - F.col("start_lat")
    delta_east = (F.col("end_lon") - F.col("start_lon")) * F.cos(F.radians("start_lat"))
    km = F.when(
        _has_valid_coordinates("start") & _has_valid_coordinates("end"),
        F.hypot(delta_north, delta_east) * KM_PER_DEGREE,
    )
    return F.floor(F.log2(1 + km) * bands_per_doubling)
