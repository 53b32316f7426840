"""Evaluate each model on held-out synthetic trips generated from known parameters."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from farehouse.learning import NotConvergedError, clusters, effects
from farehouse.learning.clusters import cluster_pickups
from farehouse.learning.forecast import forecast_week
from farehouse.learning.trip_models import (
    KM_PER_DEGREE,
    predict_completion,
    quote_fares,
)
from tests.compare import assert_same_rows
from tests.rows import make_fact

MONDAY = datetime(2024, 1, 1)
SCORE_FROM = date(2024, 1, 22)
LATER = datetime(2024, 1, 25, 9)


def generate_trips(count: int, lengths: tuple[float, float] = (1, 15)) -> list[dict]:
    """Generate trips with per-km fares, van and rush-hour premiums, and more rush-hour failures."""
    rng = random.Random(17)

    def generate_trip() -> dict:
        start = MONDAY + timedelta(hours=rng.uniform(0, 28 * 24))
        country = rng.choice(["ES", None])
        car_type = rng.choice(["van", "cab"])
        km = rng.uniform(*lengths)
        is_peak = 16 <= start.hour < 22
        tariff = (
            (2 if country else 1)
            * (1.4 if car_type == "van" else 1)
            * (1.3 if is_peak else 1)
        )
        fare = (2 + km) * tariff
        return {
            "created_at": start,
            "start_at": start,
            "updated_at": start + timedelta(minutes=20),
            "user_country": country,
            "car_type": car_type,
            "start_lat": 40.0,
            "start_lon": -3.0,
            "end_lat": 40.0 + km / KM_PER_DEGREE,
            "end_lon": -3.0,
            "price_eur": Decimal(f"{fare * rng.uniform(0.95, 1.05):.2f}"),
            "reason": (
                "drop_off"
                if rng.random() < (0.55 if is_peak else 0.92)
                else "not_found"
            ),
        }

    return [generate_trip() for _ in range(count)]


def test_fare_quotes_are_accurate_without_target_leakage(spark):
    trips = generate_trips(3000)
    holdout = trips[0] | {"start_at": LATER, "reason": "drop_off"}
    trips += [
        holdout | {"trip_id": "cheap", "price_eur": Decimal(1)},
        holdout | {"trip_id": "dear", "price_eur": Decimal(9999)},
        holdout
        | {
            "trip_id": "unseen",
            "user_country": "XX",
            "car_type": None,
            "end_lon": 1e308,
        },
    ]
    quotes = {
        row.trip_id: row
        for row in quote_fares(make_fact(spark, trips), SCORE_FROM).collect()
    }
    errors = [
        abs(row.predicted_eur / float(row.price_eur) - 1) for row in quotes.values()
    ]
    assert len(quotes) > 500 and median(errors) < 0.05
    assert quotes["cheap"].predicted_eur == quotes["dear"].predicted_eur
    assert 1 < quotes["unseen"].predicted_eur < 100


def test_long_route_quotes_scale_with_distance_beyond_training_range(spark):
    trips = generate_trips(2000, lengths=(33, 200))
    cab = trips[0] | {"start_at": LATER, "reason": "drop_off"}
    cab |= {"user_country": None, "car_type": "cab"}
    lengths = (40, 100, 190, 600)
    trips += [
        cab | {"trip_id": f"{km} km", "end_lat": 40 + km / KM_PER_DEGREE}
        for km in lengths
    ]
    quotes = {
        row.trip_id: row
        for row in quote_fares(make_fact(spark, trips), SCORE_FROM).collect()
    }
    errors = [
        abs(row.predicted_eur / float(row.price_eur) - 1) for row in quotes.values()
    ]
    assert median(errors) < 0.05
    for km in lengths:
        assert quotes[f"{km} km"].predicted_eur == pytest.approx(2 + km, rel=0.15)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(effects, "MAX_ITERATIONS", 2)
    with pytest.raises(NotConvergedError):
        predict_completion(make_fact(spark, generate_trips(300)), SCORE_FROM)
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    pickups = [{"start_lat": 0.0, "start_lon": 1.3**i / 1000} for i in range(40)]
    with pytest.raises(NotConvergedError):
        cluster_pickups(make_fact(spark, pickups), count=3)


def test_completion_model_meets_auc_and_calibration_thresholds(spark):
    trips = generate_trips(8000)
    trips += [
        {"trip_id": "bare", "start_at": LATER, "updated_at": LATER, "reason": "stop"},
        {
            "trip_id": "bare",
            "start_at": LATER,
            "updated_at": LATER + timedelta(minutes=1),
        },
        {"trip_id": "unstarted", "start_at": None},
    ]
    predictions = predict_completion(make_fact(spark, trips), SCORE_FROM)
    scored = {row.trip_id: row for row in predictions.collect()}
    completed = np.array([row.completed for row in scored.values()])
    probabilities = np.array([row.p_completed for row in scored.values()])
    roc_auc = (probabilities[completed, None] > probabilities[~completed]).mean()
    assert roc_auc > 0.68
    assert probabilities.mean() == pytest.approx(completed.mean(), abs=0.03)
    assert "unstarted" not in scored and not scored["bare"].completed
    assert 0 < scored["bare"].p_completed < 1


def test_models_handle_empty_and_single_row_training_sets(spark):
    trip = generate_trips(1)[0] | {"reason": "drop_off", "price_eur": Decimal(1)}
    train_trip = trip | {"start_at": MONDAY}
    holdout_trip = trip | {"start_at": LATER}
    for trips, expected in [([holdout_trip], None), ([train_trip, holdout_trip], 1.0)]:
        for model in (quote_fares, predict_completion):
            (scored,) = model(make_fact(spark, trips), SCORE_FROM).collect()
            assert scored[-1] == expected


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    rng = np.random.default_rng(18)
    hours = [MONDAY + timedelta(hours=hour) for hour in range(28 * 24)]

    def hourly_rate(hour: datetime) -> int:
        return (12 if 7 <= hour.hour < 20 else 1) * (2 if hour.weekday() == 5 else 1)

    demand = {hour: int(rng.poisson(hourly_rate(hour))) for hour in hours}
    trips = [{"start_at": hour} for hour, count in demand.items() for _ in range(count)]
    train_trips = [trip for trip in trips if trip["start_at"].date() < SCORE_FROM]
    trips.append({"start_at": LATER, "user_country": "only later"})

    forecast = forecast_week(make_fact(spark, trips), SCORE_FROM, training_weeks=3)
    rows = forecast.collect()
    assert_same_rows(
        [row[:3] for row in rows], [(None, h, demand[h]) for h in hours[-168:]]
    )
    assert (
        mean(abs(row.predicted_trips - hourly_rate(row.hour_start)) for row in rows)
        < 1.5
    )
    train_only_forecast = forecast_week(
        make_fact(spark, train_trips), SCORE_FROM, training_weeks=3
    )
    assert_same_rows(
        forecast.drop("actual_trips"), train_only_forecast.drop("actual_trips")
    )


def test_clusters_converge_to_distinct_centers_with_correct_metrics(spark):
    rng = np.random.default_rng(19)
    towns = np.array([[40.4, -3.7], [41.4, 2.2], [37.4, -6.0]])
    countries = {
        "towns": towns[rng.choice(3, 1500, p=[0.7, 0.2, 0.1])]
        + rng.normal(0, 0.03, (1500, 2)),
        "one stand": np.vstack(
            [np.tile([0.1, 0.7], (300, 1)), rng.uniform(0, 1, (9, 2))]
        ),
        "three places": np.repeat(
            [[0.1, 0.1], [0.3, 0.1], [0.1, 0.7]], [113, 3, 7], axis=0
        ),
        None: np.array([[90.0, -180.0]]),
    }
    pickups = [
        (name, *point)
        for name, points in countries.items()
        for point in points.tolist()
    ]
    pickups += [("nowhere", 91.0, 0.0), ("towns", None, 0.0)]
    trips = [
        dict(zip(("user_country", "start_lat", "start_lon"), row)) for row in pickups
    ]
    cluster_rows = (
        cluster_pickups(make_fact(spark, trips)).orderBy("cluster_number").collect()
    )

    def compute_inertia(groups) -> float:
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    assert {row.user_country for row in cluster_rows} == countries.keys()
    for name, points in countries.items():
        country_clusters = [row for row in cluster_rows if row.user_country == name]
        centers = [(row.center_lat, row.center_lon) for row in country_clusters]
        expected_k = min(8, len(np.unique(points, axis=0)))
        assert centers == sorted(set(centers))
        assert [row.cluster_number for row in country_clusters] == list(
            range(1, expected_k + 1)
        )

        squared_distances = ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)
        labels, inertia = (
            squared_distances.argmin(axis=1),
            squared_distances.min(axis=1).sum(),
        )
        assert [row.num_points for row in country_clusters] == np.bincount(
            labels
        ).tolist()
        assert {row.country_points for row in country_clusters} == {len(points)}
        assert sum(row.squared_error for row in country_clusters) == pytest.approx(
            inertia
        )
        assert (
            compute_inertia(points[labels == i] for i in range(expected_k))
            >= 0.95 * inertia
        )
        assert inertia <= compute_inertia(
            np.array_split(points[np.lexsort(points.T)], 8)
        )
