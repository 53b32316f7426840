import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from farehouse.analytics import business, demand, geography, operations, sketches
from farehouse.entities import TRIPS
from tests.compare import assert_same_rows
from tests.rows import NAN, event, make_fact, make_df, received


def test_revenue_rollup_counts_distinct_trips_per_period(spark):
    days = [datetime(2023, 12, 31), datetime(2024, 1, 1), datetime(2024, 1, 2), None]
    rows = [
        {"trip_id": "moved", "start_at": day, "price_eur": Decimal(1)} for day in days
    ]
    rows.append({"start_at": datetime(2024, 2, 1), "price_eur": Decimal(4)})
    year = date(2024, 1, 1)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    last_year = date(2023, 1, 1)
    december = date(2023, 12, 1)
    assert_same_rows(
        business.revenue_over_time(make_fact(spark, rows)),
        [
            (0, None, None, None, 2, 8, Decimal("1.6"), "total"),
            *[(depth, None, None, None, 1, 1, 1, "total") for depth in (1, 2, 3)],
            (1, last_year, None, None, 1, 1, 1, "yearly"),
            (1, year, None, None, 2, 6, 2, "yearly"),
            (2, last_year, december, None, 1, 1, 1, "monthly"),
            (2, year, january, None, 1, 2, 1, "monthly"),
            (2, year, february, None, 1, 4, 4, "monthly"),
            (3, last_year, december, date(2023, 12, 31), 1, 1, 1, "daily"),
            (3, year, january, date(2024, 1, 1), 1, 1, 1, "daily"),
            (3, year, january, date(2024, 1, 2), 1, 1, 1, "daily"),
            (3, year, february, february, 1, 4, 4, "daily"),
        ],
    )


def test_price_distribution_stats_use_only_positive_fares(spark):
    fares = {"ES": ["0", "-3", "1.00", "1.01"], "": ["7"], None: [None]}
    rows = [
        {
            "user_country": country,
            "price_eur": fare and Decimal(fare),
            "price": 1 if fare else NAN,
        }
        for country, amounts in fares.items()
        for fare in amounts
    ]
    assert_same_rows(
        business.price_distribution(make_fact(spark, rows)),
        [
            ("ES", 4, 4, 1, 2, *map(Decimal, ["1.01", "1", "1.01", "1.01", "0.01"])),
            ("", 1, 1, 0, 1, 7, 7, 7, 7, None),
            (None, 1, 0, 0, 0, *[None] * 5),
        ],
    )


def test_nan_fare_propagates_to_average_for_its_reason(spark):
    rows = [
        {"trip_id": "twice", "price_eur": Decimal(2)},
        {"trip_id": "twice", "price": NAN},
        {"reason": "stop", "price_eur": Decimal(3)},
        {"reason": "stop", "price": None},
    ]
    assert_same_rows(
        operations.trip_completion_stats(make_fact(spark, rows)),
        [("drop_off", 1, NAN, Decimal("66.67")), ("stop", 1, 3.0, Decimal("33.33"))],
    )


def test_duration_buckets_include_lower_bound(spark):
    minutes = [-1, Decimal("4.999999"), 5, 10, 20, 40, None]
    fact_df = make_fact(
        spark, [{"effective_trip_duration_minutes": value} for value in minutes]
    )
    assert_same_rows(
        operations.effective_duration_distribution(fact_df).drop("avg_price_eur"),
        [
            ("<5 min", 2),
            ("5-10 min", 1),
            ("10-20 min", 1),
            ("20-40 min", 1),
            ("40+ min", 2),
        ],
    )


def test_spending_is_counted_once_per_user_version(spark):
    versions = [
        ("mover", "ES"),
        ("mover", "ES"),
        ("mover", "PE"),
        ("idle", "ES"),
        ("lost", None),
    ]
    users_df = make_df(spark, "user_id string, locale_country string", versions)
    fact_df = make_fact(spark, [{"user_id": "mover", "price_eur": Decimal(5)}] * 3)
    assert_same_rows(
        demand.user_distribution(fact_df, users_df),
        [("ES", 2, Decimal("1.5"), 30), ("PE", 1, 3, 15), (None, 1, 0, None)],
    )


def test_route_rank_breaks_ties_by_ascending_coordinates_nulls_last(spark):
    latitudes = [None, 30.0, 30.004, *map(float, range(25))]
    routes = geography.top_routes_by_country(
        make_fact(spark, [{"start_lat": x} for x in latitudes])
    )
    expected = [(1, 30, 2), *[(rank, rank - 2, 1) for rank in range(2, 20)]]
    assert_same_rows(routes.select("route_rank", "start_lat", "num_trips"), expected)


def test_hotspot_zones_connect_diagonally_but_not_across_sparse_cells_or_countries(
    spark,
):
    grid = [
        "3...3.3",
        ".3.3.13",
        "..4...1",
        "1.....3",
    ]
    cells = [
        (None, Decimal(row) / 1000, Decimal(column - 3) / 1000, int(trip_count))
        for row, line in enumerate(grid)
        for column, trip_count in enumerate(line)
        if trip_count != "."
    ]
    cells += [("ES", Decimal(0), Decimal("0.002"), 9), (None, None, Decimal(0), 500)]
    schema = (
        "user_country string, lat decimal(18,3), lon decimal(18,3), num_trips bigint"
    )
    assert_same_rows(
        geography.build_hotspot_zones(make_df(spark, schema, cells)),
        [
            (None, Decimal("0.000"), Decimal("-0.003"), 5, 16, 4),
            (None, Decimal("0.000"), Decimal("0.003"), 2, 6, 3),
            (None, Decimal("0.003"), Decimal("0.003"), 1, 3, 3),
            ("ES", Decimal("0.000"), Decimal("0.002"), 1, 9, 9),
        ],
    )


def test_estimated_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(10)
    cents = [1 + int(rng.lognormvariate(7, 1)) for _ in range(30_000)]
    fact_df = make_fact(
        spark, [{"price_eur": Decimal(amount) / 100} for amount in [0, -5, *cents]]
    )
    (estimates,) = sketches.estimate_price_quantiles(fact_df).collect()
    assert estimates.num_rows == len(cents)
    for name, probability in sketches.PRICE_QUANTILES.items():
        rank = sum(amount / 100 <= estimates[name] for amount in cents)
        assert rank / len(cents) == pytest.approx(probability, abs=0.005)


def test_estimated_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    days = [datetime(2024, 1, 30), datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1)]
    events = [
        event(
            0,
            f"t{n // 2}",
            updated_at=days[n % 3],
            user_id=f"u{n % 50}",
            driver="",
            car=None,
        )
        for n in range(120_000)
    ]
    events_df = received(spark, TRIPS, events)
    estimates = sketches.estimate_active_counts(events_df)
    with_duplicates = sketches.estimate_active_counts(
        events_df.union(events_df).repartition(5)
    )
    assert_same_rows(with_duplicates.drop("num_rows"), estimates.drop("num_rows"))

    counts = estimates.collect()
    expected_trips = {("month", date(2024, 1, 1)): 60_000, ("all", None): 60_000}
    assert len(counts) == 6 and max(row.num_rows for row in counts) == 120_000
    for row in counts:
        assert row.trips == pytest.approx(expected_trips.get(row[:2], 40_000), rel=0.05)
        assert (row.users, row.drivers, row.cars) == (50, 1, 0)


def test_finds_heavy_hitters_when_cell_count_exceeds_sketch_capacity(spark):
    trip_counts = Counter({0: 5000, 1: 401, 2: 400, 3: 319}) + Counter(
        range(10, 33_890)
    )
    cells = random.Random(11).sample(list(trip_counts.elements()), trip_counts.total())
    fact_df = make_fact(
        spark, [{"start_lat": cell / 1000, "start_lon": -1.0} for cell in cells]
    )
    hot_cells = {
        int(r.lat * 1000): r
        for r in sketches.find_heavy_hitter_cells(fact_df).collect()
    }
    assert hot_cells.keys() == {0, 1, 2}
    for cell, row in hot_cells.items():
        assert row.country_trips == 40_000
        assert row.estimated_trips == pytest.approx(trip_counts[cell], abs=80)


@pytest.fixture
def three_trips(spark):
    """Build a fact DataFrame with three priced trips and one unpriced trip.

    Two priced trips start at noon on a Wednesday, one of them with two closing events.
    The third starts on a Sunday night.
    """

    def make_row(
        trip: str, driver: str, car: str | None, euros: int, mins: int, **fields
    ) -> dict:
        durations = {"effective_trip_duration_minutes": Decimal(mins)}
        durations["waiting_time_minutes"] = Decimal(2)
        row = {
            "trip_id": trip,
            "driver_id": driver,
            "car_type": car,
            "user_country": "ES",
        }
        return (
            row
            | {"price": euros * 100.0, "price_eur": Decimal(euros)}
            | durations
            | fields
        )

    rows = [
        make_row("a", "d2", "van", 10, 10),
        make_row("a", "d2", "van", 20, 10, user_country="PT"),
    ]
    rows += [make_row("b", "d2", "van", 1, 5), {"trip_id": "unpriced", "price": NAN}]
    rows += [make_row("c", "d1", None, 4, 8, start_at=datetime(2024, 1, 14, 23))]
    return make_fact(spark, rows)


def test_marts_count_distinct_trips_and_average_over_rows(three_trips):
    price, mins = Decimal("10.33"), Decimal("8.33")
    by_car = [("van", 2, 31, price, mins), (None, 1, 4, 4, 8)]
    assert_same_rows(operations.car_type_performance(three_trips), by_car)
    assert_same_rows(
        demand.trips_by_hour(three_trips), [(12, 2, price, mins, 2), (23, 1, 4, 8, 2)]
    )
    by_day = [("Wednesday", 3, 2, price, mins, 2), ("Sunday", 7, 1, 4, 8, 2)]
    assert_same_rows(demand.trips_by_weekday(three_trips), by_day)
    overview = (4, 3, 35, Decimal("8.75"), Decimal("8.25"), 2, Decimal("1.06"), 2)
    assert_same_rows(business.business_overview(three_trips), [overview])
