import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

from farehouse.entities import CARS, DRIVERS, TRIPS, USERS
from farehouse.functions.trips import PLACEHOLDER_ID
from farehouse.models import fleet, trips
from farehouse.models.dimensions import build_dimension, build_scd2_history
from farehouse.models.fact import CALENDAR_COLUMNS, build_fact
from tests import by_hand
from tests.compare import assert_same_rows
from tests.rows import NAN, at, event, random_events, received, version


def build_fact_from_records(spark, events, users=(), drivers=(), cars=()):
    dimensions = {
        entity: build_dimension(received(spark, entity, versions), entity)
        for entity, versions in [(USERS, users), (DRIVERS, drivers), (CARS, cars)]
    }
    return build_fact(trips.reduce_events(received(spark, TRIPS, events)), dimensions)


def test_updated_at_closes_dimension_versions_and_opens_scd2_versions(spark):
    versions = [
        version(DRIVERS, "d1", 30, state="third"),
        version(DRIVERS, "d1", 10, state="first", created_at=at(5)),
        version(DRIVERS, "d1", 20, state="second"),
        version(DRIVERS, "d1", 20, state="sent again"),
        version(DRIVERS, "D1", 10, state="alone", created_at=None),
        version(DRIVERS, None, 10),
        version(DRIVERS, "d1", 0, updated_at=None),
    ]
    records = received(spark, DRIVERS, versions)
    assert_same_rows(
        build_dimension(records, DRIVERS).select(
            "state", "valid_from", "valid_to", "is_valid"
        ),
        [
            ("first", at(5), at(10), False),
            ("second", at(10), at(20), False),
            ("third", at(20), None, True),
            ("alone", None, None, True),
        ],
    )
    assert_same_rows(
        build_scd2_history(records, DRIVERS).select(
            "state", "valid_from", "valid_to", "is_current"
        ),
        [
            ("first", at(10), at(20), False),
            ("second", at(20), at(30), False),
            ("third", at(30), None, True),
            ("alone", at(10), None, True),
        ],
    )


def test_num_products_counts_only_valid_json_arrays(spark):
    counts = {
        '["a", "a", null]': 3,
        '["a,b","c"]': 2,
        '["a",]': 0,
        '{"main": "a"}': 0,
        None: 0,
    }
    counts |= {"[]": 0, '["a"] and more': 0}
    versions = [version(CARS, "c1", i, product_ids=ids) for i, ids in enumerate(counts)]
    cars = build_dimension(received(spark, CARS, versions), CARS)
    assert_same_rows(cars.select("product_ids", "num_products"), counts.items())


def test_attribute_changes(spark):
    versions = [
        version(CARS, "c1", 1, licensed=True, icon="van"),
        version(CARS, "c1", 2, licensed=True, icon="van"),
        version(CARS, "c1", 3, licensed=False, product_ids="[]"),
    ]
    assert_same_rows(
        fleet.attribute_changes(received(spark, CARS, versions), CARS),
        [
            ("c1", at(3), "licensed", "true", "false"),
            ("c1", at(3), "icon", "van", None),
            ("c1", at(3), "product_ids", None, "[]"),
        ],
    )


def test_daily_snapshot_counts_versions_valid_at_midnight(spark, slicing):
    choose = random.Random(6).choice
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=8 * step) for step in range(-15, 45)
    ]
    versions = [
        {
            "_id": choose(["heavy"] * 20 + list("abcdefghijklmnopqrst")),
            "created_at": choose([None, *timestamps[::4]]),
            "updated_at": choose(timestamps),
            "icon": choose(["van", "Van", "rare", None, None]),
            "licensed": choose([True, False, None]),
            "disabled": choose([True, False, None]),
        }
        for _ in range(120)
    ]
    cars = build_dimension(received(spark, CARS, versions), CARS)
    counts = Counter()
    for car in cars.collect():
        for day in (datetime(2024, 1, day_of_month) for day_of_month in range(1, 11)):
            if car.valid_from and car.valid_from <= day < (
                car.valid_to or datetime.max
            ):
                for flag in ("car_id", "licensed", "disabled"):
                    counts[day.date(), car.icon, flag] += bool(car[flag])
    expected = {
        (
            day,
            icon,
            *(counts[day, icon, flag] for flag in ("car_id", "licensed", "disabled")),
        )
        for day, icon, _ in counts
    }
    assert_same_rows(
        fleet.daily_snapshot(cars, date(2024, 1, 1), date(2024, 1, 10)), expected
    )


def test_staging_drops_redundant_and_invalid_updates(spark):
    updates = {
        "back again": [{}, {}, {"driver": "d2"}, {"driver": "d2"}, {}],
        "other car": [{}, {"car": None}, {"car": None}],
        "no driver": [{"driver": None}, {"driver": None}, {}, {}],
        "billed late": [
            {},
            {"reason": "stop"},
            *[{"reason": "stop", "price": 0.0}] * 2,
        ],
        "never billed": [
            {},
            {"reason": " ", "price": 5.0},
            *[{"reason": "\t", "price": NAN}] * 2,
        ],
        "three stops": [{"stops": "[1,2,3]"}, {}, {"reason": "stop"}],
    }
    events = [
        event(i, trip, **row)
        for trip, rows in updates.items()
        for i, row in enumerate(rows)
    ]
    expected_minutes = {
        "back again": [0, 2, 4],
        "other car": [0, 1],
        "no driver": [0, 1, 2],
        "billed late": [0, 2],
        "never billed": [0, 2],
        "three stops": [2],
    }
    assert_same_rows(
        trips.stage_trips(received(spark, TRIPS, reversed(events))).select(
            *TRIPS.model_key
        ),
        [
            (trip, at(minute))
            for trip, minutes in expected_minutes.items()
            for minute in minutes
        ],
    )


def test_staging_and_durations_match_reference_on_random_events(spark, slicing):
    events = random_events(seed=7)
    histories = [
        by_hand.reduce_history(rows)
        for rows in by_hand.build_histories(events).values()
    ]

    def diff_minutes(start, end):
        return Decimal((end - start) // timedelta(minutes=1))

    def compute_durations(rows):
        ordered_at = min(row["created_at"] for row in rows if row["created_at"])
        total = diff_minutes(ordered_at, rows[-1]["updated_at"])
        ride = (
            diff_minutes(rows[-2]["updated_at"], rows[-1]["updated_at"])
            if rows[1:]
            else total
        )
        return rows[0]["id"], len(rows), total, ride, max(total - ride, 0)

    reduced = trips.reduce_events(received(spark, TRIPS, events))
    assert_same_rows(
        reduced.rows.select("trip_id", "updated_at", "reason", "price"),
        [
            (e["id"], e["updated_at"], e["reason"], e["price"])
            for rows in histories
            for e in rows
        ],
    )
    assert_same_rows(
        trips.summarize_durations(reduced), map(compute_durations, histories)
    )


def test_durations_handle_single_events_and_null_or_late_created_at(spark):
    events = [
        event(7, "single"),
        event(7, "single and undated", created_at=None),
        event(1, "undated", created_at=None),
        event(4, "undated", created_at=None, reason="stop"),
        event(-9, "early"),
        event(-2, "early", reason="stop"),
    ]
    assert_same_rows(
        trips.summarize_durations(trips.reduce_events(received(spark, TRIPS, events))),
        [
            ("single", 1, 7, 7, 0),
            ("single and undated", 1, None, None, 0),
            ("undated", 2, None, 3, 0),
            ("early", 2, -2, 7, 0),
        ],
    )


def test_assignment_intervals_match_reference_on_random_events(spark, slicing):
    events = random_events(seed=8)
    expected = []
    for trip, history in by_hand.build_histories(events).items():
        intervals = [
            list(rows) for _, rows in groupby(history, key=lambda row: row["driver"])
        ]
        starts = [rows[0]["updated_at"] for rows in intervals] + [None]
        for i, rows in enumerate(intervals):
            driver = rows[0]["driver"]
            unassigned = driver in (None, PLACEHOLDER_ID)
            expected.append(
                (trip, i + 1, driver, unassigned, starts[i], starts[i + 1], len(rows))
            )
    assert_same_rows(
        trips.build_assignment_intervals(received(spark, TRIPS, events)), expected
    )


def test_local_time_conversion_crosses_year_boundary(spark):
    year_end = datetime(2023, 12, 31, 23, 30)
    year_start = datetime(2024, 1, 1, 2)
    users = [
        version(
            USERS, country, 0, locale=f"es-{country}", created_at=datetime(2020, 1, 1)
        )
        for country in ("ES", "MX")
    ]
    events = [
        event(1, "east", user_id="ES", start_at=year_end),
        event(1, "west", user_id="MX", start_at=year_start),
        event(1, "stranger", user_id="nobody", start_at=year_end),
        event(1, "unstarted", user_id="ES", start_at=None),
    ]
    fact_df = build_fact_from_records(spark, events, users)
    assert_same_rows(
        fact_df.select("trip_id", "user_country", "updated_at", *CALENDAR_COLUMNS),
        [
            ("east", "ES", at(61), 1, date(2024, 1, 1), 1, 1, 2024, 0),
            ("west", "MX", at(-359), 7, date(2023, 12, 31), 31, 12, 2023, 20),
            ("stranger", None, at(1), 7, date(2023, 12, 31), 31, 12, 2023, 23),
            ("unstarted", None, at(1), *[None] * 6),
        ],
    )


def test_fact_joins_users_in_utc_but_drivers_and_cars_in_local_time(spark):
    users = [
        version(USERS, "u1", 0, locale="es-ES"),
        version(USERS, "u1", 5, locale="es-AR"),
    ]
    drivers = [
        version(DRIVERS, "d1", -60, state="then"),
        version(DRIVERS, "d1", 5, state="now"),
    ]
    cars = [version(CARS, "c1", -180, icon="then"), version(CARS, "c1", 5, icon="now")]
    fact_df = build_fact_from_records(spark, [event(1)], users, drivers, cars)
    matched = fact_df.select("user_country", "driver_state", "car_type")
    assert_same_rows(matched, [("AR", "then", "now")])


def test_blank_reason_keeps_durations_and_nulls_price(spark):
    reasons = {"none": None, "blank": "  ", "padded": " Stop "}
    events = [
        event(3, trip, reason=reason, price=1002.0) for trip, reason in reasons.items()
    ]
    events.append(event(3, "unknown fare", reason="stop", price=NAN))
    fact_df = build_fact_from_records(
        spark, events, [version(USERS, "u1", 0, locale="es-PE")]
    )
    assert_same_rows(
        fact_df.select(
            "trip_id", "reason", "trip_duration_minutes", "price", "price_eur"
        ),
        [
            ("none", None, None, None, None),
            ("blank", None, 3, None, None),
            ("padded", "Stop", 3, 1002.0, Decimal("2.51")),
            ("unknown fare", "stop", 3, NAN, None),
        ],
    )


def test_reconciliation_covers_every_received_trip(spark):
    paid = {"reason": "drop_off", "price": 1.0}
    events = [
        event(1, "once"),
        event(1, "once"),
        event(2, "once"),
        event(3, "once", **paid),
    ]
    events += [event(1, "twice", **paid), event(2, "twice", car="c2", **paid)]
    events += [
        event(1, None),
        event(1, "timeless", updated_at=None),
        event(1, "open", reason=" "),
    ]
    events += [
        event(1, "free", reason="stop", price=float("nan")),
        event(2, "free", price=1.0),
    ]
    events += [event(1, "lost", stops="[]", **paid)]
    assert_same_rows(
        trips.reconcile_trips(received(spark, TRIPS, events)),
        [
            ("once", 4, 3, 2, 2, 1, "counted"),
            ("twice", 2, 2, 2, 2, 2, "counted_repeatedly"),
            (None, 1, 0, 0, 0, 0, "missing_key"),
            ("timeless", 1, 0, 0, 0, 0, "missing_key"),
            ("open", 1, 1, 1, 1, 0, "never_ended"),
            ("free", 2, 2, 1, 1, 0, "never_priced"),
            ("lost", 1, 1, 1, 0, 0, "bad_stops"),
        ],
    )
