from decimal import Decimal

import pytest

from farehouse.entities import DRIVERS, ENTITIES, TRIPS, USERS
from farehouse.profiling import arrivals, history, tables, trips
from farehouse.sources.received import RECEIPT_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import NAN, at, event, make_df, random_events, received, version


@pytest.fixture
def records(spark) -> dict:
    rows_by_entity = {
        TRIPS: [
            event(1, "a", price=NAN, reason=" "),
            event(2, "a", driver="unknown", reason="stop"),
            event(1, "", driver=None, price=0.0, reason="stop"),
            event(1, None, driver="D1", reason="lost"),
            event(2, None),
        ],
        DRIVERS: [version(DRIVERS, "d1", 1, state=""), version(DRIVERS, None, 2)],
    }
    return {
        entity: received(spark, entity, rows_by_entity.get(entity, []))
        for entity in ENTITIES
    }


def test_null_ids_count_as_duplicates_but_not_as_distinct_ids(records):
    assert_same_rows(
        tables.key_quality(records),
        [
            ("trips", "id", 5, 2, 2, 1, 2),
            ("drivers", "id", 2, 1, 1, 0, 0),
            ("users", "id", 0, 0, 0, 0, 0),
            ("cars", "_id", 0, 0, 0, 0, 0),
        ],
    )


def test_null_counts_include_nan_but_not_empty_strings(records):
    null_counts = {
        row[:2]: row.null_count for row in tables.null_profile(records).collect()
    }
    assert len(null_counts) == 30
    assert (null_counts["trips", "price"], null_counts["drivers", "state"]) == (4, 1)
    summary = tables.quality_summary(records).where("table_name IN ('trips', 'cars')")
    assert_same_rows(
        summary, [("trips", 5, 10, 8, at(0), at(0)), ("cars", 0, 8, 0, None, None)]
    )


def test_reports_unmatched_foreign_keys(records):
    assert_same_rows(
        tables.reference_coverage(records),
        [("drivers", 3, 1, Decimal("33.33")), ("cars", 1, 0, 0), ("users", 1, 0, 0)],
    )
    unmatched_df = tables.missing_drivers(records[TRIPS], records[DRIVERS])
    assert_same_rows(unmatched_df, [("unknown", 3), ("D1", 3), (None, 3)])


def test_zero_fare_counts_as_priced(records):
    assert_same_rows(trips.price_coverage(records[TRIPS]), [(2, 1, 1, 50)])
    assert_same_rows(
        trips.unpriced_reasons(records[TRIPS]), [(" ", 1, 50), ("stop", 1, 50)]
    )


def test_stop_count_uses_latest_update(spark):
    events = [
        event(0, "a", updated_at=None, stops="[1]"),
        event(5, "a", stops="[1,2,3]"),
        event(5, "a"),
        event(0, "b", updated_at=None, stops="{}"),
    ]
    distribution = trips.stop_count_distribution(received(spark, TRIPS, events))
    assert_same_rows(distribution, [(3, 1), (0, 1)])


def test_first_priced_trip_has_one_row_per_matching_user_record(spark):
    paid = {"reason": "drop_off", "price": 9.0}
    events = [
        event(0, "undated", updated_at=None, **paid),
        event(1, "free", reason="drop_off", price=0.0),
        event(2, "first", **paid),
        event(2, "tied", **paid),
        event(3, "nobody's", driver=None, user_id="unknown", **paid),
    ]
    users = [
        version(USERS, "u1", 1, locale="es-CL"),
        version(USERS, "u1", 1, locale="es"),
    ]
    assert_same_rows(
        trips.first_priced_trip_by_driver(
            received(spark, TRIPS, events), received(spark, USERS, users)
        ),
        [
            ("d1", "first", 9.0, 0, "CL"),
            ("d1", "first", 9.0, 1, ""),
            (None, "nobody's", 9.0, None, None),
        ],
    )


def test_record_history_is_numbered_by_updated_at_then_load_seq(spark, slicing):
    events = random_events(seed=12)
    keys = [
        (e["updated_at"] or at(999), seq)
        for seq, e in enumerate(events)
        if e["id"] == "heavy"
    ]
    history_df = history.get_record_history(
        received(spark, TRIPS, events), TRIPS, "heavy"
    )
    expected = [
        (event_number, seq)
        for event_number, (_, seq) in enumerate(sorted(keys), start=1)
    ]
    assert_same_rows(history_df.select("event_number", "load_seq"), expected)


def test_most_varied_id_is_none_when_all_ids_are_null(spark):
    events = received(spark, TRIPS, [event(1, None)])
    assert history.find_most_varied_id(events, TRIPS, "driver") is None
    assert history.get_record_history(events, TRIPS, None).isEmpty()


def test_late_arrival_profile_uses_earliest_ingestion_time(spark):
    receipts = [("a", 0, 120), ("a", 0, 500), ("a", 1, 2), ("a", 3, 2), (None, 0, 0)]
    rows = [
        (0, None, key, at(updated), at(ingested)) for key, updated, ingested in receipts
    ]
    receipts_df = make_df(spark, RECEIPT_SCHEMA, [*rows, (0, "cars", "b", at(0), None)])
    assert_same_rows(
        arrivals.late_arrival_profile(receipts_df),
        [
            (None, 5, 1, 3, 60.0, 6486.0, 7057.2, 7200.0, 1, 1, 0, 0, 1),
            ("cars", 1, 1, 0, None, None, None, None, 0, 0, 0, 0, 0),
        ],
    )
