import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.entities import CARS, TRIPS, USERS
from farehouse.functions.trips import PLACEHOLDER_ID
from farehouse.models.dimensions import build_dimension
from farehouse.models.fact import build_fact
from farehouse.models.trips import reduce_events, stage_trips
from farehouse.storage.filesystem import Location
from farehouse.storage.history import MAX_EXTRA_FILES
from farehouse.storage.table import Table
from farehouse.streaming import live_tables
from farehouse.streaming.ingest import ingest_exports
from tests import by_hand
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    at,
    write_export,
    event,
    with_load_seq,
    random_events,
    received,
    version,
    make_warehouse,
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes records to one landing file and streams them into a table."""
    landing = str(tmp_path / "landing")

    def write_and_ingest(table, records) -> None:
        received(spark, table.entity, records).coalesce(1).write.mode("append").parquet(
            landing
        )
        table.follow(
            live_tables.stream_records(spark, landing, table.entity)
        ).awaitTermination()

    return write_and_ingest


def split_into_batches(records: list, *offsets: int) -> list[list]:
    return [
        with_load_seq(records)[start:end]
        for start, end in zip((0, *offsets), (*offsets, None))
    ]


def test_staged_trips_are_up_to_date_after_each_batch(spark, store, feed):
    ingested = []
    for batch in split_into_batches(random_events(seed=13), 30, 250):
        table = live_tables.live_staging_trips(spark, store)
        feed(table, batch)
        ingested += batch
        assert_same_rows(table.read(), stage_trips(received(spark, TRIPS, ingested)))


def test_io_per_batch_is_bounded_and_late_events_are_applied(spark, store, monkeypatch):
    table = live_tables.live_staging_trips(spark, store)
    reads = []
    listings = []
    original_read = Table.read
    list_names = Location.names

    def read_spy(self, *partitions):
        df = original_read(self, *partitions)
        reads[-1][self.name.partition(".")[2]] = len(df.inputFiles())
        return df

    events = [event(day * 1440, f"trip {day}", load_seq=day) for day in range(50)]
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        patch.setattr(
            Location,
            "names",
            lambda self: listings.append(len(reads)) or list_names(self),
        )
        for batch_id, record in enumerate(events):
            reads.append({})
            table.apply_batch(received(spark, TRIPS, [record]), batch_id)
    assert {
        (file_counts["records"], file_counts["result"]) for file_counts in reads[1:]
    } == {(1, 0)}
    assert (
        max(file_counts["records_periods"] for file_counts in reads) <= MAX_EXTRA_FILES
    )
    assert set(listings) == {1}

    events.append(event(-1, "trip 0", load_seq=50))
    table.apply_batch(received(spark, TRIPS, events[-1:]), 50)
    assert_same_rows(table.read(), stage_trips(received(spark, TRIPS, events)))


def test_live_dimension_handles_out_of_order_versions(spark, store, feed):
    choose = random.Random(14).choice
    versions = [
        version(
            CARS, choose([None, "a", "b", "c"]), choose(range(12)), icon=f"icon {i}"
        )
        for i in range(40)
    ]
    table = live_tables.live_dimension(spark, store, CARS)
    assert table.read().isEmpty()
    for batch in reversed(split_into_batches(versions, 15, 16)):
        feed(table, batch)
    assert_same_rows(
        table.read(), build_dimension(received(spark, CARS, versions), CARS)
    )


def test_trip_status_ignores_stale_and_duplicate_events(spark, store, feed):
    events = [
        event(1, "open"),
        *random_events(seed=15),
        event(1, "open", reason="stop", price=1.0),
    ]
    table = live_tables.live_trip_status(spark, store)
    for batch in split_into_batches(events, 100, 390):
        feed(table, batch)
    expected = [
        (
            trip_id,
            *(
                history[-1][name]
                for name in ("updated_at", "driver", "car", "reason", "price")
            ),
            any(map(by_hand.has_reason, history)),
            any(map(by_hand.has_price, history)),
        )
        for trip_id, history in by_hand.build_histories(events).items()
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("failing_write", ["append", "replace"])
def test_hourly_counts_recover_from_failure_between_writes(
    spark, store, feed, monkeypatch, failing_write
):
    events = random_events(seed=16)
    first_batch, second_batch, third_batch = split_into_batches(events, 150, 300)
    table = live_tables.live_hourly_activity(spark, store)
    feed(table, first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Table, failing_write)
        feed(table, second_batch)
    feed(table, third_batch)

    rows_by_hour = defaultdict(list)
    for history in by_hand.build_histories(events).values():
        for row in history:
            rows_by_hour[row["updated_at"].replace(minute=0)].append(row)
    expected = [
        (
            hour,
            len(rows),
            len({row["id"] for row in rows}),
            len({row["id"] for row in rows if row["driver"] in (None, PLACEHOLDER_ID)}),
        )
        for hour, rows in rows_by_hour.items()
    ]
    assert_same_rows(table.read(), expected)


def test_revenue_is_retracted_when_closing_event_is_superseded(spark, store, feed):
    users_df = received(spark, USERS, [version(USERS, "u1", 0, locale="es-ES")])
    table = live_tables.LiveDailyRevenue(spark, store, build_dimension(users_df, USERS))
    today = NOON.date()
    tomorrow = at(1440).date()
    paid = {"reason": "drop_off", "price": 500.0}

    feed(
        table,
        [event(0, "a"), event(9, "a", **paid), event(0, "b"), event(9, "b", **paid)],
    )
    assert_same_rows(table.read(), [("ES", today, 2, Decimal(10))])

    infinite_price_event = event(5, "b", reason="drop_off", price=float("inf"))
    modified_duplicate = event(0, "b", load_seq=99, **paid)
    feed(
        table,
        [
            event(5, "a", start_at=at(1440), **paid),
            modified_duplicate,
            infinite_price_event,
        ],
    )
    assert_same_rows(
        table.read(), [("ES", today, 1, None), ("ES", tomorrow, 1, Decimal(5))]
    )

    feed(table, [event(3, "b", user_id=None, **paid)])
    assert_same_rows(
        table.read(), [(None, today, 1, Decimal(5)), ("ES", tomorrow, 1, Decimal(5))]
    )


@pytest.mark.parametrize("one_by_one", [True, False])
def test_ingest_keeps_first_record_per_key_across_restarts(spark, tmp_path, one_by_one):
    warehouse = make_warehouse(spark, tmp_path / "warehouse")
    exports_dir = tmp_path / "exports"

    def run_ingest() -> None:
        ingest_exports(warehouse, str(exports_dir), TRIPS).awaitTermination()

    write_export(exports_dir, 1, USERS, [version(USERS, "u1", 0)])
    run_ingest()
    assert warehouse.raw(TRIPS).read().isEmpty()

    # The literal lines are deliberately corrupted.
    deliveries = {
        2: [event(5, reason="first"), "{", event(5, reason="second")],
        3: [event(5, reason="third"), "{}"],
        10: [event(5, reason="fourth"), event(-100_000, reason="very late")],
    }
    for delivery_number, lines in deliveries.items():
        write_export(exports_dir, delivery_number, TRIPS, lines)
        if one_by_one:
            run_ingest()
    run_ingest()

    assert_same_rows(
        warehouse.raw(TRIPS).read().select("reason"), [("first",), ("very late",)]
    )
    assert_same_rows(warehouse.quarantine.invalid_lines(), [(2, "trip.json", 2, "{")])
    assert_same_rows(
        warehouse.quarantine.refused_lines(), [(3, "trip.json", 2, "missing_key")]
    )
