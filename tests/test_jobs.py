"""Job tests using two synthetic deliveries.

The second delivery has duplicate keys, conflicting values and late-arriving records.
"""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse import cli
from farehouse.entities import CARS, DRIVERS, TRIPS, USERS
from farehouse.plans import audits, exploration
from farehouse.plans.warehouse import Warehouse
from farehouse.storage.filesystem import Location
from tests.compare import assert_same_rows
from tests.rows import write_export, event, to_export_line, received, version

FIRST_DELIVERY = {
    DRIVERS: [
        version(DRIVERS, "d1", -100, state="ES"),
        version(DRIVERS, "d2", 500, state="new"),
    ],
    CARS: [version(CARS, "c1", -100, icon="van", product_ids='["p1"]')],
    USERS: [
        version(USERS, "u1", 500, locale="es-ES"),
        version(USERS, "u2", -9, locale="pt-PT"),
    ],
    TRIPS: [
        event(1, "moved"),
        event(9, "moved", reason="drop_off", price=1000),
        event(1, "rebilled", user_id="u2"),
        event(9, "rebilled", user_id="u2", reason="drop_off", price=700),
        event(9, "rebilled", user_id="u2", reason="second copy", price=1),
        to_export_line(TRIPS, event(1, "restated", user_id="u2", driver="d2")),
        '{"id":"steady","updated_at":"2024-01-10 12:01:00","stops":[{"loc":[1,2]},{"loc":[3,4]}}]}',
        "",
        '{"id":"cut sho',
        '{"id":"no time"}',
    ],
}
SECOND_DELIVERY = {
    DRIVERS: [version(DRIVERS, "d2", 400, state="late")],
    USERS: [
        version(USERS, "u1", 400, locale="es-PE"),
        version(USERS, "u2", -9, locale="altered"),
    ],
    TRIPS: [
        event(9, "moved", reason="altered", price=1),
        event(5, "rebilled", user_id="u2", reason="stop", price=300),
        event(20, "new", user_id="u2"),
        "junk",
    ],
}


def write_deliveries(export_dir: Path, **deliveries: dict) -> str:
    for name, files in deliveries.items():
        for entity, lines in files.items():
            write_export(export_dir, {"first": 9, "second": 10}[name], entity, lines)
    return str(export_dir)


@pytest.fixture(scope="module")
def both_deliveries(tmp_path_factory) -> str:
    return write_deliveries(
        tmp_path_factory.mktemp("exports"), first=FIRST_DELIVERY, second=SECOND_DELIVERY
    )


def read_stored_table(spark, path: object, name: str):
    return spark.table(f"{Location(spark, str(path)).identifier()}.{name}")


def test_merge_audit_accounts_for_every_record(spark):
    existing = received(spark, TRIPS, [event(1), event(5), event(5), event(9, None)])
    incoming = received(spark, TRIPS, [*map(event, (5, 5, 3, 3, 7)), event(0, "b")])
    assert_same_rows(
        audits.audit_merge(TRIPS, existing, incoming), [("trips", 2, 6, 3, 2, 1, 1, 5)]
    )


def test_explore_counts_duplicates_and_tolerates_missing_files(spark, tmp_path):
    export_dir = write_deliveries(
        tmp_path / "in", first={TRIPS: FIRST_DELIVERY[TRIPS]}, second=SECOND_DELIVERY
    )
    overview = exploration.explore(spark, export_dir, str(tmp_path / "out"))
    assert_same_rows(
        overview.drop("date_min", "date_max"),
        [
            ("trips", 2, 1, 10, 5, 15),
            ("users", 0, 0, 2, 2, 6),
            ("drivers", 0, 0, 1, 1, 1),
            ("cars", 0, 0, 0, 0, 0),
        ],
    )
    missing_drivers = read_stored_table(spark, tmp_path / "out", "missing_drivers")
    assert_same_rows(missing_drivers, [("d1", 2), (None, 2)])


def test_cli_passes_parameters_to_query(spark, tmp_path, capsys):
    events = received(
        spark, TRIPS, [event(1, "a", reason="first"), event(1, "b", reason="chosen")]
    )
    events.write.parquet(str(tmp_path / "trip_events.parquet"))
    cli.main(
        ["query", "trip_history_lookup", str(tmp_path), "--set", "trip_id=b"], spark
    )
    stdout = capsys.readouterr().out
    assert "chosen" in stdout and "first" not in stdout
    with pytest.raises(SystemExit, match="it takes trip_id"):
        cli.main(
            ["query", "trip_history_lookup", str(tmp_path), "--set", "id=b"], spark
        )


def test_cli_runs_end_to_end_from_received_tables(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    root = str(tmp_path / "dw")
    output = str(tmp_path / "out")
    cli.main(["publish", root], spark)
    cli.main(["bootstrap", root, source], spark)
    cli.main(["query", "country_summary", source, "--output", output], spark)
    write_export(tmp_path / "exports", 1, CARS, FIRST_DELIVERY[CARS])
    cli.main(["ingest", root, str(tmp_path / "exports"), "cars"], spark)
    cli.main(["compact", root], spark)
    cli.main(["rebuild", root, "--target", "cars"], spark)

    warehouse = Warehouse(spark, root)
    summary = warehouse.sql("SELECT * FROM analytics.country_summary")
    assert_same_rows(summary, read_stored_table(spark, output, "result"))
    assert_same_rows(
        spark.sql("SELECT icon FROM core.dim_cars WHERE car_id = 'c1'"), [("van",)]
    )
    assert (
        warehouse.raw(CARS).superseded_paths()
        and not warehouse.raw(USERS).superseded_paths()
    )
