import csv
import gzip

import pytest
from pyspark.errors import PySparkException

from farehouse.entities import CARS, TRIPS, USERS
from farehouse.sources.exports import MissingExportError, read_exports
from farehouse.sources.quarantine import Quarantine
from farehouse.sources.records import invalid_lines
from farehouse.storage.filesystem import Location
from tests.compare import assert_same_rows
from tests.rows import write_export, event


def test_line_numbers_continue_across_splits_and_count_blank_lines(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 500)]
    export_dir = tmp_path / "día 1%"
    write_export(export_dir, 9, TRIPS, lines)
    write_export(export_dir, 10, TRIPS, lines[:30])
    write_export(export_dir, 10, USERS, lines[:3])

    expected = [
        (delivery, entity.file_name, number, text)
        for delivery, entity, length in [
            (9, TRIPS, 500),
            (10, TRIPS, 30),
            (10, USERS, 3),
        ]
        for number, text in enumerate(lines[:length], start=1)
        if text
    ]
    assert_same_rows(
        invalid_lines(read_exports(spark, f"{export_dir}/", [TRIPS, USERS])), expected
    )


def test_reads_flat_compressed_and_multipart_exports(spark, tmp_path):
    files = {
        "trip.json": b"flat\r\nwith\rreturn",
        "2/trip.json.gz": gzip.compress(b"packed\n"),
        "delivery=3/file_name=trip.json/part-1.txt": b"in parts\n\n",
        "delivery=3/file_name=trip.json/part-2.txt": b"second part",
        "delivery=3/file_name=trip.json/part-3.txt": b"third part\n",
        "4/trip.json.uploading": b"not yet\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    assert_same_rows(
        invalid_lines(read_exports(spark, tmp_path.as_uri(), [TRIPS])),
        [
            (0, "trip.json", 1, "flat"),
            (0, "trip.json", 2, "with\rreturn"),
            (2, "trip.json.gz", 1, "packed"),
            (3, "trip.json", 1, "in parts"),
            (3, "trip.json", 3, "second part"),
            (3, "trip.json", 4, "third part"),
        ],
    )


def test_empty_export_is_accepted_but_missing_export_raises(spark, tmp_path):
    write_export(tmp_path, 1, TRIPS, [])
    assert read_exports(spark, str(tmp_path), [TRIPS]).isEmpty()
    with pytest.raises(MissingExportError, match="cars.json"):
        read_exports(spark, str(tmp_path), [TRIPS, CARS])


def test_non_numeric_delivery_directory_raises(spark, tmp_path):
    (tmp_path / "latest").mkdir()
    (tmp_path / "latest" / "trip.json").write_text("{}\n")
    with pytest.raises(PySparkException, match="Not a delivery number: latest"):
        read_exports(spark, str(tmp_path), [TRIPS])


def test_quarantine_round_trips_special_characters(spark, tmp_path):
    # Synthetic malformed lines covering the characters that CSV treats specially.
    texts = [
        'a,"b",c',
        '""',
        '"',
        "\\",
        '\\"',
        'end\\",',
        "#x",
        "a\rb",
        "a\0b",
        "null",
        "ñ 🚗",
    ]
    texts += ['\0{"zeroed":\0', "x" * 499 + " cut after a space"]
    write_export(tmp_path / "in", 1, TRIPS, texts)
    write_export(tmp_path / "in", 2, TRIPS, [event(1), '{"debug":1}'])
    quarantine = Quarantine(Location(spark, str(tmp_path / "out")))
    quarantine.store(read_exports(spark, str(tmp_path / "in"), [TRIPS]))

    expected = [
        (1, "trip.json", number, text[:500])
        for number, text in enumerate(texts, start=1)
    ]
    assert_same_rows(quarantine.invalid_lines(), expected)
    assert_same_rows(quarantine.refused_lines(), [(2, "trip.json", 2, "unknown_field")])
    (csv_path,) = (tmp_path / "out" / "invalid").rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == ["file", "line_number", "raw_text"]
    assert sorted(row[2] for row in rows) == sorted(text[:500] for text in texts)


def test_reprocessing_a_file_overwrites_only_its_quarantined_rows(spark, tmp_path):
    quarantine = Quarantine(Location(spark, str(tmp_path / "out")))
    for delivery in (1, 2, 3):
        write_export(tmp_path / "first", delivery, TRIPS, ["old"])
    write_export(tmp_path / "again", 2, TRIPS, ["", "new"])
    write_export(tmp_path / "again", 3, TRIPS, [event(1)])
    for dir_name in ("first", "again"):
        quarantine.store(read_exports(spark, str(tmp_path / dir_name), [TRIPS]))

    invalid_df = spark.table(f"{quarantine.database}.invalid")[
        "delivery", "line_number", "raw_text"
    ]
    assert_same_rows(invalid_df, [(1, 1, "old"), (2, 2, "new")])
    counts_df = quarantine.load_counts().drop("file_name")
    assert_same_rows(counts_df, [(1, 0, 0, 1, 0), (2, 0, 0, 1, 1), (3, 1, 0, 0, 0)])
    assert quarantine.refused_lines().isEmpty()
