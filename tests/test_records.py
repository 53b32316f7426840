import json
import random

import pytest

from farehouse.entities import CARS, ENTITIES, TRIPS
from farehouse.sources import records
from farehouse.sources.received import LINE_SCHEMA
from tests import by_hand
from tests.compare import assert_same_rows
from tests.rows import make_df

# All input lines in this module are synthetic, and most are deliberately malformed.
KEY = '"id":"t1","updated_at":"2024-02-27 03:15:31.79 UTC"'
TRIP = f'{{{KEY},"user":"u\\"1","price":-12.5e1,"stops":[{{"loc":[1,2]}},{{"loc":[3.25,4]}}]}}'
CAR = '{"_id":"c1","licensed":true,"updated_at":"2024-02-29 23:59:59","product_ids":["~p",null]}'
PLAIN_TRIP = TRIP.replace('u\\"1', "u1").replace('"price"', '"car":null,"price"')
PLAIN_CAR = CAR.replace("02-29", "01-31").replace(",null", ', "q"')

EDGE_CASE_MEMBERS = [
    '"price":NaN',
    '"price":-Infinity',
    '"price":+Infinity',
    '"price":-INF',
    '"price":1e999',
    '"price":"12"',
    '"price":"NaN"',
    '"price":true',
    '"price":012',
    '"price":"n/a","price":3',
    '"id":null',
    '"id":"again","car":"c1","car":null',
    '"reason":"null","car":"$1 ñ 🚗"',
    '"stops":["a",]',
    '"stops":["a", ]',
    '"Price":1',
    '"licensed":true',
    '"user_id":"u1"',
    '"":null',
    '"\\u0070rice":7',
    '"reason":"+INF and -INF, \\u00e9 \\ud83d\\ude97 \\\\"',
    '"reason":"tab\there"',
    '"reason":"\\x"',
    '"reason":12',
    '"reason":NaN',
    '"reason":"~","car":""',
    '"reason":"]}}]}"',
    '"stops":"[1,2]"',
    '"stops":0',
    '"stops":NaN',
    '"stops":[NaN,"NaN","~",{"a":1,"a":2}]',
    '"stops":{"from":[]}',
    '"stops":[{"access":{"gates":["b"]}}]',
    '"stops":[{"loc":[1,2]}}]',
    '"reason":"]}}]}","stops":[{"loc":[1,2]}}]',
    '"start_at":"2024-02-30 10:00:00 UTC"',
    '"start_at":"2024-02-03 24:00:00"',
    '"start_at":"2024-02-03 23:59:60"',
    '"start_at":"0000-01-01 00:00:00"',
    '"start_at":"2024-02-03T10:00:00"',
    '"start_at":"2024-02-03 10:00:00.1234567"',
    '"start_at":"2024-02-03 10:00:00\\n"',
    '"start_at":"2024-03-10 02:30:00.000001"',
    '"start_at":1709100000,"debug":1',
    "",
]
EDGE_CASE_LINES = [
    *(f"{{{KEY},{members}}}" for members in EDGE_CASE_MEMBERS),
    *(
        f'{{{KEY},"start_at":"{year}-{month:02}-{day:02} 00:00:00"}}'
        for year in (2023, 2024)
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ),
    *[
        "",
        " \t",
        "\u3000\xa0",
        "null",
        "{}",
        "12",
        '"text"',
        f"[{TRIP}]",
        f"\u2003{TRIP}\x85",
    ],
    *[
        TRIP + suffix
        for suffix in (TRIP, f",{TRIP}", " junk", "]}", ',{"end":"end"}]}', '],"x":[1')
    ],
    *["\x1c\x1d", f"\x1e{TRIP}\x1f"],
    TRIP.replace('"', "'"),
]


def generate_mutations(line: str, count: int) -> list[str]:
    rng = random.Random(len(line))
    tokens = [*'{}[]",:\\ 0-.e~', "", "", "null", "NaN", "]}}]}"]

    def mutate(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(tokens)
            + text[offset + rng.choice([0, 0, 1, 1, 5]) :]
        )

    return [mutate(mutate(line)) if i % 3 == 0 else mutate(line) for i in range(count)]


def make_lines(spark, file_name: str, texts: list[str]):
    return make_df(
        spark, LINE_SCHEMA, [(1, file_name, i, text) for i, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("entity", "texts"),
    [
        (
            TRIPS,
            EDGE_CASE_LINES
            + generate_mutations(TRIP, 4000)
            + generate_mutations(PLAIN_TRIP, 6000),
        ),
        (CARS, generate_mutations(CAR, 2000) + generate_mutations(PLAIN_CAR, 4000)),
    ],
    ids=["trips", "cars"],
)
def test_validation_and_type_conversion_match_strict_json_parser(spark, entity, texts):
    df = records.validate_files(make_lines(spark, entity.file_name, texts), ENTITIES)
    validation_results = {
        row.line_number: (row.status, row.cause) for row in df.collect()
    }
    accepted = {
        row.line_number: row for row in records.accepted_records(df, entity).collect()
    }
    json_columns = {"stops", "product_ids"}

    for line_number, text in enumerate(texts):
        status, members = by_hand.parse_line(text)
        cause = None if members is None else by_hand.rejection_cause(members, entity)
        assert validation_results[line_number] == (status, cause), text
        assert (line_number in accepted) == (
            members is not None and cause is None
        ), text
        if row := accepted.get(line_number):
            values = [
                (
                    json.dumps(json.loads(row[column]))
                    if column in json_columns
                    else row[column]
                )
                for column in entity.columns
            ]
            assert_same_rows(
                [values], [by_hand.to_typed_record(members, entity).values()]
            )


def test_load_counts_reconcile_with_input_lines(spark):
    corrupt = TRIP.replace("]}]}", "]}}]}")
    parsed = records.parse_lines(
        make_lines(spark, "any.json", [TRIP, TRIP, corrupt, "", "{", "{}"])
    )
    assert_same_rows(records.load_counts(parsed), [(1, "any.json", 4, 1, 1, 1)])


def test_invalid_line_is_kept_unrepaired_stripped_and_truncated_by_code_point(spark):
    text = "]}}]}" + "🚗" * 600
    parsed = records.parse_lines(make_lines(spark, "trip.json", ["", f"  {text}\t"]))
    assert_same_rows(records.invalid_lines(parsed), [(1, "trip.json", 1, text[:500])])


def test_long_line_is_parsed_without_truncation(spark):
    reason = '\\"é' * 100_000
    lines = make_lines(
        spark, "trip.json", [f'{{{KEY},"reason":"{reason}+I"}}', f'{{"a":"{reason}']
    )
    (record,) = records.accepted_records(
        records.validate_files(lines, [TRIPS]), TRIPS
    ).collect()
    assert record.reason == '"é' * 100_000 + "+I"


def test_large_array_is_parsed_without_truncation(spark):
    stops = "[" + ",".join(['{"loc":[1,2]}'] * 50_000) + "]"
    lines = make_lines(spark, "trip.json", [f'{{{KEY},"stops":{stops}}}'])
    df = records.validate_files(lines, [TRIPS])
    assert records.accepted_records(df, TRIPS).first().stops == stops


def test_unrecognized_file_names_are_ignored(spark):
    assert records.validate_files(
        make_lines(spark, "notes.json", [TRIP]), ENTITIES
    ).isEmpty()


def test_accepted_records_with_nulls_preserves_missing_values(spark):
    texts = [f"{{{KEY}}}", f'{{{KEY},"stops":NaN}}', f'{{{KEY},"stops":"none"}}']
    df = records.validate_files(make_lines(spark, "trip.json", texts), [TRIPS])
    accepted = records.accepted_records_with_nulls(df, TRIPS).select(
        "line_number", "stops", "price"
    )
    assert_same_rows(accepted, [(0, None, None), (1, None, None), (2, "[]", None)])
