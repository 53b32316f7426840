import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from farehouse.functions import decimals, locales, markets, stops, times
from tests.rows import NAN, NOON, make_df

DECIMAL_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), context=DECIMAL_CONTEXT)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a helper that applies a column function to each case, with ANSI mode on or off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(function, types: list[str], cases) -> list:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(
            spark, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types)), rows
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return apply


@pytest.mark.parametrize("as_text", [False, True])
def test_safe_divide_rounds_half_up_without_double_rounding(evaluate, as_text):
    randint = random.Random(1).randint
    cases = [(Decimal("0.01"), Decimal(2)), (Decimal("-0.01"), Decimal(2))]
    cases += [
        (Decimal("49999999.99"), Decimal(10**10)),
        (Decimal(10**16), Decimal("0.000003")),
    ]
    cases += [
        (
            Decimal(randint(-(10**9), 10**9)) / 100,
            Decimal(randint(-(10**9), 10**9)) / 10**6,
        )
        for _ in range(200)
    ]
    sql_expr = F.expr(decimals.safe_divide_sql("c0", "c1", decimals.LARGE_AMOUNT_TYPE))
    quotients = evaluate(
        lambda a, b: (
            sql_expr
            if as_text
            else decimals.safe_divide(a, b, decimals.LARGE_AMOUNT_TYPE)
        ),
        ["decimal(28,2)", "decimal(30,6)"],
        [*cases, (Decimal(1), Decimal(0)), (None, Decimal(1))],
    )
    assert quotients == [
        *(round_to_cents(DECIMAL_CONTEXT.divide(a, b)) for a, b in cases),
        None,
        None,
    ]


def test_to_euros_uses_shortest_decimal_representation_of_price(evaluate):
    rng = random.Random(2)
    prices = [
        0.0,
        0.5,
        -0.5,
        0.49999999999999994,
        100.5,
        1e-300,
        2.82879384806159e17,
        1e18,
        1e300,
    ]
    prices += [rng.uniform(-1, 1) * 10 ** rng.randint(0, 22) for _ in range(100)]
    cases = [
        (price, country)
        for price in prices
        for country in [*markets.MARKETS, "es", None]
    ]

    def expected_euros(price: float, country: str | None) -> Decimal | None:
        _, rate = markets.MARKETS.get(country, (0, "1"))
        euros = round_to_cents(
            DECIMAL_CONTEXT.multiply(Decimal(repr(price)), Decimal(rate) / 100)
        )
        return euros if abs(euros) < 10**16 else None

    converted = evaluate(
        lambda price, country: markets.to_euros(price, markets.exchange_rate(country)),
        ["double", "string"],
        [*cases, (None, "ES"), (NAN, "ES"), (float("-inf"), "ES")],
    )
    assert converted == [*(expected_euros(*case) for case in cases), None, None, None]


def test_utc_offset_defaults_to_zero_for_unknown_countries(evaluate):
    cases = {"AR": -3, "MX": -6, "ES": 1, "ES ": 0, "PT": 0, "": 0, None: 0}
    assert evaluate(markets.utc_offset_hours, ["string"], cases) == list(cases.values())


def test_minutes_between_is_exact_and_ignores_dst(evaluate):
    cases = {
        (NOON, NOON + timedelta(microseconds=29)): Decimal(0),
        (NOON, NOON + timedelta(microseconds=30)): Decimal("0.000001"),
        (NOON, NOON - timedelta(microseconds=30)): Decimal("-0.000001"),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30)): Decimal(60),
        (datetime(1, 1, 1), datetime(9999, 1, 1)): Decimal(5_258_439_360),
        (None, NOON): None,
    }
    assert evaluate(times.minutes_between, ["timestamp_ntz"] * 2, cases) == list(
        cases.values()
    )


def test_hour_start_truncates_timestamp_in_dst_gap(evaluate):
    gap_start = datetime(2024, 3, 10, 2)
    starts = evaluate(
        times.hour_start, ["timestamp_ntz"], [gap_start + timedelta(minutes=59)]
    )
    assert starts == [gap_start]


def test_whole_years(evaluate):
    as_of = datetime(2025, 2, 28)
    cases = {
        datetime(2020, 2, 29): 4,
        datetime(2020, 2, 28): 5,
        datetime(2020, 2, 28, 0, 0, 0, 1): 4,
        datetime(2026, 2, 27): 0,
        datetime(2027, 3, 1): -2,
        None: None,
    }
    years_expr = F.expr(times.whole_years_sql("c0", "c1"))
    years = evaluate(
        lambda *_: years_expr, ["timestamp_ntz"] * 2, [(c, as_of) for c in cases]
    )
    assert years == list(cases.values())


def test_weekday_names(evaluate):
    name_expr = F.expr(times.weekday_name_sql("c0"))
    assert evaluate(lambda _: name_expr, ["int"], [1, 7, None]) == [
        "Monday",
        "Sunday",
        None,
    ]


def test_extracts_language_and_country_from_locale(evaluate):
    cases = ["es-AR", "es", "ca-ES-x-sud", " es-es ", "", None]
    languages = ["es", "es", "ca", " es", "", None]
    assert evaluate(locales.locale_language, ["string"], cases) == languages
    assert evaluate(locales.locale_country, ["string"], cases) == [
        "AR",
        "",
        "ES",
        "es ",
        "",
        None,
    ]


def test_stop_count_is_zero_unless_input_is_a_valid_json_array(evaluate):
    cases = {
        '[{"loc":[1,2]},{"loc":[3,4]}]': 2,
        ' [null, "a,b", [1, 2], NaN] ': 4,
        "[]": 0,
        '{"a":1,"b":2}': 0,
        '"[1,2]"': 0,
        "[1,2] and more": 0,
        "['a','b']": 0,
        "[1,2": 0,
        "": 0,
        None: 0,
    }
    assert evaluate(stops.stop_count, ["string"], cases) == list(cases.values())


def test_route_points_nulls_only_invalid_coordinates(evaluate):
    cases = {
        '[{"loc":[1.5,-2]},{"loc":[3e1,0]}]': [1.5, -2, 30, 0],
        '[{"loc": [1.5, -2]}, {"loc": [3, 400]}]': [1.5, -2, 3, 400],
        '[{"loc":["1.5"," 2"]},{"note":"loc","loc":[3,4,5]}]': [1.5, None, 3, 4],
        '[{"loc":[true,"NaN"]},{"loc":[[1],0.00001]}]': [None, None, None, 0.00001],
        '[null,{"loc":[3]}]': [None, None, 3, None],
        '[7,{"loc":"[3,4]"}]': [None] * 4,
        '["{\\"loc\\":[1,2]}",[{"loc":[3,4]}]]': [None] * 4,
        '[{"loc":{"0":1}},{"loc":[0,0],"loc":[3,4]}]': [None, None, 3, 4],
    }
    assert evaluate(stops.route_points, ["string"], cases) == list(cases.values())


def test_grid_cell_rounds_decimal_representation_of_coordinate(evaluate):
    cells = evaluate(
        lambda x: stops.grid_cell(x, 2), ["double"], [1.005, -1.005, 1e30, None]
    )
    assert cells == [Decimal("1.01"), Decimal("-1.01"), None, None]
