"""Parse a trip's stops from JSON such as `[{"loc":[lat,lon]},{"loc":[lat,lon]}]`.

Nearly every trip has exactly this structure, which a regex matches much faster than a JSON parser
can parse it. Other inputs fall back to the parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions import strict_json
from farehouse.functions.strict_json import NUMBER, STRING_TAG

SIMPLE_STOP_PATTERN = rf'\{{"loc": ?\[{NUMBER}, ?{NUMBER}\]\}}'
_SIMPLE_ROUTE_PATTERN = rf"^\[{SIMPLE_STOP_PATTERN}, ?{SIMPLE_STOP_PATTERN}\]\z"
_NUMERIC_TOKEN_PATTERN = rf"^{STRING_TAG}?({NUMBER})\z"


def stop_count(stops: Column) -> Column:
    """Return the number of stops, or 0 if `stops` is null or not a JSON array."""
    return F.when(stops.rlike(_SIMPLE_ROUTE_PATTERN), 2).otherwise(
        strict_json.array_length(stops)
    )


def route_points(stops: Column) -> Column:
    """Return `[start_lat, start_lon, end_lat, end_lon]` for a route with two stops.

    Numbers and numeric strings are cast to double. Any other value yields null for that
    coordinate only.
    """

    def extract_coordinates(loc: Column) -> Column:
        coordinates = [
            F.regexp_extract(F.get(loc, i), _NUMERIC_TOKEN_PATTERN, 1) for i in (0, 1)
        ]
        return F.array(*coordinates)

    locs = F.transform(
        strict_json.parse_array(stops),
        lambda stop: strict_json.nested_array(stop, "loc"),
    )
    fast_path = F.split(F.translate(stops, '[]{}": loc', ""), ",")
    fallback = F.flatten(F.transform(locs, extract_coordinates))
    return (
        F.when(stops.rlike(_SIMPLE_ROUTE_PATTERN), fast_path)
        .otherwise(fallback)
        .try_cast("array<double>")
    )


def grid_cell(degrees: Column, scale: int) -> Column:
    """Round a coordinate's decimal representation half away from zero. Return null on overflow."""
    return degrees.try_cast(grid_type(scale))


def grid_type(scale: int) -> str:
    return f"decimal(18,{scale})"
