"""UTC offsets and euro conversion for the countries where the business operates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.decimals import AMOUNT_TYPE

# Country -> (fixed UTC offset in hours, ignoring DST; euros per unit of local currency).
MARKETS = {
    "AR": (-3, "0.001"),
    "CO": (-5, "0.00023"),
    "MX": (-6, "0.051"),
    "CL": (-4, "0.001"),
    "PE": (-5, "0.25"),
    "EC": (-5, "0.93"),
    "ES": (1, "1"),
}
RATE_TYPE = "decimal(6,5)"

# A double has at most 17 significant digits. Below this limit, a scale of 16 keeps every digit that
# can affect a cent; at or above it, a scale of 2 does. Either type multiplied by a rate fits the
# maximum decimal precision of 38.
_ORDINARY_PRICE_LIMIT = 1e15


def utc_offset_hours(country: Column) -> Column:
    """Return the UTC offset in hours, or 0 for an unlisted or null country."""
    offsets = [F.lit(offset) for offset, _ in MARKETS.values()]
    return _lookup_by_country(country, offsets, default=F.lit(0))


def exchange_rate(country: Column) -> Column:
    """Return euros per unit of local currency, or 1 for an unlisted or null country."""
    rates = [F.lit(rate).cast(RATE_TYPE) for _, rate in MARKETS.values()]
    return _lookup_by_country(country, rates, default=F.lit(1).cast(RATE_TYPE))


def to_euros(price: Column, rate: Column) -> Column:
    """Convert a double in hundredths of the local currency to euros, rounding only once.

    Returns null if the price is not finite or the amount overflows.
    """
    cents = F.when(
        F.abs(price) < _ORDINARY_PRICE_LIMIT,
        (price.try_cast("decimal(31,16)") * rate).try_cast("decimal(18,0)"),
    ).when(
        F.abs(price) < float("inf"),
        (_to_shortest_string(price).try_cast("decimal(31,2)") * rate).try_cast(
            "decimal(18,0)"
        ),
    )
    return (cents * F.expr("0.01")).try_cast(AMOUNT_TYPE)


def _to_shortest_string(value: Column) -> Column:
    """Format `value` with the fewest digits that round-trip. Casts may emit more before Java 19."""
    candidates = [
        F.format_string(f"%.{precision}e", value) for precision in (14, 15, 16)
    ]
    return F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )


def _lookup_by_country(
    country: Column, values: list[Column], default: Column
) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(MARKETS)), F.array(*values))
    return F.coalesce(F.try_element_at(lookup_map, country), default)
