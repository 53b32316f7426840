"""Business rules for interpreting trip event fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder driver and car ID used while a trip is unassigned.
PLACEHOLDER_ID = "AAAAAAAAAAAAAAAAAAAAAA=="
# Closing reason for a trip that reached its destination.
DROP_OFF = "drop_off"
# Trips with a wait time above this threshold are treated as advance reservations.
RESERVATION_MINUTES = 60


def closing_reason() -> Column:
    """Return the trimmed closing reason, or null if it is blank."""
    trimmed = F.trim("reason")
    return F.when(trimmed != "", trimmed)


def has_reason() -> Column:
    """Check whether the event has a non-blank closing reason. Never returns null."""
    return F.col("reason").isNotNull() & (F.trim("reason") != "")


def has_price() -> Column:
    """Check whether the fare is known (sources send null or NaN until then). Never returns null."""
    return F.col("price").isNotNull() & ~F.isnan("price")


def is_unassigned(driver_id: Column) -> Column:
    """Check whether the trip has no assigned driver. Never returns null."""
    return driver_id.isNull() | (driver_id == PLACEHOLDER_ID)
