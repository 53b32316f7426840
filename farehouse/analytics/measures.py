"""SQL aggregate expressions over the fact table, shared across reports.

Trip counts are distinct, even if a trip has several closing events. Sums and means are over rows.
"""

from farehouse.functions.decimals import LARGE_AMOUNT_TYPE, mean_sql, safe_divide_sql

IS_ENDED = "reason IS NOT NULL"
HAS_PRICE = "price IS NOT NULL AND NOT isnan(price)"
IS_ENDED_WITH_PRICE = f"{IS_ENDED} AND {HAS_PRICE}"

TRIP_COUNT = "count(DISTINCT trip_id) AS num_trips"
# Null if there are no fares.
REVENUE = "sum(price_eur) AS total_revenue_eur"
MEAN_PRICE = f"{mean_sql('price_eur')} AS avg_price_eur"
MEAN_TRIP_PRICE = f"{mean_sql('price_eur')} AS avg_trip_price_eur"
# Duration spans a trip's last two retained events; waiting time runs from the order to its start.
MEAN_TRIP_DURATION = (
    f"{mean_sql('effective_trip_duration_minutes')} AS avg_effective_trip_duration_min"
)
MEAN_WAITING_TIME = f"{mean_sql('waiting_time_minutes')} AS avg_waiting_time_min"
# Null if the total trip duration is zero.
REVENUE_PER_MINUTE = (
    safe_divide_sql(
        "sum(price_eur)", "sum(effective_trip_duration_minutes)", LARGE_AMOUNT_TYPE
    )
    + " AS revenue_per_minute_eur"
)
