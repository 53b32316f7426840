"""Views of user activity, demand by time, and user, driver and car tenure."""

from datetime import datetime

from farehouse.analytics.measures import (
    MEAN_PRICE,
    MEAN_TRIP_DURATION,
    MEAN_WAITING_TIME,
    IS_ENDED_WITH_PRICE,
    REVENUE,
    TRIP_COUNT,
)
from farehouse.analytics.views import View
from farehouse.functions.decimals import LARGE_AMOUNT_TYPE, mean_sql, safe_divide_sql
from farehouse.functions.times import weekday_name_sql, whole_years_sql

_DEMAND_MEASURES = (
    f"{TRIP_COUNT}, {MEAN_PRICE}, {MEAN_TRIP_DURATION}, {MEAN_WAITING_TIME}"
)


@View
def user_behavior(fact: str) -> str:
    """Aggregate trips, spending, and first and last activity by user and user country."""
    return f"""
        SELECT
            user_id, user_country,
            count(DISTINCT trip_id) AS total_trips,
            sum(price_eur) AS total_spent_eur,
            {mean_sql("price_eur")} AS avg_spent_per_trip_eur,
            min(created_at) AS first_trip_date,
            max(updated_at) AS last_trip_date
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY user_id, user_country
    """


@View
def user_distribution(fact: str, users: str) -> str:
    """Compute user counts and mean trips and spending by country, including users with no trips.

    A user and all their trips are counted in every country found in their dimension versions, and
    their spending is counted once per version. Both sides are pre-aggregated before the join, so
    this weighting needs no fan-out per version.
    """
    total_spent_sql = f"CAST(sum(total_revenue_eur * versions) AS {LARGE_AMOUNT_TYPE})"
    return f"""
        WITH residences AS (
            SELECT user_id, locale_country, count(*) AS versions
            FROM {users} GROUP BY user_id, locale_country
        ),
        activity AS (SELECT user_id, {TRIP_COUNT}, {REVENUE} FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY user_id)
        SELECT
            locale_country,
            count(*) AS num_users,
            {mean_sql("coalesce(num_trips, 0)")} AS avg_trips_per_user,
            {safe_divide_sql(total_spent_sql, "count(total_revenue_eur)", LARGE_AMOUNT_TYPE)}
                AS avg_spent_per_user_eur
        FROM residences LEFT JOIN activity USING (user_id) GROUP BY locale_country
    """


@View
def trips_by_hour(fact: str) -> str:
    """Aggregate demand, price, trip duration and waiting time by local start hour."""
    return f"SELECT start_hour, {_DEMAND_MEASURES} FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY start_hour"


@View
def trips_by_weekday(fact: str) -> str:
    """Aggregate demand, price, trip duration and waiting time by local start weekday."""
    return f"""
        SELECT {weekday_name_sql("week_day")} AS weekday, week_day AS weekday_number, {_DEMAND_MEASURES}
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY week_day
    """


@View
def tenure_distribution(
    users: str, drivers: str, cars: str, as_of: datetime | None = None
) -> str:
    """Count versions (not ids) by whole years of tenure at `as_of` (default: start of today)."""
    as_of_sql = f"'{as_of.isoformat()}'" if as_of else "current_date()"
    tenure_years_sql = whole_years_sql(
        "created_at", f"CAST({as_of_sql} AS timestamp_ntz)"
    )
    return f"""
        SELECT entity_type, {tenure_years_sql} AS years_registered, count(*) AS num_entities
        FROM (
            SELECT 'user' AS entity_type, created_at FROM {users}
            UNION ALL SELECT 'driver', created_at FROM {drivers}
            UNION ALL SELECT 'car', created_at FROM {cars}
        )
        GROUP BY entity_type, years_registered
    """
