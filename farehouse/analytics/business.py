"""Revenue and price metrics: overall, by country and over time."""

from farehouse.analytics.measures import (
    IS_ENDED,
    HAS_PRICE,
    MEAN_TRIP_DURATION,
    MEAN_TRIP_PRICE,
    MEAN_WAITING_TIME,
    IS_ENDED_WITH_PRICE,
    REVENUE,
    REVENUE_PER_MINUTE,
    TRIP_COUNT,
)
from farehouse.analytics.views import View
from farehouse.functions.decimals import (
    AMOUNT_TYPE,
    LARGE_AMOUNT_TYPE,
    mean_sql,
    safe_divide_sql,
)

_TOTAL_EUR_SQL = f"CAST(sum(euros) AS {LARGE_AMOUNT_TYPE})"


@View
def trips_with_reason(fact: str) -> str:
    """Select the closing events from the fact table, with all columns."""
    return f"SELECT * FROM {fact} WHERE {IS_ENDED}"


@View
def business_overview(fact: str) -> str:
    """Compute the top-level KPIs in one row. Durations include trips that ended without a price.

    Pre-aggregates by trip to avoid the row expansion caused by multiple distinct counts.
    """
    total_duration_sql, total_waiting_sql = (
        f"CAST(sum({name}) AS decimal(30,6))" for name in ("ride", "waiting")
    )
    return f"""
        WITH trips AS (
            SELECT
                collect_set(user_country) AS countries,
                struct(
                    bool_or({HAS_PRICE}) AS priced,
                    sum(price_eur) AS euros,
                    count(price_eur) AS fares,
                    sum(effective_trip_duration_minutes) AS ride,
                    count(effective_trip_duration_minutes) AS rides,
                    sum(waiting_time_minutes) AS waiting,
                    count(waiting_time_minutes) AS waits
                ) AS figures
            FROM {fact} WHERE {IS_ENDED} GROUP BY trip_id
        ),
        by_country AS (
            SELECT country, if(place > 0, NULL, figures) AS once
            FROM trips LATERAL VIEW OUTER posexplode(countries) AS place, country
        )
        SELECT
            count(priced) AS total_trips,
            count_if(priced) AS valid_trips,
            {_TOTAL_EUR_SQL} AS total_revenue_eur,
            {safe_divide_sql(_TOTAL_EUR_SQL, "sum(fares)")} AS avg_trip_price_eur,
            {safe_divide_sql(total_duration_sql, "sum(rides)")} AS avg_effective_trip_duration_min,
            {safe_divide_sql(total_waiting_sql, "sum(waits)")} AS avg_waiting_time_min,
            {safe_divide_sql(_TOTAL_EUR_SQL, total_duration_sql, LARGE_AMOUNT_TYPE)} AS revenue_per_minute_eur,
            count(DISTINCT country) AS num_countries
        FROM (SELECT country, once.* FROM by_country)
    """


@View
def revenue_by_country(fact: str) -> str:
    """Aggregate trips, revenue and revenue per minute by user country."""
    return f"""
        SELECT
            user_country, {TRIP_COUNT}, {REVENUE}, {MEAN_TRIP_PRICE}, {MEAN_TRIP_DURATION}, {REVENUE_PER_MINUTE}
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY user_country
    """


@View
def revenue_over_time(fact: str) -> str:
    """Aggregate trips and revenue overall (depth 0) and by local year (1), month (2) and day (3).

    `aggregation_level` is the finest non-null date grain of a row, so trips without a start date
    are labelled 'total' at every depth.

    A rollup with a distinct count would shuffle every trip once per depth. Instead, each trip is
    attributed to its first day within a period, so all depths can be summed from daily aggregates.
    """
    period_counts_sql = ", ".join(
        f"count_if(earlier IS NULL OR NOT {period_template % 'start_day'} <=> {period_template % 'earlier.day'})"
        for period_template in ("trunc(%s, 'year')", "trunc(%s, 'month')", "%s")
    )
    return f"""
        WITH trip_days AS (
            SELECT
                start_day, sum(price_eur) AS euros, count(price_eur) AS fares,
                lag(struct(start_day AS day))
                    OVER (PARTITION BY trip_id ORDER BY start_day) AS earlier
            FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY trip_id, start_day
        ),
        days AS (
            SELECT
                start_day, sum(euros) AS euros, sum(fares) AS fares,
                array(count_if(earlier IS NULL), {period_counts_sql}) AS trips_by_depth
            FROM trip_days GROUP BY start_day
        ),
        periods AS (
            SELECT
                depth, trips, euros, fares,
                if(depth > 0, trunc(start_day, 'year'), NULL) AS trip_year,
                if(depth > 1, trunc(start_day, 'month'), NULL) AS trip_month,
                if(depth > 2, start_day, NULL) AS trip_date
            FROM days LATERAL VIEW posexplode(trips_by_depth) AS depth, trips
            UNION ALL
            SELECT 0, 0, NULL, NULL, NULL, NULL, NULL
        )
        SELECT
            depth, trip_year, trip_month, trip_date,
            sum(trips) AS num_trips,
            {_TOTAL_EUR_SQL} AS total_revenue_eur,
            {safe_divide_sql(_TOTAL_EUR_SQL, "sum(fares)")} AS avg_trip_price_eur,
            CASE
                WHEN trip_date IS NOT NULL THEN 'daily'
                WHEN trip_month IS NOT NULL THEN 'monthly'
                WHEN trip_year IS NOT NULL THEN 'yearly'
                ELSE 'total'
            END AS aggregation_level
        FROM periods GROUP BY depth, trip_year, trip_month, trip_date
    """


@View
def price_distribution(fact: str) -> str:
    """Compute priced and free trip counts and summary statistics of positive fares by country.

    Counts use flags pre-aggregated per trip. For the median, fare frequencies are grouped into
    log-scale bins and only the middle bins are sorted. The standard deviation is first rounded to
    nine decimal places, because floating-point error could round an exact half the wrong way.
    """
    return f"""
        WITH trips AS (
            SELECT
                user_country, bool_or({HAS_PRICE}) AS priced,
                bool_or(price_eur = 0) AS free, bool_or(price_eur > 0) AS paid
            FROM {fact} WHERE {IS_ENDED} GROUP BY user_country, trip_id
        ),
        counts AS (
            SELECT
                user_country, count(*) AS total_trips, count_if(priced) AS trips_with_price,
                count_if(free) AS trips_with_price_zero, count_if(paid) AS trips_with_price_positive
            FROM trips GROUP BY user_country
        ),
        fares AS (
            SELECT user_country, price_eur AS fare FROM {fact} WHERE {IS_ENDED} AND price_eur > 0
        ),
        spread AS (
            SELECT
                user_country, {mean_sql("fare")} AS avg_price_eur,
                min(fare) AS min_price_eur, max(fare) AS max_price_eur,
                try_cast(round(stddev_samp(fare), 9) AS {AMOUNT_TYPE}) AS stddev_price_eur
            FROM fares GROUP BY user_country
        ),
        amounts AS (
            SELECT user_country, floor(1024 * log2(fare)) AS bin, fare, count(*) AS times
            FROM fares GROUP BY user_country, fare
        ),
        bins AS (
            SELECT
                user_country AS country, bin AS middle_bin, sum(times) AS inside,
                sum(sum(times)) OVER (PARTITION BY user_country ORDER BY bin) - sum(times) AS lower,
                sum(sum(times)) OVER (PARTITION BY user_country) AS in_all
            FROM amounts GROUP BY user_country, bin
        ),
        ranked AS (
            SELECT
                user_country, fare, in_all,
                lower + sum(times) OVER (PARTITION BY user_country, bin ORDER BY fare) AS so_far
            FROM amounts JOIN bins ON user_country <=> country AND bin = middle_bin
            WHERE in_all BETWEEN 2 * lower AND 2 * (lower + inside)
        ),
        middles AS (
            SELECT
                user_country,
                min(fare) FILTER (WHERE 2 * so_far >= in_all) AS below,
                min(fare) FILTER (WHERE 2 * so_far > in_all) AS above
            FROM ranked GROUP BY user_country
        )
        SELECT
            counts.*, avg_price_eur, min_price_eur, max_price_eur,
            CAST((below + above) / 2 AS {AMOUNT_TYPE}) AS median_price_eur, stddev_price_eur
        FROM counts
        LEFT JOIN spread ON counts.user_country <=> spread.user_country
        LEFT JOIN middles ON counts.user_country <=> middles.user_country
    """


@View
def country_summary(fact: str, users: str, drivers: str) -> str:
    """Aggregate users, drivers, trips, revenue and durations for each country with a priced trip.

    Users are counted in every country found in their dimension versions. Drivers have no country
    column, so their state is used as the join key and only matches if it is a country code.
    """
    return f"""
        WITH figures AS (
            SELECT
                user_country AS country,
                {TRIP_COUNT}, {REVENUE}, {MEAN_TRIP_PRICE}, {MEAN_TRIP_DURATION}, {MEAN_WAITING_TIME}
            FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY user_country
        ),
        riding AS (
            SELECT locale_country AS country, count(DISTINCT user_id) AS heads
            FROM {users} GROUP BY locale_country
        ),
        driving AS (
            SELECT state AS country, count(DISTINCT driver_id) AS heads
            FROM {drivers} GROUP BY state
        )
        SELECT
            country,
            coalesce(riding.heads, 0) AS num_users,
            coalesce(driving.heads, 0) AS num_drivers,
            figures.* EXCEPT (country)
        FROM figures LEFT JOIN riding USING (country) LEFT JOIN driving USING (country)
    """
