"""Registry of analytics views, report sections and dashboard tables."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from farehouse.analytics import business, dashboard, demand, geography, operations


def build_view_definitions(
    fact: str, users: str, drivers: str, cars: str, as_of: datetime | None
) -> dict[str, str]:
    """Return the SQL for each analytics view over the given tables, keyed by view name."""
    return {
        "trips_with_reason": business.trips_with_reason.sql(fact),
        "business_overview": business.business_overview.sql(fact),
        "revenue_by_country": business.revenue_by_country.sql(fact),
        "revenue_over_time": business.revenue_over_time.sql(fact),
        "price_distribution": business.price_distribution.sql(fact),
        "country_summary": business.country_summary.sql(fact, users, drivers),
        "driver_performance": operations.driver_performance.sql(fact),
        "driver_changes_summary": operations.driver_changes_summary.sql(fact),
        "car_type_performance": operations.car_type_performance.sql(fact),
        "trip_completion_stats": operations.trip_completion_stats.sql(fact),
        "effective_duration_distribution": operations.effective_duration_distribution.sql(
            fact
        ),
        "user_behavior": demand.user_behavior.sql(fact),
        "user_distribution": demand.user_distribution.sql(fact, users),
        "trips_by_hour": demand.trips_by_hour.sql(fact),
        "trips_by_weekday": demand.trips_by_weekday.sql(fact),
        "tenure_distribution": demand.tenure_distribution.sql(
            users, drivers, cars, as_of
        ),
        "top_routes_by_country": geography.top_routes_by_country.sql(fact),
        "hotspots_start": geography.hotspots.sql(fact, "start"),
        "hotspots_end": geography.hotspots.sql(fact, "end"),
    }


class Report(NamedTuple):
    """A business report section backed by a view. Nulls sort as the highest values."""

    theme: str
    view: str
    sort_by: tuple[str, ...] = ()
    descending: bool = False


REPORTS = (
    Report("business", "business_overview"),
    Report("business", "revenue_by_country", ("total_revenue_eur",), descending=True),
    Report("business", "revenue_over_time", ("trip_year", "trip_month", "trip_date")),
    Report("operations", "driver_performance", ("total_revenue_eur",), descending=True),
    Report("operations", "driver_changes_summary"),
    Report(
        "operations", "car_type_performance", ("total_revenue_eur",), descending=True
    ),
    Report("demand", "user_behavior", ("total_spent_eur",), descending=True),
    Report("demand", "user_distribution", ("num_users",), descending=True),
    Report("time", "trips_by_hour", ("start_hour",)),
    Report("time", "trips_by_weekday", ("weekday_number",)),
    Report("geography", "top_routes_by_country", ("user_country", "route_rank")),
    Report("geography", "hotspots_start", ("num_trips",), descending=True),
    Report("geography", "hotspots_end", ("num_trips",), descending=True),
    Report("economics", "price_distribution", ("total_trips",), descending=True),
    Report("quality", "trip_completion_stats", ("num_trips",), descending=True),
    Report(
        "quality", "effective_duration_distribution", ("num_trips",), descending=True
    ),
    Report("entities", "country_summary"),
    Report("entities", "tenure_distribution", ("entity_type", "years_registered")),
)


class DashboardTable(NamedTuple):
    """A dashboard table: `build` applied to the `inputs` views, or the view `name` by default."""

    section: str
    name: str
    build: Callable[..., DataFrame] | None = None
    inputs: tuple[str, ...] = ("trips_with_reason",)


_DRIVER_PERFORMANCE_INPUTS = ("driver_performance",)

DASHBOARD_TABLES = (
    DashboardTable("business", "business_overview"),
    DashboardTable("business", "revenue_by_country"),
    DashboardTable("business", "daily_revenue", dashboard.daily_revenue),
    DashboardTable(
        "operations", "top_drivers", dashboard.top_drivers, _DRIVER_PERFORMANCE_INPUTS
    ),
    DashboardTable(
        "operations",
        "trips_per_driver_histogram",
        dashboard.trips_per_driver_histogram,
        _DRIVER_PERFORMANCE_INPUTS,
    ),
    DashboardTable("operations", "driver_changes_summary"),
    DashboardTable("demand", "user_distribution"),
    DashboardTable("time", "demand_intensity", dashboard.demand_intensity),
    DashboardTable(
        "time", "waiting_by_hour_boxplot", dashboard.waiting_by_hour_boxplot
    ),
    DashboardTable("time", "reservations_by_hour", dashboard.reservations_by_hour),
    DashboardTable("time", "effective_duration_distribution"),
    DashboardTable(
        "geography", "route_lines", dashboard.route_lines, ("top_routes_by_country",)
    ),
    DashboardTable("geography", "hotspot_map_points", dashboard.hotspot_map_points),
    DashboardTable(
        "geography",
        "map_centers",
        dashboard.map_centers,
        ("hotspots_start", "top_routes_by_country"),
    ),
    DashboardTable("economics", "price_distribution"),
    DashboardTable("economics", "price_boxplots", dashboard.price_boxplots),
)
# Aggregates that are precomputed once because multiple dashboard tables read them.
SHARED_DASHBOARD_VIEWS = ("driver_performance", "top_routes_by_country")
