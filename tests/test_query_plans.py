"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.analytics import business
from farehouse.analytics import queries as analytics
from farehouse.entities import DRIVERS, TRIPS
from farehouse.models import queries as models
from farehouse.models.dimensions import build_dimension
from farehouse.models.fact import join_dimension_as_of
from farehouse.models.trips import stage_trips
from farehouse.operators.skew import HOT_KEY_SETTING, KeyFrequencies
from farehouse.plans import queries as jobs
from farehouse.plans.layers import append_unseen, find_new_raw_records
from farehouse.sources import queries as sources
from farehouse.storage.scratch import materialize
from tests.rows import event, received, version, make_warehouse


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        models.staging_trips,
        models.trip_durations,
        models.driver_assignment_spells,
        models.dim_cars,
    ],
)
def test_deduplication_and_all_windows_share_one_shuffle_and_sort(
    spark, folder, plan_of, query
):
    plan = plan_of(query(spark, folder))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_report_prunes_columns_and_pushes_down_filters(spark, folder, plan_of):
    events_plan = plan_of(analytics.revenue_by_country(spark, folder), "formatted")
    assert "email" not in events_plan and "driver_versions" not in events_plan

    fact_df = materialize(models.trip_fact(spark, folder))
    fact_plan = plan_of(business.revenue_by_country(fact_df), "formatted")
    assert re.search(
        r"PushedFilters: \[IsNotNull\(reason\), IsNotNull\(price\)", fact_plan
    )
    assert "start_lat" not in fact_plan


def test_stops_are_shuffled_only_by_route_queries(spark, folder, plan_of):
    def shuffles_stops(query) -> bool:
        plan = plan_of(query(spark, folder), "formatted")
        return bool(re.search(r"\) Exchange\nInput.*\bstops#", plan))

    assert shuffles_stops(analytics.hotspots_start)
    assert not shuffles_stops(analytics.business_overview)


@pytest.mark.parametrize(
    "query", [analytics.business_overview, analytics.price_distribution]
)
def test_multiple_trip_counts_avoid_expand_operator(spark, folder, plan_of, query):
    assert "Expand" not in plan_of(query(spark, folder))


def test_hot_key_detection_scans_trips_once(spark, folder, monkeypatch):
    calls, init = [], KeyFrequencies.__init__
    monkeypatch.setattr(
        KeyFrequencies, "__init__", lambda *args: calls.append(args) or init(*args)
    )
    analytics.trips_with_reason(spark, folder)
    trip_scan_keys = [keys for _, df, keys in calls if "trip_id" in df.columns]
    assert trip_scan_keys == [[["trip_id"], ["driver_id"], ["car_id"], ["user_id"]]]


def test_merge_prunes_partitions_to_incoming_dates(spark, tmp_path, plan_of):
    raw = make_warehouse(spark, tmp_path).raw(TRIPS)
    append_unseen(
        raw, TRIPS, received(spark, TRIPS, [event(0), event(5000)]), ["load_seq"]
    )
    new_records = find_new_raw_records(
        raw, TRIPS, received(spark, TRIPS, [event(1)]), ["load_seq"]
    )
    plan = plan_of(new_records, "formatted")
    assert re.search(r"PartitionFilters: .*updated_day#\d+ = 2024-01-10", plan)


def test_top_routes_applies_rank_limit_before_shuffle(spark, folder, plan_of):
    plan = plan_of(analytics.top_routes_by_country(spark, folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_filters_do_not_duplicate_json_parsing(spark, folder, plan_of):
    plan = plan_of(
        sources.parse_trips(spark, folder).drop("num_stops").where("price > 0")
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_month_filter_prunes_fact_partitions(spark, folder, plan_of):
    january_df = jobs.fact_trips(spark, folder).where(
        "start_year = 2024 AND start_month = 1"
    )
    assert re.search(
        r"PartitionFilters: .*start_month#\d+ = 1", plan_of(january_df, "formatted")
    )


@pytest.fixture
def match_hot_driver(spark, configure):
    """Disable auto-broadcast and return a callable joining 50,000 events, 90% for driver 0."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    events = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "string(id) AS trip_id",
        "string(if(id % 10 > 0, 0, id)) AS driver_id",
        "timestamp_ntz'2024-01-10' + make_dt_interval(0, 0, 0, id) AS start_at",
        "start_at AS updated_at",
    )
    versions = [
        version(DRIVERS, str(driver_id), 0, state="active") for driver_id in range(50)
    ]
    drivers = build_dimension(received(spark, DRIVERS, versions), DRIVERS)
    return lambda: join_dimension_as_of(events, DRIVERS, drivers)


def test_hot_driver_key_is_salted(configure, match_hot_driver):
    configure({HOT_KEY_SETTING: 1000, "spark.sql.adaptive.enabled": False})
    partitions = (
        match_hot_driver().groupBy(F.spark_partition_id()).agg(F.count("driver_state"))
    )
    match_counts = [count for _, count in partitions.collect()]
    assert sum(match_counts) == 45_005 and max(match_counts) < 10_000


def test_aqe_splits_skewed_partitions_in_unsalted_join(
    configure, match_hot_driver, plan_of
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts = match_hot_driver().groupBy("driver_id", "driver_state").count()
    assert ("0", "active", 45_001) in counts.collect()
    assert "skew=true" in plan_of(counts)
