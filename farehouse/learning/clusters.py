"""Find demand centers per country by running k-means on pickup coordinates.

Spark ML's KMeans fits one model per job. This implementation processes all countries in each
iteration, aggregates duplicate points into one weighted point, and shuffles only a few sums per
center per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.learning import NotConvergedError
from farehouse.models.fact import filter_priced_events
from farehouse.operators.frames import select_with_barrier, union_all
from farehouse.operators.timeline import Timeline, sum_before, total
from farehouse.storage.scratch import materialize

CENTERS_PER_COUNTRY = 8
# A country has converged once updating its centers would reduce its error by at most this fraction.
CONVERGENCE_TOLERANCE = 0.02
# Raise an error if any country has not converged after this many iterations.
MAX_PASSES = 1000


def cluster_pickups(fact_df: DataFrame, count: int = CENTERS_PER_COUNTRY) -> DataFrame:
    """Return `count` cluster centers per country, or one per distinct point if there are fewer.

    Centers are numbered by latitude, then longitude. Distances are Euclidean, in degrees.
    """
    has_valid_coords = F.col("start_lat").between(-90, 90) & F.col("start_lon").between(
        -180, 180
    )
    points_df = materialize(
        select_with_barrier(
            filter_priced_events(fact_df), "user_country", "start_lat", "start_lon"
        )
        .where(has_valid_coords)
        .groupBy(
            "user_country",
            F.col("start_lat").alias("lat"),
            F.col("start_lon").alias("lon"),
        )
        .agg(F.count("*").alias("weight"))
    )

    centers_df = materialize(_initialize_centers(points_df, count))
    converged_dfs = []
    is_converged = _has_converged(count)
    for _ in range(MAX_PASSES):
        countries_df = materialize(
            _assign_to_nearest_center(points_df, centers_df, count).withColumn(
                "settled", is_converged
            )
        )
        converged_dfs.append(countries_df.where("settled"))
        centers_df = countries_df.where("NOT settled").select(
            "user_country", _update_centers(count)
        )
        if centers_df.isEmpty():
            break
    else:
        raise NotConvergedError(
            f"The centres are still moving after {MAX_PASSES} passes"
        )

    return (
        union_all(converged_dfs)
        .select("user_country", "country_points", F.inline("clusters"))
        .selectExpr(
            "user_country",
            "cluster_number",
            "center.lat AS center_lat",
            "center.lon AS center_lon",
            "num_points",
            "squared_error",
            "country_points",
        )
    )


def _point(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def _weighted_centroid(weight: Column) -> Column:
    return _point(
        *[F.sum(F.col(axis) * weight) / F.sum(weight) for axis in ("lat", "lon")]
    )


def _squared_distance(a: Column, b: Column) -> Column:
    delta_lat = a["lat"] - b["lat"]
    delta_lon = a["lon"] - b["lon"]
    return delta_lat * delta_lat + delta_lon * delta_lon


def _initialize_centers(points_df: DataFrame, count: int) -> DataFrame:
    """Initialize centers as the centroids of equal-frequency longitude buckets.

    This is deterministic and allocates centers to each city in proportion to its demand.
    """
    preceding_weight = F.col("before")
    total_weight = F.col("size")
    bucket = F.col("strip")

    def get_bucket_start(index: Column) -> Column:
        return index * F.expr(f"size div {count}") + F.least(
            index, total_weight % count
        )

    overlap = F.least(
        preceding_weight + F.col("weight"), get_bucket_start(bucket + 1)
    ) - F.greatest(preceding_weight, get_bucket_start(bucket))
    return (
        Timeline.of(points_df, ["user_country"], ["lon", "lat"])
        .annotate(before=sum_before("weight"), size=total(F.sum, "weight"))
        .rows.withColumn("strip", F.explode(F.lit(list(range(count)))))
        .where(overlap > 0)
        .groupBy("user_country", "strip")
        .agg(_weighted_centroid(overlap).alias("mean"))
        .groupBy("user_country")
        .agg(F.sort_array(F.collect_set("mean")).alias("centers"))
    )


def _assign_to_nearest_center(
    points_df: DataFrame, centers_df: DataFrame, count: int
) -> DataFrame:
    """Assign points to their nearest center. Return non-empty clusters in one row per country."""
    point = _point(F.col("lat"), F.col("lon"))
    weight = F.col("weight")
    distances = F.array(
        *[_squared_distance(point, F.get("centers", i)) for i in range(count)]
    )
    cluster_number = F.array_position("distances", F.col("distance")).cast("int")
    center = F.element_at("centers", F.col("cluster_number"))
    farthest = _point(F.max_by("lat", "distance"), F.max_by("lon", "distance"))
    clusters_df = (
        points_df.join(
            centers_df.toDF("country", "centers"), F.expr("user_country <=> country")
        )
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster_number", cluster_number)
        .groupBy("user_country", "cluster_number")
        .agg(
            F.sum(F.col("distance") * weight).alias("squared_error"),
            F.sum(weight).alias("num_points"),
            F.count("*").alias("places"),
            _point(F.first(center["lat"]), F.first(center["lon"])).alias("center"),
            # Use a single distinct point as its own centroid to avoid rounding error from division.
            F.when(F.count("*") == 1, farthest)
            .otherwise(_weighted_centroid(weight))
            .alias("mean"),
            farthest.alias("farthest"),
        )
    )
    error_reduction = _squared_distance(F.col("mean"), F.col("center")) * F.col(
        "num_points"
    )
    cluster_stats = F.struct(*clusters_df.columns[2:], "cluster_number")
    return clusters_df.groupBy("user_country").agg(
        F.sort_array(F.collect_list(cluster_stats), asc=False).alias("clusters"),
        F.sum("num_points").alias("country_points"),
        F.sum("places").alias("places"),
        F.sum("squared_error").alias("error"),
        F.sum(error_reduction).alias("gain"),
        F.max("cluster_number").alias("last_number"),
    )


def _has_converged(count: int) -> Column:
    expected_count = F.least("places", F.lit(count))
    all_nonempty = (F.size("clusters") == expected_count) & (
        F.col("last_number") == expected_count
    )
    return all_nonempty & (F.col("gain") <= F.col("error") * CONVERGENCE_TOLERANCE)


def _update_centers(count: int) -> Column:
    """Move centers to their centroids, reseeding empty clusters.

    Each empty cluster is reseeded at the farthest point of a high-error cluster.
    """
    farthest_points = F.filter("clusters", lambda cluster: cluster["places"] > 1)[
        "farthest"
    ]
    candidates = F.array_distinct(F.concat(F.col("clusters")["mean"], farthest_points))
    return F.sort_array(F.slice(candidates, 1, count)).alias("centers")
