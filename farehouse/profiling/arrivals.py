"""Arrival lag between a record's update and its receipt, used to decide how often to upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.timeline import Timeline, min_before
from farehouse.storage.scratch import materialize

LAG_QUANTILES = {
    "p50_seconds": 0.5,
    "p95_seconds": 0.95,
    "p99_seconds": 0.99,
    "max_seconds": 1,
}
LAG_THRESHOLDS = {
    "over_minute": 60,
    "over_hour": 3600,
    "over_day": 86_400,
    "over_week": 604_800,
}


def late_arrival_profile(receipts: DataFrame) -> DataFrame:
    """Return receipt counts, exact lag quantiles and late-arrival counts for each entity.

    Lag is measured to a record's first receipt; receipts with a null id or timestamp are only
    counted. Lags may be negative due to clock skew at the receiver. A record is `out_of_order` if
    a later update of the same id arrived before it.
    """
    required_columns = ["record_id", "updated_at", "received_at"]
    is_unusable = F.greatest(*map(F.isnull, required_columns))
    profile = receipts.groupBy("entity").agg(
        F.count("*").alias("num_receipts"),
        F.count_if(is_unusable).alias("unusable_receipts"),
    )

    # Sort newest first, so that the preceding rows are the later updates of the same id.
    age = F.expr("timestamp_ntz'1970-01-01' - updated_at").alias("age")
    usable_receipts = receipts.dropna(subset=required_columns).select(
        "entity", *required_columns, age
    )
    first_receipts = Timeline.of(
        usable_receipts, ["entity", "record_id"], ["age"], arrival=["received_at"]
    )
    lag = (
        (F.col("received_at") - F.col("updated_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    records = materialize(
        first_receipts.annotate(overtaken_at=min_before("received_at")).rows.select(
            "entity",
            lag.alias("lag"),
            F.expr("overtaken_at < received_at AS overtaken"),
        )
    )
    late_counts = records.groupBy("entity").agg(
        *[
            F.count_if(F.col("lag") > seconds).alias(name)
            for name, seconds in LAG_THRESHOLDS.items()
        ],
        F.count_if("overtaken").alias("out_of_order"),
    )
    lag_quantiles = exact_quantiles(records, ["entity"], "lag", LAG_QUANTILES)
    for metrics in (
        lag_quantiles.withColumnRenamed("num_rows", "num_records"),
        late_counts,
    ):
        renamed_metrics = metrics.withColumnRenamed("entity", "measured")
        profile = profile.join(
            renamed_metrics, F.expr("entity <=> measured"), "left"
        ).drop("measured")
    return profile.fillna(0, ["num_records", *late_counts.columns[1:]])
