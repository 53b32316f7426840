from pyspark.sql import Window
from pyspark.sql import functions as F

from farehouse.llm.ordering import with_running_total
from tests.compare import assert_same_rows


def test_running_total_matches_window_sum_for_any_partition_count(spark, configure):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "id % 7 AS amount"
    )
    window = Window.partitionBy("kind").orderBy(F.xxhash64("id"))
    expected = df.withColumn(
        "before", F.sum("amount").over(window) - F.col("amount")
    ).collect()
    for num_partitions in (1, 37):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        totals = with_running_total(
            df, "before", "kind", F.xxhash64("id"), F.col("amount")
        )
        assert_same_rows(totals, expected)
