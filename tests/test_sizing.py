"""Results are unaffected by tables too large to broadcast, skewed keys or a shared session."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from factmill.operators.sizing import union
from factmill.operators.skew import look_up, with_group_totals, with_running_totals
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def test_union_does_not_preserve_input_partitioning(spark):
    counts = spark.range(100).repartition(3, "id").groupBy("id").count()
    totals = union(counts, counts).groupBy("id").sum("count")
    assert (
        "ENSURE_REQUIREMENTS" in totals._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_tuples(totals) == [(n, 2) for n in range(100)]


def test_skewed_join_key_is_split_without_losing_rows(cramped_spark):
    cramped_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = cramped_spark.range(3000).selectExpr(
        "id", "nullif(if(id < 2700, 0, id), 2999) AS key"
    )
    lookup_df = cramped_spark.range(2900).selectExpr("id AS key", "-id AS value")
    joined_df = look_up(df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )

    totals = with_group_totals(
        df, ["key"], ["id"], [F.max("id").alias("last")], min_rows=2
    )
    assert collect_sorted_tuples(totals) == [(0, n, 2699, 2700) for n in range(2700)]


def test_running_totals_across_range_partitions(spark):
    totals = with_running_totals(
        spark.range(1000), ["id"], row=lit(1), before=col("id")
    )
    assert collect_sorted_tuples(totals) == [
        (n, n, n * (n - 1) // 2) for n in range(1000)
    ]
