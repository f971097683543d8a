"""Tests that aggregates and joins are exact and avoid partition skew when one key holds a third of the rows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from cabledger.llm.corpus import document_key, drop_documents_by_key
from cabledger.llm.groups import salted_join, row_count, with_group_aggregates
from tests.support import get_query_plan, collect_sorted_rows, settings

FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.enabled": "false",
}


def skewed(spark):
    return spark.range(9000).withColumn(
        "group", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )


def max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_rows(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    )


def test_group_aggregates_handle_skewed_key(spark):
    with settings(spark, FIXED_PARTITIONS):
        aggregated_df = with_group_aggregates(
            skewed(spark), ["group"], "id", size=row_count(), last=(F.max, "id")
        )
        assert collect_sorted_rows(
            aggregated_df.groupBy("size").agg(count("*"), F.min("last"))
        ) == [(1, 6000, 1), (3000, 3000, 8997)]
        assert max_partition_size(aggregated_df) < 700


def test_salted_join_handles_skewed_key(spark):
    lookup_df = (
        spark.range(-1, 2).toDF("group").withColumn("name", col("group").cast("string"))
    )
    with settings(spark, FIXED_PARTITIONS):
        joined_df = salted_join(skewed(spark), lookup_df, "group", "id", "left")
        assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
            (None, 5999),
            ("-1", 3000),
            ("1", 1),
        ]
        assert max_partition_size(joined_df) < 700


def test_skewed_duplicate_rows_are_aggregated_before_shuffle(spark):
    docs = skewed(spark).selectExpr("`group` AS doc_id", "string(`group`) AS text")
    with settings(
        spark, {**FIXED_PARTITIONS, "spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        filtered_df = drop_documents_by_key(
            docs, docs.where("doc_id > 2").select(document_key())
        )
        assert collect_sorted_rows(filtered_df) == [(-1, "-1"), (1, "1"), (2, "2")]
        join_input_plan = (
            get_query_plan(filtered_df).partition("Join")[2].partition("Range")[0]
        )
        assert (
            join_input_plan.count("Exchange") == 1
            and "Aggregate" in join_input_plan.partition("Exchange")[2]
        )
