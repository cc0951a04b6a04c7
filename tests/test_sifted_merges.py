"""Test the Bloom filtering and upserts used to load and merge with at most one shuffle of a stored table."""

from pyspark.sql.functions import avg, col

from counterflow.operators.joins import with_bloom_filter_flag
from counterflow.plain_sql import load_sql_queries
from counterflow.plans import queries
from tests.support import assert_same_table, rows, run_sql


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_with_skewed_day(
    spark,
):
    facts_df = spark.range(200_000).withColumn("day", col("id") % 4)
    is_key = (col("day") == 0) | (col("id") % 1001 == 0)
    flagged_df = with_bloom_filter_flag(
        facts_df,
        facts_df.filter(is_key).select(col("id").cast("int"), "day"),
        col("day"),
    )
    non_key_stats, key_stats = rows(
        flagged_df.groupBy(is_key).agg(avg(col("may_match").cast("int")))
    )
    assert key_stats == (True, 1) and non_key_stats[1] < 0.02


def test_upsert_matches_sql_when_keys_cannot_be_broadcast(spark, spread_out, rough_dir):
    expected = run_sql(load_sql_queries()["upsert_live_readings"], rough_dir)
    assert_same_table(
        queries.upsert_live_readings(spark, rough_dir).toArrow(), expected
    )
