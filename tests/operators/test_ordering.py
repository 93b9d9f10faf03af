from pyspark.sql.functions import col, desc, when

from tallyhouse.operators import ordering
from tallyhouse.plans.inspection import summarize_plan
from tests.support import assert_rows_equal, get_max_partition_size, collect_rows


def test_sorts_nulls_first_ascending_and_last_descending(frame):
    expected = [(None, 1), ("a", 2), ("a", 1), ("a", None), ("b", 9)]
    assert (
        collect_rows(ordering.sort(frame("k string, v int", expected[::-1]), "k", "-v"))
        == expected
    )


def test_top_k_breaks_ties_without_a_full_sort(spark):
    df = spark.range(100).withColumn("score", col("id") % 10)
    top_k_df = ordering.top_k(df, "score", 3, tiebreak=["-id"])
    assert collect_rows(top_k_df) == [(99, 9), (89, 9), (79, 9)]
    assert summarize_plan(top_k_df).shuffles == 0


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(10).withColumn("group", col("id") % 2)
    top_k_df = ordering.top_k_per_group(df, ["group"], [desc("id")], 2, "place")
    assert_rows_equal(top_k_df, [(8, 0, 1), (6, 0, 2), (9, 1, 1), (7, 1, 2)])
    assert summarize_plan(top_k_df).operators["WindowGroupLimit"] == 2


def test_ties_share_a_rank_and_nulls_rank_last(frame):
    expected = [
        ("a", 9, 1),
        ("a", 9, 1),
        ("a", 4, 3),
        ("a", None, 4),
        ("a", None, 4),
        (None, 4, 1),
    ]
    df = frame("k string, v int", [row[:2] for row in expected])
    assert_rows_equal(ordering.rank_in_group(df, ["k"], "v", "rank"), expected)


def test_number_rows_distributes_skewed_values_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(4000).select(
        when(col("id") % 2 == 0, 77).otherwise(col("id"))
    )
    indexed_df = ordering.with_input_position(skewed_df.toDF("value"))

    numbered_df = ordering.number_rows(
        indexed_df, ["-value", ordering.INPUT_POSITION], "number"
    )

    sorted_values = sorted((77 if n % 2 == 0 else n for n in range(4000)), reverse=True)
    assert collect_rows(numbered_df.select("number", "value")) == list(
        enumerate(sorted_values, 1)
    )
    assert get_max_partition_size(numbered_df) < 1000
