import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_definition, get_shuffle_columns, values
from tillhouse.cli import QUERIES
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.layout import plan_partition_layout
from tillhouse.operators.sizes import repartition_if_small

NUM_PARTITIONS = 16
ROW_COUNT = 90_000


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": NUM_PARTITIONS,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.enabled": False,
        }
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, nothing_is_small, how, nulls_match):
    key_expr = "case id % 4 when 0 then 'matched twice' when 1 then null when 2 then 'unmatched' else string(id) end"
    df = spark.range(8000).selectExpr("id", f"{key_expr} as key")
    lookup_df = spark.range(99).selectExpr(
        "case when id < 2 then 'matched twice' when id > 2 then string(id) end", "id"
    )
    joined_df = look_up(
        df, Lookup(lookup_df.toDF("key", "value"), ["key"], how, nulls_match)
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"),
        F.expr("key <=> other" if nulls_match else "key = other"),
        how,
    )
    assert sorted(joined_df.columns) == sorted(expected_df.drop("other").columns)
    assert values(joined_df) == values(expected_df, *joined_df.columns)


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_hot_key_does_not_skew_partitions(spark, nothing_is_small, hot_key):
    df = spark.range(0, ROW_COUNT, 1, 4 * NUM_PARTITIONS).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as a", "a as b"
    )
    lookup_df = spark.range(ROW_COUNT).selectExpr("id", "-id")
    assert (
        max_partition_rows(df.join(lookup_df.toDF("a", "x"), "a", "left"))
        >= ROW_COUNT / 3
    )
    joined_df = look_up(
        df,
        Lookup(lookup_df.toDF("a", "x"), ["a"], "left"),
        Lookup(lookup_df.toDF("b", "y"), ["b"], "left"),
    )
    assert max_partition_rows(joined_df) < 2 * ROW_COUNT / NUM_PARTITIONS


def test_hot_key_in_lookup_table_does_not_skew_partitions(spark, nothing_is_small):
    lookup_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id as value"
    )
    joined_df = look_up(
        spark.range(ROW_COUNT).toDF("key"),
        Lookup(lookup_df, ["key"], many_per_key=True),
    )
    assert max_partition_rows(joined_df) < 2 * ROW_COUNT / NUM_PARTITIONS
    assert values(joined_df, "key", "value") == values(lookup_df)


def test_join_handles_skew_on_both_sides_with_int_and_long_keys(
    spark, nothing_is_small
):
    df = spark.range(1200).selectExpr("cast(id % 2 * id as int) as key", "id")
    lookup_df = spark.range(1000).selectExpr(
        "if(id = 1, 1L << 40, id % 2 * id) as key", "id as value"
    )
    joined_df = look_up(df, Lookup(lookup_df, ["key"], many_per_key=True))
    assert values(joined_df, "id", "value") == values(
        df.join(lookup_df, "key"), "id", "value"
    )


def test_wide_columns_are_joined_after_last_input_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    df = spark.range(8000).selectExpr("id", "id % 5 as a", "id as b", "id as c")
    small_lookup = Lookup(
        spark.range(5).selectExpr("id as a", "string(id) as label"), ["a"], "left"
    )
    wide_lookup = Lookup(
        spark.range(8000).selectExpr("id as b", "string(id) as text"), ["b"], "left"
    )
    narrow_lookup = Lookup(
        spark.range(8000).selectExpr("id as c", "-id as number"), ["c"], "left"
    )
    joined_df = look_up(df, small_lookup, wide_lookup, narrow_lookup)
    assert not any(
        {"label", "text"} & columns
        for columns in get_shuffle_columns(joined_df)
        if "id" in columns
    )
    assert values(joined_df, "id", "label", "text", "number") == {
        (n, str(n % 5), str(n), -n): 1 for n in range(8000)
    }


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_partition_layout_preserves_join_results(
    spark, nothing_is_small, how, nulls_match
):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id div 2 as id", "nullif(id div 2 % 7, 0) as key"
    )
    lookup_df = spark.range(0, 8, 1, 1).selectExpr(
        "nullif(id % 5, 0) as key", "id as value"
    )
    layout = plan_partition_layout(df, F.expr("nullif(id % 2, 0)"), 200)
    joined_df = look_up(df, Lookup(lookup_df, ["key"], how, nulls_match), layout=layout)
    expected_df = df.join(
        lookup_df.toDF("other", "value"),
        F.expr("key <=> other" if nulls_match else "key = other"),
        how,
    )
    assert sorted(joined_df.columns) == sorted(expected_df.drop("other").columns)
    assert values(joined_df) == values(expected_df, *joined_df.columns)


def test_partition_layout_splits_large_group_with_single_join_key(
    spark, nothing_is_small
):
    df = spark.range(ROW_COUNT).selectExpr("id", "id div 1000000 as key")
    layout = plan_partition_layout(df, F.col("key"), ROW_COUNT // NUM_PARTITIONS)
    joined_df = look_up(
        df,
        Lookup(spark.range(9).selectExpr("id as key", "-id as value"), ["key"]),
        layout=layout,
    )
    assert max_partition_rows(joined_df) < 1.1 * ROW_COUNT / NUM_PARTITIONS


def test_partition_layout_preserves_rows_from_unseen_groups(spark):
    df = spark.range(30)
    layout = plan_partition_layout(df.filter("id < 10"), F.expr("id div 10"), 5)
    assert values(layout.place(layout.number(df)), "id") == values(df)


def test_small_tables_are_joined_without_sampling(spark):
    spark.sparkContext.setJobGroup("small lookup", "")
    look_up(spark.range(10**9), Lookup(spark.range(10), ["id"]))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("small lookup")


@pytest.mark.parametrize(
    "name",
    [
        "incremental_star_load",
        "pet_type_sales",
        "reconcile_batch_stream",
        "stream_star_schema",
        "stream_pending_facts",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, data_dir, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)


def test_repartitions_only_inputs_too_small_to_use_all_cores(spark):
    df = spark.range(0, 100, 1, 1)
    partition_counts = [
        repartition_if_small(df, "id", size).rdd.getNumPartitions()
        for size in (1000, 2**19, 2**40)
    ]
    assert partition_counts == [1, min(2, spark.sparkContext.defaultParallelism), 1]
