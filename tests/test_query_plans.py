"""Tests for the physical plan properties that let the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tarjetero.cli import get_builtin_jobs
from tarjetero.folders import stage
from tarjetero.operators import cleaning, combine, hot_keys, identity, ranking
from tarjetero.operators.calendar import Calendar
from tarjetero.plans import (
    balances,
    categories,
    categories_sql,
    customers,
    customers_sql,
    deliveries,
    quality,
)
from tarjetero.session import settings
from tests.support import assert_matches_sql, assert_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale down the size thresholds so a few megabytes of test data behave like terabytes on a cluster.
SMALL_PARTITIONS = {
    **NO_AUTOMATIC_BROADCAST,
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}

REPORT_JOBS = {
    name: job
    for name, job in get_builtin_jobs().items()
    if job.__module__ in (balances.__name__, categories.__name__, quality.__name__)
}


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's query plan with auto-broadcast disabled."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield explain


def max_partition_share(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 120_000, 1, 20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_python_udfs_cross_joins_and_global_windows(
    spark, awkward, plan, name
):
    query_plan = plan(REPORT_JOBS[name](spark, awkward))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", query_plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", query_plan)


def test_csv_files_are_parsed_inside_the_jvm(spark, awkward, plan):
    assert not re.search(
        "Python|InArrow", plan(deliveries.read_csv_files(spark, awkward))
    )


def test_ranking_applies_partial_aggregation_and_group_limit_before_shuffles(
    spark, awkward, plan
):
    query_plan = plan(categories.top_categories(spark, awkward))
    assert re.search(
        r"Exchange .*\n.*partial_sum.*\n.*Project.*\n.*BroadcastHashJoin", query_plan
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", query_plan)


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(spark, awkward, plan):
    query_plan = plan(categories.top_categories_date_range(spark, awkward), "formatted")
    assert "GreaterThanOrEqual(fecha_transaccion,2022-12-05)" in query_plan
    assert (
        "valor_compra" not in query_plan
        and query_plan.count("RLIKE(fecha_transaccion") == 1
    )


def test_streaks_shuffle_each_table_once_and_parse_each_date_once(spark, awkward, plan):
    query_plan = plan(balances.longest_streak(spark, awkward))
    assert query_plan.count("Exchange hashpartitioning") == 2
    assert query_plan.count("RLIKE(corte_mes") == 1


@pytest.mark.parametrize("rows, broadcast", [(1000, True), (10**9, False)])
def test_lookup_join_broadcasts_only_small_tables(spark, plan, rows, broadcast):
    joined_df = combine.lookup_join(spark.range(10**10), spark.range(rows), "id")
    assert ("Broadcast" in plan(joined_df)) == broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, hot, how):
    key_counts_df = hot.groupBy("key").count()
    with settings(spark, SMALL_PARTITIONS):
        assert (
            max_partition_share(combine.splittable_join(hot, key_counts_df, "key", how))
            < 0.06
        )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["string(key) AS key"]], ids=["rows", "copies"]
)
def test_salted_join_distributes_hot_key_without_aqe(spark, hot, columns):
    left_df = hot.selectExpr(*columns)
    right_df = (
        left_df.select("key")
        .distinct()
        .withColumn("twice", expr("explode(array(1, 2))"))
    )
    with settings(spark, {**SMALL_PARTITIONS, "spark.sql.adaptive.enabled": "false"}):
        joined_df = hot_keys.salted_join(left_df, right_df, "key")
        assert max_partition_share(joined_df) < 0.12
    assert_rows(joined_df, left_df.join(right_df, "key"))


def test_salted_join_avoids_skew_when_right_side_exceeds_size_estimate(spark, hot):
    right_df = stage(spark.range(50_000).toDF("key")).groupBy("key").count()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            combine.estimate_size_bytes(right_df)
        )
    }
    with settings(spark, {**SMALL_PARTITIONS, **conf}):
        assert (
            max_partition_share(hot_keys.salted_join(hot, right_df, "key", "left"))
            < 0.12
        )


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 0, id)"], ids=["even", "hot"])
def test_salted_join_scales_partitions_with_row_count(spark, key):
    left_df = spark.range(6_000_000).selectExpr(f"{key} AS key", "id")
    with settings(
        spark, {**NO_AUTOMATIC_BROADCAST, "spark.sql.shuffle.partitions": "2"}
    ):
        joined_df = hot_keys.salted_join(
            left_df, spark.range(10).toDF("key"), "key", "left"
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 6_000_000 and max(sizes) < 2_000_000


@pytest.mark.parametrize(
    "job, statement",
    [
        (categories.customer_purchase_detail, categories_sql.CUSTOMER_PURCHASE_DETAIL),
        (customers.activity_after_exit, customers_sql.ACTIVITY_AFTER_EXIT),
    ],
    ids=["purchase detail", "activity after exit"],
)
def test_salting_preserves_results(spark, folder, job, statement):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_matches_sql(job(spark, folder), statement, folder)


def test_validation_distributes_hot_transaction_id_without_aqe(spark, hot):
    transactions_df = hot.selectExpr(
        "key AS id_transaccion",
        "id AS identificacion",
        "'2023-01-01' AS fecha_transaccion",
    )
    with settings(spark, {**SMALL_PARTITIONS, "spark.sql.adaptive.enabled": "false"}):
        validated_df = cleaning.validate_transactions(transactions_df)
        assert max_partition_share(validated_df) < 0.12
    assert_rows(
        validated_df.groupBy("outcome").count(),
        [("clean", 80_000), ("conflict", 40_000)],
    )


def test_record_linkage_distributes_hot_name_without_aqe(spark, hot):
    names_df = hot.selectExpr("id AS node", "concat('name ', key) AS shared")
    with settings(spark, {**SMALL_PARTITIONS, "spark.sql.adaptive.enabled": "false"}):
        edges_df = identity._link_by_shared_key(names_df)
        assert max_partition_share(edges_df) < 0.2
    assert_rows(edges_df, [(node, 0) for node in range(0, 120_000, 3)])


def test_far_future_cutoff_lookup_avoids_join_and_explode(spark, plan):
    calendar = Calendar(spark, [date(2023, 1, 31), date(2023, 2, 28), date.max])
    date_strings_df = spark.sql("VALUES '2023-01-30', '2023-01-31', '9000-01-01', NULL")
    dates_df = date_strings_df.selectExpr("date(col1) AS day")
    positions_df = calendar.locate(dates_df, "day", "position").select("position")
    assert not re.search("Join|Generate", plan(positions_df, "extended"))
    assert_rows(positions_df, [(0,), (1,), (2,), (None,)])


def test_large_group_is_ranked_across_partitions(spark, hot):
    df = hot.withColumn("key", expr("nullif(key, 0)"))
    order_by = [desc("id")]
    with settings(spark, SMALL_PARTITIONS):
        ranked_df = ranking.rank_large_groups(df, ["key"], order_by)
        assert max_partition_share(ranked_df) < 0.12
    assert_rows(ranked_df, ranking.rank_rows(df, ["key"], order_by))
