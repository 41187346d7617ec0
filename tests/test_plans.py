"""Physical plan properties: skew splitting, pruning, pushdown and no Python in the analyses."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loyalty_lens import load_data
from loyalty_lens.operators.joins import member_activity
from loyalty_lens.operators.settlement import dedupe_activity, member_month_statement
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans.jobs import join_exports
from loyalty_lens.plans.member_analytics import orphan_activity
from loyalty_lens.plans.models import flights_forecast
from loyalty_lens.plans.statement_analytics import points_month_over_month


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_left_join_lets_adaptive_execution_split_a_hot_key(spark: SparkSession):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.shuffle.partitions": "50",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up rows: one key owns a third of the activity, like a pooled account.
        activity = spark.range(2_000_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("loyalty_number"),
            F.rand(1).alias("points"),
        )
        members = spark.range(2_100_000).select(F.col("id").alias("loyalty_number"), F.lit(1).alias("w"))
        result = member_activity(members, activity).groupBy("w").agg(F.sum("points"), F.count(F.lit(1)))
        rows = result.collect()
        # Every activity row matches; members at multiples of 3 below 2M and all above 2M have none.
        assert rows[0][2] == 2_000_000 + 666_667 + 100_000
        assert "skew=true" in _plan(result)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_join_does_not_sort_the_activity_of_an_account(spark: SparkSession, sf_small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(A.complete_measure_rows(load_data(spark, sf_small)))
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_left_join_sorts_nothing(spark: SparkSession, sf_small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (A.rows_with_enrollment_year, A.salary_vs_clv):
            assert "Sort" not in _plan(query(load_data(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_orphan_activity_is_summed_before_its_only_shuffle(spark: SparkSession, sf_small):
    data = load_data(spark, sf_small)
    plan = _plan(orphan_activity(data.activity, data.members))
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert "HashAggregate" in plan.split("Exchange")[1]


def test_distinct_rows_are_not_combined_before_the_shuffle(spark, sf_small):
    plan = _plan(dedupe_activity(load_data(spark, sf_small).activity))
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan.split("Exchange")[1]


def test_partitions_of_activity_are_not_merged(spark, sf_small):
    activity = load_data(spark, sf_small).activity
    for rows, shuffles in ((dedupe_activity(activity), 1), (member_month_statement(activity), 2)):
        assert _plan(rows).count("REPARTITION_BY_NUM") == shuffles


def test_analyses_run_without_python_and_prune_columns(spark, sf_small):
    data = load_data(spark, sf_small)
    for name in A.ANALYSES:
        df = A.run_analysis(data, name)
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "ReadSchema: struct<loyalty_number:bigint,country" not in plan, name


def test_filters_reach_the_scan(spark, sf_small):
    data = load_data(spark, sf_small)
    plan = _plan(A.complete_measure_rows(data))
    assert "PushedFilters: [IsNotNull(total_flights), IsNotNull(distance)" in plan


def test_statement_shares_a_shuffle_between_its_last_steps(spark, sf_small):
    assert _plan(member_month_statement(load_data(spark, sf_small).activity)).count("Exchange") == 2


def test_change_from_the_previous_month_settles_the_statement_once(spark, sf_small):
    stmt = member_month_statement(load_data(spark, sf_small).activity)
    assert _plan(points_month_over_month(stmt)).count("FileScan") == 1


def test_forecasts_do_not_average_the_accounts_again(spark, sf_small):
    assert "Aggregate" not in _plan(flights_forecast(member_month_statement(load_data(spark, sf_small).activity)))


def test_statement_holds_fewer_rows_in_a_task_than_other_shuffles(spark, sf_small):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_shuffle, first_shuffle = _plan(member_month_statement(load_data(spark, sf_small).activity)).split("Exchange")[-2:]
    assert f", {4 * partitions})" in first_shuffle
    assert f", {4 * partitions})" in last_shuffle
