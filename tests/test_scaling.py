"""Tests for cluster scalability: efficient query plans, skew handling and safe task retries."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators import cleaning, ordered
from tallymill.operators.components import connected_components
from tallymill.operators.joins import join_null_safe, skew_aware_join
from tallymill.operators.skew import find_crowded
from tallymill.reports import summaries
from tallymill.runtime.scratch import materialize, create_scratch_folder, scratch_scope
from tallymill.runtime.session import overridden
from tallymill.sources.tables import read_fact, read_raw, create_small_dataframe
from tallymill.sources.warehouse import get_fact_table
from tests.support import (
    MANY_SMALL_TASKS_CONFIG,
    to_multiset,
    column,
    create_fact_df,
    fail_first_task_attempt,
    group_rows,
    find_components_brute_force,
    get_physical_plan,
    records,
)


@pytest.fixture
def skewed(spark):
    """Return 900 unsorted rows: a third with key 0, a sixth with a null key, the rest rare keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 97 + 1 END AS key"
    return spark.range(0, 900, 1, 4).selectExpr(
        key_expr, "id * 7919 % 900 AS at", "id % 13 AS value"
    )


def test_cleaning_uses_one_shuffle_with_map_side_deduplication(spark, large_data):
    plan = get_physical_plan(cleaning.clean(read_raw(spark, large_data.folder)))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "Python" not in plan and "source_system" not in plan


def test_reports_use_column_pruning_and_predicate_pushdown(spark, large_data):
    fact_df = read_fact(spark, large_data.folder)
    merchants_plan = get_physical_plan(
        summaries.get_top_merchants(summaries.summarize_merchants(fact_df))
    )
    assert (
        "TakeOrderedAndProject" in merchants_plan
        and "transaction_id" not in merchants_plan
    )
    assert "Not(EqualTo(merchant,Unknown Merchant))" in merchants_plan
    assert "EqualNullSafe(is_large_transaction,1)" in get_physical_plan(
        summaries.get_flagged_transactions(fact_df)
    )


def test_category_report_scans_table_once(spark, large_data):
    report_df = summaries.summarize_categories(read_fact(spark, large_data.folder))
    report_df.collect()
    assert "ReusedExchange" in get_physical_plan(report_df)


def test_sliced_windows_match_standard_windows(skewed, many_small_tasks):
    def add_window_measures(df):
        return ordered.with_measures(
            df,
            ["key"],
            ["at"],
            place=ordered.running_count(),
            so_far=ordered.running_sum("value"),
            least=ordered.running_min(F.nullif("value", F.lit(0))),
            overall=ordered.group_sum("value"),
            before=ordered.lag(F.struct("at", "value")),
            after=ordered.lead(F.struct("at", "value")),
        )

    sliced_df = ordered.apply_per_ordered_group(
        skewed, "key", ["at"], add_window_measures
    )
    assert Counter(sliced_df.collect()) == Counter(
        add_window_measures(skewed).collect()
    )


def test_hot_keys_are_detected_and_split_across_tasks(skewed, many_small_tasks):
    hot_key_df = skewed.filter(find_crowded(skewed, ["key"]))
    assert Counter(column(hot_key_df, "key")) == {0: 300, None: 150}
    assert find_crowded(skewed, ["at"]) is None
    sliced_df = ordered.slice_groups(hot_key_df, ["key"], ["at"])
    assert max(Counter(column(sliced_df, ordered.SLICE)).values()) < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, skewed, many_small_tasks, how
):
    lookup_df = materialize(
        spark.range(0, 100, 2).selectExpr("int(id) AS key", "-id AS found")
    )
    salted_df = skew_aware_join(skewed, lookup_df, ["key"], how)
    assert to_multiset(salted_df) == to_multiset(
        join_null_safe(skewed, lookup_df, ["key"], how)
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "40"}):
        partition_ids = column(
            salted_df.select(F.spark_partition_id().alias("task")), "task"
        )
    assert max(Counter(partition_ids).values()) < 150


@pytest.mark.parametrize(("limit", "is_broadcast"), [("10MB", True), ("100b", False)])
def test_table_is_broadcast_only_within_threshold(spark, skewed, limit, is_broadcast):
    lookup_df = materialize(spark.range(1000).selectExpr("id AS key"))
    with overridden(
        spark, MANY_SMALL_TASKS_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": limit}
    ):
        plan = get_physical_plan(
            skew_aware_join(skewed, lookup_df, ["key"], "left_semi")
        )
    assert ("Broadcast" in plan, "_salt" not in plan) == (is_broadcast, is_broadcast)


@pytest.mark.parametrize(("rows", "width"), [(20_000_000, 0), (2_000, 20_000)])
def test_large_highly_compressible_table_is_not_broadcast(spark, skewed, rows, width):
    lookup_df = materialize(
        spark.range(rows).selectExpr("id div 1000 AS key", f"space({width}) AS s")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(skewed, lookup_df, ["key"], "left")
    )


def test_connected_components_cleans_up_intermediate_scratch_files(spark):
    edges_df = spark.range(500).selectExpr("id", "id + 1")
    with scratch_scope(spark):
        scratch_root = Path(create_scratch_folder(spark)).parent
        connected_components(edges_df)
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in scratch_root.rglob("*.parquet")
            )
            == 501
        )


def test_sort_evenly_distributes_identical_rows_across_partitions(
    spark, many_small_tasks
):
    duplicates_df = spark.range(0, 400, 1, 4).selectExpr("id div 1000 AS amount")
    partition_ids_df = ordered.sort_evenly(duplicates_df, ["amount"]).select(
        F.spark_partition_id().alias("task")
    )
    assert len(set(column(partition_ids_df, "task"))) == 4


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(2, 2000)]
    edges += [tuple(rng.sample(range(5000, 6000), 2)) for _ in range(600)]
    schema = schemas.layout(a=schemas.LONG, b=schemas.LONG)
    edges_df = create_small_dataframe(
        spark, ({"a": a, "b": b} for a, b in edges), schema
    )
    actual = group_rows(records(connected_components(edges_df)), "component").values()
    expected = find_components_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    assert {frozenset(row["node"] for row in rows) for rows in actual} == {
        *map(frozenset, expected)
    }


def test_task_retries_do_not_lose_or_duplicate_rows(
    spark, folders, skewed, many_small_tasks
):
    table = get_fact_table(spark, folders.warehouse)
    table.append(create_fact_df(spark, *[{}] * 30))
    batch_df = create_fact_df(spark, *[{"amount": 7}] * 50).coalesce(2)
    assert table.upsert(fail_first_task_attempt(batch_df), schemas.FACT_KEY) == 30
    assert to_multiset(table.read()) == to_multiset(batch_df)

    flaky_df = fail_first_task_attempt(skewed)
    numbered_df = ordered.with_large_group_measures(
        flaky_df, [], ["at"], place=ordered.running_count()
    )
    assert sorted(to_multiset(numbered_df, "at", "place").elements()) == [
        (i, i + 1) for i in range(900)
    ]
