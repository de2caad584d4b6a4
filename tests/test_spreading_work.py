"""Tests for the skew-handling helpers that distribute hot keys and large groups across tasks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import configured
from tests.frames import frame, physical_plan, rows_shuffled
from vicinage import settings
from vicinage.operators import ordering
from vicinage.operators.blocks import join_blocks, prepare
from vicinage.operators.neighbours import Pruning
from vicinage.operators.routing import route_by_radius
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    measure_bytes,
    filter_by_keys,
    salted_join,
    sparse_join,
    top_per_group,
)


@pytest.fixture
def skewed(spark):
    """Return 900 rows, half sharing one hot key and a few with a null key."""
    return spark.range(900).selectExpr(
        "id", "case when id % 2 = 0 then 0 when id % 99 > 0 then id % 40 end as key"
    )


@pytest.fixture
def shuffle_joins_only(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.usefixtures("shuffle_joins_only", "tight_limits")
@pytest.mark.parametrize(
    ("how", "multiplies"), [("inner", False), ("left", False), ("inner", True)]
)
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, skewed, how, multiplies
):
    right_df = spark.range(30).selectExpr("id % 20 as key", "id as value")
    salted_df = salted_join(skewed, right_df, ["key"], how, multiplies)
    rows = salted_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        map(tuple, skewed.join(right_df, "key", how).collect())
    )
    assert len({row.task for row in rows if row.key == 0}) > 2


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, shuffle_joins_only
):
    def get_join_plans(key_bytes: int) -> list[str]:
        right_df = spark.range(40).selectExpr(f"lpad(id, {key_bytes}, '0') as key")
        left_df = skewed.selectExpr("string(key) as key")
        return [
            physical_plan(broadcast_or_salted_join(left_df, right_df, ["key"])),
            physical_plan(filter_by_keys(left_df, right_df)),
        ]

    assert not any("SortMergeJoin" in plan for plan in get_join_plans(10))
    assert all(
        "SortMergeJoin" in plan
        for plan in get_join_plans(settings.BROADCAST_BYTES.default // 39)
    )


@pytest.mark.usefixtures("shuffle_joins_only", "tight_limits")
@pytest.mark.parametrize("filter_bytes", [1, settings.FILTER_BYTES.default])
def test_bloom_filtered_joins_match_plain_joins_regardless_of_saturation(
    spark, skewed, filter_bytes
):
    keys = spark.range(3_000).selectExpr("nullif(id * 3 % 3000, 6) as key")
    with configured(spark, {settings.FILTER_BYTES: filter_bytes}):
        semi_join_df, anti_join_df = (
            filter_by_keys(skewed, keys, how) for how in ("left_semi", "left_anti")
        )
        left_join_df = sparse_join(
            skewed, keys.selectExpr("key", "-key as value"), ["key"], "left"
        )
    assert Counter(anti_join_df.collect()) == Counter(
        skewed.join(keys, "key", "left_anti").collect()
    )
    assert Counter(left_join_df.collect()) == Counter(
        skewed.join(keys.selectExpr("key", "-key"), "key", "left").collect()
    )
    rows = semi_join_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        map(tuple, skewed.join(keys, "key", "left_semi").collect())
    )
    assert len({row.task for row in rows if row.key == 0}) > 2


def test_few_unmatched_rows_are_shuffled_when_keys_exceed_broadcast_threshold(
    spark, shuffle_joins_only
):
    df, keys = (
        spark.range(0, 500_000, step).selectExpr("'key' || id as key")
        for step in (1, 100)
    )
    with configured(spark, {settings.BROADCAST_BYTES: 1_000}):
        matched_df = filter_by_keys(df, keys, is_even=True)
    assert (
        matched_df.count() == 5_000
        and rows_shuffled(matched_df) < 2 * 5_000 + 0.003 * 500_000
    )


def test_measure_bytes_includes_nested_values(spark):
    exprs = [
        "map('a', array(struct(repeat('x', 1000)))) as a",
        "array_repeat(0F, 500) as b",
        "string(null) as c",
    ]
    assert 30_000 < measure_bytes(spark.range(10).selectExpr(*exprs)) < 31_000


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group(spark, limit):
    top_df = top_per_group(
        spark.range(4000).selectExpr("id", "id % 2 as key"),
        ["key"],
        ["id"],
        limit,
        "rank",
    )
    assert sorted(top_df.collect()) == [
        (i, i % 2, i // 2 + 1) for i in range(2 * limit)
    ]


def test_row_numbers_are_contiguous_across_range_partitions(skewed):
    df = skewed.dropna()
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert sorted(ordering.number_rows(df, ["key"], ["id"], "n").collect()) == sorted(
        expected.collect()
    )


@pytest.mark.parametrize(
    ("fold", "group", "last"),
    [(ordering.SUM, [], 0), (ordering.MAX, ["key"], 0), (ordering.MIN, ["key"], -1)],
)
def test_running_aggregate_matches_window_function(
    skewed, shuffle_joins_only, fold, group, last
):
    value = F.expr("if(id % 7 = 0, bigint(hash(id)), null)")
    window = (
        Window.partitionBy(*group)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, last)
    )
    totals = ordering.with_running_aggregate(
        skewed, group, [F.desc("id")], fold, value, "total", include_current=last == 0
    )
    assert sorted(totals.collect()) == sorted(
        skewed.withColumn("total", fold.aggregate(value).over(window)).collect()
    )


@pytest.mark.parametrize(
    "max_groups", [1000, 2], ids=["counts broadcast", "counts joined"]
)
def test_block_join_bounds_tile_size_and_emits_each_pair_once(
    spark, skewed, tight_limits, monkeypatch, max_groups
):
    monkeypatch.setattr("vicinage.operators.blocks._MAX_BROADCAST_GROUPS", max_groups)

    def match_all_pairs(left, right):
        rows, columns = np.indices((left.num_rows, right.num_rows)).reshape(2, -1)
        yield rows, columns, np.full(len(rows), max(left.num_rows, right.num_rows))

    left_df = skewed.dropna()
    right_df = (
        skewed.dropna().where("id < 400 and key != 3").withColumnRenamed("id", "other")
    )
    pairs = join_blocks(
        prepare(left_df),
        right_df,
        ["key"],
        match_all_pairs,
        ["id"],
        ["other"],
        "block bigint",
    ).toPandas()
    assert (
        len(pairs)
        == len(pairs.drop_duplicates(["id", "other"]))
        == left_df.join(right_df, "key").count()
    )
    assert pairs.block.max() < 1.5 * settings.TILE_ROWS.get(spark)


def test_exact_radius_search_probes_few_cells(spark):
    points = np.random.default_rng(1).random((4000, 3)).tolist()
    rows = [("c", "L2", str(key), point, 0.002) for key, point in enumerate(points)]
    schema = "collection_name string, metric string, record_key string, vector array<float>, max_dist double"
    records = frame(spark, schema, rows)
    _, cells = Pruning(direct_rows=0, cell_rows=64).cells(records)
    assert (
        route_by_radius(records, cells).agg(F.sum("record_count")).first()[0]
        < len(points) ** 2 / 15
    )
