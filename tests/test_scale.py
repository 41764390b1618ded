"""Test scalability on a cluster: skew handling, broadcast size checks and scan pruning."""

import re
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from panelspark.columns import REGION_KEY, MEASURES, SERIES_ORDER
from panelspark.errors import PanelError
from panelspark.operators.frames import collect_bounded
from panelspark.operators.ranking import compute_exact_medians, compute_rank_counts
from panelspark.operators.series import estimate, build_series, with_neighbours
from panelspark.operators.skew import (
    BLOCK_ID_COL,
    MAX_BROADCAST_BYTES_CONF,
    LookupTable,
    salted_join,
    split_skewed_groups,
)
from panelspark.queries import gaps, names, profiles, saved_model, years
from panelspark.session import checkpoint, get_shared_dir
from tests.support.checks import get_executed_plan, settings

FIXED_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed panel where half of the rows share one key and year and include a run of 20,000 nulls.

    The ``src_order`` values are also very unevenly distributed.
    """
    with settings(spark, FIXED_SHUFFLE_CONF):
        yield spark.range(240_000).selectExpr(
            f"if(id % 2 = 0, 'HEAVY', string(id div 20)) AS {REGION_KEY}",
            "if(id % 2 = 0, 2020, int(2015 + id % 7)) AS tahun",
            "id * id * id AS src_order",
            "if(id % 3 = 0 AND id NOT BETWEEN 100000 AND 140000, sqrt(id), NULL) AS ipm",
            "if(id = 120000, 5D, NULL) AS kemiskinan",
        )


def get_max_partition_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_series_is_balanced_across_partitions_and_matches_plain_window(lopsided):
    series_df = build_series(lopsided, lopsided.select(REGION_KEY).distinct(), MEASURES)
    assert get_max_partition_share(series_df) < 0.25

    region_window = Window.partitionBy(REGION_KEY).orderBy(*SERIES_ORDER)
    numbered_df = lopsided.withColumn("series_pos", row_number().over(region_window))
    baseline_df = with_neighbours(numbered_df, region_window, "series_pos", MEASURES)
    actual_df, expected_df = (
        df.select("src_order", "series_pos", *map(estimate, MEASURES))
        for df in (series_df, baseline_df)
    )
    assert actual_df.count() == 240_000
    assert actual_df.exceptAll(expected_df).isEmpty()


def test_split_boundaries_are_constant_folded(lopsided):
    split = split_skewed_groups(lopsided, [REGION_KEY], SERIES_ORDER)
    assert split.blocks_of_group is not None
    assert "from_json" not in get_executed_plan(
        split.rows.groupBy(BLOCK_ID_COL).count()
    )


def test_salted_join_distributes_hot_key_even_if_null(lopsided):
    lookup_df = lopsided.groupBy(REGION_KEY).count()
    for df in (
        lopsided,
        lopsided.withColumn(REGION_KEY, nullif(REGION_KEY, lit("HEAVY"))),
    ):
        joined_df = salted_join(df, lookup_df, [REGION_KEY], ["src_order"], "left")
        assert (
            get_max_partition_share(joined_df.filter("count IS NULL OR count > 0"))
            < 0.25
        )
        assert joined_df.exceptAll(df.join(lookup_df, REGION_KEY, "left")).isEmpty()
        assert joined_df.count() == 240_000


def test_hot_key_lookup_row_is_replicated_only_to_its_own_blocks(lopsided):
    df = lopsided.withColumn(REGION_KEY, expr("string(pmod(src_order, 3))"))
    split = split_skewed_groups(df, [REGION_KEY], ["src_order"])
    used_blocks_by_key = dict(
        split.rows.groupBy(REGION_KEY).agg(collect_set(BLOCK_ID_COL)).collect()
    )
    for key, replica_blocks in (
        df.select(REGION_KEY)
        .distinct()
        .select(REGION_KEY, split.blocks_of_group)
        .collect()
    ):
        assert set(used_blocks_by_key[key]) <= set(replica_blocks)
        assert 1 < len(replica_blocks) <= len(used_blocks_by_key[key]) + 1


def test_lookup_is_broadcast_only_below_size_threshold(spark, lopsided):
    lookup_df = lopsided.groupBy(REGION_KEY).count()
    assert "BroadcastHashJoin" in get_executed_plan(
        LookupTable(lookup_df, [REGION_KEY])
        .join(lopsided, ["src_order"])
        .groupBy()
        .count()
    )
    with settings(spark, {MAX_BROADCAST_BYTES_CONF: "1000"}):
        assert "Broadcast" not in get_executed_plan(
            LookupTable(lookup_df, [REGION_KEY])
            .join(lopsided, ["src_order"])
            .groupBy()
            .count()
        )


def test_high_cardinality_ranks_and_medians_are_distributed_and_exact(lopsided):
    values_df = lopsided.selectExpr(
        "'all' AS measure",
        "double(src_order) AS value",
        *MEASURES,
        "double(NULL) AS nothing",
    )
    ranks_df = compute_rank_counts(values_df, ["measure"], "value")
    assert get_max_partition_share(ranks_df.filter("below >= 0")) < 0.25
    assert ranks_df.filter(
        "pow(below, 3) NOT BETWEEN value - 2 AND value + 2 OR total != 240000"
    ).isEmpty()

    columns = values_df.drop("measure").toArrow().to_pydict()
    non_null_values = {
        name: [value for value in column if value is not None]
        for name, column in columns.items()
    }
    expected_medians = {
        name: statistics.median(values or [None])
        for name, values in non_null_values.items()
    }
    assert compute_exact_medians(values_df, list(non_null_values)) == expected_medians


@pytest.mark.parametrize(
    "job",
    [
        names.key_reconciliation,
        names.match_counts,
        gaps.imputation_backtest,
        years.yearly_means_rollup,
        saved_model.score_saved_model,
        saved_model.tier_history,
    ],
)
def test_plans_avoid_python_udfs_and_cross_joins_and_prune_columns(
    spark, awkward_dir, job
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(job(spark, awkward_dir))
    assert "FileScan parquet" in plan
    for forbidden in (
        "Python",
        "InArrow",
        "Cartesian",
        "NestedLoop",
        "geometry_json",
        "catatan",
    ):
        assert forbidden not in plan


@pytest.mark.usefixtures("as_if_large")
def test_profiles_clean_and_shuffle_each_join_side_once(spark, awkward_dir):
    plan = get_executed_plan(profiles.region_profiles(spark, awkward_dir))
    assert (
        plan.count("upper("),
        plan.count("parseJson"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 1, 2)


@pytest.mark.parametrize("job", [profiles.top_movers, saved_model.tier_outliers])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    plan_lines = get_executed_plan(job(spark, awkward_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "years")) == 3
    with pytest.raises(PanelError, match="more than 3 years"):
        collect_bounded(spark.range(4), 3, "years")


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    checkpoint_dirs = []
    with pytest.raises(PanelError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))
    assert (
        [get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
