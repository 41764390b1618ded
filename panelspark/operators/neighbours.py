"""Spatial analysis of regions: adjacency, tier clustering, contiguous zones and neighbour-based statistics.

Shapes are adjacent if they share a vertex, so neighbours are found by grouping on coordinates, with no
pairwise shape comparison. ``neighbours`` arguments are the output of ``find_neighbour_pairs``. Skewed keys,
those with very many neighbours, are split across tasks in every join.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from panelspark.columns import REGION_KEY, LABEL, MEASURES, YEAR
from panelspark.functions.geometry import with_positions
from panelspark.functions.labels import NO_DATA
from panelspark.operators.boundaries import with_feature_names
from panelspark.operators.components import connected_components
from panelspark.operators.frames import (
    collect_bounded,
    repartition_evenly,
    create_local_df,
    unpivot_cases,
    union_all,
)
from panelspark.operators.skew import BLOCK_ID_COL, salted_join, split_skewed_groups
from panelspark.operators.tier_model import MAX_CENTRES
from panelspark.operators.yearly import MAX_YEARS
from panelspark.session import checkpoint, limit_scan_split_size

NEIGHBOUR = "neighbour"

# Two-tailed critical value of the standard normal distribution at the 5% significance level.
_CRITICAL_Z_SCORE = 1.96


def find_neighbour_pairs(features: DataFrame) -> DataFrame:
    """Return (key, ``neighbour``) pairs of distinct keys whose shapes share a vertex, in both directions."""
    outlines = with_positions(with_feature_names(features))
    vertices = outlines.select(
        col("lookup_key").alias(REGION_KEY), inline(array_distinct("positions"))
    )
    # Adding zero normalises -0.0 to 0.0, which is the same coordinate.
    vertices = vertices.withColumns({axis: col(axis) + 0.0 for axis in ("lon", "lat")})
    vertex_window = Window.partitionBy("lon", "lat").orderBy(REGION_KEY)
    deduplicated = vertices.withColumn(
        "is_new", ~col(REGION_KEY).eqNullSafe(lag(REGION_KEY).over(vertex_window))
    ).filter("is_new")
    following_keys = collect_list(REGION_KEY).over(
        vertex_window.rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = deduplicated.select(REGION_KEY, following_keys.alias("later")).select(
        REGION_KEY, explode("later").alias(NEIGHBOUR)
    )
    edges = checkpoint(pairs.distinct())
    return edges.selectExpr(
        f"stack(2, {REGION_KEY}, {NEIGHBOUR}, {NEIGHBOUR}, {REGION_KEY}) AS ({REGION_KEY}, {NEIGHBOUR})"
    )


def tier_adjacency(tiered: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compare the observed ``links`` of each ordered tier pair with the count expected under random tier assignment."""
    regions = _filter_classified(tiered, LABEL)
    tier_sizes = dict(
        collect_bounded(regions.groupBy(LABEL).count(), MAX_CENTRES, "tiers")
    )
    pair_counts = (
        _join_pair_tiers(neighbours, regions)
        .groupBy(LABEL, "neighbour_cluster")
        .count()
    )
    links = {
        (tier, other_tier): count for tier, other_tier, count in pair_counts.collect()
    }
    num_links = sum(links.values())
    num_regions = sum(tier_sizes.values())

    def build_row(tier: str, other_tier: str) -> tuple:
        observed = links.get((tier, other_tier), 0)
        expected = (
            num_links
            * tier_sizes[tier]
            * (tier_sizes[other_tier] - (tier == other_tier))
            / (num_regions * (num_regions - 1))
            if num_links
            else 0.0
        )
        return (
            tier,
            other_tier,
            tier_sizes[tier],
            observed,
            expected,
            observed / expected if expected else None,
        )

    schema = f"{LABEL} string, neighbour_cluster string, regions long, links long, expected_links double, ratio double"
    return create_local_df(
        tiered.sparkSession,
        (build_row(*pair) for pair in product(sorted(tier_sizes), repeat=2)),
        schema,
    )


def find_tier_zones(tiered: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Assign each region to a zone: its connected component of same-tier neighbours, named after the smallest key."""
    mean_cols = [f"{name}_mean" for name in MEASURES]
    # Connected components shuffles every edge many times, so use numeric node ids instead of string keys.
    regions = _filter_classified(
        tiered.withColumn("node", monotonically_increasing_id()),
        LABEL,
        "node",
        *mean_cols,
    )
    edges = _join_pair_tiers(
        neighbours.filter(col(REGION_KEY) < col(NEIGHBOUR)), regions, "node"
    )
    same_tier_edges = edges.filter(col(LABEL) == col("neighbour_cluster"))
    roots = connected_components(same_tier_edges.select("node", "neighbour_node"))
    members = checkpoint(
        regions.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    zones = members.groupBy("root").agg(
        F.min(REGION_KEY).alias("zone_name"),
        F.count("*").alias("zone_regions"),
        *(avg(name).alias(f"zone_{name}") for name in mean_cols),
    )
    return salted_join(members, zones, ["root"], ["node"], "inner").select(
        REGION_KEY, LABEL, *zones.drop("root").columns
    )


def hot_spots(yearly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic for each key, year and measure with a value, and flag hot and cold spots."""
    local_stats = _with_global_stats(yearly, neighbours).withColumn(
        "w", col("neighbours") + 1
    )
    local_stats = local_stats.withColumn(
        "local_mean", F.expr("(value + coalesce(around * neighbours, 0)) / w")
    )
    score_sql = "if(w > 1 AND w < n, try_divide(local_mean - mean, deviation) * sqrt(w / (n - w) * (n - 1)), NULL)"
    scored = local_stats.withColumn("hotspot_score", F.expr(score_sql))
    spot = when(col("hotspot_score") > _CRITICAL_Z_SCORE, "high").when(
        col("hotspot_score") < -_CRITICAL_Z_SCORE, "low"
    )
    output_cols = [
        REGION_KEY,
        YEAR,
        "measure",
        "neighbours",
        "local_mean",
        "hotspot_score",
    ]
    return scored.select(*output_cols, spot.otherwise("none").alias("spot"))


def autocorrelation(yearly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute Moran's I and its expected value per year and measure. Moran's I is null with no links or zero variance."""
    cross_product_sql = "sum((value - mean) * (around - mean) * neighbours)"
    # Both directions of an edge give the same product, so only one is computed.
    return (
        _with_global_stats(yearly, neighbours.filter(col(REGION_KEY) < col(NEIGHBOUR)))
        .groupBy(YEAR, "measure")
        .agg(
            F.count("*").alias("regions"),
            (2 * F.sum("neighbours")).alias("links"),
            F.expr(
                f"try_divide({cross_product_sql}, sum(neighbours * deviation * deviation)) AS morans_i"
            ),
            F.expr("try_divide(-1, count(*) - 1) AS by_chance"),
        )
    )


def estimates_from_neighbours(yearly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Estimate each missing measure in a key's reported years as the mean of its neighbours' values, if any.

    Only keys with missing values are joined to their neighbours, and only the affected years are aggregated.
    """
    series = _collect_time_series(yearly)
    incomplete = _filter_years(
        series, lambda record: reduce(or_, (record[name].isNull() for name in MEASURES))
    )
    neighbour_split = split_skewed_groups(neighbours, [NEIGHBOUR], [REGION_KEY])
    key_split = split_skewed_groups(
        neighbour_split.rows.withColumnRenamed(BLOCK_ID_COL, "_neighbour_block"),
        [REGION_KEY],
        [NEIGHBOUR],
    )
    incomplete_edges = key_split.join(
        incomplete.select(REGION_KEY, col(YEAR).alias("asked"))
    )
    incomplete_split = replace(
        neighbour_split,
        rows=incomplete_edges.drop(BLOCK_ID_COL).withColumnRenamed(
            "_neighbour_block", BLOCK_ID_COL
        ),
    )
    joined = incomplete_split.join(series.withColumnRenamed(REGION_KEY, NEIGHBOUR))
    neighbour_series = _filter_years(
        joined, lambda record: array_contains("asked", record[YEAR])
    )
    gaps = _aggregate_neighbour_series(
        incomplete, neighbour_series, key_split.is_heavy
    ).filter(col("value").isNull())
    return gaps.select(
        REGION_KEY, YEAR, "measure", "neighbours", col("around").alias("estimate")
    )


def _collect_time_series(yearly: DataFrame) -> DataFrame:
    """Return one row per key, with parallel arrays of its years and of each measure."""
    nested = yearly.groupBy(REGION_KEY).agg(
        collect_list(struct(YEAR, *MEASURES)).alias("history")
    )
    sorted_series = nested.withColumn("history", sort_array("history"))
    with limit_scan_split_size(yearly.sparkSession):
        return checkpoint(
            sorted_series.select(
                REGION_KEY, *(f"history.{name}" for name in (YEAR, *MEASURES))
            )
        )


def _filter_years(
    series: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter each time series to the years matching ``predicate``, dropping any series left empty."""
    filtered = series.select(
        REGION_KEY, F.filter(arrays_zip(YEAR, *MEASURES), predicate).alias("history")
    )
    return filtered.filter(size("history") > 0).select(
        REGION_KEY, *(f"history.{name}" for name in (YEAR, *MEASURES))
    )


def _explode_years(series: DataFrame) -> DataFrame:
    return series.select(
        *series.drop(YEAR, *MEASURES).columns, inline(arrays_zip(YEAR, *MEASURES))
    )


def _spatial_lag(series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return, per key, year and measure: the ``value``, the count of ``neighbours`` with a value, and their mean (``around``)."""
    neighbour_series = salted_join(
        neighbours,
        series.withColumnRenamed(REGION_KEY, NEIGHBOUR),
        [NEIGHBOUR],
        [REGION_KEY],
        "inner",
    )
    return _aggregate_neighbour_series(
        series,
        neighbour_series.drop(NEIGHBOUR),
        split_skewed_groups(neighbours, [REGION_KEY], [NEIGHBOUR]).is_heavy,
    )


def _aggregate_neighbour_series(
    series: DataFrame, neighbour_series: DataFrame, is_skewed: Column
) -> DataFrame:
    """Compute the ``_spatial_lag`` output for ``series`` from the ``neighbour_series`` already joined to their keys.

    Each series is shuffled as one row per edge and exploded only in the task that aggregates it. Rows for
    skewed keys are instead partially aggregated before the shuffle, so no single task receives them all.
    """
    combined = union_all(
        [
            series.withColumn("own", lit(True)),
            neighbour_series.withColumn("own", lit(False)),
        ]
    )

    is_own, agg_exprs, cases = col("own"), [], {}
    for name in MEASURES:
        neighbour_value = when(~is_own & col(YEAR).isNotNull(), col(name))
        stats = {
            "value": F.max(when(is_own, col(name))),
            "neighbours": F.count(neighbour_value),
            "around": avg(neighbour_value),
        }
        agg_exprs += [expr.alias(f"{name}_{stat}") for stat, expr in stats.items()]
        cases[name] = {stat: col(f"{name}_{stat}") for stat in stats}

    aggregated = union_all(
        _explode_years(subset)
        .groupBy(REGION_KEY, YEAR)
        .agg(bool_or(is_own).alias("reported"), *agg_exprs)
        for subset in (
            repartition_evenly(combined.filter(~is_skewed), REGION_KEY),
            combined.filter(is_skewed),
        )
    )
    return unpivot_cases(
        aggregated.filter("reported"), [REGION_KEY, YEAR], "measure", cases
    )


def _with_global_stats(yearly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each non-null value's spatial lag, with the count ``n``, ``mean`` and ``deviation`` for its year and measure."""
    series = _collect_time_series(yearly)
    cases = {name: {"value": col(name)} for name in MEASURES}
    values = unpivot_cases(_explode_years(series), [YEAR], "measure", cases).dropna()
    global_stats = values.groupBy(YEAR, "measure").agg(
        F.count("*").alias("n"),
        avg("value").alias("mean"),
        when(F.min("value") < F.max("value"), stddev_pop("value")).alias("deviation"),
    )
    # One row per year and measure is small enough to broadcast; ``collect_bounded`` enforces the limit.
    stats_rows = collect_bounded(
        global_stats, MAX_YEARS * len(MEASURES), "years and measures"
    )
    stats_df = create_local_df(
        yearly.sparkSession, stats_rows, global_stats.schema.simpleString()
    )
    return (
        _spatial_lag(series, neighbours)
        .dropna(subset="value")
        .join(broadcast(stats_df), [YEAR, "measure"])
    )


def _filter_classified(tiered: DataFrame, *columns: str) -> DataFrame:
    return checkpoint(tiered.select(REGION_KEY, *columns)).filter(col(LABEL) != NO_DATA)


def _join_pair_tiers(
    neighbours: DataFrame, regions: DataFrame, *extra_cols: str
) -> DataFrame:
    tiers = regions.select(REGION_KEY, LABEL, *extra_cols)
    edges_with_tier = checkpoint(
        salted_join(neighbours, tiers, [REGION_KEY], [NEIGHBOUR], "inner")
    )
    neighbour_tiers = tiers.toDF(
        NEIGHBOUR, *(f"neighbour_{name}" for name in (LABEL, *extra_cols))
    )
    return salted_join(
        edges_with_tier, neighbour_tiers, [NEIGHBOUR], [REGION_KEY], "inner"
    )
