"""Suggest corrections for misspelled region names using an exact edit-distance similarity join.

Each name is split into five segments. An edit affects one segment, so a similar name contains all the
others, shifted by at most the number of edits. Those segments form the blocking key, and only names in the
same bucket are compared. The partitioning scheme follows Pass-Join (Li, Deng, Wang and Feng, 2011).

Names with a long common substring produce oversized buckets. Since they only differ in the segments left
out of the key (the ``open`` text), such buckets are split recursively on that text. No matching pair is lost.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, levenshtein, zeroifnull

from panelspark.columns import REGION_KEY
from panelspark.operators.frames import repartition_evenly, union_all
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint, get_parallelism

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5


def suggest_names(key_summary: DataFrame) -> DataFrame:
    """For each unmatched key from ``build_key_summary``, suggest the closest key with a geometry, if within two edits.

    Ties are broken by the smallest key, and ``equally_near`` counts the tied candidates.
    """
    keys = checkpoint(key_summary.select(REGION_KEY, "panel_rows", "features")).filter(
        col(REGION_KEY) != ""
    )
    unmatched_df = keys.filter("features = 0")
    suggestions = (
        find_nearest_pairs(
            unmatched_df.select(REGION_KEY),
            keys.filter("features > 0").select(REGION_KEY),
        )
        .groupBy(col("probe").alias(REGION_KEY), "edits")
        .agg(F.min("target").alias("suggestion"), count("*").alias("equally_near"))
    )
    return unmatched_df.join(suggestions, REGION_KEY, "left").select(
        REGION_KEY,
        "panel_rows",
        "suggestion",
        "edits",
        zeroifnull("equally_near").alias("equally_near"),
    )


def find_nearest_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``find_fuzzy_pairs`` matches at each probe's minimum edit distance. The inputs must be disjoint.

    Far more names match at distance 2 than at 1, so the search is only widened for probes that are still unmatched.
    """
    matches = []
    unmatched_probes = probes.toDF("probe")
    for distance in range(1, MAX_EDIT_DISTANCE + 1):
        matches.append(
            checkpoint(find_fuzzy_pairs(unmatched_probes, targets, max_edits=distance))
        )
        unmatched_probes = unmatched_probes.join(matches[-1], "probe", "left_anti")
    return union_all(matches)


def find_fuzzy_pairs(
    probes: DataFrame,
    targets: DataFrame,
    max_bucket_pairs: int = 4096,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs within ``max_edits``, with their ``edits``. Each input must be deduplicated.

    A bucket that would need more than ``max_bucket_pairs`` comparisons is split further. If its ``open`` text is
    too short to split, its names really are similar, and its probes are salted to spread them across tasks.
    """
    names = union_all(
        df.toDF("name").selectExpr(
            "name", "name AS open", "0L AS bucket", f"{is_probe} AS is_probe"
        )
        for df, is_probe in ((probes, True), (targets, False))
    )
    candidates = []
    while True:
        names = checkpoint(_generate_blocking_keys(names, max_edits))
        shared_buckets = LookupTable(
            _find_shared_buckets(names, max_bucket_pairs, max_edits), ["bucket"]
        )
        names = checkpoint(shared_buckets.join(names, ["name"]))
        joinable_df = names.filter("NOT crowded")
        left = joinable_df.filter("is_probe").selectExpr(
            "bucket", "pmod(xxhash64(name), salts) AS salt", "name AS probe"
        )
        explode_salts = "explode(sequence(0L, salts - 1)) AS salt"
        right = joinable_df.filter("NOT is_probe").selectExpr(
            "bucket", explode_salts, "name AS target"
        )
        candidates.append(left.join(right, ["bucket", "salt"]))
        if shared_buckets.table.filter("crowded").isEmpty():
            break
        names = names.filter("crowded").distinct()

    edit_distance = levenshtein("probe", "target", max_edits).alias("edits")
    return (
        union_all(candidates)
        .select("probe", "target", edit_distance)
        .filter("edits >= 0")
        .distinct()
    )


def _generate_blocking_keys(names: DataFrame, max_edits: int) -> DataFrame:
    """Emit a blocking key for each way to exclude one segment per edit. For probes, excluded segments vary in length by up to 1."""

    def build_variants_expr(*length_deltas: int) -> str:
        variants = product(
            combinations(range(_NUM_SEGMENTS), max_edits),
            product(length_deltas, repeat=max_edits),
        )
        return f"array({', '.join(str(segment_ids + deltas) for segment_ids, deltas in variants)})"

    segment_cols, delta_cols = (
        [f"{prefix}{i}" for i in range(max_edits)] for prefix in ("segment", "growth")
    )
    boundaries = {}
    for i, segment_col in enumerate(segment_cols):
        for side, offset in (("start", 0), ("end", 1)):
            target_position = (
                f"int(({segment_col} + {offset}) * size div {_NUM_SEGMENTS})"
            )
            boundaries[f"{side}{i}"] = " + ".join(
                [target_position, *delta_cols[: i + offset]]
            )
    spans = (
        repartition_evenly(names, "name")
        .select(
            "*",
            inline(
                expr(
                    f"if(is_probe, {build_variants_expr(-1, 0, 1)}, {build_variants_expr(0)})"
                )
            ).alias(*segment_cols, *delta_cols),
        )
        .selectExpr("*", f"length(open) - {' - '.join(delta_cols)} AS size")
        .selectExpr(
            "*", *(f"{position} AS {name}" for name, position in boundaries.items())
        )
        .filter(
            " AND ".join(
                ["size >= 0", *(f"start{i} <= end{i}" for i in range(max_edits))]
            )
        )
    )
    substrings = [
        f"substr(open, {start} + 1, {end} - {start})"
        for start, end in pairwise(["0", *boundaries, "length(open)"])
    ]
    return spans.selectExpr(
        "name",
        "is_probe",
        f"concat({', '.join(substrings[1::2])}) AS open",
        f"xxhash64(bucket, size, {', '.join(segment_cols + substrings[::2])}) AS bucket",
    )


def _find_shared_buckets(
    names: DataFrame, max_bucket_pairs: int, max_edits: int
) -> DataFrame:
    """Return buckets with both probes and targets, whether each needs splitting (``crowded``) and its salt count (``salts``)."""
    bucket_stats = names.groupBy("bucket").agg(
        expr("double(count_if(is_probe)) * count_if(NOT is_probe) AS pairs"),
        expr("max(length(open)) FILTER (WHERE NOT is_probe) AS open_length"),
    )
    return bucket_stats.filter("pairs > 0").selectExpr(
        "bucket",
        f"pairs > {max_bucket_pairs} AND open_length > {max_edits} AS crowded",
        f"least(ceil(pairs / {max_bucket_pairs}), {get_parallelism(names.sparkSession)}) AS salts",
    )
