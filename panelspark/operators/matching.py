"""Derive join keys for panel rows and reconcile them with the keys of the boundary features.

A row is *matched* if a boundary feature has the same key. Null and blank names map to the empty key,
which never matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from panelspark.columns import (
    CLEAN_NAME,
    GEO_NAME,
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    NAME,
)
from panelspark.functions.names import (
    CITY_PREFIXES,
    REGENCY_PREFIXES,
    clean_name,
    has_prefix,
    is_named,
)
from panelspark.functions.numbers import finite_or_null
from panelspark.operators.boundaries import feature_keys, with_feature_names
from panelspark.operators.frames import concat_columns, with_column_no_pushdown
from panelspark.operators.skew import salted_join

_COUNT_COLUMNS = ("panel_rows", "null_names", *(f"{name}_missing" for name in MEASURES))


def with_clean_names(panel: DataFrame) -> DataFrame:
    """Add the normalised display name and region key. Nulls are preserved."""
    return panel.withColumns(
        {CLEAN_NAME: clean_name(col(NAME)), REGION_KEY: clean_name(col(GEO_NAME))}
    )


def keyed(panel: DataFrame) -> DataFrame:
    """Prepare the panel for downstream operators: add a non-null join key and set non-finite measures to null."""
    measures = {name: finite_or_null(col(name).cast("double")) for name in MEASURES}
    return with_clean_names(panel).withColumns(
        {REGION_KEY: coalesce(REGION_KEY, lit("")), **measures}
    )


def drop_empty_keys(df: DataFrame) -> DataFrame:
    """Return the rows with a non-empty key."""
    return df.filter(is_named(col(GEO_NAME)))


def filter_matched_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the panel rows whose key is in ``keys``, which must be distinct. Skewed keys are salted."""
    return salted_join(df, keys, [REGION_KEY], [SOURCE_ORDER], "inner")


def filter_matched_regions(regions: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``filter_matched_rows``, for a table already aggregated to a few rows per key, which cannot be skewed.

    Matching commutes with aggregation by key, so aggregating first keeps the join small.
    """
    # Use an inner join because Spark would push a semi join down below the aggregation.
    return regions.join(keys, REGION_KEY)


def count_rows_per_key(df: DataFrame) -> DataFrame:
    """Count the rows for each non-empty key as ``panel_rows``."""
    return drop_empty_keys(df).groupBy(REGION_KEY).agg(count("*").alias("panel_rows"))


def build_key_summary(df: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per key in the panel or the boundaries. All match reports are derived from this summary.

    Besides ``panel_rows``, ``features`` and ``matched``, it contains ``null_names`` (the number of
    empty-key rows whose name is null rather than blank) and ``<measure>_missing``.
    """
    return key_summary_from_counts(_marks(df), features)


def count_by_key_and_name(df: DataFrame) -> DataFrame:
    """Aggregate the panel to counts by key and display name, usable for both the key summary and ``match_counts``."""
    return (
        _marks(df)
        .groupBy(REGION_KEY, NAME)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def key_summary_from_counts(name_counts: DataFrame, features: DataFrame) -> DataFrame:
    """Build the same summary as ``build_key_summary`` from the output of ``count_by_key_and_name``."""
    boundary_keys = feature_keys(features).withColumn("features", lit(1))
    combined = name_counts.drop(NAME).unionByName(
        boundary_keys, allowMissingColumns=True
    )
    counts = combined.groupBy(REGION_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in [*_COUNT_COLUMNS, "features"])
    )
    return with_column_no_pushdown(
        counts,
        "matched",
        expr(f"panel_rows > 0 AND features > 0 AND {REGION_KEY} != ''"),
    )


def reconcile_keys(key_summary: DataFrame) -> DataFrame:
    """Label each key as ``matched``, ``no_boundary`` or ``no_data``. The empty key gets one row per side it appears on."""
    matched = col("matched")
    panel_rows = col("panel_rows")
    features = col("features")
    statuses = array(
        when(matched, "matched"),
        when(~matched & (panel_rows > 0), "no_boundary"),
        when(~matched & (features > 0), "no_data"),
    )
    status = col("status")
    return key_summary.withColumn("status", explode(array_compact(statuses))).select(
        REGION_KEY,
        status,
        when(status == "no_data", 0).otherwise(panel_rows).alias("panel_rows"),
        when(status == "no_boundary", 0).otherwise(features).alias("features"),
    )


def match_counts(df: DataFrame, key_summary: DataFrame) -> DataFrame:
    """Return one row of counts before and after matching. Null and blank names count as two separate unmatched keys."""
    key_counts = key_summary.selectExpr(
        "coalesce(sum(panel_rows), 0) AS panel_rows",
        "coalesce(sum(features), 0) AS features",
        f"count_if(features > 0 AND {REGION_KEY} != '') AS boundary_keys",
        "count_if(matched) AS matched_keys",
        "count_if(NOT matched AND panel_rows > null_names) + count_if(null_names > 0) AS unmatched_keys",
        "coalesce(sum(panel_rows) FILTER (WHERE matched), 0) AS matched_rows",
    )
    name_count = df.agg(count_distinct(NAME).alias("display_names"))
    return concat_columns(key_counts, name_count).select(
        "panel_rows", "display_names", *key_counts.columns[1:]
    )


def first_unmatched_keys(key_summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` unmatched panel keys in code point order. Blank names count as the empty key; nulls are excluded."""
    first_keys = (
        key_summary.filter("NOT matched AND panel_rows > null_names")
        .select(REGION_KEY)
        .orderBy(REGION_KEY)
        .limit(n)
    )
    indexed = first_keys.select(
        posexplode(sort_array(collect_list(REGION_KEY))).alias("index", REGION_KEY)
    )
    return indexed.select((col("index") + 1).alias("list_pos"), REGION_KEY)


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Return the keys shared by a city and a regency, or by more than one display name."""
    flagged = drop_empty_keys(df).select(
        REGION_KEY,
        CLEAN_NAME,
        has_prefix(col(GEO_NAME), CITY_PREFIXES).alias("is_city"),
        has_prefix(col(GEO_NAME), REGENCY_PREFIXES).alias("is_regency"),
    )
    counts = flagged.groupBy(REGION_KEY).agg(
        count("*").alias("panel_rows"),
        count_if("is_city").alias("city_rows"),
        count_if("is_regency").alias("regency_rows"),
        count_distinct(nullif(CLEAN_NAME, lit(""))).alias("display_names"),
    )
    return counts.filter("(city_rows > 0 AND regency_rows > 0) OR display_names > 1")


def match_by_alt_name(df: DataFrame, features: DataFrame) -> DataFrame:
    """Look up each unmatched key among the alternative names of the boundary features.

    A key with exactly one candidate ``boundary_key`` is ``recovered``; a key with several is ``ambiguous``.
    """
    # Emit two rows per feature: its own key, flagged as having a boundary, and its alternative name, mapped to that key.
    name_entries = with_feature_names(features).selectExpr(
        f"stack(2, name_clean, true, NULL, alt_name_clean, false, nullif(name_clean, '')) AS ({REGION_KEY}, own, candidate)"
    )
    lookup = name_entries.groupBy(REGION_KEY).agg(
        bool_or("own").alias("has_shape"),
        count_distinct("candidate").alias("candidates"),
        F.min("candidate").alias("candidate"),
    )
    candidate_count = zeroifnull("candidates")
    status = (
        when(candidate_count == 1, "recovered")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("unmatched")
    )
    unmatched = (
        count_rows_per_key(df)
        .join(lookup, REGION_KEY, "left")
        .filter("has_shape IS NOT TRUE")
    )
    return unmatched.select(
        REGION_KEY,
        "panel_rows",
        candidate_count.alias("candidates"),
        status.alias("status"),
        when(candidate_count == 1, col("candidate")).alias("boundary_key"),
    )


def _marks(df: DataFrame) -> DataFrame:
    flags = (lit(True), *(col(name).isNull() for name in (GEO_NAME, *MEASURES)))
    return df.select(
        REGION_KEY,
        NAME,
        *(
            flag.cast("int").alias(name)
            for name, flag in zip(_COUNT_COLUMNS, flags, strict=True)
        ),
    )
