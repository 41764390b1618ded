"""Names and properties of the map shapes.

A table of features has the JSON text of each feature's properties in ``properties_json``. Only
top-level members count, and anything but a JSON object counts as empty.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_entries,
    map_filter,
    transform,
    when,
)

from panelspark.columns import COLOR, METRIC_COLUMNS, REGION_KEY, LABEL, NAME
from panelspark.functions.json_values import (
    fields_fragment,
    json_type,
    member,
    members,
    extract_name,
    build_json_object,
    fragment_excluding,
    with_parsed_json,
)
from panelspark.functions.names import clean_name
from panelspark.operators.frames import require_columns

# The properties that publishing the map takes from a region's profile.
PUBLISHED_PROPERTIES = (LABEL, COLOR, *METRIC_COLUMNS, NAME)
_NAME_PROPERTIES = ("name", "alt_name", "name_clean")


def with_properties(features: DataFrame) -> DataFrame:
    """Add the parsed ``properties``. If they come member by member, only the names need parsing."""
    require_columns(features, ["properties_json"], "the table of features")
    if "property_texts" in features.columns:
        return with_parsed_json(
            features,
            "properties",
            build_json_object(_raw_properties_fragment(_NAME_PROPERTIES, among=True)),
        )
    return with_parsed_json(features, "properties", col("properties_json"))


def with_feature_names(features: DataFrame) -> DataFrame:
    """Add ``properties``, both cleaned names, and the ``lookup_key`` under which the map finds the region.

    ``name_clean`` and ``alt_name_clean`` are always computed afresh. The name stands in for an absent
    ``alt_name``, but not for a null one. The lookup key trusts a stored ``name_clean`` property, even
    a null one, and ``key_differs`` marks the features where the two disagree.
    """
    properties = col("properties")
    name_clean = col("name_clean")

    def if_present(name: str, value: Column) -> Column:
        return when(member(properties, name).isNull(), name_clean).otherwise(value)

    return (
        with_properties(features)
        .withColumns(
            {
                "name_clean": extract_name(properties, "name"),
                "alt_name_clean": extract_name(properties, "alt_name"),
            }
        )
        .withColumn("name_clean", clean_name(name_clean))
        .withColumn(
            "alt_name_clean", if_present("alt_name", clean_name(col("alt_name_clean")))
        )
        .withColumn(
            "lookup_key",
            if_present("name_clean", extract_name(properties, "name_clean")),
        )
        .withColumn("key_differs", ~col("lookup_key").eqNullSafe(name_clean))
    )


def properties_excluding(features: DataFrame, names: Iterable[str]) -> Column:
    """The fragment of all properties but ``names``: as they were delivered if that is known, or else as parsed."""
    if "property_texts" in features.columns:
        return _raw_properties_fragment(names, among=False)
    return fragment_excluding(col("properties"), names)


def store_clean_names(features: DataFrame) -> DataFrame:
    """Set ``name_clean`` and ``alt_name_clean`` in each feature's ``properties_json``, overwriting stored values."""
    names = {name: col(name) for name in ("name_clean", "alt_name_clean")}
    renewed = build_json_object(
        properties_excluding(features, names), fields_fragment(names)
    )
    return (
        with_feature_names(features)
        .withColumn("properties_json", renewed)
        .select(features.columns)
    )


def feature_keys(features: DataFrame) -> DataFrame:
    """One row per feature with its key, which is the empty string if the feature has no usable name."""
    named = with_properties(features).select(
        extract_name(col("properties"), "name").alias("name")
    )
    return named.select(coalesce(clean_name(col("name")), lit("")).alias(REGION_KEY))


def boundary_keys(features: DataFrame) -> DataFrame:
    """The distinct keys that have a shape. The empty key is not among them."""
    # A filter would be copied to the other side of every join, which would then clean each name twice.
    return (
        feature_keys(features)
        .select(explode(array_remove(array(REGION_KEY), "")).alias(REGION_KEY))
        .distinct()
    )


def summarize_properties(features: DataFrame) -> DataFrame:
    """Count the features by property name and JSON type, and mark the properties that the map overwrites."""
    found = with_properties(features).select(
        "feature_pos", explode(members(col("properties"))).alias("property", "value")
    )
    return (
        found.groupBy("property", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("features"), F.min("feature_pos").alias("first_feature"))
        .withColumn("overwritten", col("property").isin(*PUBLISHED_PROPERTIES))
    )


def _raw_properties_fragment(names: Iterable[str], among: bool) -> Column:
    chosen = map_filter(
        "property_texts", lambda name, _: name.isin(*map(json.dumps, names)) == among
    )
    return array_join(
        transform(
            map_entries(chosen), lambda each: concat_ws(":", each.key, each.value)
        ),
        ",",
    )
