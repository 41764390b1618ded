"""Jobs that clean region names and match panel keys to boundary features."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import CLEAN_NAME, REGION_KEY, SOURCE_ORDER
from panelspark.operators import aliases, boundaries, matching, sketches, spelling
from panelspark.queries.inputs import QueryInputs


def clean_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both name columns of each panel row: upper case, single spaces, no city or regency prefix."""
    return matching.with_clean_names(QueryInputs(spark, data_dir).panel).select(
        SOURCE_ORDER, CLEAN_NAME, REGION_KEY
    )


def clean_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's cleaned name, cleaned alternative name and lookup key, flagging mismatched stored keys."""
    named_features = boundaries.with_feature_names(
        QueryInputs(spark, data_dir).features
    )
    return named_features.select(
        "feature_pos", "name_clean", "alt_name_clean", "lookup_key", "key_differs"
    )


def feature_property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise free-form feature properties by name and JSON type, flagging those that map publishing overwrites."""
    return boundaries.summarize_properties(QueryInputs(spark, data_dir).features)


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key as matched, panel-only or boundary-only, with its row and feature counts."""
    return matching.reconcile_keys(QueryInputs(spark, data_dir).ledger)


def unmatched_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten panel keys with no matching boundary feature, as a sanity check on a load."""
    return matching.first_unmatched_keys(QueryInputs(spark, data_dir).ledger)


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, names, boundary features and keys before and after matching, to show how much data is dropped."""
    inputs = QueryInputs(spark, data_dir)
    return matching.match_counts(inputs.rows, inputs.ledger)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that different regions share after cleaning, such as a city and a regency with the same name."""
    return matching.find_key_collisions(QueryInputs(spark, data_dir).rows)


def alt_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched panel keys that match a boundary feature's alternative name."""
    inputs = QueryInputs(spark, data_dir)
    return matching.match_by_alt_name(inputs.rows, inputs.features)


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest boundary name within edit distance 2 of each unmatched key, to avoid dropping its rows."""
    return spelling.suggest_names(QueryInputs(spark, data_dir).ledger)


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked transitively by alternative and former names, with each group's panel row count."""
    inputs = QueryInputs(spark, data_dir)
    return aliases.find_alias_groups(inputs.rows, inputs.features)


def approx_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of reporting regions and matched regions, per year and overall."""
    inputs = QueryInputs(spark, data_dir)
    return sketches.estimate_match_counts(inputs.rows, inputs.keys)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keys with a large share of the panel's rows, a sign of catch-all names or merged regions."""
    return sketches.heavy_keys(QueryInputs(spark, data_dir).rows)
