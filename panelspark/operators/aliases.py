"""Grouping of region names that are transitively linked by alternative or former names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, zeroifnull

from panelspark.columns import REGION_KEY
from panelspark.operators.boundaries import with_feature_names
from panelspark.operators.components import connected_components
from panelspark.operators.matching import count_rows_per_key
from panelspark.operators.skew import salted_join
from panelspark.session import checkpoint


def find_alias_groups(panel_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return one row per feature name, with its alias group's smallest name, name count and panel row count."""
    edges_df = checkpoint(
        with_feature_names(features_df).selectExpr(
            "nullif(name_clean, '') AS one", "nullif(alt_name_clean, '') AS other"
        )
    )
    names_df = (
        edges_df.select(explode(array("one", "other")).alias("name"))
        .dropna()
        .distinct()
    )
    members_df = checkpoint(
        names_df.join(
            connected_components(edges_df).toDF("name", "root"), "name", "left"
        )
        .join(
            count_rows_per_key(panel_df).withColumnRenamed(REGION_KEY, "name"),
            "name",
            "left",
        )
        .select(
            "name",
            coalesce("root", "name").alias("group_name"),
            zeroifnull("panel_rows").alias("panel_rows"),
        )
    )
    totals_df = members_df.groupBy("group_name").agg(
        count("*").alias("group_size"), F.sum("panel_rows").alias("group_panel_rows")
    )
    return salted_join(members_df, totals_df, ["group_name"], ["name"], "inner").select(
        "name", *totals_df.columns
    )
