"""Spatial queries over neighbouring regions, using polygons that share borders."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import neighbours
from panelspark.queries.inputs import QueryInputs


def tier_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed tier adjacency with that expected by chance, to detect spatial clustering of poor regions."""
    inputs = QueryInputs(spark, data_dir)
    return neighbours.tier_adjacency(
        inputs.scored, neighbours.find_neighbour_pairs(inputs.mosaic)
    )


def tier_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of same-tier regions, such as high-poverty areas, with their size and metrics."""
    inputs = QueryInputs(spark, data_dir)
    return neighbours.find_tier_zones(
        inputs.scored, neighbours.find_neighbour_pairs(inputs.mosaic)
    )


def yearly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yearly hot and cold spots, where a measure is unusually high or low across a region and its neighbours."""
    inputs = QueryInputs(spark, data_dir)
    return neighbours.hot_spots(
        inputs.yearly, neighbours.find_neighbour_pairs(inputs.mosaic)
    )


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spatial autocorrelation per year, to track whether poverty is becoming more concentrated."""
    inputs = QueryInputs(spark, data_dir)
    return neighbours.autocorrelation(
        inputs.yearly, neighbours.find_neighbour_pairs(inputs.mosaic)
    )


def neighbour_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing values from neighbouring regions, as a cross-check on interpolation and median imputation."""
    inputs = QueryInputs(spark, data_dir)
    return neighbours.estimates_from_neighbours(
        inputs.yearly, neighbours.find_neighbour_pairs(inputs.mosaic)
    )
