"""Streaming jobs, each backfilled by replaying its input table in several batches and stopping after each one."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import (
    CLEAN_NAME,
    COLOR,
    FEATURE_COLUMNS,
    REGION_KEY,
    LABEL,
    SOURCE_ORDER,
    REQUIRED_COLUMNS,
)
from panelspark.operators.boundaries import boundary_keys
from panelspark.plans.shapes import Collections
from panelspark.queries.inputs import QueryInputs
from panelspark.sources.csv_delivery import LINE_ID_COLUMNS
from panelspark.sources.folders import Folder
from panelspark.sources.geojson import split_collections
from panelspark.streaming.deliveries import DeliveryStream
from panelspark.streaming.panel_rows import (
    GapFillStream,
    OnlineTierStream,
    ProfileStream,
)
from panelspark.streaming.replay import replay
from panelspark.streaming.revision_feed import (
    FeedQualityStream,
    NationalMeansStream,
    RevisionStream,
    TierScoringStream,
)


def stream_csv_prepare(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse, clean and match CSV files as they arrive, appending the valid rows to a table."""
    inputs = QueryInputs(spark, data_dir)
    keys_df = boundary_keys(
        Collections(split_collections(inputs.boundary_files)).features
    )
    prepared_df = replay(
        DeliveryStream(Folder.for_output(spark, out, "deliveries"), keys_df),
        inputs.panel_files,
        "file_id",
    )
    return prepared_df.select(
        *LINE_ID_COLUMNS, *REQUIRED_COLUMNS, CLEAN_NAME, REGION_KEY
    )


def stream_region_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each region's profile as panel rows arrive, in any order."""
    inputs = QueryInputs(spark, data_dir)
    return replay(
        ProfileStream(Folder.for_output(spark, out, "profiles"), inputs.keys),
        inputs.panel,
        SOURCE_ORDER,
    )


def stream_gap_fill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Impute missing values as panel rows arrive, correcting earlier estimates when a late row changes adjacent values."""
    inputs = QueryInputs(spark, data_dir)
    return replay(
        GapFillStream(Folder.for_output(spark, out, "gap-fill"), inputs.keys),
        inputs.panel,
        SOURCE_ORDER,
    )


def stream_online_tiers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the four tier centroids online as panel rows arrive, then assign all regions using the final centroids."""
    inputs = QueryInputs(spark, data_dir)
    tiers_df = replay(
        OnlineTierStream(Folder.for_output(spark, out, "online-tiers"), inputs.keys),
        inputs.panel,
        SOURCE_ORDER,
    )
    return tiers_df.select(REGION_KEY, *FEATURE_COLUMNS, LABEL, COLOR)


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest state of each revised panel row from a feed with late events, duplicates and deletes."""
    job = RevisionStream(Folder.for_output(spark, out, "revisions"))
    return replay(job, QueryInputs(spark, data_dir).revisions, "received_at")


def stream_national_means(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the yearly national means as values are inserted, updated and deleted."""
    inputs = QueryInputs(spark, data_dir)
    job = NationalMeansStream(
        Folder.for_output(spark, out, "national-means"), inputs.panel, inputs.keys
    )
    return replay(job, inputs.revisions, "received_at")


def stream_tier_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rescore regions with the saved model as revisions arrive, and log tier changes."""
    inputs = QueryInputs(spark, data_dir)
    job = TierScoringStream(
        Folder.for_output(spark, out, "tier-scoring"),
        inputs.panel,
        inputs.keys,
        inputs.model,
    )
    return replay(job, inputs.revisions, "received_at")


def stream_daily_feed_quality(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor the revision feed by issue date: volume, late and invalid records, unmatched names and missing values."""
    inputs = QueryInputs(spark, data_dir)
    job = FeedQualityStream(Folder.for_output(spark, out, "feed-quality"), inputs.keys)
    return replay(job, inputs.revisions, "received_at")
