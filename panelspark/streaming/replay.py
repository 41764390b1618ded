"""Backfill a streaming job from a table of historical data."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from panelspark.streaming.job import StreamJob


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split the rows into roughly equal batches by a non-null numeric or timestamp column."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    arrival_time = col(arrival_col).cast("double")
    split_points = (
        df.agg(percentile_approx(arrival_time, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    bounds = pairwise([float("-inf"), *split_points, float("inf")])
    return [
        df.filter((arrival_time > lower) & (arrival_time <= upper))
        for lower, upper in bounds
    ]


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Write the rows to the job's input folder in batches ordered by ``arrival_col`` and return the job's result.

    The job is started for each batch and stops once it has caught up, as it would under a scheduler.
    """
    input_folder = job.folder / "inbox"
    for i, batch_df in enumerate(split_by_arrival(df, arrival_col, num_batches)):
        if not input_folder.has(name := f"delivery-{i:06d}"):
            input_folder.publish_table(name, batch_df)
        stream_df = (
            job.spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_folder.path)
        )
        job.start(stream_df).awaitTermination()
    return job.result()
