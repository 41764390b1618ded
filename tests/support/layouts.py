"""Run a built-in job and validate its output schema and primary key."""

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SCHEMAS = {
    job_name: re.findall(r"(\*?)(\w+) ([^,\s]+)", columns)
    for job_name, columns in re.findall(
        r"(\w+):\n((?: .*\n)+)", Path(__file__).with_suffix(".txt").read_text()
    )
}


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, *args: object, **kwargs: object
) -> DataFrame:
    """Run the job once, check its schema and key uniqueness, and return the materialized result."""
    result_df = job(spark, *args, **kwargs)
    expected_schema = OUTPUT_SCHEMAS[job.__name__]
    assert result_df.dtypes == [(name, dtype) for _, name, dtype in expected_schema]
    table = result_df.toArrow()
    distinct_keys = {
        tuple(row[name] for is_key, name, _ in expected_schema if is_key)
        for row in table.to_pylist()
    }
    assert len(distinct_keys) == len(table)
    return spark.createDataFrame(table, result_df.schema)
