"""Exact yearly sums that support retracting rows without rounding error.

A floating-point sum loses small values once a very large one is added, so retracting an erroneous value of
1e20 would leave the mean permanently wrong. Instead, each value is split into an integer mantissa and a
base-2 exponent, and mantissas are summed as integers per exponent. This is exact and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panelspark.columns import MEASURES, YEAR
from panelspark.operators.frames import unpivot_cases, union_all

_MANTISSA_BITS = 53
_LEAST_EXPONENT = -1074


def terms(df: DataFrame, sign: int = 1) -> DataFrame:
    """Convert rows to mantissa and exponent terms to add to the sums. A ``sign`` of -1 retracts the rows."""
    values_df = unpivot_cases(
        df, [YEAR], "measure", {name: {"value": col(name)} for name in MEASURES}
    )
    exponent_sql = f"if(value IS NULL, NULL, int(greatest(floor(log2(abs(value))) - {_MANTISSA_BITS}, {_LEAST_EXPONENT})))"
    return values_df.withColumn("exponent", expr(exponent_sql)).selectExpr(
        YEAR,
        "measure",
        "exponent",
        f"bigint({sign}) AS rows",
        f"cast({sign} * bigint(value / pow(2, exponent)) AS decimal(38, 0)) AS mantissa",
    )


def add(*partial_sums: DataFrame) -> DataFrame:
    """Merge terms and existing sums into one row per year, measure and exponent."""
    grouped = union_all(partial_sums).groupBy(YEAR, "measure", "exponent")
    return grouped.agg(
        F.sum("rows").alias("rows"), F.sum("mantissa").alias("mantissa")
    ).filter("rows != 0")


def yearly_means(sums_df: DataFrame) -> DataFrame:
    """Return each year's ``panel_rows`` count and the mean of each measure, ignoring missing values."""

    def build_mean_sql(measure: str) -> str:
        filter_clause = f"FILTER (WHERE measure = '{measure}' AND exponent IS NOT NULL)"
        return f"sum(double(mantissa) * pow(2, exponent)) {filter_clause} / sum(rows) {filter_clause} AS {measure}_nasional"

    row_count_sql = f"sum(rows) FILTER (WHERE measure = '{MEASURES[0]}') AS panel_rows"
    return sums_df.groupBy(YEAR).agg(
        expr(row_count_sql), *(expr(build_mean_sql(name)) for name in MEASURES)
    )
