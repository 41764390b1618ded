"""General-purpose DataFrame helpers."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr, first, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.errors import MissingColumnsError, PanelError
from panelspark.session import get_parallelism


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` listing all required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required_cols if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the column(s) {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise an error rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise PanelError(f"more than {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Passing them through Arrow avoids the need for Python workers."""
    struct = StructType.fromDDL(schema)
    record_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row. The inputs are computed concurrently."""
    union_df = union_all(dfs)
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter through a projection by inlining the projected expression. It cannot
    do that through a generator, even one that yields a single element.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def repartition_evenly(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition to the session's full parallelism ahead of compute-intensive work.

    By default, Spark would derive the partition count from the compressed size and use too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *partition_cols)


def unpivot_cases(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    cases: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and case: ``id_cols``, the case name in ``label_col``, then its columns."""
    structs = (
        F.struct(
            lit(case).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for case, columns in cases.items()
    )
    return df.select(*id_cols, inline(array(*structs)))


def with_group_constants(
    df: DataFrame,
    name: str,
    sql_type: str,
    values: Mapping[Hashable, object],
    group_col: str | None = None,
) -> DataFrame:
    """Add a column of type ``sql_type`` holding a per-group constant: a number or a nested list of numbers.

    Without ``group_col``, the value under the key ``None`` is added as a literal. Groups missing from
    ``values`` get null. ``values`` is broadcast, so callers must keep its size bounded.
    """
    if group_col is None:
        return df.withColumn(
            name, expr(f"cast({_sql_literal(values.get(None))} as {sql_type})")
        )
    schema = f"`{group_col}` {df.schema[group_col].dataType.simpleString()}, {name} {sql_type}"
    return df.join(
        broadcast(create_local_df(df.sparkSession, values.items(), schema)),
        group_col,
        "left",
    )


def _sql_literal(value: object) -> str:
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(_sql_literal, value))})"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return "null" if value is None else f"{value:d}L"
