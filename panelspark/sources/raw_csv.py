"""Strict CSV ingestion: each file is loaded in full or rejected, so rows are never silently dropped or misaligned.

The dialect matches ``csv_delivery``, except that a quoted cell may span lines. A file is rejected with its
first error: it is ``empty``, a quote is unclosed or followed by text (``bad_quote``), a required column
is missing (``bad_header``), or a record has more cells than the header (``too_wide``). Short records and
records without a valid year are not errors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from panelspark.columns import SOURCE_ORDER, REQUIRED_COLUMNS
from panelspark.errors import PanelError
from panelspark.operators.frames import create_local_df, union_all
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint
from panelspark.sources import csv_delivery
from panelspark.sources.tables import list_input_files, read_delivery

_CELL_PATTERN = r'"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+'
# After a quoting error, the rest of the file matches as a single record, which then fails to split into cells.
_RECORD_PATTERN = (
    rf"((?:(?:{_CELL_PATTERN}),)*+(?:{_CELL_PATTERN})(?=\r?\n|\z)|(?s:.++))"
)
_MAX_REPORTED_ERRORS = 10


def parse_raw_files(files_df: DataFrame) -> DataFrame:
    """Parse whole files into one row per data record, plus one row per file with an invalid header.

    ``line_no`` numbers the non-empty records, starting at 1 for the header. ``reason`` holds the error code, if any.
    """
    text = regexp_replace("file_text", r"^\x{FEFF}", "")
    headers_df = csv_delivery.with_headers(
        files_df, regexp_extract("file_text", rf"^\x{{FEFF}}?+{_RECORD_PATTERN}", 1)
    )
    records = array_remove(
        regexp_extract_all(text, lit(rf"\G{_RECORD_PATTERN}(?:\r?\n)?")), ""
    )
    return _parse_with_errors(headers_df, csv_delivery.data_lines(headers_df, records))


def refusals(records_df: DataFrame) -> DataFrame:
    """Return each rejected ``file_id`` with its first error as ``status`` and that record's number and text."""
    first_error = F.min(struct("line_no", col("reason").alias("status"), "text")).alias(
        "first"
    )
    return (
        records_df.filter(col("reason").isNotNull())
        .groupBy("file_id")
        .agg(first_error)
        .select("file_id", "first.*")
    )


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one raw panel, or raise a ``PanelError`` listing the rejected files.

    Columns are resolved from each file's own header, and extra columns are preserved. If present, ``src_order``
    must be a unique integer; otherwise it is derived from each row's position in the files. Files are read line
    by line in parallel; only a file with multiline cells must first be split into records by a single task.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("file_id"),
        _place(col("_metadata.file_block_start"), monotonically_increasing_id()).alias(
            "line_no"
        ),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    has_broken_quoting = (
        col("line").contains('"') & csv_delivery.split_cells(col("line")).isNull()
    )
    multiline_ids = [
        file_id
        for (file_id,) in lines_df.filter(has_broken_quoting)
        .select("file_id")
        .distinct()
        .collect()
    ]
    empty_files = [
        (file.path, "empty") for file in list_input_files(raw_df) if not file.size
    ]
    parsed_dfs = [
        _parse_lines(lines_df.filter(~col("file_id").isin(multiline_ids))),
        create_local_df(spark, empty_files, "file_id string, reason string"),
    ]
    if multiline_ids:
        multiline_df = parse_raw_files(
            read_delivery(spark, path).filter(col("file_id").isin(multiline_ids))
        )
        parsed_dfs.append(
            multiline_df.withColumn("line_no", _place(lit(0), col("line_no")))
        )
    records_df = checkpoint(union_all(parsed_dfs))

    if rejected := refusals(records_df).orderBy("file_id").take(_MAX_REPORTED_ERRORS):
        errors = (
            f"{row.file_id}: {row.status}" + (f" at {row.text!r}" if row.text else "")
            for row in rejected
        )
        raise PanelError("refused " + "; ".join(errors))
    panel_df = records_df.select(
        *REQUIRED_COLUMNS,
        struct(*csv_delivery.LINE_ID_COLUMNS).alias("_place"),
        "extra",
    )
    return _with_source_order(csv_delivery.with_extra_columns(panel_df))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of files that have one record per line. The output matches ``parse_raw_files``."""
    lines_df = checkpoint(lines_df)
    first_lines_df = lines_df.groupBy("file_id").agg(
        expr("min(line_no) AS header_no"), expr("min_by(line, line_no) AS line")
    )
    headers_df = csv_delivery.with_headers(
        first_lines_df.withColumn("file_text", concat("line", lit("\n"))), col("line")
    )
    header_lookup = LookupTable(
        csv_delivery.with_column_indices(headers_df.drop("line")), ["file_id"]
    )
    data_lines_df = header_lookup.join(lines_df, ["line_no"]).filter(
        "status = 'ok' AND line_no > header_no AND line != ''"
    )
    return _parse_with_errors(header_lookup.table, data_lines_df)


def _parse_with_errors(headers_df: DataFrame, data_lines_df: DataFrame) -> DataFrame:
    header_error = when(
        (col("status") != "empty") & col("header").isNull(), "bad_quote"
    ).otherwise(col("status"))
    record_error = expr(
        "CASE reason WHEN 'broken_quoting' THEN 'bad_quote' WHEN 'too_many_cells' THEN 'too_wide' END"
    )
    excerpt = when(record_error.isNotNull(), substring_index("text", "\n", 1))
    return union_all(
        [
            csv_delivery.parse_lines(data_lines_df).withColumns(
                {"reason": record_error, "text": excerpt}
            ),
            headers_df.filter("status != 'ok'").select(
                "file_id", header_error.alias("reason")
            ),
        ]
    )


def _place(block_start: Column, row_id: Column) -> Column:
    return struct(block_start.cast("bigint").alias("block"), row_id.alias("row"))


def _with_source_order(panel_df: DataFrame) -> DataFrame:
    if SOURCE_ORDER not in map(str.lower, panel_df.columns):
        return panel_df.withColumnRenamed("_place", SOURCE_ORDER)
    typed_df = panel_df.drop("_place").withColumn(
        SOURCE_ORDER, col(SOURCE_ORDER).try_cast("bigint")
    )
    if (
        not typed_df.groupBy(SOURCE_ORDER)
        .count()
        .filter(f"{SOURCE_ORDER} IS NULL OR count > 1")
        .isEmpty()
    ):
        raise PanelError(
            f"{SOURCE_ORDER} must be a whole number that differs from row to row"
        )
    return typed_df
