"""Parsing and validation of delivered CSV files, which have per-file headers and may be malformed.

Files are comma-separated with double-quote quoting, hold one record per line and may start with a
byte order mark. Spark's CSV reader would apply one header to all files and silently repair bad quoting.
This module parses each line against its own file's header, then accepts it or quarantines it with a reason.
"""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelspark.columns import (
    CLEAN_NAME,
    GEO_NAME,
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    NAME,
    SERIES_POSITION,
    REQUIRED_COLUMNS,
    YEAR,
)
from panelspark.functions.numbers import MISSING_VALUE_TOKEN, to_number, to_year
from panelspark.operators.frames import (
    collect_bounded,
    repartition_evenly,
    union_all,
    with_column_no_pushdown,
)
from panelspark.operators.skew import salted_join
from panelspark.session import checkpoint

LINE_ID_COLUMNS = ("file_id", "line_no")

# Strings that data providers use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
)
# Maximum number of extra columns across all files. Exceeding it raises an error.
MAX_EXTRA_COLUMNS = 4096

_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
# Files are split into chunks of this many lines so that a large file is parsed by many tasks in parallel.
_LINES_PER_CHUNK = 2000


def parse_delivery(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty data line and per rejected file, each with an ``outcome``.

    An ``accepted`` line has the five panel columns and its ``extra`` cells by name. A ``quarantined``
    row has its raw ``text`` and a ``reason``: ``empty`` or ``bad_header`` for a file (with a null
    ``line_no``), and ``broken_quoting``, ``too_many_cells`` or ``bad_year`` for a line.
    """
    headers_df = with_headers(files_df, _first_line())
    rejected_df = headers_df.filter("status != 'ok'").selectExpr(
        "file_id", "status AS reason", "file_text AS text"
    )
    return with_outcome(
        union_all([parse_lines(data_lines(headers_df, _split_lines())), rejected_df])
    )


def with_outcome(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``accepted`` if ``reason`` is null, otherwise ``quarantined``."""
    return lines_df.withColumn(
        "outcome", when(col("reason").isNull(), "accepted").otherwise("quarantined")
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the accepted lines of a parsed delivery."""
    return lines_df.filter("outcome = 'accepted'").drop(
        "outcome", "reason", "text", "unreadable_cells"
    )


def quarantined(lines_df: DataFrame) -> DataFrame:
    """Return the quarantined files and lines of a parsed delivery."""
    return lines_df.filter("outcome = 'quarantined'").select(
        *LINE_ID_COLUMNS, "reason", "text"
    )


def to_raw_panel(lines_df: DataFrame) -> DataFrame:
    """Convert a stored delivery's accepted lines to a raw panel with all extra columns and a file/line sort key."""
    return with_extra_columns(
        accepted(lines_df).withColumn(SOURCE_ORDER, struct(*LINE_ID_COLUMNS))
    )


def with_extra_columns(
    lines_df: DataFrame,
    reserved: Iterable[str] = (CLEAN_NAME, REGION_KEY, SERIES_POSITION),
) -> DataFrame:
    """Flatten the ``extra`` cells into top-level columns, which are null for files that lack them.

    Spark column names are case-insensitive. A name that is empty, or matches an existing or ``reserved`` name
    ignoring case, gets the first unused suffix of ``.1``, ``.2`` and so on. More frequent columns take priority.
    """
    cells_df = lines_df.select(inline("extra"))
    column_stats_df = cells_df.groupBy("name", "label").agg(
        F.min("at").alias("at"), F.count("*").alias("cells")
    )
    column_stats = collect_bounded(column_stats_df, MAX_EXTRA_COLUMNS, "extra columns")
    used_names = {
        name.casefold() for name in ["", *lines_df.drop("extra").columns, *reserved]
    }
    columns = {}
    for name, label, index, _ in sorted(
        column_stats, key=lambda row: (-row.cells, row.label)
    ):
        unique_name = next(
            candidate
            for candidate in chain([name], (f"{name}.{n}" for n in count(1)))
            if candidate.casefold() not in used_names
        )
        used_names.add(unique_name.casefold())
        columns[index, label] = col("extra")[label].alias(unique_name)
    extra_map_df = lines_df.withColumn(
        "extra", map_from_arrays("extra.label", "extra.value")
    )
    return extra_map_df.select(
        *lines_df.drop("extra").columns, *map(columns.get, sorted(columns))
    )


def validate_delivery(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, line counts and any earlier file it duplicates (``copy_of``)."""
    headers_df = with_headers(files_df, _first_line())
    counts_df = (
        parse_lines(data_lines(headers_df, _split_lines()))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            count_if(col("reason").isNull()).alias("accepted_lines"),
            count_if(col("reason") != "bad_year").alias("malformed_lines"),
            count_if(col("reason") == "bad_year").alias("bad_year_lines"),
            F.sum(when(col("reason").isNull(), col("unreadable_cells"))).alias(
                "unreadable_cells"
            ),
        )
    )
    digest = when(col("status") != "empty", sha2("file_text", 256)).alias("digest")
    manifest_df = checkpoint(
        headers_df.select("file_id", "file_name", "status", digest)
    )
    originals_df = manifest_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        salted_join(manifest_df, originals_df, ["digest"], ["file_id"], "left")
        .join(counts_df, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "status",
            *(zeroifnull(name).alias(name) for name in counts_df.columns[1:]),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def with_headers(files_df: DataFrame, first_line: Column) -> DataFrame:
    """Add each file's ``header`` cells and its ``status``: ``empty``, ``bad_header`` or ``ok``."""
    headers_df = with_column_no_pushdown(
        files_df.withColumn("header", first_line), "header", split_cells(col("header"))
    )
    has_required_columns = size(
        array_intersect("header", lit(list(REQUIRED_COLUMNS)))
    ) == len(REQUIRED_COLUMNS)
    status = (
        when(has_required_columns, "ok")
        .when(octet_length("file_text") > 0, "bad_header")
        .otherwise("empty")
    )
    return headers_df.withColumn("status", status)


def with_column_indices(headers_df: DataFrame) -> DataFrame:
    """Add the header's column count (``width``), required column indices (``places``) and extra columns (``others``)."""

    def describe_column(name: Column, index: Column) -> Column:
        prior_occurrences = index - size(
            array_remove(F.slice("header", 1, index), name)
        )
        return struct(
            name.alias("name"),
            concat_ws(":", prior_occurrences, name).alias("label"),
            index.alias("at"),
        )

    required_labels = [f"0:{name}" for name in REQUIRED_COLUMNS]
    return headers_df.withColumns(
        {
            "width": size("header"),
            "places": array(
                *(
                    (array_position("header", name) - 1).cast("int")
                    for name in REQUIRED_COLUMNS
                )
            ),
            "others": F.filter(
                transform("header", describe_column),
                lambda column: ~column["label"].isin(required_labels),
            ),
        }
    )


def data_lines(headers_df: DataFrame, lines: Column) -> DataFrame:
    """Explode ``lines`` into one row per non-empty data line, with column indices, for files with a valid header."""
    chunks_df = (
        headers_df.filter("status = 'ok'")
        .select("file_id", "header", lines.alias("lines"))
        .selectExpr(
            "file_id",
            "header",
            f"""inline(transform(
                    sequence(1, size(lines), {_LINES_PER_CHUNK}), start -> (start, slice(lines, start, {_LINES_PER_CHUNK}))
                )) AS (start, run)""",
        )
    )
    indexed_df = with_column_indices(repartition_evenly(chunks_df, "file_id", "start"))
    return (
        indexed_df.select(
            "file_id",
            "start",
            "width",
            "places",
            "others",
            posexplode("run").alias("index", "line"),
        )
        .withColumn("line_no", (col("start") + col("index")).cast("bigint"))
        .filter("line_no > 1 AND line != ''")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``data_lines`` output into typed values and ``extra`` cells, with ``reason`` and ``text`` for invalid lines."""

    def get_cell(index: Column) -> Column:
        text = get("cells", index)
        return when(~text.isin(*NULL_TOKENS), text)

    text_columns = {
        f"{name}_text": get_cell(col("places")[index])
        for index, name in enumerate(REQUIRED_COLUMNS)
    }
    typed_columns = {
        YEAR: to_year(col(f"{YEAR}_text")),
        **{name: to_number(col(f"{name}_text")) for name in MEASURES},
    }
    reason = (
        when(col("cells").isNull(), "broken_quoting")
        .when(size("cells") > col("width"), "too_many_cells")
        .when(col(YEAR).isNull(), "bad_year")
    )
    unparseable_count_sql = " + ".join(
        f"int(({name} IS NULL AND {name}_text != '{MISSING_VALUE_TOKEN}') IS TRUE)"
        for name in MEASURES
    )
    extra = transform(
        "others", lambda column: column.withField("value", get_cell(column["at"]))
    )
    parsed_df = (
        lines_df.withColumn("cells", split_cells(col("line")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    return parsed_df.select(
        *LINE_ID_COLUMNS,
        *(col(f"{name}_text").alias(name) for name in (NAME, GEO_NAME)),
        *typed_columns,
        extra.alias("extra"),
        expr(unparseable_count_sql).alias("unreadable_cells"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("text"),
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if a quote is unterminated or text follows a closing quote."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    terminated_line = concat(line, lit(","))
    unquoted_cells = transform(
        regexp_extract_all(terminated_line, lit(rf"\G({_CELL_PATTERN}),")), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:(?:{_CELL_PATTERN}),)*+\z"), unquoted_cells
    )


def _first_line() -> Column:
    return regexp_extract("file_text", r"^\x{FEFF}?([^\n]*?)(?:\r?\n|\z)", 1)


def _split_lines() -> Column:
    return split("file_text", r"\r?\n")
