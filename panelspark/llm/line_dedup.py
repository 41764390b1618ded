"""Remove lines that are exact or near duplicates of an earlier line.

Near duplicates are found with the partition-based edit similarity join of Li et al. (2011). Each line is split
into ``max_edits + 1`` segments, so any line within the threshold must contain at least one segment unchanged.
Segments are indexed by line length and segment number. Each line probes the indexes for its own and slightly
shorter lengths, using only the substrings that the allowed edits could have shifted into position.
Candidate pairs are verified with a banded bit-parallel edit distance. The join is exact.

For most lines only hashes are shuffled. A line's text is shuffled only if it is part of a candidate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    expr,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from panelspark.errors import PanelError
from panelspark.llm.corpus import drop_null_ids, select_id_and_text, broadcast_if_small
from panelspark.llm.edit_distance import find_earliest_matches
from panelspark.llm.tiles import (
    compare_in_tiles,
    split_into_tiles,
    left,
    right,
    assign_to_groups,
)
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint
from panelspark.sources.folders import Folder

# Exact duplicates are identified by two independent hashes, 96 bits in total.
_LINE_KEY = ["line_id", "line_crc"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or if both have at least ``min_chars`` characters and are within ``max_edits``.

    ``block_size`` is the number of lines per side of a tile. It does not affect the result.
    """

    max_edits: int = 2
    min_chars: int = 20
    block_size: int = 256

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars:
            raise PanelError("max_edits must be at least 0 and less than min_chars")


def find_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return every line that matches an earlier one, where order is defined by ``doc_id``, then ``line_no`` (0-based).

    ``origin`` holds the ``doc_id`` and ``line_no`` of the earliest match, and the edit ``distance`` to it.
    ``text_hash`` distinguishes different texts that share an id. Blank lines never match.
    """
    lines = _explode_lines(docs)
    with Folder.scratch(docs.sparkSession, "lines") as scratch:
        occurrences = scratch.publish_table("places", lines.drop("line"))
        exact_matches = (
            occurrences.groupBy(*_LINE_KEY)
            .agg(
                F.min(struct("doc_id", "line_no")).alias("first"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
            .selectExpr(*_LINE_KEY, "first.*", "0 AS distance")
        )
        origins = (
            exact_matches.unionByName(_find_fuzzy_matches(lines, config, scratch))
            .groupBy(*_LINE_KEY)
            .agg(F.min(struct("doc_id", "line_no", "distance")).alias("origin"))
        )
        with_origin = LookupTable(origins, _LINE_KEY).join(
            occurrences, ["doc_id", "line_no"]
        )
        return checkpoint(
            with_origin.filter(
                "(doc_id, line_no) > (origin.doc_id, origin.line_no)"
            ).drop(*_LINE_KEY)
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each document's deduplicated ``text`` with ``n_lines``, ``removed_lines`` and a ``kept`` flag.

    The first occurrence of a line is retained, both within and across documents. A document is kept unless all
    its non-blank lines are removed. Null and empty texts are kept unchanged, and lines of any length are
    compared in full. Rows that share a ``doc_id`` tie in the ordering, so duplicate rows get the same result.
    Rows with a null id and extra columns are dropped, and an empty corpus gives an empty result.
    """
    return _strip_repeated_lines(docs.select("doc_id", "text"), config).select(
        "row.doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "kept",
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the rows that ``dedup_lines`` keeps, with deduplicated ``text`` and all other columns unchanged."""
    kept_rows = _strip_repeated_lines(docs, config).filter("kept")
    return kept_rows.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _strip_repeated_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    removals = (
        find_repeated_lines(docs, config)
        .groupBy(*join_keys)
        .agg(collect_set("line_no").alias("removed_lines"))
    )
    rows = drop_null_ids(docs).select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
    )
    with_lines = rows.join(
        broadcast_if_small(LookupTable(removals, join_keys)), join_keys, "left"
    ).selectExpr(
        "row",
        r"coalesce(split(nullif(row.text, ''), '\n'), array()) AS lines",
        "sort_array(coalesce(removed_lines, array())) AS removed_lines",
    )
    remaining_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n]), '\n')"
    # explode() blocks predicate pushdown, so a later filter on ``kept`` does not recompute the text.
    text_expr = f"explode(array(if(size(removed_lines) = 0, row.text, {remaining_expr}))) AS text"
    cleaned = with_lines.selectExpr(
        "row", "size(lines) AS n_lines", "removed_lines", text_expr
    )
    return cleaned.withColumn(
        "kept", (size("removed_lines") == 0) | _is_not_blank("text")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    hashed = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    return (
        hashed.select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .filter(_is_not_blank("line"))
        .withColumns({"line_id": xxhash64("line"), "line_crc": crc32("line")})
    )


def _is_not_blank(col_name: str) -> Column:
    return btrim(col_name, lit(" \t\r\n")) != ""


def _find_fuzzy_matches(
    lines: DataFrame, config: LineMatchConfig, scratch: Folder
) -> DataFrame:
    """Return the first occurrences of earlier near duplicates of each distinct line, always including the earliest."""
    edits = config.max_edits
    lines = lines.withColumn("n_chars", F.length("line").cast("long")).filter(
        col("n_chars") >= config.min_chars
    )
    segment_keys = [
        _segment_key(edits, 0, segment_idx, 0) for segment_idx in range(edits + 1)
    ]
    shifted_keys = [_segment_key(edits, *probe) for probe in _shifted_probes(edits)]

    sole_line = when(F.min("line_id") == F.max("line_id"), F.min("line_id")).alias(
        "sole_line"
    )
    index = (
        lines.select("line_id", explode(array(*segment_keys)).alias("key"))
        .groupBy("key")
        .agg(sole_line)
    )
    probes = lines.select(
        "line_id", posexplode(array(*segment_keys, *shifted_keys)).alias("probe", "key")
    )
    # Materialise the index so both join sides read directly from a shuffle, letting Spark split skewed keys.
    hits = (
        probes.select(
            "line_id", "key", (col("probe") < len(segment_keys)).alias("indexed")
        )
        .join(scratch.publish_table("index", index), "key")
        .filter("NOT sole_line <=> line_id")
    )
    indexed_line = when(col("indexed"), col("line_id")).otherwise(col("sole_line"))
    group_members = assign_to_groups(
        hits, left("key", indexed_line), right("key", "line_id")
    )
    tiles = checkpoint(split_into_tiles(group_members, config.block_size))

    candidate_ids = broadcast_if_small(
        LookupTable(tiles.selectExpr("member AS line_id").distinct(), ["line_id"])
    )
    payload = (
        lines.join(candidate_ids, "line_id", "left_semi")
        .groupBy(*_LINE_KEY, "line")
        .agg(F.min(struct("doc_id", "line_no")).alias("first"))
        .selectExpr("line_id AS member", "first.*", *_LINE_KEY, "line")
    )
    schema = "line_id long, line_crc long, doc_id long, line_no int, distance int"
    return compare_in_tiles(tiles, payload, partial(_verify_candidates, edits), schema)


def _shifted_probes(edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (length difference, segment index, shift) for every probe other than a line's own segments.

    The length difference is how much shorter the indexed line is. Shifts are bounded because at least one
    unchanged segment has no more edits than segments before it, and no more edits than segments after it.
    """
    for length_diff in range(edits + 1):
        for segment_idx in range(edits + 1):
            segments_after = edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - segments_after),
                min(segment_idx, length_diff + segments_after) + 1,
            ):
                if length_diff or shift:
                    yield length_diff, segment_idx, shift


def _segment_key(edits: int, length_diff: int, segment_idx: int, shift: int) -> Column:
    length = f"(n_chars - {length_diff})"
    start, end = (
        f"({length} * {boundary} div {edits + 1})"
        for boundary in (segment_idx, segment_idx + 1)
    )
    return expr(
        f"xxhash64({length}, {segment_idx}, substring(line, int({start} + {shift + 1}), int({end} - {start})))"
    )


def _verify_candidates(
    edits: int, tile: list[tuple[int, int, int, int, str]]
) -> Iterator[tuple[int, ...]]:
    doc_ids, line_nos, line_ids, line_crcs, lines = zip(*sorted(tile), strict=True)
    for line_idx, match_idx, distance in find_earliest_matches(lines, edits):
        yield line_ids[line_idx], line_crcs[line_idx], doc_ids[match_idx], line_nos[
            match_idx
        ], distance
