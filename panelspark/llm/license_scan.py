"""Detect each file's licence from its own text or the nearest licence file. No Python runs on the executors.

Candidate passages are compared with licence templates by the cosine similarity of their sparse TF-IDF vectors.
Document frequencies are computed over all files, so words that are common in the corpus get low weights. A file
with no match of its own inherits the licence of the closest ancestor directory that has a licence file.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelspark.llm.corpus import drop_null_ids
from panelspark.llm.expressions import let, value_counts
from panelspark.llm.license_templates import PROPRIETARY, TEMPLATES
from panelspark.operators.frames import create_local_df, with_column_no_pushdown
from panelspark.operators.skew import LookupTable
from panelspark.session import checkpoint

# Used for a licence file that matches no template. It blocks inheritance from ancestor directories.
UNKNOWN_LICENSE = "NOASSERTION"

# Only passages that contain one of these keywords are compared, so every template must contain one.
LICENSE_KEYWORDS = (
    "licen",
    "released",
    "permission",
    "redistribut",
    "rights reserved",
    "public domain",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[sc]e|copying)([.-][^/]*)?$"
_TERM_PATTERN = r"[0-9]+\.[0-9]+|[a-z0-9]+"
# Passages are the whole text, its paragraphs (including those inside comments), its lines and its sentences.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*+\n", r"\n[ \t\r#*/;-]*+\n", r"\n", r"\n|\. ")


def scan_licenses(
    files: DataFrame,
    min_similarity: float = 0.7,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Return the ``license``, ``similarity`` and ``source_path`` for each (``doc_id``, ``path``, ``text``) row.

    ``origin`` is ``own``, ``inherited`` or ``none``. ``templates`` holds (licence, template text) pairs. Any
    licence takes precedence over a bare "all rights reserved" notice; matches are then ranked by similarity,
    with ties broken by name. Files with null or empty text can only inherit a licence, and files with a null
    path cannot inherit one. Texts of any length are scanned in full. Duplicate rows are preserved. Rows with
    a null id and extra columns are dropped, and empty input gives an empty result.
    """
    files = drop_null_ids(files).select(
        "doc_id", "path", lower(coalesce("text", lit(""))).alias("text")
    )
    files = files.withColumn("text_hash", xxhash64("text"))
    matches = LookupTable(
        _find_best_matches(files, min_similarity, templates), ["text_hash"]
    )
    file_metadata = checkpoint(
        files.drop("text").withColumn("directory", _parent_directory("path"))
    )
    with_own_match = checkpoint(matches.join(file_metadata, ["doc_id"], "left"))

    with_inherited = LookupTable(
        _find_inherited_licenses(with_own_match), ["directory"]
    ).join(with_own_match, ["doc_id"], "left")
    source = when(col("match").isNotNull(), struct("match", "path")).otherwise(
        col("source")
    )
    origin = (
        when(col("match").isNotNull(), "own")
        .when(col("source").isNotNull(), "inherited")
        .otherwise("none")
    )
    return with_inherited.select(
        "doc_id", "path", origin.alias("origin"), source.alias("source")
    ).selectExpr(
        "doc_id",
        "path",
        "source.match.license",
        "source.match.similarity",
        "origin",
        "source.path AS source_path",
    )


def _find_best_matches(
    files: DataFrame, min_similarity: float, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best ``match`` for each distinct text, omitting texts with no match."""
    spark = files.sparkSession
    template_counts = [
        Counter(re.findall(_TERM_PATTERN, template_text.lower()))
        for _, template_text in templates
    ]
    idf = _compute_idf(files, template_counts)
    postings = []
    for template_id, ((name, _), term_counts) in enumerate(
        zip(templates, template_counts, strict=True)
    ):
        vector = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts.items()
        }
        postings += [
            (term, template_id, name, weight / math.hypot(*vector.values()))
            for term, weight in vector.items()
        ]
    # Safe to broadcast: the size depends only on the templates, not on the corpus.
    postings = broadcast(
        create_local_df(
            spark, postings, "term string, template int, license string, unit double"
        )
    )

    passage_texts = array_distinct(
        concat(
            array("text"), *(split("text", pattern) for pattern in _PASSAGE_DELIMITERS)
        )
    )
    candidates = files.filter(_has_license_keyword(col("text"))).select(
        "text_hash",
        explode(F.filter(passage_texts, _has_license_keyword)).alias("text"),
    )
    vectorized = with_column_no_pushdown(
        candidates, "vector", _tfidf_vector(_terms("text"), idf)
    )
    # The vector's norm over template terms is an upper bound on its cosine similarity. Text is never shuffled.
    similarity_bound = sqrt(
        aggregate("vector", lit(0.0), lambda acc, entry: acc + entry.weight**2)
    )
    passages = checkpoint(
        vectorized.filter(F.round(similarity_bound, 6) >= min_similarity).selectExpr(
            "text_hash", "xxhash64(text) passage", "vector"
        )
    )
    similarities = (
        passages.select("passage", inline("vector"))
        .distinct()
        .join(postings, "term")
        .groupBy("passage", "template", "license")
        .agg(expr("round(sum(weight * unit), 6) AS similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    best_per_passage = similarities.groupBy("passage").agg(
        F.min(_match_struct(col("license"), col("similarity"))).alias("match")
    )
    matched = LookupTable(best_per_passage, ["passage"]).join(
        passages.select("text_hash", "passage"), ["text_hash"]
    )
    return matched.groupBy("text_hash").agg(F.min("match").alias("match"))


def _tfidf_vector(terms: Column, idf: dict[str, float]) -> Column:
    """Return the (``term``, ``weight``) entries of a passage's L2-normalised TF-IDF vector for the terms in ``idf``.

    Out-of-vocabulary terms, such as a copyright holder's name, use the mean IDF of the passage's known terms.
    """
    idf_map = from_json(lit(json.dumps(idf)), "map<string, double>")

    def sum_by(entries: Column, func: Callable[[Column], Column]) -> Column:
        return aggregate(entries, lit(0.0), lambda acc, entry: acc + func(entry))

    def to_tfidf_entry(term_count: Column) -> Column:
        known_idf = when(term_count.value.isin(*idf), idf_map[term_count.value])
        return struct(
            term_count.value.alias("term"),
            (1 + log(term_count["count"])).alias("tf"),
            known_idf.alias("idf"),
        )

    def normalise(entries: Column) -> Column:
        def scale(norm: Column) -> Column:
            return transform(
                known_entries,
                lambda entry: struct(
                    entry.term, (entry.tf * entry.idf / norm).alias("weight")
                ),
            )

        def l2_norm(mean_idf: Column) -> Column:
            return sqrt(
                sum_by(
                    entries,
                    lambda entry: (entry.tf * coalesce(entry.idf, mean_idf)) ** 2,
                )
            )

        known_entries = F.filter(entries, lambda entry: entry.idf.isNotNull())
        return let(
            let(
                try_divide(
                    sum_by(known_entries, lambda entry: entry.idf), size(known_entries)
                ),
                l2_norm,
            ),
            scale,
        )

    return let(transform(value_counts(terms), to_tfidf_entry), normalise).cast(
        "array<struct<term: string, weight: double>>"
    )


def _compute_idf(files: DataFrame, template_counts: list[Counter]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template term over all files and templates."""
    doc_freqs = Counter(term for term_counts in template_counts for term in term_counts)
    file_count_sentinel = ""
    known_terms = F.filter(_terms("text"), lambda term: term.isin(*doc_freqs))
    file_terms = files.select(
        explode(array_append(array_distinct(known_terms), file_count_sentinel)).alias(
            "term"
        )
    )
    doc_freqs.update(dict(file_terms.groupBy("term").count().collect()))
    num_docs = doc_freqs.pop(file_count_sentinel, 0) + len(template_counts)
    return {
        term: 1 + math.log((1 + num_docs) / (1 + count))
        for term, count in doc_freqs.items()
    }


def _find_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the closest licence file in or above each directory as ``source``, omitting directories with none."""
    match = coalesce(
        "match", _match_struct(lit(UNKNOWN_LICENSE), lit(None).cast("double"))
    ).alias("match")
    license_files = (
        files.filter(col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct(match, "path")).alias("source"))
    )
    ancestors_expr = "transform(sequence(1, regexp_count(directory, '/')), n -> substring_index(directory, '/', n) || '/')"
    directory_ancestors = checkpoint(files.select("directory").distinct()).select(
        "directory", posexplode(expr(ancestors_expr)).alias("depth", "ancestor")
    )
    ancestor_licenses = LookupTable(license_files, ["ancestor"]).join(
        directory_ancestors, ["directory"]
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("source", "depth").alias("source")
    )


def _match_struct(name: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    precedence = (
        when(name == UNKNOWN_LICENSE, 2).when(name == PROPRIETARY, 1).otherwise(0)
    )
    fields = {
        "standing": precedence,
        "gap": -similarity,
        "license": name,
        "similarity": similarity,
    }
    return struct(*(value.alias(field) for field, value in fields.items()))


def _parent_directory(path: str) -> Column:
    """Return a path's directory, normalised to single slashes with a leading and a trailing slash."""
    normalised_path = regexp_replace(concat(lit("/"), path), r"/(?:\.?/)+", "/")
    return regexp_extract(normalised_path, "(?s)^.*/", 0)


def _terms(text: str) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _has_license_keyword(text: Column) -> Column:
    return greatest(*(text.contains(keyword) for keyword in LICENSE_KEYWORDS))
