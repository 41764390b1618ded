"""Near-duplicate detection with the Chosen Path set similarity join of Christiani, Pagh and Sivertsen (2018).

Documents with identical shingle sets are deduplicated first. The rest are partitioned by independent
trees. Each tree node samples its own few MinHash tokens and splits its documents by their values. Small
nodes are compared all-pairs; oversized nodes are split again. The number of trees is derived from the
target recall, and every edge is verified on the full shingle sets.

Splitting never shrinks a large group of near duplicates, so each document is first compared with a pivot
from its nodes. This merges such a group into one equivalence class in linear time. Nodes that contain only
one class are pruned. Large classes are then removed from the trees: documents that collide with one in
enough root nodes are compared with all of its members, in tiles, once across all trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    lit,
    mode,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelspark.errors import PanelError
from panelspark.llm.arrays import split_by_weight
from panelspark.llm.corpus import (
    SLICE_BYTES,
    BatchColumns,
    select_id_and_text,
    map_text_batches,
    broadcast_if_small,
    exclude_doc_ids,
)
from panelspark.llm.shingles import (
    SKETCH_SIZE,
    minhash_sketches,
    shingle_sets,
    jaccard_adjacency_matrix,
    spanning_star_edges,
)
from panelspark.llm.texts import Texts
from panelspark.llm.tiles import (
    compare_in_tiles,
    split_into_tiles,
    left,
    right,
    assign_to_groups,
)
from panelspark.operators.components import connected_components
from panelspark.operators.frames import repartition_evenly, union_all
from panelspark.operators.skew import LookupTable, split_skewed_groups
from panelspark.session import checkpoint

# Root nodes are keyed by five MinHash tokens. An oversized node is split along two branches of three more
# tokens each, so that a pair with similarity 0.8 collides in one child node on average.
_ROOT_TOKENS = 5
_BRANCH_TOKENS = 3
_NUM_BRANCHES = 2
# Minimum number of documents for an equivalence class to count as large.
_LARGE_CLASS_SIZE = 4
# All possible fractions of matching tokens between two sketches.
_AGREEMENT_RATES = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``recall`` is the worst-case probability of finding a pair: two documents exactly at ``threshold`` whose
    nodes are oversized down to ``depth``. Other pairs are far more likely to be found. A node is oversized
    if it has more than ``leaf_size`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 64
    depth: int = 3

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) > 0
        ):
            raise PanelError(
                "the threshold must be from 0.5 to 1, the recall below 1, and sizes positive"
            )

    @property
    def trees(self) -> int:
        """Minimum number of trees needed to reach the target recall."""
        survival_prob = 1.0
        for _ in range(self.depth):
            survival_prob = (
                1
                - (1 - _AGREEMENT_RATES**_BRANCH_TOKENS * survival_prob)
                ** _NUM_BRANCHES
            )
        miss_prob = 1 - _AGREEMENT_RATES**_ROOT_TOKENS * survival_prob
        return next(
            num_trees
            for num_trees in count(1)
            if self._expected(miss_prob**num_trees) <= 1 - self.recall
        )

    @property
    def least_meetings(self) -> int:
        """Minimum root-node collisions required of a candidate pair, allowing a tenth of the target miss rate."""
        num_trees = self.trees
        collision_pmf = [
            self._expected(_binomial_pmf(num_trees, k, _AGREEMENT_RATES**_ROOT_TOKENS))
            for k in range(min(num_trees, 64))
        ]
        return max(
            1,
            int(
                np.searchsorted(
                    np.cumsum(collision_pmf), (1 - self.recall) / 10, "right"
                )
            ),
        )

    def _expected(self, values_by_agreement: np.ndarray) -> float:
        """Return the expected value over the sketch agreement rates of two sets exactly at the threshold."""
        return np.dot(
            [
                _binomial_pmf(SKETCH_SIZE, matches, self.threshold)
                for matches in range(SKETCH_SIZE + 1)
            ],
            values_by_agreement,
        )


def find_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near duplicates and return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept.
    Null, empty and blank texts have no shingles, match nothing and are kept. Texts are never truncated.
    Duplicate rows all get the same result, and different texts with the same id share their edges. Rows with
    a null id and extra columns are dropped, and an empty corpus returns no rows.
    """
    docs = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, sketch array<short>"
    sketched = checkpoint(
        map_text_batches(docs, partial(_sketch_batch, search.shingle_words), schema)
    )
    canonical_docs = checkpoint(
        sketched.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
    )
    components = _find_components(
        docs, canonical_docs.select("doc_id", "sketch"), search
    ).toDF("original", "root")

    duplicate_digests = canonical_docs.filter("copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    doc_to_canonical = LookupTable(duplicate_digests, ["digest"]).join(
        sketched.drop("sketch"), ["doc_id"], "left"
    )
    doc_to_canonical = checkpoint(
        doc_to_canonical.selectExpr(
            "doc_id", "n_shingles", "coalesce(original, doc_id) AS original"
        )
    )
    return (
        LookupTable(components, ["original"])
        .join(doc_to_canonical, ["doc_id"], "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(root, original) AS component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows of the documents that ``find_near_duplicates`` keeps, preserving all columns."""
    return exclude_doc_ids(docs, find_near_duplicates(docs, search).filter("NOT kept"))


def _find_components(
    docs: DataFrame, sketches: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return the connected components of the sketched documents, in the ``connected_components`` schema."""
    members = checkpoint(_find_shared_roots(sketches, search))
    candidate_ids = broadcast_if_small(
        LookupTable(members.select("doc_id").distinct(), ["doc_id"])
    )
    texts = checkpoint(docs.join(candidate_ids, "doc_id", "left_semi").distinct())

    def find_edges(assignments: DataFrame) -> DataFrame:
        payload = texts.selectExpr("doc_id AS member", "doc_id", "CAST(text AS binary)")
        tiles = split_into_tiles(assignments, search.leaf_size)
        return compare_in_tiles(
            tiles, payload, partial(_find_tile_edges, search), "node long, root long"
        )

    classes = connected_components(find_edges(_pivot_assignments(members, search)))
    class_sizes = classes.groupBy("root").agg((F.count("*") + 1).alias("class_size"))
    class_members = classes.union(class_sizes.select("root", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    members_with_class = members.join(
        LookupTable(class_sizes, ["root"]).join(class_members, ["doc_id"]),
        "doc_id",
        "left",
    ).selectExpr(
        "node",
        "doc_id",
        "coalesce(root, doc_id) AS class",
        "coalesce(class_size, 1) AS class_size",
    )
    return connected_components(
        classes.union(
            find_edges(
                union_all(_split_large_nodes(members_with_class, sketches, search))
            )
        )
    )


def _find_shared_roots(sketches: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return the members of root nodes with multiple documents, plus each node's ``size``, ``first`` and ``last`` id."""
    initial_members = repartition_evenly(sketches, "doc_id").withColumn(
        "node", lit(0).cast("long")
    )
    split = split_skewed_groups(
        _branch_nodes(checkpoint(initial_members), search.trees, _ROOT_TOKENS).drop(
            "sketch"
        ),
        ["node"],
        ["doc_id"],
    )
    aggs = {"first": F.min("doc_id"), "last": F.max("doc_id"), "size": F.count("*")}
    stats_struct = struct(*(agg.alias(name) for name, agg in aggs.items()))
    skewed_node_stats = split.heavy_rows.groupBy("node").agg(
        stats_struct.alias("all_blocks")
    )
    with_block_stats = split.rows.withColumns(
        {name: aggs[name].over(Window.partitionBy(*split.unit)) for name in aggs}
    )
    # Safe to broadcast: at most a few thousand nodes are split, regardless of corpus size.
    with_node_stats = with_block_stats.join(
        broadcast(skewed_node_stats), "node", "left"
    )
    stat_cols = (coalesce(f"all_blocks.{name}", name).alias(name) for name in aggs)
    return with_node_stats.select("node", "doc_id", *stat_cols).filter("size > 1")


def _branch_nodes(members: DataFrame, num_branches: int, num_tokens: int) -> DataFrame:
    """Assign each member to one child of its ``node`` per branch, keyed by MinHash tokens sampled per node and branch."""
    token_exprs = (
        f"sketch[int(pmod(xxhash64(node, branch, {token}), {SKETCH_SIZE}))]"
        for token in range(num_tokens)
    )
    return (
        members.withColumn("branch", explode(sequence(lit(1), lit(num_branches))))
        .withColumn("node", xxhash64("node", "branch", *map(expr, token_exprs)))
        .drop("branch")
    )


def _pivot_assignments(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Pair each document with the most frequent ``first`` id of its nodes and ``last`` id of its oversized nodes.

    Two pivots tile a large cluster in two different ways, which connects it even if neither pivot belongs to it.
    """

    def most_frequent_pivot(col_name: str, condition: Column) -> Column:
        return mode(
            when(condition & (col(col_name) != col("doc_id")), col(col_name)),
            deterministic=True,
        )

    pivots = array(
        most_frequent_pivot("first", lit(True)),
        most_frequent_pivot("last", col("size") > search.leaf_size),
    )
    doc_pivots = (
        members.groupBy("doc_id")
        .agg(pivots.alias("pivots"))
        .select("doc_id", explode("pivots").alias("pivot"))
    )
    return assign_to_groups(
        doc_pivots.dropna(), left("pivot", "pivot"), right("pivot", "doc_id")
    )


def _split_large_nodes(
    members: DataFrame, sketches: DataFrame, search: ChosenPathConfig
) -> Iterator[DataFrame]:
    """Split oversized nodes level by level, yielding group assignments for the documents to compare."""
    for level in range(search.depth + 1):
        members = checkpoint(members).withColumn(
            "large", col("class_size") >= _LARGE_CLASS_SIZE
        )
        small_class = when(~col("large"), col("class"))
        node_stats = members.groupBy("node").agg(
            (F.min("class") < F.max("class")).alias("mixed"),
            collect_set(when(col("large"), struct("class_size", "class"))).alias(
                "hosts"
            ),
            (F.min(small_class) < F.max(small_class)).alias("open"),
            ((F.count(small_class) > search.leaf_size) & (level < search.depth)).alias(
                "crowded"
            ),
            # Leaves with the same documents get the same key, so they are compared only once across all trees.
            bit_xor(when(~col("large"), xxhash64("doc_id"))).alias("leaf"),
        )
        members = checkpoint(
            LookupTable(node_stats.filter("mixed"), ["node"]).join(members, ["doc_id"])
        )
        if level == 0:
            yield _large_class_assignments(members, search)
        members = members.filter("open AND NOT large")
        yield assign_to_groups(
            members.filter("NOT crowded"),
            left("leaf", "doc_id"),
            right("leaf", "doc_id"),
        )
        members = members.filter("crowded").select(
            "node", "doc_id", "class", "class_size"
        )
        if members.isEmpty():
            return
        members = _branch_nodes(
            members.join(sketches, "doc_id"), _NUM_BRANCHES, _BRANCH_TOKENS
        ).drop("sketch")


def _large_class_assignments(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Pair each large class with the documents of smaller classes that collide with it in enough root nodes."""
    larger_classes = F.filter(
        "hosts", lambda large_class: large_class > struct("class_size", "class")
    )
    collisions = members.select(
        "doc_id", explode(larger_classes["class"]).alias("host")
    )
    candidates = (
        collisions.groupBy("host", "doc_id")
        .count()
        .filter(col("count") >= search.least_meetings)
    )
    large_class_members = (
        members.filter("large").selectExpr("class AS host", "doc_id").distinct()
    )
    matched_members = LookupTable(candidates.select("host").distinct(), ["host"]).join(
        large_class_members, ["doc_id"]
    )
    return assign_to_groups(matched_members, left("host", "doc_id")).union(
        assign_to_groups(candidates, right("host", "doc_id"))
    )


def _binomial_pmf(
    trials: int, successes: int, prob: float | np.ndarray
) -> float | np.ndarray:
    return (
        float(math.comb(trials, successes))
        * prob**successes
        * (1 - prob) ** (trials - successes)
    )


def _sketch_batch(shingle_words: int, batch: pa.RecordBatch) -> BatchColumns:
    sets = shingle_sets(Texts.of(batch["text"]), shingle_words)
    sketches = pa.FixedSizeListArray.from_arrays(
        minhash_sketches(sets).ravel(), SKETCH_SIZE
    )
    return (
        batch["doc_id"],
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        sketches,
    )


def _find_tile_edges(
    search: ChosenPathConfig, tile: list[tuple[int, bytes]]
) -> Iterator[tuple[int, int]]:
    """Return a minimal set of edges that preserves the connected components of a tile's similarity graph."""
    doc_ids, texts = zip(*sorted(set(tile)), strict=True)
    sets = [
        shingles
        for chunk in split_by_weight([len(text) for text in texts], SLICE_BYTES)
        for shingles in shingle_sets(Texts.join(texts[chunk]), search.shingle_words)
    ]
    adjacency = jaccard_adjacency_matrix(
        sets, Fraction(search.threshold).limit_denominator(10_000)
    )
    return (
        (doc_ids[vertex], doc_ids[root])
        for vertex, root in spanning_star_edges(adjacency)
    )
