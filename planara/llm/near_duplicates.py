"""Near-duplicate detection with bottom-k MinHash sketches (Broder, "On the resemblance and containment of documents").

1. Each text is sketched as its k smallest shingle hashes. Texts with identical shingle sets collapse into one node.
2. An inverted index over the hashes finds overlapping nodes. Similar nodes share so many hashes that each only needs
   the posting lists of its rarest ones (prefix filtering), which excludes boilerplate. Posting lists with the same
   minimum node form a candidate bucket (the ``hood`` column).
3. Buckets are split into tiles of bounded size. Within a tile, the union-sketch similarity estimate selects candidate
   clusters, and only then are their texts joined in for exact verification.
4. Tiles emit one edge per node rather than all pairs, and connected components merges the clusters across tiles.

The centre (most typical node) of a large bucket is replicated to all its tiles. Nodes connected to the centre need no
pairwise comparison, so a group of near duplicates takes linear time. Only the remaining nodes are probed against all
tiles, in a second pass. If there are many of them, as with pages generated from one template, the bucket is first
refined using full shingle sets.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.llm.batches import groups, apply_text_kernel
from planara.llm.columns import (
    with_struct_fields,
    hash128,
    quote_identifier,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from planara.llm.sketches import (
    SKETCH_TYPE,
    Comparison,
    SimilarityConfig,
    find_cluster_representatives,
)
from planara.operators.components import connected_components
from planara.plans.frames import named
from planara.plans.skew import Measured, lookup, measure, salted_join
from planara.plans.staging import mark_recomputable, store, store_measured

# Blocks hold fewer nodes when the average shingle count per node exceeds this.
_SHINGLES_PER_NODE = 500
# Above this many probe blocks (nodes not connected to their centre), refining a bucket is cheaper than comparing them.
_SMALL_PROBE_BLOCKS = 4
_NODE_BLOCK_EXPR = "pmod(xxhash64(node), n_blocks)"
_TILE_COLUMNS = ("hood", "block", "guest_block")
# `oddity` is an outlier score: the lower it is, the more typical the node is of its bucket.
_NODE_COLUMNS = ("node", "row_key", "n_shingles", "oddity", "sketch")


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_nodes: int = 1000,
) -> DataFrame:
    """Return the key, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    The component id is the smallest key among transitively similar texts, and rows with that key are marked ``kept``.
    Null or blank texts have no shingles and never match. Each row is compared on its own full text, even if its key
    is duplicated; null keys sort last. A task holds about two blocks of ``block_nodes`` nodes in memory at a time.
    """
    return _find_duplicate_clusters(docs, config, key, text, block_nodes).selectExpr(
        f"key AS {quote_identifier(key)}",
        "n_shingles",
        "first.key AS component_id",
        "key <=> first.key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_nodes: int = 1000,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns. On ties, exactly one row is kept."""
    components = _find_duplicate_clusters(docs, config, key, text, block_nodes)
    representatives = store(
        components.filter("row_key = first.row_key").select("row_key")
    )
    rows = stash_columns(
        docs, row_key=hash128(quote_identifier(key), text_or_empty(text))
    )
    return restore_columns(
        rows.join(representatives.hint("merge"), "row_key", "left_semi").dropDuplicates(
            ["row_key"]
        ),
        docs,
    )


def _find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str, block_nodes: int
) -> DataFrame:
    """Return each row's ``key``, ``row_key`` and ``n_shingles``, with its component's representative as ``first``."""
    texts = docs.selectExpr(
        quote_identifier(key),
        hash128(quote_identifier(key), text_or_empty(text)),
        f"make_valid_utf8({text_or_empty(text)})",
    )
    texts = texts.toDF("key", "row_key", "text")
    rows = store(
        with_struct_fields(
            texts, apply_text_kernel(config.sketch, "text", SKETCH_TYPE)
        ).drop("text")
    )
    rows = rows.selectExpr("*", "struct(isnull(key) AS unkeyed, key, row_key) AS own")
    nodes = store(
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            *named(
                first="min(own)",
                n_shingles="any_value(n_shingles)",
                sketch="any_value(sketch)",
            )
        )
        .selectExpr("*", "first.row_key", "monotonically_increasing_id() AS node")
    )
    edges = _find_duplicate_edges(
        _assign_candidate_buckets(nodes, config), texts.drop("key"), config, block_nodes
    )
    components = store(
        connected_components(nodes.select("node", "set_key", "first"), edges)
    )
    representatives = components.groupBy("component").agg(*named(first="min(first)"))
    set_representatives = lookup(
        mark_recomputable(components.select("set_key", "component")),
        representatives,
        ["component"],
    ).drop("component")
    joined = lookup(
        mark_recomputable(rows.drop("sketch")), set_representatives, ["set_key"], "left"
    )
    return joined.selectExpr(
        "key", "row_key", "n_shingles", "coalesce(first, own) AS first"
    )


def _assign_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and bucket (``hood``). Any two nodes with enough sketch overlap share a bucket."""
    min_overlap = f"least({config.fewest_shared}, {_min_overlap(config)})"
    assignments = _apply_prefix_filter(
        nodes, "sketch", min_overlap, hood="min(node)"
    ).selectExpr(
        "node",
        "n_private + 1 / shortest_list AS oddity",
        "array_distinct(hoods) AS hoods",
    )
    return store(
        assignments.join(nodes, "node").select(*_NODE_COLUMNS, "hoods")
    ).selectExpr(*_NODE_COLUMNS, "explode(hoods) AS hood")


def _refine_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Reassign nodes to smaller buckets using their full shingle sets, without losing any similar pair.

    This is the positional filter of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
    A pair lands in the bucket of its rarest common shingle, and shares none of the ``oddity`` shingles rarer than that.
    """
    nodes = store(
        members.select(*_NODE_COLUMNS).drop("oddity").dropDuplicates(["node"])
    )
    node_texts = nodes.join(texts, "row_key").dropDuplicates(["row_key"])
    shingle_sets = store(
        node_texts.select(
            "node",
            apply_text_kernel(config.shingles, "text", "array<bigint>").alias(
                "shingles"
            ),
        )
    )
    assignments = store(
        _apply_prefix_filter(
            shingle_sets,
            "shingles",
            _min_overlap(config),
            hood="xxhash64(min(node), floor(log2(count(*))))",
        )
        .selectExpr("node", "n_private", "posexplode(hoods) AS (at, hood)")
        .groupBy("node", "hood")
        .agg(*named(oddity="bigint(min(n_private + at))"))
    )
    buckets = assignments.groupBy("hood").agg(*named(least_oddity="min(oddity)"))
    positional_filter = (
        f"100 * (n_shingles - oddity) >= {config.percent} * (n_shingles + least_oddity)"
    )
    return store(
        lookup(assignments, buckets, ["hood"])
        .join(nodes, "node")
        .filter(positional_filter)
        .select(*_NODE_COLUMNS, "hood")
    )


def _min_overlap(config: SimilarityConfig) -> Sql:
    return f"(n_values * {config.percent}L + 99) div 100"


def _apply_prefix_filter(
    nodes: DataFrame, values_col: str, min_overlap: Sql, hood: Sql
) -> DataFrame:
    """Return the buckets (``hoods``) of each node's rarest shared values, rarest first.

    ``n_private`` counts the values unique to the node, and ``shortest_list`` is the size of its smallest shared
    posting list.
    """
    postings = nodes.selectExpr(
        "node", f"size({values_col}) AS n_values", f"explode({values_col}) AS value"
    )
    shared_values = store(
        postings.groupBy("value")
        .agg(*named(n_nodes="count(*)", hood=hood))
        .filter("n_nodes > 1")
    )
    # If two nodes share at least min_overlap values, the rarest cannot be among the min_overlap - 1 most frequent.
    prefix = f"slice(hoods, 1, size(hoods) - {min_overlap} + 1)"
    return (
        salted_join(postings, shared_values, ["value"])
        .groupBy("node", "n_values")
        .agg(
            *named(
                hoods="sort_array(collect_list(struct(n_nodes, value, hood))).hood",
                shortest_list="min(n_nodes)",
            )
        )
        .filter(f"size(hoods) >= {min_overlap}")
        .selectExpr(
            "node",
            "n_values - size(hoods) AS n_private",
            "shortest_list",
            f"{prefix} AS hoods",
        )
    )


def _find_duplicate_edges(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    block_nodes: int,
    may_regroup: bool = True,
) -> DataFrame:
    """Return ``(node, other)`` edges that give the same connected components as the full set of similar pairs."""
    n_blocks = f"least(count(*), ceil(greatest(count(*), sum(n_shingles) / {_SHINGLES_PER_NODE}) / {block_nodes}))"
    buckets, bucket_stats = store_measured(
        members.groupBy("hood")
        .agg(
            *named(
                n_nodes="count(*)",
                n_blocks=n_blocks,
                centre="min(struct(oddity, node)).node",
            )
        )
        .filter("n_nodes > 1"),
        n_large="count_if(n_blocks > 1)",
    )
    members = lookup(mark_recomputable(members), buckets, ["hood"])
    block_expr = f"explode(IF(node = centre, sequence(0, n_blocks - 1), array({_NODE_BLOCK_EXPR}))) AS block"
    candidates = _suspects(
        members.selectExpr(
            *_NODE_COLUMNS, "hood", block_expr, "0L AS guest_block", "0 AS side"
        ),
        config,
    )
    if not bucket_stats["n_large"]:
        return _verify_candidates(candidates, texts, config)

    members = store(members.filter("n_blocks > 1"))
    candidates = store(candidates)
    texts = store(
        texts.join(
            candidates.select("row_key").union(members.select("row_key")),
            "row_key",
            "left_semi",
        )
    )
    edges = _verify_candidates(candidates, texts, config)
    matched = edges.withColumnRenamed("other", "centre")
    probe_nodes = store(
        members.filter("node != centre").join(matched, ["node", "centre"], "left_anti")
    )
    needs_refinement = f"{may_regroup} AND n_guest_blocks > {_SMALL_PROBE_BLOCKS}"
    probe_buckets, probe_stats = store_measured(
        probe_nodes.groupBy("hood").agg(*named(n_guest_blocks=n_blocks)),
        n_crowded=f"count_if({needs_refinement})",
    )
    if probe_stats["n_crowded"]:
        refined = _refine_buckets(
            lookup(
                members, probe_buckets.filter(needs_refinement), ["hood"], "left_semi"
            ),
            texts,
            config,
        )
        edges = edges.union(
            _find_duplicate_edges(
                refined, texts, config, block_nodes, may_regroup=False
            )
        )
    tiles = _build_probe_tiles(
        members, probe_nodes, measure(probe_buckets.filter(f"NOT ({needs_refinement})"))
    )
    return edges.union(_verify_candidates(_suspects(tiles, config), texts, config))


def _build_probe_tiles(
    members: DataFrame, probe_nodes: DataFrame, probe_buckets: Measured
) -> DataFrame:
    """Build one tile for every combination of probe block and member block within each of ``probe_buckets``."""
    build_nodes = lookup(members, probe_buckets, ["hood"]).selectExpr(
        *_NODE_COLUMNS,
        "hood",
        f"{_NODE_BLOCK_EXPR} AS block",
        "explode(sequence(0, n_guest_blocks - 1)) AS guest_block",
        "1 AS side",
    )
    probe_nodes = lookup(probe_nodes, probe_buckets, ["hood"]).selectExpr(
        *_NODE_COLUMNS,
        "hood",
        "explode(sequence(0, n_blocks - 1))",
        "pmod(xxhash64(node), n_guest_blocks)",
        "-1",
    )
    return build_nodes.union(probe_nodes)


def _suspects(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate duplicates in each tile by sketch similarity, labelled with their ``cluster``."""
    compare_sketches = partial(config.by_sketches, fewest_shared=config.fewest_shared)
    clustered = _cluster_within_groups(
        tiles,
        _TILE_COLUMNS,
        compare_sketches,
        [*_TILE_COLUMNS, "side", "node", "row_key", "oddity"],
    )
    return clustered.withColumnRenamed("other", "cluster")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    clustered = _cluster_within_groups(
        candidates.join(texts, "row_key"),
        (*_TILE_COLUMNS, "cluster"),
        config.by_texts,
        ["node"],
    )
    return store(clustered.filter("node != other"))


def _cluster_within_groups(
    df: DataFrame,
    keys: tuple[str, ...],
    make_comparison: Callable[[pa.RecordBatch], Comparison],
    columns: list[str],
) -> DataFrame:
    """Return ``columns`` for rows similar to another in their group, with the cluster representative as ``other``."""

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, *keys):
            representatives = find_cluster_representatives(
                make_comparison(group), group["side"].to_numpy()
            )
            if len(
                matched := np.flatnonzero(
                    np.bincount(representatives)[representatives] > 1
                )
            ):
                yield group.select(columns).take(matched).append_column(
                    "other", group["node"].take(representatives[matched])
                )

    schema = df.selectExpr(*columns, "node AS other").schema.toNullable()
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "oddity", "node")
        .mapInArrow(cluster_partition, schema)
    )
