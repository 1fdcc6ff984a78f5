"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingle bags.

Two documents are candidates if their BagMinHash signatures collide in an LSH band, and are linked
if their exact similarity meets the threshold. Bucket sizes are not capped, and a bucket is never
expanded into one row per pair:

1. Identical bags are deduplicated to one representative.
2. Each representative is compared with the pivot of one of its buckets. This merges large clusters
   of near-duplicates in linear time.
3. Buckets that still contain several components are resolved exactly, in tiles (block pairs) of
   bounded size. The largest component is not compared with itself, and documents that share too few
   shingles with other components, such as those sharing only boilerplate, are pruned first.

Graph nodes are document ids. Texts are joined and partitioned by node and variant, so that a very
frequent id does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.functions.arrow import to_lists
from citeloom.llm.kernels import bag_minhash
from citeloom.llm.kernels.arrays import to_binaries
from citeloom.llm.kernels.bag_minhash import WeightedBags
from citeloom.llm.selection import drop_ids, keep_ids, select_text_variants
from citeloom.llm.tasks import Columns, map_text_blocks, to_signed_int64
from citeloom.operators.components import connected_components, union_labels
from citeloom.operators.relational import by_key, first_per_group, lookup_join
from citeloom.sources.scratch import materialize, materialize_and_count

_EDGE_SCHEMA = "node bigint, parent bigint"
_TEXT_KEY = ["node", "variant"]
_MAX_BLOCK_DOCUMENTS = 512


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for a pair at the threshold and
    1 in 5 billion at 0.9. ``block_shingles`` limits memory per tile without changing the algorithm.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    rows_per_band: int = 5
    block_shingles: int = 1 << 18


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        bags = WeightedBags.of(batch["text"], rule.shingle_words)
        signatures = bag_minhash.compute_signatures(
            bags, rule.n_bands * rule.rows_per_band
        )
        return {
            "doc_id": batch["doc_id"],
            "variant": batch["variant"],
            "digest": to_binaries(
                bags.digests().ravel(), 2 * np.arange(len(batch) + 1)
            ),
            "size": bags.sizes(),
            "buckets": to_lists(
                to_signed_int64(bag_minhash.compute_band_keys(signatures, rule.n_bands))
            ),
        }

    schema = (
        "doc_id bigint, variant int, digest binary, size bigint, buckets array<bigint>"
    )
    return materialize(map_text_blocks(texts, sketch_batch, schema))


def _find_colliding_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its lowest ``node`` as ``pivot``."""
    entries = representatives.select(
        *_TEXT_KEY, "size", explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        min_by("variant", "node").alias("pivot_variant"),
        min_by("size", "node").alias("pivot_size"),
        count("*").alias("n_nodes"),
    )
    return materialize(lookup_join(entries, pivots.filter("n_nodes > 1"), "bucket"))


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Link each node to its most frequent pivot if their similarity meets the threshold."""
    size_filter = least("size", "pivot_size") >= rule.threshold * greatest(
        "size", "pivot_size"
    )
    candidates = members.filter(size_filter & (col("pivot") < col("node")))
    pivot = mode(
        struct(col("pivot").alias("parent"), "pivot_variant"), deterministic=True
    )
    pairs = (
        candidates.groupBy(*_TEXT_KEY)
        .agg(pivot.alias("pivot"))
        .select(*_TEXT_KEY, "pivot.*")
    )
    pivot_texts = texts.selectExpr(
        "node AS parent", "variant AS pivot_variant", "text AS other"
    )
    pairs = lookup_join(
        pairs.join(texts, _TEXT_KEY), pivot_texts, ["parent", "pivot_variant"]
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        left, right = (
            WeightedBags.of(batch[side], rule.shingle_words)
            for side in ("text", "other")
        )
        is_similar = bag_minhash.paired_jaccard(left, right) >= rule.threshold
        return {name: batch[name].filter(is_similar) for name in ("node", "parent")}

    return map_text_blocks(pairs, verify_pairs, _EDGE_SCHEMA)


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes in multi-component buckets, with the bucket's largest component as ``host``.

    Buckets with the same host are resolved together, so a text is shuffled once for many buckets.
    """
    labelled = members.join(components, "node", "left").select(
        "bucket", *_TEXT_KEY, "size", coalesce("parent", "node").alias("component")
    )
    component_counts = labelled.groupBy("bucket", "component").count()
    hosts = component_counts.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("host"),
        count("*").alias("n_components"),
    )
    unresolved = lookup_join(labelled, hosts.filter("n_components > 1"), "bucket")
    return materialize(
        unresolved.select("host", *_TEXT_KEY, "size", "component").distinct()
    )


def _count_blocks_per_component(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return fractional block counts per host, for its own nodes and for other components."""
    weight = greatest(col("size"), lit(rule.block_shingles // _MAX_BLOCK_DOCUMENTS))
    in_host = col("component") == col("host")
    return nodes.groupBy("host").agg(
        (F.sum(when(in_host, weight).otherwise(0)) / rule.block_shingles).alias(
            "own_fill"
        ),
        (F.sum(when(in_host, 0).otherwise(weight)) / rule.block_shingles).alias(
            "guest_fill"
        ),
    )


def _find_isolated_nodes(
    unresolved: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return nodes in multi-block host groups that cannot link to another component in the group.

    To reach similarity t, at least a fraction t of a node's shingles must occur in other components.
    """
    large_hosts = (
        _count_blocks_per_component(unresolved, rule)
        .filter("own_fill + guest_fill > 1")
        .select("host")
    )
    nodes = lookup_join(unresolved, large_hosts, "host")

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        row_indices, shingles = WeightedBags.of(
            batch["text"], rule.shingle_words
        ).units()
        key_columns = {
            name: batch[name].take(row_indices) for name in (*_TEXT_KEY, "component")
        }
        return {**key_columns, "shingle": to_signed_int64(shingles)}

    node_shingles = map_text_blocks(
        nodes.select(*_TEXT_KEY, "component").distinct().join(texts, _TEXT_KEY),
        explode_shingles,
        "node bigint, variant int, component bigint, shingle bigint",
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_shingles = lookup_join(
        node_shingles, shingle_flags.filter("crosses"), "shingle", "left_semi"
    )
    shared_counts = nodes.join(
        shared_shingles.groupBy(*_TEXT_KEY).count(), _TEXT_KEY, "left"
    )
    shared_fraction = try_divide(zeroifnull("count"), "size")
    return shared_counts.filter(shared_fraction < rule.threshold).select(
        "host", *_TEXT_KEY
    )


def _assign_block_pairs(unresolved: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each node its ``tiles``: block pairs in its host group, with a non-host block first."""
    with_counts = lookup_join(
        unresolved,
        _count_blocks_per_component(unresolved, rule).filter("guest_fill > 0"),
        "host",
    )
    n_other_blocks = ceil("guest_fill")
    n_host_blocks = when(expr("own_fill + guest_fill > 1"), ceil("own_fill")).otherwise(
        0
    )
    in_host_block = (col("component") == col("host")) & (n_host_blocks > 0)
    key_hash = xxhash64(*_TEXT_KEY)
    block = when(
        in_host_block, n_other_blocks + pmod(key_hash, n_host_blocks)
    ).otherwise(pmod(key_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0), n_other_blocks + when(in_host_block, 0).otherwise(n_host_blocks) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
    )
    return with_counts.select("host", *_TEXT_KEY, "component", tiles.alias("tiles"))


def _tile_links(
    unresolved: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Link components that contain similar nodes, with at most one edge per component and tile."""

    def merge_components(tile: pa.Table) -> pa.Table:
        components, groups = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        bags = WeightedBags.of(tile["text"].combine_chunks(), rule.shingle_words)
        left, right = np.nonzero(
            bag_minhash.cross_group_jaccard(bags, groups) >= rule.threshold
        )
        labels = np.arange(len(components))
        union_labels(labels, groups[left], groups[right])
        is_merged = labels != np.arange(len(components))
        return pa.table(
            {"node": components[is_merged], "parent": components[labels[is_merged]]}
        )

    tiled = _assign_block_pairs(unresolved, rule).join(texts, _TEXT_KEY)
    tiled = tiled.select("host", explode("tiles").alias("tile"), "component", "text")
    return (
        by_key(tiled, "host", "tile")
        .groupBy("host", "tile")
        .applyInArrow(merge_components, _EDGE_SCHEMA)
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the lowest id in its near-duplicate cluster.

    Clusters are connected components, so membership is transitive. ``is_duplicate`` is true for
    every other id in the cluster, and ``n_rows`` is the number of input rows with that id. Texts
    are lowercased and tokenized on ASCII whitespace. A text shorter than one shingle is treated as
    a single shingle. Null and blank texts are duplicates of each other.

    Rows with the same ``doc_id`` form one document with the edges of all its texts. Rows with a
    null ``doc_id`` are excluded. Other columns are ignored, and empty input gives empty output.
    """
    variants = select_text_variants(docs).dropna(subset="doc_id")
    sketches = _compute_sketches(variants, rule)
    deduplicated = first_per_group(sketches, ["digest"], ["doc_id", "variant"])
    representatives = materialize(deduplicated.withColumnRenamed("doc_id", "node"))
    members = _find_colliding_buckets(representatives)
    candidates = keep_ids(variants, members.select("node")).distinct()
    texts = materialize(candidates.withColumnRenamed("doc_id", "node"))

    pivot_components = connected_components(_link_to_pivots(members, texts, rule))
    unresolved = _find_unresolved_nodes(members, pivot_components)
    linkable = unresolved.join(
        _find_isolated_nodes(unresolved, texts, rule), ["host", *_TEXT_KEY], "left_anti"
    )
    tile_edges = materialize(_tile_links(materialize(linkable), texts, rule))

    exact_edges = (
        sketches.join(representatives, "digest")
        .filter("node < doc_id")
        .select("doc_id", "node")
    )
    clusters = connected_components(
        pivot_components.union(tile_edges).union(exact_edges)
    )
    row_counts = sketches.groupBy("doc_id").agg(count("*").alias("n_rows"))
    return row_counts.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("parent", "doc_id").alias("class_id"),
        col("parent").isNotNull().alias("is_duplicate"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    Ties on ``doc_id`` are broken by the lowest text. Rows with a null id are always kept.
    """
    duplicates = materialize(
        find_near_duplicates(docs, rule).filter("is_duplicate OR n_rows > 1")
    )
    unique_docs = drop_ids(docs, duplicates.select("doc_id"))
    repeated_ids, n_repeated = materialize_and_count(
        duplicates.filter("NOT is_duplicate").select("doc_id")
    )
    if n_repeated == 0:
        return unique_docs
    repeated_rows = keep_ids(docs, repeated_ids).select(
        "doc_id", struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_group(repeated_rows, ["doc_id"], ["row.text"]).select("row.*")
    )
