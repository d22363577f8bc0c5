"""Near-duplicate clustering with min-max hash LSH, verified against the full shingle sets.

LSH buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are linked to the one with the minimum id, which
   represents them in later stages.
2. The minimum id in each bucket is its pivot. Each document is compared with the pivot it collides
   with most often, then with any of its other pivots that are still in a different component.
3. Only buckets that still span multiple components can contain a missed edge. An exact
   cross-component prefix-filter join over their members finds the remaining edges.

Aggregates are materialized before being joined back to their input rows. This gives Spark size
statistics and lets it split skewed join partitions, which it cannot do directly after an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    exists,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
)

from airgrade.llm.arrays import list_array
from airgrade.llm.batches import map_text_batches, text_as_utf8
from airgrade.llm.components import connected_components
from airgrade.llm.minmax_hash import ShingleSets
from airgrade.operators.joins import broadcast_if_small
from airgrade.sources.workspace import ScratchFolder, materialize, eager_shuffle_cleanup

# Each permutation scans all shingles in the batch, so they should fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of at least ``percent``.

    With the default bands, the false negative rate at 80% similarity is three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batch(rows: pa.RecordBatch, batch_texts: list[bytes]) -> Sequence:
        shingle_sets = ShingleSets.of(batch_texts, config.shingle_words)
        band_keys = shingle_sets.band_keys(config.bands, config.band_rows)
        buckets = list_array(band_keys.ravel(), np.full(len(batch_texts), config.bands))
        return [rows["doc_id"], shingle_sets.sizes, shingle_sets.digests(), buckets]

    schema = "doc_id long, size long, digest binary, buckets array<long>"
    return map_text_batches(texts, hash_batch, schema, _SIGNATURE_BATCH_BYTES)


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(rows: pa.RecordBatch, batch_texts: list[bytes]) -> Sequence:
        sets = ShingleSets.of(batch_texts, config.shingle_words)
        return [
            rows["doc_id"],
            sets.sizes,
            list_array(sets.hashes.view(np.int64), sets.sizes),
        ]

    return map_text_batches(
        texts, shingle_batch, "doc_id long, size long, shingles array<long>"
    )


def _pair_with_min_id(df: DataFrame, key: str, scratch: ScratchFolder) -> DataFrame:
    """Add the minimum id per ``key`` as ``other_id`` and return the rows with a larger id."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    min_ids = scratch.keep(groups.filter(col("other_id") < col("last")).drop("last"))
    return df.join(min_ids, key).filter(col("other_id") < col("doc_id"))


def _with_component(
    df: DataFrame, roots: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    joined = df.join(roots.toDF(id_col, output_col), id_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, id_col))


def _filter_unconnected_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    pairs = _with_component(pairs, roots, "doc_id", "component")
    pairs = _with_component(pairs, roots, "other_id", "other_component")
    return pairs.filter(col("component") != col("other_component")).select(
        "doc_id", "other_id"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    other_sets = shingle_sets.toDF("other_id", "other_size", "other_shingles")
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    # The comparison uses the overlap twice, so bind it in a lambda to evaluate it once.
    is_similar = exists(
        array(overlap), lambda n: config.reached(n, col("size"), col("other_size"))
    )
    joined = pairs.join(shingle_sets, "doc_id").join(other_sets, "other_id")
    return joined.filter(is_similar).select("doc_id", "other_id")


def _filter_cross_component_keys(
    df: DataFrame, key: str, scratch: ScratchFolder
) -> DataFrame:
    """Return rows whose ``key`` spans multiple components, with the key's row count as ``uses``."""
    spans_components = F.min("component") < F.max("component")
    key_stats = df.groupBy(key).agg(
        count("*").alias("uses"), spans_components.alias("spread")
    )
    return df.join(scratch.keep(key_stats.filter("spread").drop("spread")), key)


def _compute_prefixes(
    sets: DataFrame, config: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return each set's prefix shingles for the prefix-filter join.

    A shingle is in the prefix if it could be the rarest one shared with a similar set in another
    component. ``reach`` is its rank by descending frequency among the set's cross-component
    shingles. The reach of the rarest shared shingle is an upper bound on the overlap of two sets.
    """
    shingles = sets.select(
        "doc_id", "size", "component", explode("shingles").alias("shingle")
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("uses"), "shingle")
    return (
        _filter_cross_component_keys(shingles, "shingle", scratch)
        .withColumn("reach", row_number().over(by_frequency_desc).cast("long"))
        .filter(config.reached(col("reach"), col("size"), col("reach")))
        .select("shingle", "doc_id", "component", "size", "reach")
    )


def _find_prefix_candidates(
    prefixes: DataFrame, config: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return the cross-component candidate pairs that pass the prefix filter.

    Sets are joined to per-component statistics first, so pairs within a component are never
    generated. The other set is the smaller one, and its reach must meet the threshold against a set
    of its own size. This avoids pairing variants of one template that are all too dissimilar.
    """
    size, reach = col("size"), col("reach")
    others = prefixes.filter(config.reached(reach, size, size))
    others = others.toDF(
        "shingle", "other_id", "other_component", "other_size", "other_reach"
    )
    component_stats = others.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    max_overlap = least(reach, "other_reach")
    other_size = col("other_size")
    is_candidate = (other_size <= size) & config.reached(max_overlap, size, other_size)
    id_cols = ["doc_id", "other_id"]
    return (
        prefixes.join(scratch.keep(component_stats), "shingle")
        .filter((col("other_component") != col("component")) & is_candidate)
        .drop("other_size", "other_reach")
        .join(others, ["shingle", "other_component"])
        .filter(is_candidate)
        .select(greatest(*id_cols), least(*id_cols))
        .toDF(*id_cols)
        .distinct()
    )


def _cluster_within_buckets(
    texts: DataFrame,
    members: DataFrame,
    exact_duplicates: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return ``(node, root)`` after adding all within-bucket edges to ``exact_duplicates``."""
    collisions = scratch.keep(members.groupBy("doc_id", "other_id").count())
    candidate_ids = collisions.select(
        explode(array("doc_id", "other_id")).alias("doc_id")
    )
    candidates = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = scratch.keep(_compute_shingles(candidates, config))

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = scratch.keep(_verify_pairs(pairs, shingle_sets, config))
        return connected_components(roots.union(edges), scratch)

    top_pivot = min_by("other_id", struct(-col("count"), "other_id")).alias("other_id")
    roots = merge_components(
        exact_duplicates, collisions.groupBy("doc_id").agg(top_pivot)
    )
    roots = merge_components(roots, _filter_unconnected_pairs(collisions, roots))

    clustered = _with_component(
        members.select("doc_id", "bucket"), roots, "doc_id", "component"
    )
    unresolved = _filter_cross_component_keys(clustered, "bucket", scratch).select(
        "doc_id", "component"
    )
    unresolved_sets = shingle_sets.join(scratch.keep(unresolved.distinct()), "doc_id")
    prefixes = scratch.keep(_compute_prefixes(unresolved_sets, config, scratch))
    if prefixes.isEmpty():
        return roots
    return merge_components(roots, _find_prefix_candidates(prefixes, config, scratch))


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Text
    is split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit hashes.
    Text that is null or has no words never matches. Rows sharing an id count as one document. Rows
    with a null id are kept and have a null component.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
    with ScratchFolder(spark, "near-duplicates") as scratch, eager_shuffle_cleanup(
        spark
    ):
        signatures = scratch.keep(_compute_signatures(texts, config))
        eligible = signatures.filter(col("doc_id").isNotNull() & (col("size") > 0))
        digests = eligible.select("doc_id", "digest")
        exact_duplicates = scratch.keep(_pair_with_min_id(digests, "digest", scratch))
        representatives = eligible.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
        members = scratch.keep(_pair_with_min_id(buckets, "bucket", scratch))
        roots = _cluster_within_buckets(
            texts, members, exact_duplicates.drop("digest"), config, scratch
        )
        shingle_counts = signatures.select("doc_id", col("size").alias("n_shingles"))
        clustered = _with_component(shingle_counts, roots, "doc_id", "component_id")
        return materialize(
            clustered.withColumn("kept", equal_null("doc_id", "component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    If multiple rows share that id, only one is kept. All rows with a null id are kept.
    """
    clustered = near_duplicates(docs, config).filter(col("doc_id").isNotNull())
    id_counts = clustered.groupBy("doc_id", "kept").count()
    duplicates = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_docs.dropDuplicates(["doc_id"]))
    return deduplicated.to(docs.schema)
