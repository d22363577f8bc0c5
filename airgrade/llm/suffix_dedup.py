"""Exact substring deduplication: remove passages that already occur in an earlier document.

Whether a window is a duplicate depends only on its ``width`` bytes, so no full suffix array is
needed. The leading passes of a radix sort run as shuffles that partition all suffixes into buckets,
at most ``fan_out`` ways per pass (see ``fragments``). Each bucket is then sorted in memory on the
first ``width`` bytes (see ``suffix_sort``). The groups of equal suffixes are exactly the duplicate
windows: hashes are used only for partitioning, never to test equality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airgrade.llm import arrays, fragments
from airgrade.llm.batches import arrow_schema, map_text_batches, to_batch, text_as_utf8
from airgrade.llm.corpus import commonest
from airgrade.llm.fragments import BLOCK_SCHEMA, Fragments
from airgrade.llm.suffix_sort import find_duplicate_prefixes
from airgrade.sources.workspace import ScratchFolder, materialize, eager_shuffle_cleanup

WINDOW_BYTES = 50

_SPAN_SCHEMA = "doc_id long, start int, end int"
_DEDUP_SCHEMA = (
    "n_bytes long, spans array<struct<start: int, end: int>>, kept binary, text string"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and batching settings. None of them affects the result."""

    bucket_windows: int = 1 << 20
    fan_out: int = 1024
    batch_bytes: int = 5 << 20
    # The most skewed anchors are detected from a sample and sent to every task, 8 bytes each.
    sample_fraction: float = 1 / 64
    max_crowded_anchors: int = 1 << 20


def _find_skewed_anchors(
    texts: DataFrame, width: int, config: PartitionConfig
) -> np.ndarray:
    """Return anchors estimated to fill half a bucket each, counting duplicates once per batch."""
    no_skewed_anchors = np.zeros(0, np.int64)

    def count_windows(rows: pa.RecordBatch, batch: list[bytes]) -> Sequence:
        found = fragments.split_into_fragments(
            rows["doc_id"].to_numpy(), batch, width, no_skewed_anchors
        )
        _, distinct_idx = np.unique(
            found.text.dictionary_encode().indices, return_index=True
        )
        return [found.key[distinct_idx], found.windows[distinct_idx]]

    sample = texts.sample(fraction=float(config.sample_fraction), seed=0)
    skewed_anchors = (
        map_text_batches(
            sample, count_windows, "key long, windows long", config.batch_bytes
        )
        .groupBy("key")
        .agg(F.sum("windows").alias("n"))
        .filter(col("n") >= config.sample_fraction * config.bucket_windows / 2)
    )
    return commonest(skewed_anchors, "key", config.max_crowded_anchors).to_numpy()


def _partition_fragments(
    texts: DataFrame,
    split_fn: Callable[[np.ndarray, list[bytes]], Fragments],
    n_buckets: int,
    n_passes: int,
    width: int,
    config: PartitionConfig,
) -> DataFrame:
    """Pack the fragments from ``split_fn(doc_ids, texts)`` into blocks, bucketed by ``route``.

    Each pass resolves one digit of the bucket number, so blocks stay large enough to compress at
    any corpus size. Each pass also combines the duplicate fragments that it colocates.
    """
    radix = math.ceil(n_buckets ** (1 / n_passes))

    def run_first_pass(rows: pa.RecordBatch, batch: list[bytes]) -> Sequence:
        combined = fragments.combine(
            split_fn(rows["doc_id"].to_numpy(), batch), n_buckets
        )
        # Release the memory Arrow retains from the deduplication table; NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return fragments.pack_fragments(combined, radix ** (n_passes - 1))

    def run_next_pass(blocks: DataFrame, buckets_per_route: int) -> DataFrame:
        def repartition_fragments(found: Fragments) -> Sequence:
            return fragments.pack_fragments(
                fragments.combine(found, n_buckets), buckets_per_route // radix
            )

        n_salts = math.ceil(
            buckets_per_route * config.bucket_windows / config.batch_bytes
        )
        salted_route = col("route") * n_salts + pmod(xxhash64("places"), lit(n_salts))
        return _apply_per_route(
            blocks.withColumn("route", salted_route),
            repartition_fragments,
            BLOCK_SCHEMA,
            width,
        )

    # A fragment's route depends on its batch, so a retried task must produce the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = map_text_batches(
        sorted_texts, run_first_pass, BLOCK_SCHEMA, config.batch_bytes
    )
    for digits_left in range(n_passes - 1, 0, -1):
        blocks = run_next_pass(blocks, radix**digits_left)
    return blocks


def _apply_per_route(
    blocks: DataFrame, func: Callable[[Fragments], Sequence], schema: str, width: int
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            to_batch(func(fragments.unpack_fragments(group, width)), output_schema)
        )

    return blocks.groupBy("route").applyInArrow(process_group, schema)


def _find_repeats_in_bucket(found: Fragments, width: int) -> Sequence:
    """Return the spans of a bucket's windows that also occur in a document with a smaller id."""
    data, lengths = arrays.binary_parts(found.text)
    offsets = arrays.offsets(lengths)
    is_known_duplicate = lengths == 0
    suffixes = arrays.concat_ranges(
        offsets[:-1], np.where(is_known_duplicate, 0, found.windows)
    )
    suffixes, is_group_start = find_duplicate_prefixes(data, suffixes, width)

    fragment_idx = np.searchsorted(offsets, suffixes, "right") - 1
    doc_ids = found.doc_id[fragment_idx]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    is_duplicate = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
    starts = (found.start[fragment_idx] + suffixes - offsets[fragment_idx])[
        is_duplicate
    ]
    return arrays.merge_spans(
        np.concatenate([doc_ids[is_duplicate], found.doc_id[is_known_duplicate]]),
        np.concatenate([starts, found.start[is_known_duplicate]]),
        np.concatenate([starts, (found.start + found.windows - 1)[is_known_duplicate]])
        + width,
    )


def find_repeated_spans(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the byte ranges of windows also found under a smaller id.

    Ranges may overlap. Windows are compared on the original input and never cross documents. Every
    pass keeps a copy of its fragments on disk, so the windows are split into as many shards as
    there are passes and sorted one shard at a time. This limits disk usage to one full copy.
    """
    texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
    texts = texts.filter(col("doc_id").isNotNull() & (length("text") >= width))
    n_windows = texts.agg(F.sum(length("text") - width + 1)).first()[0] or 0
    n_buckets = max(1, math.ceil(n_windows / config.bucket_windows))
    n_passes = max(1, math.ceil(math.log(n_buckets, config.fan_out)))
    skewed_anchors = _find_skewed_anchors(texts, width, config)

    def process_shard(shard: int) -> DataFrame:
        def split_batch(doc_ids: np.ndarray, batch: list[bytes]) -> Fragments:
            return fragments.split_into_fragments(
                doc_ids, batch, width, skewed_anchors, shard, n_passes
            )

        blocks = _partition_fragments(
            texts, split_batch, math.ceil(n_buckets / n_passes), n_passes, width, config
        )
        return _apply_per_route(
            blocks, partial(_find_repeats_in_bucket, width=width), _SPAN_SCHEMA, width
        )

    with ScratchFolder(docs.sparkSession, "spans") as scratch, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        repeated_spans = reduce(
            DataFrame.union,
            [scratch.keep(process_shard(shard)) for shard in range(n_passes)],
        )
        spans = collect_set(struct("start", "end")).alias("spans")
        return materialize(repeated_spans.groupBy("doc_id").agg(spans))


def _remove_spans(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
    sizes = np.array([len(text) for text in texts])
    doc_idx = rows["spans"].value_parent_indices().to_numpy()
    starts, ends = (
        np.minimum(bound, sizes[doc_idx]) for bound in rows["spans"].flatten().flatten()
    )
    is_nonempty = starts < ends
    doc_idx, starts, ends = arrays.merge_spans(
        doc_idx[is_nonempty], starts[is_nonempty], ends[is_nonempty]
    )
    span_counts = np.bincount(doc_idx, minlength=len(texts))
    offsets = arrays.offsets(span_counts)

    kept_bytes, decoded_texts = [], []
    for text, lo, hi in zip(texts, offsets, offsets[1:]):
        kept_ranges = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        segments = [text[start:end] for start, end in kept_ranges]
        kept_bytes.append(b"".join(segments))
        decoded_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    spans = arrays.list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_counts
    )
    return [rows["doc_id"], rows["carried"], sizes, spans, kept_bytes, decoded_texts]


def _deduplicate_texts(
    docs: DataFrame, passthrough: Column, width: int, config: PartitionConfig
) -> DataFrame:
    repeated_spans = find_repeated_spans(docs, width, config)
    rows = docs.select(
        col("doc_id").cast("long"), passthrough.alias("carried"), text_as_utf8()
    )
    schema = StructType([*rows.schema[:2], *StructType.fromDDL(_DEDUP_SCHEMA)])
    return map_text_batches(
        rows.join(repeated_spans, "doc_id", "left"), _remove_spans, schema
    )


def remove_repeated_spans(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every ``width``-byte substring that also occurs under a smaller ``doc_id``.

    Each input row yields ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges),
    ``kept`` (the remaining bytes) and ``text`` (those bytes decoded, without any characters split
    by a removal). Null text is treated as empty. Rows that share an id count as copies of one
    document and are not deduplicated against each other. Rows with a null id are excluded from
    matching. Repeats within a single document are kept.
    """
    return _deduplicate_texts(docs, lit(True), width, config).drop("carried")


def drop_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove repeated passages from ``text`` and update ``n_chars``, if present, to match.

    All rows and columns of ``docs`` are preserved. A fully duplicated document is kept with empty
    text, and null text stays null.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    passthrough = struct(
        isnull("text").alias("is_null"), struct(*docs.drop("text")).alias("row")
    )
    text = when(~col("carried.is_null"), col("text"))
    columns = {name: col("carried.row")[name] for name in other_columns} | {
        "text": text
    }
    if "n_chars" in columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("spans") > 0, n_chars).otherwise(
            columns["n_chars"]
        )
    deduplicated = _deduplicate_texts(docs, passthrough, width, config)
    return deduplicated.select(*(columns[name].alias(name) for name in docs.columns))
