"""A positional inverted index of a corpus, stored as a table, with phrase and proximity search.

The index is partitioned by document: each row is a segment holding all postings for a few
megabytes of text. Frequent terms are therefore spread across all segments, and neither indexing
nor searching requires a shuffle. Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from airgrade.llm import arrays
from airgrade.llm.batches import map_partitions, map_text_batches, text_as_utf8
from airgrade.llm.corpus import text_hash
from airgrade.llm.postings import Postings
from airgrade.llm.words import LOWER_ALPHANUMERIC, split_words
from airgrade.sources.workspace import materialize

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 2 << 20

_SEGMENT_SCHEMA = """
    doc_id array<long>, text_hash array<long>, n_words array<long>,
    terms binary, term_lengths binary, counts binary, gaps binary
"""
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id string, start long, end long"
# Segments are large and already compressed. Small row groups limit reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _build_segment(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
    postings = Postings.of(split_words(texts, LOWER_ALPHANUMERIC))
    terms, term_lengths = arrays.binary_parts(postings.terms)
    # Delta-encode positions, wrapping around between terms to keep gaps small and non-negative.
    gaps = np.diff(postings.positions, prepend=0) % max(len(postings.positions), 1)
    doc_columns = (rows["doc_id"], rows["text_hash"], np.diff(postings.doc_bounds))
    return [
        *(arrays.list_array(column, [len(texts)]) for column in doc_columns),
        [zstandard.compress(terms, 1)],
        *(
            [arrays.pack_integers(column)]
            for column in (term_lengths, postings.counts, gaps)
        ),
    ]


def _load_postings(segment: pa.StructScalar) -> Postings:
    term_lengths, counts, gaps = (
        arrays.unpack_integers(segment[name].as_py())
        for name in ("term_lengths", "counts", "gaps")
    )
    terms = arrays.binary_array(
        zstandard.decompress(segment["terms"].as_py()), term_lengths
    )
    positions = np.cumsum(gaps) % max(len(gaps), 1)
    return Postings(terms, counts, positions, segment["n_words"].values.to_numpy())


@dataclass(frozen=True)
class _Windows:
    """Sliding word windows (n-grams) over the query items.

    Window ``i`` belongs to item ``item[i]``. Its words are the first ``lengths[i]`` entries of
    ``words[i]``, which are indices into ``terms``.
    """

    terms: pa.Array
    item: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> _Windows:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        lengths = np.minimum(words.per_text(), width)
        n_windows = np.where(lengths > 0, words.per_text() - lengths + 1, 0)
        item_idx = arrays.parent_indices(n_windows)
        positions = arrays.concat_ranges(words.bounds[:-1], n_windows)[
            :, None
        ] + np.arange(width)
        distinct = np.unique(
            np.column_stack([item_idx, words.codes.take(positions, mode="clip")]),
            axis=0,
        )
        return cls(
            words.terms, distinct[:, 0], lengths[distinct[:, 0]], distinct[:, 1:]
        )


def _iter_query_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Stream items to the driver as ``(ids, texts)`` blocks. Always yields at least one block."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(
        col("item_id").cast("string"), text_as_utf8()
    ).toLocalIterator():
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += len(text) + len(item_id or "")
    yield ids, texts


@dataclass(frozen=True)
class PhraseIndex:
    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index all words in ``docs`` into a new directory. Null text is treated as empty."""
        rows = docs.select(
            col("doc_id").cast("long"), text_hash().alias("text_hash"), text_as_utf8()
        )
        segments = map_text_batches(
            rows, _build_segment, _SEGMENT_SCHEMA, segment_bytes
        )
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row."""
        return self.segments.select(
            inline(arrays_zip("doc_id", "text_hash", "n_words"))
        )

    def search(
        self,
        items: DataFrame,
        window_size: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search the corpus for any ``window_size`` consecutive words of ``items(item_id, text)``.

        Shorter items form a single window, and items with no words never match. ``slop`` is the
        maximum number of extra words allowed inside a match. Each output row is a merged span of
        matches for one item: ``doc_id``, ``text_hash``, ``item_id`` as a string and the word range
        ``[start, end)``. Items are sent to the executors in blocks of ``block_bytes``, and the
        index is scanned once per block.
        """
        block_matches = [
            materialize(self._search_block(ids, texts, window_size, slop))
            for ids, texts in _iter_query_blocks(items, block_bytes)
        ]
        return reduce(DataFrame.union, block_matches)

    def _search_block(
        self, ids: list[str], texts: list[bytes], width: int, slop: int
    ) -> DataFrame:
        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            item_ids = pa.array(ids, pa.string())
            windows = _Windows.of(texts, width)
            for segment in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                postings = _load_postings(segment)
                phrases = postings.codes(windows.terms)[windows.words]
                for matches in postings.find(phrases, windows.lengths, slop):
                    pairs = matches.doc * len(ids) + windows.item[matches.phrase]
                    pairs, starts, ends = arrays.merge_spans(
                        pairs, matches.start, matches.end
                    )
                    doc_idx, item_idx = np.divmod(pairs, len(ids))
                    keys = (
                        segment[name].values.take(doc_idx)
                        for name in ("doc_id", "text_hash")
                    )
                    yield [*keys, item_ids.take(item_idx), starts, ends]

        return map_partitions(self.segments, search_partition, _MATCH_SCHEMA)
