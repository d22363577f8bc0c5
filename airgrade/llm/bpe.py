"""Byte-pair encoding (BPE) and decoding of a corpus, using a precompiled lexicon of frequent words.

The most frequent words are tokenized once and compiled into a minimal finite-state transducer,
which every executor memory-maps. During encoding, BPE merges run only for words missing from this
lexicon. The lexicon affects only performance: token IDs always match those from the ``tokenizers``
library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from airgrade.llm.arrays import list_array, replace_rows
from airgrade.llm.batches import (
    map_partitions,
    map_text_batches,
    release_memory,
    text_as_utf8,
)
from airgrade.llm.corpus import commonest
from airgrade.llm.transducer import Transducer
from airgrade.llm.word_bpe import WordBpe
from airgrade.llm.words import NON_SPACE, split_words
from airgrade.sources.filesystem import locate
from airgrade.sources.workspace import new_shared_path

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 32

# Larger batches have a lower proportion of distinct words.
_BATCH_BYTES = 6 << 20


def read_vocabulary(path: str) -> WordBpe:
    """Load a ``tokenizers`` JSON file, which only needs to exist on the driver."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def word_counts(docs: DataFrame, vocabulary: WordBpe) -> DataFrame:
    """Return each normalized ``word`` and its frequency ``n`` across all documents."""

    def count(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        chunks = split_words(texts, NON_SPACE)
        words = vocabulary.words(chunks.terms.to_pylist())
        distinct = words.flatten().dictionary_encode()
        weights = chunks.per_term()[words.value_parent_indices()]
        return [
            distinct.dictionary,
            np.bincount(distinct.indices, weights).astype(np.int64),
        ]

    counts = map_text_batches(
        docs.select(text_as_utf8()), count, "word binary, n long", _BATCH_BYTES
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(
    docs: DataFrame, vocabulary: WordBpe, path: str, max_words: int = MAX_LEXICON_WORDS
) -> None:
    """Write a transducer of the ``max_words`` most frequent short words to a new shared file."""
    is_eligible = (col("n") > 1) & (length("word") <= MAX_LEXICON_WORD_LENGTH)
    counts = word_counts(docs, vocabulary).filter(is_eligible)
    words = commonest(counts, "word", max_words).to_pylist()
    transducer = Transducer.compile((word, vocabulary.merge(word)) for word in words)
    filesystem, hadoop_path = locate(docs.sparkSession, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(transducer.to_bytes())
    finally:
        stream.close()


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder backed by a vocabulary and a lexicon distributed via ``SparkFiles``.

    Each input row produces one output row, regardless of its ``doc_id``. Null texts and null token
    ID lists are treated as empty.
    """

    vocabulary: WordBpe
    lexicon_name: str

    @classmethod
    def load(cls, spark: SparkSession, vocabulary: WordBpe, lexicon_path: str) -> Codec:
        """Create a codec and ship its ``compile_lexicon`` file to current and future executors."""
        filesystem, hadoop_path = locate(spark, lexicon_path)
        spark.sparkContext.addFile(
            filesystem.makeQualified(hadoop_path).toUri().toString()
        )
        return cls(vocabulary, posixpath.basename(lexicon_path))

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, vocabulary: WordBpe, max_words: int = MAX_LEXICON_WORDS
    ) -> Codec:
        """Compile a lexicon from ``docs`` into the shared directory and return a codec for it."""
        path = new_shared_path(docs.sparkSession, "lexicon") + ".fst"
        compile_lexicon(docs, vocabulary, path, max_words)
        return cls.load(docs.sparkSession, vocabulary, path)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning ``doc_id`` and its token ``ids``."""
        vocabulary = self.vocabulary
        lexicon_name = self.lexicon_name

        def encode(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
            return [batch["doc_id"], _encode(texts, vocabulary, lexicon_name)]

        schema = "doc_id long, ids array<int>"
        return map_text_batches(
            docs.select("doc_id", text_as_utf8()), encode, schema, _BATCH_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids``, including special tokens, and return ``doc_id`` and ``decoded``."""
        vocabulary = self.vocabulary

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                yield [batch["doc_id"], vocabulary.decode(batch["ids"])]

        schema = "doc_id long, decoded string"
        return map_partitions(encoded.select("doc_id", "ids"), decode, schema)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
        vocabulary = self.vocabulary
        lexicon_name = self.lexicon_name

        def encode_decode(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
            # Release freed memory before each step so their peak usage does not add up.
            release_memory()
            ids = _encode(texts, vocabulary, lexicon_name)
            release_memory()
            return [batch["doc_id"], ids, vocabulary.decode(ids)]

        schema = "doc_id long, ids array<int>, decoded string"
        return map_text_batches(
            docs.select("doc_id", text_as_utf8()), encode_decode, schema, _BATCH_BYTES
        )


def _encode(texts: list[bytes], vocabulary: WordBpe, lexicon_name: str) -> pa.ListArray:
    """Encode each distinct word once, then concatenate the token IDs per chunk and per text."""
    chunks = split_words(texts, NON_SPACE)
    chunk_words = vocabulary.words(chunks.terms.to_pylist())
    words = chunk_words.flatten().dictionary_encode()
    cached_ids = Transducer.open(SparkFiles.get(lexicon_name)).lookup(words.dictionary)
    miss_indices = np.flatnonzero(cached_ids.is_null())
    computed_ids = list(
        map(vocabulary.merge, words.dictionary.take(miss_indices).to_pylist())
    )
    word_ids = replace_rows(
        cached_ids, miss_indices, pa.array(computed_ids, cached_ids.type)
    )
    chunk_ids = _concatenate(
        word_ids.take(words.indices), chunk_words.offsets.to_numpy()
    )
    return _concatenate(chunk_ids.take(chunks.codes), chunks.bounds)


def _concatenate(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets in ``bounds``."""
    return list_array(lists.flatten(), np.diff(lists.offsets.to_numpy()[bounds]))
