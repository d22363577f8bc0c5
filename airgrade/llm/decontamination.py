"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from airgrade.llm.corpus import without
from airgrade.llm.phrase_index import PhraseIndex
from airgrade.sources.workspace import ScratchFolder, materialize

WINDOW_WORDS = 10


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        new_words = greatest(span.end - greatest(span.start, acc.reach), lit(0))
        max_end = greatest(span.end, acc.reach)
        return struct((acc.words + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), add_span
    ).words


def compute_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Compute each indexed document's overlap with ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (matching word ranges), ``n_hit``
    (number of words they cover), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.
    Items with a null ID count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    join_key = struct("doc_id", "text_hash").alias("key")
    matches = (
        index.search(benchmark, window, slop)
        .groupBy(join_key)
        .agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .select("*", join_key)
        .join(matches, "key", "left")
        .drop("key")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", _count_covered_words(col("spans")))
        .withColumn("contaminated", col("n_hit") > 0)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run ``compute_contamination`` on a temporary index of ``docs``.

    For repeated searches, build and reuse a ``PhraseIndex`` instead. Each input row produces one
    output row, even if its ID is null or duplicated. Null and empty texts have zero words, and an
    empty benchmark flags no documents.
    """
    with ScratchFolder(docs.sparkSession, "phrase-index") as scratch:
        index = PhraseIndex.build(docs, scratch.path())
        return materialize(compute_contamination(index, benchmark, window, slop))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents that match any benchmark n-gram, preserving all input columns."""
    return without(
        docs, find_contamination(docs, benchmark, **kwargs).filter("contaminated")
    )
