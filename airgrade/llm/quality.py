"""Quality rules whose cutoffs are certified on labelled documents. Built-in functions only.

All rules share one ladder of levels, from lenient to strict. For each stratum, an exact binomial
test asks of each level in turn whether it rejects more than a set share of good documents. The
levels are nested, so testing them in that fixed order needs no correction; the strata share the
error probability by Bonferroni's. Any cutoffs that are no stricter than the last certified level
inherit its guarantee, and among those each rule takes the one that best tells bad from good.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from airgrade.llm.corpus import document_labels, text_hash, without
from airgrade.operators.joins import join_group_statistics
from airgrade.sources.workspace import ScratchFolder, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEVELS = 16

_ANY_RULE = "any rule"
_TERMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    """Rejects a document in which the ratio of two signals is above a cutoff."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def ratio(self) -> Column:
        return try_divide(self.numerator, self.denominator)

    def ladder(self) -> Column:
        """The cutoff of each level, falling by equal factors."""
        step = (self.strict / self.lenient) ** (1 / (LEVELS - 1))
        return lit([self.lenient * step**level for level in range(LEVELS)])

    def levels_passed(self) -> Column:
        return size(F.filter(self.ladder(), lambda cutoff: self.ratio() <= cutoff))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repetition", "n_repeat_words", "n_words", 0.5, 0.25),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
    Rule("short_words", "n_words", "word_chars", 2 / 3, 1 / 3),
)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for each element of an array."""
    return transform(array(value), use)[0]


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice. Sorting unites equal windows."""

    def window(start: Column) -> Column:
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        def repeated(this: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (this.text == before.text) | (this.text == after.text)

        places = transform(
            F.filter(ordered, repeated).start, lambda at: sequence(at, at + 2)
        )
        return size(array_distinct(flatten(places)))

    windows = transform(sequence(lit(0), size(words) - 3), window)
    return when(
        size(words) > 3, _evaluate_once(sort_array(windows), covered)
    ).otherwise(0)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """The quality signals of each row, with its ``stratum`` as text (empty for null).

    ``base_failed`` marks what fails without calibration: fewer than 50 words, or more than half of
    them in repeated 3-word windows. A null text has no words and therefore fails.
    """
    text = coalesce("text", lit(""))

    def signals(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, r"\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # As a generator's output, the signals cannot be inlined and recomputed by later filters.
    measured = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        coalesce(col(stratum).cast("string"), lit("")).alias("stratum"),
        inline(transform(array(parts), signals)),
    )
    words = col("n_words")
    repeats = col("n_repeat_words")
    return measured.withColumn(
        "base_failed",
        (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words),
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most ``successes``, summed as logarithms and in blocks of terms."""

    def add_term(sums: Column, k: Column) -> Column:
        term = sums.term + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        total = greatest(sums.total, term) + log1p(exp(-F.abs(sums.total - term)))
        return when(k == 0, sums).otherwise(
            struct(term.alias("term"), total.alias("total"))
        )

    def add_block(sums: Column, first: Column) -> Column:
        last = least(first + _TERMS_PER_BLOCK - 1, successes)
        return aggregate(sequence(first, last), sums, add_term)

    none = trials * math.log1p(-rate)
    blocks = sequence(lit(0), successes, lit(_TERMS_PER_BLOCK))
    start = struct(none.alias("term"), none.alias("total"))
    return aggregate(blocks, start, add_block, lambda sums: exp(sums.total))


def _count_rejections(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Good documents ``lost`` and bad ones ``caught`` per stratum, rule and level.

    The null stratum stands for all documents together.
    """
    passed = {rule.name: rule.levels_passed() for rule in rules}
    passed[_ANY_RULE] = array_min(array(*passed.values()))
    by_rule = map_from_arrays(lit(list(passed)), array(*passed.values()))
    tallies = (
        signals.filter(~col("base_failed"))
        .join(document_labels(labels, "quality"), "doc_id")
        .distinct()
        .select("stratum", "label", explode(by_rule).alias("rule", "passed"))
        .withColumn("stratum", explode(array("stratum", lit(None))))
        .groupBy("stratum", "rule", "passed")
        .agg(count_if("label").alias("good"), count_if(~col("label")).alias("bad"))
    )
    rejected = (col("passed") <= col("level")).cast("long")
    return (
        tallies.withColumn("level", explode(lit(list(range(LEVELS)))))
        .groupBy("stratum", "rule", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(rejected * col("good")).alias("lost"),
            F.sum(rejected * col("bad")).alias("caught"),
        )
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Choose cutoffs from ``labels.quality``: ``stratum``, ``n_good``, ``level``, one per rule.

    Except with ``error_probability``, in every returned stratum at once, the rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, provided the labelled
    ones are a random sample of them. The null stratum pools all documents. A stratum with too few
    good labels to certify anything is left out. A rule that catches no more bad documents than it
    loses good ones gets a null cutoff. Null labels are ignored and repeated rows count once.
    """
    with ScratchFolder(signals.sparkSession, "calibration") as scratch:
        rejections = scratch.keep(_count_rejections(signals, labels, rules))
        joint = col("rule") == _ANY_RULE
        n_strata = rejections.filter(joint & (col("level") == 0)).count()
        significance = error_probability / max(n_strata, 1)
        fewest_good = math.log(significance) / math.log1p(-max_false_rejection)

        p_value = binomial_cdf(col("lost"), col("n_good"), max_false_rejection)
        certified = F.max(when(joint, when(p_value <= significance, col("level"))))
        gain = when(col("level") <= col("certified"), col("caught") - col("lost"))
        candidates = (
            rejections.filter(col("n_good") >= fewest_good)
            .withColumn("certified", certified.over(Window.partitionBy("stratum")))
            .withColumn(
                "best_gain", F.max(gain).over(Window.partitionBy("stratum", "rule"))
            )
        )

        def cutoff(rule: Rule) -> Column:
            """Of equally good levels the middle one, which leaves a margin on both sides."""
            best = (col("rule") == rule.name) & (gain == col("best_gain")) & (gain > 0)
            levels = sort_array(collect_list(when(best, col("level"))))
            return get(rule.ladder(), get(levels, (size(levels) / 2).cast("int")))

        return materialize(
            candidates.groupBy("stratum").agg(
                F.max("n_good").alias("n_good"),
                F.max("certified").alias("level"),
                *(cutoff(rule).alias(rule.name) for rule in rules),
            )
        )


def apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules``, ``kept`` and ``own_cutoffs`` to the rows from ``measure``.

    A stratum without cutoffs of its own takes the pooled ones, whose guarantee holds only for the
    pool. Without those, as when there are no labels, the base rules alone decide.
    """
    names = [rule.name for rule in rules]
    pooled = cutoffs.filter(col("stratum").isNull()).first() or dict.fromkeys(names)
    own = cutoffs.select(
        "stratum", col("n_good").alias("n_rows"), struct(*names).alias("own")
    )
    has_own = col("own").isNotNull()

    def failure(rule: Rule) -> Column:
        cutoff = when(has_own, col("own")[rule.name]).otherwise(lit(pooled[rule.name]))
        return when(rule.ratio() > cutoff, rule.name)

    return (
        join_group_statistics(signals, own, ["stratum"])
        .withColumn("failed_rules", array_compact(array(*map(failure, rules))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .withColumn("own_cutoffs", has_own)
        .drop("own")
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Measure, calibrate and judge with one pass over the text. Each input row gives one row."""
    signals = materialize(measure(docs, stratum))
    cutoffs = calibrate_cutoffs(
        signals, labels, rules, max_false_rejection, error_probability
    )
    return apply_quality_rules(signals, cutoffs, rules)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows that ``assess`` keeps, with all their columns."""
    return without(docs, assess_quality(docs, labels, **settings).filter(~col("kept")))
